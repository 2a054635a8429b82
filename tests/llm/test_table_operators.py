"""Shards and URL verdicts on small made-up rows."""

from collections import defaultdict

from pairsmith.llm import sharding, url_filter
from pairsmith.llm.url_filter import Rule


def test_shards_are_even_gapless_and_move_few_slots(spark, tmp_path):
    rows = [(k if k % 50 else None, 100 + k % 900) for k in range(3000)] + [(7, 107)] * 3
    records = sharding.with_slots(spark.createDataFrame(rows, "doc_id long, size long"), ["doc_id", "size"], 512).cache()
    loads = sharding.slot_loads(records)
    first = sharding.first_map(loads, 6, 512)
    held, places = defaultdict(int), defaultdict(list)
    for r in sharding.place(records, first, loads, ["doc_id", "size"]).collect():
        held[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert max(held.values()) < 1.01 * min(held.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and sum(map(len, places.values())) == len(rows)
    second = sharding.rebalance(first, loads, 7)
    moved = sum(loads.get(s, (0, 0))[0] for s in range(512) if first.shard_of[s] != second.shard_of[s])
    assert second.version == 1 and moved < 1.3 * sum(held.values()) / 7
    assert set(sharding.rebalance(second, loads, 3).shard_of) == {0, 1, 2}
    for version in (first, second):
        sharding.save_map(spark, str(tmp_path), version)
    assert sharding.load_map(spark, str(tmp_path), 0) == first and sharding.load_map(spark, str(tmp_path), 1) == second
    assert set(sharding.first_map({}, 3, 9).shard_of) <= {0, 1, 2}


def test_longest_rule_wins_and_trees_decide_the_rest(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "good.net", "/en/"), Rule("allow", "org", "/fr/")]
    fixed = [
        ("http://A.Good.NET/en/x?y#z", "a.good.net", "/en/x", "good.net/en/", "allow"),
        ("http://good.net/de", "good.net", "/de", "net/", "block"),
        ("http://good.net", "good.net", "", None, "allow"),
        ("http://notgood.net/en/", "notgood.net", "/en/", "net/", "block"),
        ("x://planet/", "planet", "/", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    urls = [(f, "own") for f, *_ in fixed] + [(f"http://site{'abcdef'[k % 6]}.example.com/{k}", "own") for k in range(60)]
    urls += [(f"http://cheap-pills-{k % 6}-shop.example.biz/{k}?a=1&b={k}", "own") for k in range(40)]
    judged = {r.url: r for r in url_filter.judge(spark.createDataFrame(urls, "url string, rule string"), rules).collect()}
    for url, *expected in fixed:
        r = judged[url]
        assert [r.host, r.path, r.rule, r.verdict] == expected
    assert all(r.verdict == ("block" if "pills" in url else "allow") for url, r in judged.items() if url and "example" in url)
    assert url_filter.judge(spark.createDataFrame([], "url string"), rules).count() == 0


def test_looks_decide_on_domains_without_labels(spark):
    # Made-up hosts: long digit-filled URLs with parameters are labelled bad, short ones good.
    def url(k, bad):
        name = f"{'abcdefgh'[k % 8]}{k % 40}"
        return f"http://x{k * 7919}-{name}.site{k % 20}.biz/{k * 31}/{k * 17}?a={k}&b={k}&c=1" if bad else f"http://{name}.site{k % 20}.biz/about"

    labelled = spark.createDataFrame([(url(k, k % 2), k % 2) for k in range(400)], "url string, blocked int")
    unseen = [(url(k, bad).replace(".biz", ".info"), bad) for k in range(400, 440) for bad in (0, 1)]
    judged = url_filter.judge(spark.createDataFrame(unseen, "url string, bad int"), [], labelled).collect()
    assert sum((r.verdict == "block") == bool(r.bad) for r in judged) >= 0.95 * len(unseen)


def test_a_host_does_not_see_its_own_labels(spark):
    rows = [(f"h{k}.one.org", k % 2) for k in range(40)]
    looks = lambda flipped: {r.host: r.domain_blocked for r in url_filter.features(
        spark.createDataFrame([("u", h, "") for h, _ in rows], "url string, host string, path string"),
        spark.createDataFrame([(h, 1 - b if h == flipped else b) for h, b in rows], "host string, blocked int")).collect()}
    before, after = looks(None), looks("h3.one.org")
    assert before["h3.one.org"] == after["h3.one.org"] and before != after

"""Source mixing, spelling variants and repetition against brute force on small made-up rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pairsmith.llm import mixing, periodic_runs, spelling


def _targets(sizes, weights, limit):
    """Share all words by weight; what is above a source's limit is shared again."""
    target, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * share >= limit * sizes[s]}
        if not full:
            return target | {s: weights[s] * share for s in free}
        for s in full:
            target[s] = float(limit * sizes[s])
            left -= limit * sizes[s]
        free -= full
    return target


def test_mix_meets_targets_and_orders_sources_evenly(spark):
    rng = random.Random(4)
    rows = [(k, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 90))), rng.choice(["a", "b", "b", "b", "c", None]), "own") for k in range(400)]
    rows += [(900, "long " * 5000, "b", "own"), (901, "few words", "tiny", "own"), (902, None, "void", None), (None, "x y", "a", None), *[(7, "same row", "a", None)] * 3]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    weight = F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), F.col("source_no").cast("int") % 3)
    mixed = mixing.mix(table, weight, limit=3, block_words=64)
    taken = mixed.taken().collect()
    assert sorted((r.doc_id or -1, r.size) for r in taken) == sorted((k or -1, len((t or "").split())) for k, t, *_ in rows)
    sizes, words = Counter(), Counter()
    for r in taken:
        sizes[r.source] += r.size
        words[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.source_size > 0 or r.size == 0
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = _targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}, 3)
    assert {r.source: r.target for r in taken} == pytest.approx(expected)
    assert all(abs(words[s] - expected[s]) <= 0.5 for s in sizes)
    slots = [r.source_no for r in mixed.slots.orderBy("position").collect()]
    half = Counter(slots[:len(slots) // 2])
    assert all(abs(half[s] - n / 2) <= 4 for s, n in Counter(slots).items())
    again = mixing.mix(table.repartition(7), weight, limit=3, block_words=64).taken().collect()
    assert sorted(map(str, again)) == sorted(map(str, taken))


def test_mix_of_nothing_is_empty(spark):
    table = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(table, F.lit(1)).taken().count() == 0
    blank = mixing.mix(spark.createDataFrame([(1, None, "a"), (2, " ", None)], table.schema), F.lit(1))
    assert [r.taken for r in blank.taken().collect()] == [0, 0]


def _one_edit(a, b):
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[k + 1:] == b[k + 1:] or a[k + 1:] == b[k:] or a[k:] == b[k + 1:])


def test_variants_like_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))): rng.randint(1, 60) for _ in range(500)} | {"aaaaaa": 40, "aaaaaaa": 90, "aaaaa": 3, "zzzzzz": 2}
    near = {w: [x for x in words if _one_edit(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}
    found = spelling.variant_groups(spark.createDataFrame([(w, n, "own") for w, n in words.items()], "word string, n long, form string")).collect()
    assert len(found) == len(words)
    for r in found:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.n_near, r.root, r.form_n) == (form[r.word], len(near[r.word]), root, words.get(form[r.word]))
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        spelling.variant_groups(spark.createDataFrame([], "word string, n long"), ratio=1)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    texts = ["Été ÉTÉ été-x2y a", None, "", "A" * 70_000, "ab ab"]
    found = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame([(t,) for t in texts * 2], "text string")).collect()}
    assert found == {"Été": 2, "ÉtÉ": 2, "été": 2, "x": 2, "y": 2, "a": 2, "a" * 70_000: 2, "ab": 4}


def _runs(words):
    """All runs, trying every period at every place."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        k = 0
        while k < len(words) - p:
            end = k
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            if end + p - k >= max(6, 4 * p) and not any(p % q == 0 and s <= k and s + n >= end + p for s, q, n in found):
                found.append((k, p, end + p - k))
            k = end + 1
    return sorted(found)


def test_runs_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP_BYTES", 3000)
    rng, texts = random.Random(2), [None, "", " \n", "one", "a a a a a", "a a a a a a", "é\tb " * 3000, "x" * 70_000]
    for _ in range(80):
        words = []
        while len(words) < rng.choice([5, 60, 300]):
            part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefghij") for _ in range(rng.randint(1, 25))]
            words += (part * rng.randint(1, 9))[:rng.randint(1, 150)]
        texts.append(" ".join(words))
    texts += texts[-3:]
    table = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    kept = defaultdict(list)
    for r in periodic_runs.with_runs(table).collect():
        words = (texts[r.doc_id] or "").split()
        runs = _runs(words)
        assert [tuple(run) for run in r.runs] == runs
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        kept[r.doc_id].append(r)
    assert len(kept) == len(texts)
    assert periodic_runs.with_runs(table.limit(0)).count() == 0

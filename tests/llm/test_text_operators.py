"""Operators that work on texts, against brute force on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from pairsmith.llm import (
    byte_model,
    decontamination,
    language_id,
    near_copies,
    personal_data,
    piece_encoding,
    quality_rules,
    repeated_passages,
    text_units,
)
from pairsmith.llm.text_units import text_key

DOCS = "doc_id long, text string, lang string, source string, score string"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def docs(spark, texts, **columns):
    """Rows with the texts, and a column ``score`` that clashes with results."""
    rows = [(k, text, columns.get("lang", {}).get(k), columns.get("source", {}).get(k), "own") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", "  \n\t ", "one", "x" * 70_000, "Ünï cödé 😀 text"]


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    texts = [words(k, 60, "abcde" if k % 2 else "vwxyz") for k in range(120)]
    table = docs(spark, texts, lang={k: "low" if k % 2 else "high" for k in range(100)})
    net = language_id.fit(table)
    found = language_id.predict(table, net).collect()
    assert all(r.lang_pred == ("low" if r.doc_id % 2 else "high") for r in found if r.doc_id >= 100)
    assert all(0 <= r.score <= 1 for r in found)
    odd = language_id.predict(docs(spark, [None, "", "12 !?"]), net).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    assert language_id.fit(docs(spark, [])) is None
    assert language_id.predict(docs(spark, ["abc"]), None).first().lang_pred == "und"


def test_documents_with_letters_stay_without_labels(spark):
    unlabelled = docs(spark, ["some text", "12 !?", None]).drop("score")
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.with_known_language(spark, unlabelled, "").collect()] == [(0, None)]


def _groups(texts, size, percent):
    """Smallest linked row of each text, comparing all pairs."""
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    return root, [len(s) for s in sets]


def test_near_copies_link_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    base = words(1, 120).split()
    texts = [" ".join(w if i // 3 != k else f"new{k}" for i, w in enumerate(base)) for k in range(30)]
    texts += [words(k, 40) for k in range(5)] + [words(3, 40).upper()] + ODD + ODD
    root, sizes = _groups(texts, 4, 80)
    found = {r.doc_id: r for r in near_copies.near_copy_groups(docs(spark, texts), 4, 80).collect()}
    assert [found[k].component_id for k in range(len(texts))] == root
    assert [found[k].n_shingles for k in range(len(texts))] == sizes
    assert near_copies.near_copy_groups(docs(spark, [])).count() == 0


def test_near_copies_shuffle_texts_once_to_compare_and_once_to_keep(spark, capsys):
    table = docs(spark, [words(k // 2, 40) for k in range(12)] + ["", None])
    without_ids = table.where("doc_id > 9").withColumn("doc_id", F.lit(None).cast("long"))
    repeated = near_copies.save_and_reload(table.union(table).union(without_ids), "test-documents")
    hashed = repeated.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    nodes = near_copies.sketch(hashed, 5).where("node is not null").groupBy("node").agg(F.min(near_copies.row_key()).alias("first"), F.first("bands").alias("bands"))
    nodes = near_copies.save_and_reload(nodes, "test-nodes")

    def shuffled(frame, column):
        capsys.readouterr()
        frame.explain("formatted")
        inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        return sum(f"{column}#" in columns for columns in inputs)

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = near_copies.confirmed_links(hashed, nodes, 5, 80)
        kept = corpus_pipeline.without_near_copies(spark, repeated, "")
        assert shuffled(near_copies.star_edges(nodes), "bucket") == 1
        assert [shuffled(links, "text"), shuffled(links, "shingles"), shuffled(kept, "text")] == [1, 1, 1]
        assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.where("text is not null").collect()) == sorted(
            [(False, k, words(k // 2, 40)) for k in range(0, 12, 2)] + [(False, 12, ""), (True, 0, "")])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_benchmark_items_are_found_with_edits_and_clean_texts_left_alone(spark):
    items = [words(100 + k, n) for k, n in enumerate((5, 9, 12, 30, 80))]
    edited = items[4].split()
    edited[10] = "changed"
    texts = [f"{words(k, 50)} {item} {words(k + 50, 37)}" for k, item in enumerate(items)] + [words(9, 30) + " " + " ".join(edited), words(8, 200)] + ODD
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string")
    for per_pass in (20_000, 3):
        found = decontamination.with_leaks(docs(spark, texts), benchmark, items_per_pass=per_pass).select("doc_id", F.explode("leaks").alias("leak")).collect()
        assert {(r.doc_id, r.leak.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)}
        assert {r.leak.first_word for r in found if r.doc_id < 5} == {50}
    assert decontamination.with_leaks(docs(spark, texts), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_benchmark_items_are_found_with_spread_edits_at_every_offset(spark):
    items, texts = [words(200 + n, n) for n in (49, 59, 94, 140, 400)], []
    for item, edits in zip(items, (1, 1, 2, 3, 8), strict=True):
        edited = item.split()
        for k in range(1, edits + 1):
            edited[k * len(edited) // (edits + 1)] = f"changed{k}"
        texts += [f"{words(7, 40 + offset)} {' '.join(edited)} {words(6, 30)}" for offset in range(4)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.with_leaks(docs(spark, texts), benchmark).select("doc_id", F.explode("leaks").alias("leak")).collect()
    assert sorted((r.doc_id, r.leak.item_id, r.leak.first_word) for r in found) == [(k, k // 4, 40 + k % 4) for k in range(len(texts))]


def test_repeated_passages_go_byte_for_byte(spark, monkeypatch):
    monkeypatch.setattr(text_units, "UNIT_BYTES", 3000)
    shared = words(5, 120)
    texts = [words(k, 90) + shared[k:400 + 7 * k] + words(k + 70, 60) for k in range(12)]
    texts += ["ab" * 300, shared[:199], shared[:200], words(40, 80), words(40, 80), "é" * 150, *ODD]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    table = docs(spark, texts)
    found = {r.doc_id: r for r in repeated_passages.per_document(table, repeated_passages.without_repeats(table)).collect()}
    for k, t in enumerate(raw):
        gone = {j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(found[k].kept) == bytes(c for j, c in enumerate(t) if j not in gone)
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans) == (len(t), len(gone), sum(j - 1 not in gone for j in gone))
    assert repeated_passages.without_repeats(docs(spark, [])).count() == 0


def test_surroundings_are_told_apart_by_all_bits(monkeypatch):
    mix = repeated_passages.mix
    monkeypatch.setattr(repeated_passages, "mix", lambda h: mix(h) & np.uint64((1 << 28) - 1))
    shared = words(5, 60)[:230]
    texts = [f"{words(k, 50)}{shared}{words(k + 70, 50)}" for k in range(6)]
    units = [pa.table({"text_key": [bytes([k])], "text": [text], "copies": [1], "unit": [k]}) for k, text in enumerate(texts)]
    ranks = repeated_passages._rank(pa.concat_tables([repeated_passages._suffixes(unit, 1) for unit in units]))
    for k, unit in enumerate(units):
        flags = [facts[len(facts) // 9 * 8:] for facts in ranks.filter(pc.equal(ranks["unit"], k))["facts"].to_pylist()]
        assert flags and set(b"".join(flags)) == {repeated_passages._COMPARE}


def test_common_lines_deplete_documents(spark):
    menu = "home page contact imprint terms privacy help more"
    texts = [f"{menu}\n{words(k, 30 if k else 2)}\nshort {k}" for k in range(12)] + ["a b c d e f g h i a b c d e f g h", *ODD]
    table = docs(spark, texts, source={k: "site" for k in range(12)})
    judged = {r.doc_id: r for r in quality_rules.judge(table, quality_rules.Limits(documents=10, share=0.5)).collect()}
    assert [k for k, r in judged.items() if r.depleted] == [0]
    assert judged[1].words_removed == 10 and judged[12].n_repeat_words == 16
    text = quality_rules.without_lines(F.lit(texts[0]), F.array(*map(F.lit, judged[0].removed)))
    assert spark.range(1).select(text).first()[0] == words(0, 2)
    assert quality_rules.judge(docs(spark, [])).count() == 0


def test_personal_data_by_pattern_and_by_company(spark):
    # All of these addresses and numbers are made up for the test.
    card, typo = "4539578763621486", "4539578763621487"
    texts = [f"{words(k, 9)} {card} and 10.0.0.{k} or me{k}@mail.example.com" for k in range(40)] + [f"note {typo}", "call +1 (017) 555-7713.", "999.1.1.1 v1.2", *ODD]
    table = docs(spark, texts)
    field = personal_data.fit(table)
    spans = {r.doc_id: r.found for r in table.select("doc_id", personal_data.found_spans(table, field).alias("found")).collect()}
    assert [(s.kind, texts[0][s.start:s.end]) for s in spans[0].base] == [(2, card), (1, "10.0.0.0"), (0, "me0@mail.example.com")]
    assert [texts[40][s.start:s.end] for s in spans[40].added] == [typo] and not spans[40].base
    assert all(not s.base and not s.added for k, s in spans.items() if k > 42)
    clean = {r.doc_id: r.text for r in table.select("doc_id", personal_data.redacted(table, field).alias("text")).collect()}
    assert clean[40] == "note <card>" and clean[41] == "call <phone>." and clean[43] is None
    assert personal_data.fit(docs(spark, [])) is None


def test_mail_addresses_match_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("ab1.@-_ ", k=24))
        assert list(personal_data._emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_byte_model_is_a_distribution_and_words_are_counted(spark, monkeypatch):
    monkeypatch.setattr(text_units, "UNIT_BYTES", 500)
    texts = ["The cat", "the cat sat", "a dog", "the end", *ODD]
    scored, tokens = byte_model.scored_texts(docs(spark, texts), F.col("doc_id") < 3)
    found = {r.doc_id: r for r in docs(spark, texts).select("doc_id", text_key().alias("text_key")).join(scored, "text_key").drop("text_key").collect()}
    assert len(found) == len(texts) and tokens == 10
    assert (found[3].n_tokens, found[3].n_known) == (3, 2)
    assert found[0].score > found[9].score and found[4].score == found[5].score
    keys = [(97 << 16) | (98 << 8) | 99, (97 << 16) | (98 << 8) | 100]
    chances = 10 ** byte_model.build(np.array(keys), np.array([3, 1])).chances.astype(float)
    assert chances.sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_longer_contexts_count(spark):
    # Both last letters follow "bc" equally often; only the first letter tells them.
    texts = ["xabcp", "yabcq"] * 40 + ["xabcq", "yabcp"]
    table = docs(spark, texts)
    scored, _ = byte_model.scored_texts(table, F.col("doc_id") < 80)
    found = {r.doc_id: r.score for r in table.select("doc_id", text_key().alias("text_key")).join(scored, "text_key").collect()}
    assert found[0] > found[80] + 1 and found[1] > found[81] + 1


def test_chances_after_long_contexts_add_up_to_one():
    texts = ["the cat sat", "the cats", "a hat", *(f"the cat{chr(k)}" for k in range(128))]
    unit = pa.table({"text_key": [text.encode() for text in texts], "text": texts, "trained": [2, 1, 1] + [0] * 128, "unit": [0] * len(texts)})
    keys, _ = byte_model._contexts(unit)
    told = byte_model._contexts_answered(byte_model._contexts_asked(unit, 3).slice(0, 1))
    asked = keys[byte_model._context_buckets(keys, 3) == told["bucket"][0].as_py()]
    own, left = np.frombuffer(told["facts"][0].as_py(), np.float32).reshape(2, -1)
    for context in np.unique(asked >> np.uint64(8)):
        here = asked >> np.uint64(8) == context
        assert own[here].sum() + left[here][0] == pytest.approx(1, abs=1e-5)


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "  two  spaces ", "▁odd ▁", "<s> </s>", "a\x00b", words(1, 300), "tok" * 40 + "日本語"]
    table = docs(spark, texts)
    model = piece_encoding.read_model(spark, "file://" + path)
    for r in piece_encoding.with_pieces(table, model).collect():
        expected = library.encode(r.text or "", add_eos=True)
        assert r.piece_ids == expected and r.decoded == library.decode(expected)
    assert hashlib.sha256(model).hexdigest() == hashlib.sha256(open(path, "rb").read()).hexdigest()


def test_draws_are_distinct_and_the_smallest(spark):
    rows = spark.createDataFrame([(k % 7, f"text {k % 7}") for k in range(40)], "draw long, text string")
    assert [tuple(r) for r in text_units.smallest_draws(rows, 3).collect()] == [(k, f"text {k}") for k in range(3)]
    assert text_units.smallest_draws(rows, 50).count() == 7
    assert text_units.smallest_draws(rows.limit(0), 3).count() == 0


def test_new_parts_are_checked_many_at_a_time():
    class Counting:
        def __init__(self, library):
            self.library, self.texts = library, 0

        def __getattr__(self, name):
            return getattr(self.library, name)

        def encode(self, texts, **options):
            self.texts += 1 if isinstance(texts, str) else len(texts)
            return self.library.encode(texts, **options)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = piece_encoding.AgendaEncoder(file.read())
    library, rng = encoder.library, random.Random(5)
    encoder.library = Counting(library)
    texts = ["".join(rng.choices(["an", "th", "er", "s", " ", "  ", "▁", "\n", "é", "中", "."], k=400)) for _ in range(50)] + ["", " ", "a" * 61]
    found = [row.tolist() for row in encoder.encode(texts)]
    assert found == [[*library.encode(t), library.eos_id()] for t in texts]
    assert len(encoder.parts) > 1000 and encoder.library.texts < len(encoder.parts) / 50

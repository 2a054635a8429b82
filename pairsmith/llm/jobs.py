"""The training-data operators applied to whole tables.

Each function takes the session and a folder of Parquet tables and returns
one result row per input row (or per finding), computed over every row and
every whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.llm import byte_model, decontamination, language_id, mixing, near_copies, personal_data, piece_encoding, quality_rules, repeated_passages, sharding, url_filter
from pairsmith.llm.text_units import text_key
from pairsmith.plans.storage import save_and_reload, scratch_path
from pairsmith.sources.tables import read_table


def _held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by a network that learned from the labelled
    documents outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    net = language_id.fit(docs.where(~_held_out(0, 5)))
    return language_id.predict(docs.select("doc_id", "text"), net).select("doc_id", _held_out(0, 5).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and place in it, with shards of near equal bytes.

    A document counts its UTF-8 bytes plus 16 for its header. ``law`` names
    what the shards keep equal; ``grown_shard`` is null because balancing by
    bytes may move any slot when a shard is added.
    """
    text = F.coalesce("text", F.lit(""))
    records = sharding.with_slots(read_table(spark, sf_dir, "documents"), ["doc_id", "text"]).select(
        "doc_id", "virtual_slot", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    records = save_and_reload(records, "shard-records")
    loads = sharding.slot_loads(records)
    slot_map = sharding.first_map(loads, shards)
    sharding.save_map(spark, scratch_path(spark, "slot-map"), slot_map)
    placed = sharding.place(records, slot_map, loads, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy group of every document: texts whose sets of four-word
    shingles are 80 % alike or more belong together, also through others."""
    found = near_copies.near_copy_groups(read_table(spark, sf_dir, "documents"), size=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document: a row for each pair, with the
    similarity, the word where the passage starts and the item's length."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_pieces(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's piece ids and of the text
    that they decode to. ``model_path`` defaults to the 32k merge vocabulary in
    the folder that ``TOKENIZER_DIR`` names."""
    model = piece_encoding.read_model(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = piece_encoding.with_pieces(read_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    return docs.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether it stays: short or
    repetitive texts fail at once, others when boilerplate of their source makes
    up most of them."""
    judged = quality_rules.judge(read_table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"), "words_removed")


#: Hosts with path prefixes that are decided by hand.
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the
    patterns find, and all spans, including those that the trained field adds,
    as ``kind:start:end``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.found_spans(docs, personal_data.fit(docs)).alias("found"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)), F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"), listed(F.concat("found.base", "found.added")).alias("spans"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, in strings of 200 bytes,
    and a digest of what remains."""
    docs = read_table(spark, sf_dir, "documents")
    cleaned = repeated_passages.without_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    return repeated_passages.per_document(docs, cleaned).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is, by word frequencies and by the byte model,
    both learned from the documents outside the held-out seventh."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored, tokens = byte_model.scored_texts(docs, ~_held_out(2, 7))
    rows = docs.select("doc_id", _held_out(2, 7).alias("held_out"), text_key().alias("text_key"))
    return rows.join(scored, "text_key").select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_mix(spark: SparkSession, sf_dir: str, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """How many words of every document a training mix takes that is as long as
    the corpus. The sources, in order of name, have the weights in turn; none
    gives more than three times its size."""
    weight = F.get(F.array(*map(F.lit, weights)), F.col("source_no").cast("int") % len(weights))
    mixed = mixing.mix(read_table(spark, sf_dir, "documents"), weight, limit=3)
    return mixed.taken().select("doc_id", "size", "source_size", "target", "taken")

"""From raw documents to token ids for training, in five saved stages.

``run`` applies ``STAGES`` to the table ``documents``. Each stage works on all
documents that the one before it kept, and its result is written to shared
storage before the next begins, so a lost executor never repeats a whole stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.llm import decontamination, language_id, near_copies, personal_data, piece_encoding
from pairsmith.plans.storage import save_and_reload
from pairsmith.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, or no letter
    in it. Fill in ``lang`` where it is missing, if any text has one to learn from.
    """
    net = language_id.fit(docs)
    if net is None:
        return docs.where(language_id.has_letter())
    found = language_id.predict(docs, net).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of texts whose
    five-word shingles are 80 % alike or more."""
    groups = near_copies.near_copy_groups(docs, size=5, percent=80)
    kept = groups.where("kept").select(near_copies.row_key().alias("row")).distinct()
    rows = docs.withColumn("text_key", F.xxhash64("text")).withColumn("row", near_copies.row_key())
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    found = decontamination.with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date."""
    text = personal_data.redacted(docs, personal_data.fit(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``, ending with the end id, and ``lossless``: whether they
    decode to the text again. The vocabulary is in the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    model = piece_encoding.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = piece_encoding.with_pieces(docs, model)
    return found.select(*docs.columns, "piece_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("known language", with_known_language),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs

"""Reports over a text table that guide a run: sizes, repeats, blanks, lengths.

All of them are aggregations with partial (map-side) combining. Counts of
distinct texts are computed in two levels -- first per (group, text), then
per group -- so a text that fills a third of the table is pre-aggregated in
every map task before anything is shuffled, and null counts as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.functions.text import MISSING_TOKENS, code_points
from pairsmith.operators.dedup import FILE_ORDER


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[k] for k in keys], *[right[c] for c in right.columns if c not in keys],
                         *[left[c] for c in left.columns if c not in keys])


def split_sizes(df: DataFrame, text: str = "instruction",
                group: Sequence[str] = ("dataset", "subset", "split")) -> DataFrame:
    """Rows, distinct texts, shards and added-time range per split."""
    group = list(group)
    per_text = df.groupBy(*group, text).agg(
        F.count(F.lit(1)).alias("n"), F.min("added_at").alias("lo"), F.max("added_at").alias("hi")
    )
    texts = per_text.groupBy(*group).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_texts"),
        F.min("lo").alias("first_added"),
        F.max("hi").alias("last_added"),
    )
    shards = df.select(*group, "shard").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("n_shards"))
    joined = _null_safe_join(texts, shards, group)
    return joined.select(*group, "n_rows", "n_texts", "n_shards", "first_added", "last_added")


def blank_kind(column: Column) -> Column:
    """Why a text would render as a placeholder: null, empty, blank, token.

    Blank means only spaces, tabs, CR and LF (a zero-width space is content);
    tokens are the usual spreadsheet markers for a missing value, exactly.
    """
    return (
        F.when(column.isNull(), F.lit("null"))
        .when(column == F.lit(""), F.lit("empty"))
        .when(column.rlike(r"^[ \t\r\n]+$"), F.lit("blank"))
        .when(column.isin(*MISSING_TOKENS), F.lit("token"))
    )


def null_text_report(df: DataFrame, text: str = "instruction", keep: Sequence[str] = ("row_id", "dataset")) -> DataFrame:
    """Rows whose text is missing, empty, blank or a missing-value token."""
    kind = blank_kind(F.col(text))
    return df.select(*keep, kind.alias("kind")).where(F.col("kind").isNotNull())


def length_profile(df: DataFrame, prompt: Column, group: str = "dataset", limit: int = 8000) -> DataFrame:
    """Prompt length in code points per group: min, max, mean, total, and
    how many exceed ``limit``."""
    n = code_points(prompt)
    return (
        df.select(F.col(group), n.alias("n"))
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("n").cast("long").alias("min_chars"),
            F.max("n").cast("long").alias("max_chars"),
            F.avg("n").alias("mean_chars"),
            F.sum("n").cast("long").alias("total_chars"),
            F.count(F.when(F.col("n") > limit, 1)).alias(f"n_over_{limit}"),
        )
    )


def duplicate_text_report(df: DataFrame, text: str = "instruction", order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Every text with two or more rows: copies, datasets, first row, rows
    that dedup drops. First means first in ``order`` (file order)."""
    first_key = F.struct(*[F.col(o) for o in order], F.col("row_id"))
    per_dataset = df.groupBy(text, "dataset").agg(
        F.count(F.lit(1)).alias("n"), F.min(first_key).alias("first")
    )
    return (
        per_dataset.groupBy(text)
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_datasets"),
            F.min("first").alias("first"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            F.col(text), "n_rows", "n_datasets",
            F.col("first.row_id").alias("first_row_id"),
            (F.col("n_rows") - 1).alias("dropped"),
        )
    )


def dedup_ratio(df: DataFrame, text: str = "instruction", group: str = "dataset") -> DataFrame:
    """Rows that exact dedup on ``text`` keeps and drops within each group."""
    per_text = df.groupBy(group, text).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.groupBy(group)
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_kept"))
        .select(
            group, "n_rows", "n_kept",
            (F.col("n_rows") - F.col("n_kept")).alias("n_dropped"),
            (F.col("n_kept") / F.col("n_rows")).alias("kept_ratio"),
        )
    )


def top_repeated(df: DataFrame, k: int = 20, text: str = "instruction") -> DataFrame:
    """The ``k`` texts with most rows (nulls excluded), ties by text in code
    point order; ``share`` is their fraction of all rows of ``df``."""
    total = df.select(F.count(F.lit(1))).scalar()
    top = (
        df.where(F.col(text).isNotNull())
        .groupBy(text)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col(text).asc())
        .limit(int(k))
    )
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col(text).asc()))
    return top.select(
        rank.cast("int").alias("rank"), F.col(text), "n_rows", (F.col("n_rows") / total).alias("share")
    )

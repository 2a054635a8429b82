"""Quality rules from lines that a host repeats across its documents.

Menus, notices and other boilerplate stand in many documents of one host.
Lines are normalised and hashed, and for each host the distinct documents with
a line are counted; exact copies of a text count once, so that a copied
document doesn't make its own lines common. Lines above both limits are
removed, and a document left with less than half of its words is rejected.

Everything runs as DataFrame expressions. Texts are read once; what travels
between tasks is a hash and a word count for each line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.plans.storage import save_and_reload

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """A line is common if it is in at least ``documents`` distinct texts of
    its host and in more than ``share`` of them."""

    documents: int = 10
    share: float = 0.05
    words_left: float = 0.5


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and outer blanks."""
    return F.xxhash64(F.regexp_replace(F.lower(F.btrim(line, F.lit(BLANKS))), "[0-9]+", "0"))


def _joined(runs: Column, held: int) -> Column:
    """Hashes of runs twice as long, from those of runs of ``held`` words."""
    n = F.greatest(F.size(runs) - held, F.lit(0))
    return F.zip_with(F.slice(runs, 1, n), F.slice(runs, held + 1, n), lambda a, b: F.xxhash64(a, b))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more: equal windows stand
    side by side once sorted, and their places are then added up in order."""
    ordered = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
    starts = F.array_sort(F.flatten(F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(starts, start, lambda s, at: F.struct((s["words"] + at + WINDOW - F.greatest(s["end"], at)).alias("words"), (at + WINDOW).alias("end")), lambda s: s["words"])


def profile(docs: DataFrame) -> DataFrame:
    """Counts and hashed lines of each document (doc_id, text, source).

    A null text counts as empty. ``lines`` holds for each line with a word its
    hash and number of words.
    """
    rows = docs.select("doc_id", F.col("source").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", _words(F.col("text"))).withColumn("full_lines", _lines(F.col("text")))
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.col("hashes")).otherwise(F.array().cast("array<long>")))
    for held in (1, 2, 4):
        rows = rows.withColumn("windows", _joined(F.col("windows"), held))
    return rows.select(
        "doc_id", "host", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(_repeated_words(F.col("windows"))).cast("long").alias("n_repeat_words"),
        F.transform("full_lines", lambda line: F.struct(line_hash(line).alias("line"), F.size(_words(line)).alias("n"))).alias("lines"))


def common_lines(profiles: DataFrame, limits: Limits) -> DataFrame:
    """``host`` and ``line`` of all lines above the limits."""
    texts = profiles.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    held = profiles.select("host", "text_hash", F.explode("lines.line").alias("line")).distinct().groupBy("host", "line").agg(F.count("*").alias("held"))
    held = held.where(F.col("held") >= limits.documents)
    return held.join(texts, held["host"].eqNullSafe(texts["host"])).where(F.col("held") > limits.share * F.col("texts")).select(held["host"], "line")


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose hashes are in the array ``removed``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(removed, line_hash(line))), "\n")


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Profile, ``removed`` (hashes of the lines to take out), ``words_removed``
    and ``depleted`` of every document (doc_id, text, source).

    Documents without a host form one host. Repeated rows are judged alike.
    """
    rows = save_and_reload(profile(docs).withColumn("row", F.monotonically_increasing_id()), "quality-profiles")
    common = common_lines(rows, limits).withColumnRenamed("host", "common_host")
    lines = rows.select("row", "host", F.inline("lines"))
    found = lines.join(common, F.col("host").eqNullSafe(F.col("common_host")) & (lines["line"] == common["line"]))
    removed = found.groupBy("row").agg(F.sum("n").alias("words_removed"), F.collect_set(lines["line"]).alias("removed"))
    judged = rows.drop("lines").join(removed, "row", "left").fillna(0, ["words_removed"]).drop("row")
    return judged.withColumn("depleted", F.col("n_words") - F.col("words_removed") < limits.words_left * F.col("n_words"))

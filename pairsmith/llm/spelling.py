"""Group spelling variants: words that differ by one letter from a commoner one.

Two words are near if one inserted, deleted or replaced letter makes them equal.
Near words are found without comparing all pairs, by pivotal bigrams. Bigrams
have a fixed order, rare ones first. A word's gram prefix is its first three
bigrams in that order, of which two at least don't overlap. One edit leaves one
of two such pivots whole, everything on one side of it too, and half of what lies
on the other side. If a word's last prefix gram comes no later than that of its
near word, the whole pivot is also in the near word's prefix. So pivots are
matched with the prefixes of all words, at the same distance from the intact
end, together with the letters that must be equal there. Matches are then
verified by edit distance.

Only distinct words and their counts travel, never texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package
from pairsmith.plans.storage import save_and_reload

# Latin letters of the first 256 code points, with the two signs that lie among them.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_AT_ONCE = 200_000
PREFIX = 3


def letter_runs(text: str) -> list[str]:
    """All maximal runs of letters, with A-Z lower-cased."""
    return LETTERS.findall(text.encode().lower().decode())


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts (text). A null text
    has none. Tasks count before the shuffle, so a very common word sends few rows."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(letter_runs(text.as_py() or ""))
                if len(held) > COUNTED_AT_ONCE:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(held: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """Rank of every bigram of ``words`` (word), rare ones first. There are at
    most 90 letters, so at most 8,100 bigrams."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda k: F.substring("word", k, F.lit(2)))
    counts = words.where(F.char_length("word") > 1).select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    return {r["gram"]: k for k, r in enumerate(sorted(counts, key=lambda r: (r["count"], r["gram"])))}


def _sides(text: str, end: int, length: int) -> tuple[str, str]:
    """What an edit after the first ``end`` letters of ``text`` leaves whole, if it
    gives a word of ``length`` letters: half of the rest, either the nearer half
    or the farther one."""
    middle = end + max(0, length - end) // 2
    return f"{length} {text[:middle]}", f"{length} {text[:end]} {text[len(text) - length + middle:]}"


def signatures(word: str, rank: dict[str, int]) -> tuple[list[str], list[str]]:
    """What a word looks for, by its pivots, and what it is found by, for each
    bigram of its prefix.

    An edit lies right of the first pivot or left of the second. So for the
    first pivot these are the texts that an edit to its right leaves whole, and
    for the second those that an edit to its left does, which are taken from the
    word read backwards. The pivots are the disjoint pair of prefix bigrams with
    the lowest sum of ranks.
    """
    n, back = len(word), word[::-1]
    grams = sorted((rank[word[k:k + 2]], k) for k in range(n - 1))
    last = grams[min(PREFIX, len(grams)) - 1][0]
    prefix = sorted((k, r) for r, k in grams if r <= last)
    # Go through the places in order; ``first`` is the rarest bigram that ends before.
    first, pivots, passed = None, None, 0
    for k, r in prefix:
        while prefix[passed][0] <= k - 2:
            first = min(first or (r + len(rank), 0), prefix[passed][::-1])
            passed += 1
        if first and (pivots is None or first[0] + r < pivots[0]):
            pivots = (first[0] + r, first[1], k)
    if pivots is None:
        raise ValueError(f"{word!r} is too short to have two pivots")
    sought, held = set(), set()
    for length in (n - 1, n, n + 1):
        sought.update("<" + side for side in _sides(word, pivots[1] + 2, length))
        sought.update(">" + side for side in _sides(back, n - pivots[2], length))
    for k, _ in prefix:
        held.update("<" + side for side in _sides(word, k + 2, n))
        held.update(">" + side for side in _sides(back, n - k, n))
    return list(sought), list(held)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of near words among
    ``words`` (word, n), in both directions. Words need four letters or more."""
    spark = words.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(gram_ranks(words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [signatures(word, ranks.value) for word in batch["word"].to_pylist()]
            for k, name in enumerate(("sought", "held")):
                column = pa.array([row[k] for row in sides], pa.list_(pa.string()))
                batch = batch.append_column(name, column)
            yield batch

    signed = save_and_reload(words.select("word", "n").mapInArrow(sign, "word string, n long, sought array<string>, held array<string>"), "signed-words")
    a = signed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(F.transform("sought", lambda side: F.xxhash64(side))).alias("side"))
    b = signed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.transform("held", lambda side: F.xxhash64(side))).alias("side"))
    pairs = a.join(b, "side").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both)).distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, where following forms ends; a word
    without a form is its own root. Forms must not lead in a circle.

    Each pass doubles how far every word looks ahead.
    """
    linked = save_and_reload(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = linked.select(F.col("word").alias("root"), F.col("root").alias("further"))
        passed = save_and_reload(linked.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "word-roots")
        linked = passed.select("word", "root")
        if passed.where("moved").isEmpty():
            return forms.join(linked, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variant_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Every word of ``words`` (word, n) with its group.

    ``form`` is the commonest near word (the first in code-point order among
    equals) if it occurs at least ``ratio`` times as often, else null; ``form_n``
    its count; ``n_near`` the number of near words; ``root`` the word at which
    following forms ends. An empty table gives an empty result. With a ratio of
    1 forms could lead in a circle, so it must be 2 or more.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = save_and_reload(words.select("word", "n"), "counted-words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best = words.join(near, "word", "left")
    common = -F.col("best.order") >= ratio * F.col("n")
    forms = best.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n"))
    return with_roots(save_and_reload(forms, "word-forms"))

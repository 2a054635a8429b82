"""Find stretches of a text that repeat a few words over and over.

A run is a longest stretch of words with smallest period ``p``, at least
``REPEATS`` periods and ``SHORTEST`` words long. Periods are sought by octave,
from ``w`` up to ``2 * w``. For an octave each text is cut into overlapping tiles,
one around every ``2 * w``-th word, its boundary. A run of the octave holds a
boundary whose next ``w`` words recur one period later. For such shifts the tile's
boundary Z-functions, forwards and backwards, tell how far the words agree with
those one period on, within the tile. Each tile is solved by itself.

The fragments are then shuffled by text and period, and overlapping ones are
stitched into runs. Texts aren't shuffled for this. Words are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package
from pairsmith.llm.text_arrays import mix, prefix_sums, row_groups, row_word_bounds, span_hashes, utf8, word_spans
from pairsmith.llm.text_units import text_key
from pairsmith.plans.storage import save_and_reload

REPEATS = 4
SHORTEST = 6
GROUP_BYTES = 2 << 20


@lru_cache(maxsize=None)
def _smallest_factors(most: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``most``."""
    factor = np.arange(most + 1)
    for k in range(2, int(most ** 0.5) + 1):
        if factor[k] == k:
            multiples = factor[k * k::k]
            multiples[multiples == np.arange(k * k, most + 1, k)] = k
    return factor


class Words:
    """Hashes of the words of several texts in one row, with a mark after each
    text that equals nothing else."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray) -> None:
        self.text = np.repeat(np.arange(len(sizes)), sizes + 1)
        self.start = np.cumsum(sizes + 1) - sizes - 1
        self.hashes = mix(np.arange(len(self.text), dtype=np.uint64) + np.uint64(0x1234567))
        marks = self.start + sizes
        self.hashes[np.delete(np.arange(len(self.text)), marks)] = hashes
        self.sums = prefix_sums(self.hashes)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` equal those from ``b``."""
        return span_hashes(self.sums, a, a + length) == span_hashes(self.sums, b, b + length)

    def agreement(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """For how many words, up to ``most``, the words from ``a`` equal those
        from ``b``, going forwards (``step`` 1) or backwards (-1)."""
        low, high = np.zeros_like(most), most
        while (open_ := low < high).any():
            half = np.where(open_, (low + high + 1) // 2, low)
            back = half if step < 0 else 0
            same = self.equal(a - back, b - back, half)
            low, high = np.where(same, half, low), np.where(same, high, half - open_)
        return low


def _fragments(words: Words, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """text, period, start and end of the fragments of each octave."""
    octave, width = 0, 1
    place, blocks = np.arange(len(words.hashes)), words.hashes
    while len(place := place[keep := (sizes >= max(SHORTEST, REPEATS * width))[words.text[place]]]):
        # ``blocks`` are hashes of the ``width`` words from each place of the texts that are long enough.
        blocks = blocks[keep]
        full = len(blocks) // (2 * width)
        tiles = blocks[:full * 2 * width].reshape(full, 2 * width)
        tile, shift = np.nonzero(tiles[:, width:] == tiles[:, :1])
        boundary, period = place[tile * 2 * width], width + shift
        recurs = words.text[boundary] == words.text[np.minimum(boundary + period + width - 1, len(words.text) - 1)]
        boundary, period = boundary[recurs], period[recurs]
        smallest = _has_no_part(words, boundary, period)
        boundary, period = boundary[smallest], period[smallest]
        if len(boundary):
            text = words.text[boundary]
            start, end = words.start[text], words.start[text] + sizes[text]
            back = words.agreement(boundary, boundary + period, np.minimum(boundary - start, 4 * width), -1)
            ahead = words.agreement(boundary, boundary + period, np.minimum(end - boundary - period, 8 * width), 1)
            yield text, period, boundary - back - start, boundary + period + ahead - start
        blocks = mix(blocks * np.uint64(0x9E3779B97F4A7C15) + np.concatenate([blocks[width:], np.zeros(min(width, len(blocks)), np.uint64)]))
        width *= 2


def _has_no_part(words: Words, boundary: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from each boundary are not themselves a
    shorter stretch repeated, which would be the smallest period."""
    fine = np.ones(len(period), bool)
    factors = _smallest_factors(1 << int(period.max(initial=1)).bit_length())
    left = period.copy()
    while (open_ := np.flatnonzero(fine & (left > 1))).size:
        prime = factors[left[open_]]
        part = period[open_] // prime
        fine[open_] = ~words.equal(boundary[open_], boundary[open_] + part, period[open_] - part)
        while (again := left[open_] % prime == 0).any():
            left[open_] = np.where(again, left[open_] // prime, left[open_])
    return fine


def _stitched(text: np.ndarray, period: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Join fragments of neighbouring tiles that a task holds anyway, so that a
    long run leaves it as one row."""
    order = np.lexsort((end, start, period, text))
    rows = np.stack([text, period, start, end])[:, order]
    fresh = np.ones(rows.shape[1], bool)
    fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0) | (rows[2, 1:] > rows[3, :-1] - rows[1, 1:])
    first = np.flatnonzero(fresh)
    return np.stack([*rows[:3, first], np.maximum.reduceat(rows[3], first)]) if len(first) else rows


def _solve(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Fragments of all texts of a batch, a few megabytes at a time."""
    data, bounds = utf8(batch["text"])
    for first, last in row_groups(bounds, GROUP_BYTES):
        rows = bounds[first:last + 1]
        starts, ends = word_spans(data, rows)
        sizes = np.diff(row_word_bounds(rows, starts))
        base = rows[0]
        hashes = span_hashes(prefix_sums(data[base:rows[-1]]), starts - base, ends - base)
        long = sizes >= SHORTEST
        words = Words(hashes[np.repeat(long, sizes)], sizes[long])
        found = list(_fragments(words, sizes[long]))
        if found:
            text, period, start, end = _stitched(*(np.concatenate(part) for part in zip(*found)))
            keys = batch["text_key"].slice(first, last - first).take(pa.array(np.flatnonzero(long)[text]))
            yield pa.record_batch({"text_key": keys, "period": period, "start": start, "end": end})


def find_runs(docs: DataFrame) -> DataFrame:
    """``text_key``, ``start`` (word number from 0), ``period`` and ``length`` of
    every run in the texts of ``docs`` (text).

    Copies of a text share their runs. Null, blank and short texts have none.
    """
    ship_package(docs.sparkSession)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _solve(batch)

    fragments = docs.select(text_key().alias("text_key"), "text").mapInArrow(solve, "text_key binary, period long, start long, end long")
    same = Window.partitionBy("text_key", "period").orderBy("start", "end")
    earlier = F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1))
    marked = fragments.withColumn("fresh", F.coalesce((F.col("start") > earlier - F.col("period")).cast("int"), F.lit(1)))
    runs = marked.withColumn("run", F.sum("fresh").over(same.rowsBetween(Window.unboundedPreceding, 0))).groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    return runs.select("text_key", "start", "period", length.alias("length")).where(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period")))


def collapsed(text: Column, runs: Column) -> Column:
    """``text`` with only the first period of each of its ``runs`` (an array of
    structs with start, period and length; null for none) and one space between
    words. A null text counts as empty."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, row in zip(texts, found, strict=True):
            words = (text.as_py() or "").encode().split()
            if row.is_valid and len(row):
                gone = np.zeros(len(words) + 1, np.int64)
                start, period, length = (row.values.field(name).to_numpy() for name in ("start", "period", "length"))
                np.add.at(gone, start + period, 1)
                np.add.at(gone, start + length, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            out.append(b" ".join(words).decode())
        return pa.array(out, pa.string())

    return collapse(text, runs)


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (text) with ``runs``, an array of structs (start, period, length)
    in that order, empty where a text has none, and ``collapsed``, the text
    without the repetition. Columns of these names are replaced.

    Runs grow with the corpus, so they meet their texts in a sort-merge join at
    every size, never in a broadcast."""
    docs = docs.drop("runs", "collapsed")
    runs = find_runs(docs).groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    runs = save_and_reload(runs, "periodic-runs").hint("merge")
    found = docs.withColumn("text_key", text_key()).join(runs, "text_key", "left").drop("text_key")
    none = F.array().cast("array<struct<start: long, period: long, length: long>>")
    return found.withColumn("runs", F.coalesce("runs", none)).withColumn("collapsed", collapsed(F.col("text"), F.col("runs")))

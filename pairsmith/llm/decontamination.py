"""Find benchmark items inside documents with SimHash windows.

Windows of up to half an item's length slide over every text, four words at a
time, and each gets a 64-bit SimHash of its five-word shingles. Items are
indexed by all their windows of that length. Windows are short enough to fit
between the edits of any copy that is similar enough, wherever it stands and
however its edits are spread. Fingerprints are split into four blocks of
16 bits: two that differ in three bits at most agree in one block at least, so
four table look-ups find all of them. What they find is aligned with the whole
item and confirmed by the exact similarity of both shingle multisets.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package
from pairsmith.llm.text_arrays import row_groups, row_word_bounds, shingle_hashes, utf8, word_hashes, word_spans

SHINGLE = 5
RADIUS = 3
BLOCKS = 4
STRIDE = 4
SLICE_WORDS = 1 << 14
LEAK = "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"


def widest_window(threshold: float) -> float:
    """The longest window that copies at a similarity of ``threshold`` always
    hold undamaged, at any offset from the stride.

    The least that breaks a copy in two is an added word: it takes
    ``SHINGLE - 1`` shingles and brings ``SHINGLE`` new ones. An item must have
    ``shingles`` of them for each break to stay similar enough, which leaves the
    shortest runs if there is one break, in the middle.
    """
    if threshold >= 1:
        return float("inf")
    shingles = (SHINGLE - 1 + SHINGLE * threshold) / (1 - threshold)
    return (shingles + SHINGLE - 1) / 2 - (STRIDE - 1)


def window_width(n_words: int, threshold: float) -> int:
    """Window length for an item: the largest of a series of lengths (each a
    third above the last) within half of it and within ``widest_window``, and
    one shingle at least."""
    width, most = SHINGLE, min(n_words // 2, widest_window(threshold))
    while (wider := max(width + 1, width * 4 // 3)) <= most:
        width = wider
    return width


def stride(width: int) -> int:
    """Words between two windows of a text. Items with the shortest windows may
    have a single one, which only windows at every word are sure to meet."""
    return 1 if width == SHINGLE else STRIDE


def _bit_sums(shingles: np.ndarray, widest: int) -> np.ndarray:
    """Running count of each bit. Counts wrap; the differences within a window
    of ``widest`` words stay right."""
    kind = np.uint8 if widest < 256 else np.uint32
    sums = np.zeros((len(shingles) + 1, 64), kind)
    np.cumsum(np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64), axis=0, dtype=kind, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, width: int, step: int) -> np.ndarray:
    """SimHash of the windows of ``width`` words at every ``step`` words: a bit
    is set if more than half of the window's shingles have it."""
    held = width - SHINGLE + 1
    return np.packbits(sums[held::step] - sums[:len(sums) - held:step] > held // 2, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Benchmark items by window width and fingerprint block, for finding copies
    at a similarity of ``threshold`` or more."""

    def __init__(self, items: list[tuple[int, str]], threshold: float) -> None:
        self.threshold = threshold
        data, bounds = utf8(pa.array([text for _, text in items], pa.string()))
        starts, ends = word_spans(data, bounds)
        words, at = word_hashes(data, starts, ends), row_word_bounds(bounds, starts)
        self.ids, self.shingles, self.lengths, entries = [], [], [], defaultdict(list)
        for (item_id, _), a, b in zip(items, at[:-1], at[1:], strict=True):
            if b - a < SHINGLE:
                continue
            shingles, width = shingle_hashes(words[a:b], SHINGLE), window_width(int(b - a), threshold)
            prints = fingerprints(_bit_sums(shingles, width), width, 1)
            entries[width] += [(p, len(self.ids), offset) for offset, p in enumerate(prints)]
            self.ids.append(item_id)
            self.shingles.append(Counter(shingles.tolist()))
            self.lengths.append(int(b - a))
        self.widths = {}
        for width, found in entries.items():
            prints = np.array([f[0] for f in found], np.uint64)
            tables = []
            for block in range(BLOCKS):
                keys = (prints >> np.uint64(16 * block)).astype(np.uint16)
                order = np.argsort(keys, kind="stable")
                first = np.searchsorted(keys[order], np.arange(65537))
                tables.append((order, first, np.diff(first)))
            self.widths[width] = (prints, np.array([f[1] for f in found]), np.array([f[2] for f in found]), tables)

    def near(self, prints: np.ndarray, width: int) -> set[tuple[int, int]]:
        """(item, word position where it would start) for all windows whose
        fingerprint is within the radius of an indexed one."""
        known, item, offset, tables = self.widths[width]
        out: set[tuple[int, int]] = set()
        for block, (order, first, held) in enumerate(tables):
            keys = (prints >> np.uint64(16 * block)).astype(np.uint16)
            counts = held[keys]
            at = np.flatnonzero(counts)
            if len(at):
                window = np.repeat(at, counts[at])
                rank = np.arange(len(window)) - np.repeat(np.cumsum(counts[at]) - counts[at], counts[at])
                entry = order[first[keys[window]] + rank]
                close = np.bitwise_count(prints[window] ^ known[entry]) <= RADIUS
                out.update(zip(item[entry[close]].tolist(), (window[close] * stride(width) - offset[entry[close]]).tolist(), strict=True))
        return out

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Shared over total weight of two shingle multisets."""
        here, known = Counter(shingles.tolist()), self.shingles[item]
        shared = (here & known).total()
        return shared / (here.total() + known.total() - shared)


def find_items(index: ItemIndex, column: pa.Array) -> list[list[tuple]]:
    """For each text, its items with their best similarity and place."""
    data, bounds = utf8(column)
    out = []
    for first, last in row_groups(bounds):
        rows = bounds[first:last + 1]
        starts, ends = word_spans(data, rows)
        at, shingles = row_word_bounds(rows, starts), shingle_hashes(word_hashes(data, starts, ends), SHINGLE)
        candidates: set[tuple[int, int]] = set()
        widest = max(index.widths, default=0)
        for begin in range(0, len(shingles), SLICE_WORDS):
            sums = _bit_sums(shingles[begin:begin + SLICE_WORDS + widest], widest)
            for width in index.widths:
                if len(sums) > width - SHINGLE + 1:
                    prints = fingerprints(sums[:SLICE_WORDS + width - SHINGLE + 1], width, stride(width))
                    candidates.update((item, begin + place) for item, place in index.near(prints, width))
        best: dict[tuple[int, int], tuple] = {}
        for item, place in candidates:
            middle = place + index.lengths[item] // 2
            row = int(np.searchsorted(at, middle, side="right")) - 1
            if not 0 <= row < len(at) - 1:
                continue
            low, high = max(place, at[row]), min(place + index.lengths[item], at[row + 1]) - SHINGLE + 1
            score = index.similarity(item, shingles[low:high]) if high > low else 0.0
            if score >= index.threshold:
                found = (score, int(at[row] - low), index.lengths[item])
                best[row, item] = max(best.get((row, item), found), found)
        per_row = [[] for _ in range(first, last)]
        for (row, item), (score, before, length) in sorted(best.items()):
            per_row[row].append((index.ids[item], score, -before, length))
        out += per_row
    return out


def with_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, items_per_pass: int = 20_000) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) that
    each text holds at a similarity of ``threshold`` or more, with the place.

    Items go to the tasks in passes of bounded size, so a benchmark may be
    large. An item or text that is null or has fewer than five words matches
    nothing; repeated items are all reported. A column named ``leaks`` is
    replaced.
    """
    ship_package(docs.sparkSession)
    passes = max(1, -(-benchmark.count() // items_per_pass))
    dealt = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("turn"))
    found = [_leaks_udf([(r.item_id, r.text) for r in dealt.where(F.col("turn") == k).collect()], threshold) for k in range(passes)]
    return docs.withColumn("leaks", F.concat(*found))


def _leaks_udf(items: list[tuple[int, str]], threshold: float) -> Column:
    @F.arrow_udf(LEAK)
    def leaks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items, threshold)
        names = ("item_id", "similarity", "first_word", "n_words")
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
        for column in columns:
            yield pa.array([[dict(zip(names, leak, strict=True)) for leak in row] for row in find_items(index, column)], kind)

    # Spark would run a deterministic function again for a filter on its result.
    return leaks.asNondeterministic()("text")

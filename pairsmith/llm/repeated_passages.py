"""Remove passages that occur more than once, byte for byte.

Suffixes matter here up to ``LENGTH`` bytes only: a byte goes if such a string
over it also starts somewhere else. Sorting all suffixes of a corpus would move
every text hundreds of times, so this follows blockwise suffix sorting with a
difference cover:

1. A difference cover of period ``PERIOD`` picks 12 of every 133 positions. For
   any two positions some shift below 133 leads from both to picked ones, so two
   equal strings always share a picked position with equal bytes behind it.
2. Picked suffixes are dealt into buckets by the fingerprint of their first
   bytes, and each bucket is sorted by itself. That ranks them: alone, equal to
   another with all that surrounds them, or equal at first only.
3. These ranks settle long ties: where the surroundings are equal too, all
   strings that start there are repeated, however long the passage. Only strings
   near the ends of a repeated passage go through a second round of buckets.

Fingerprints replace the alphabet as the sort order, since only equality counts.
Exact copies of a text are one text with a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.text_arrays import mix, prefix_sums, row_groups, span_hashes, utf8
from pairsmith.llm.text_units import MESSAGE, merged, messages, stored_units, text_key, unpacked
from pairsmith.plans.storage import save_and_reload

LENGTH = 200
PERIOD = 133
#: Every difference modulo 133 occurs between two of these.
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])
SHARED_BYTES = LENGTH - PERIOD + 1

_LONG_TIE, _COMPARE = 1, 2


def _places(lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Picked positions of texts, and the number of the text each is in."""
    picked = (np.arange(0, max(lengths.max(initial=0), 1), PERIOD)[:, None] + COVER).ravel()
    counts = np.where(lengths >= LENGTH, np.searchsorted(picked, lengths - SHARED_BYTES, side="right"), 0)
    row = np.repeat(np.arange(len(lengths)), counts)
    return starts[row] + picked[np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)], row


class Slice:
    """A few megabytes of whole texts with their picked suffixes.

    ``first`` has the fingerprints of the suffixes' first bytes, and ``around``
    those of all that surrounds them. The latter settle long ties without a look
    at the bytes, so all their 64 bits are kept: a common passage is compared with
    its copies in pairs, whose number grows with the square of the copies.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data, self.bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        self.sums = prefix_sums(self.data)
        starts, ends = self.bounds[:-1], self.bounds[1:]
        self.at, row = _places(ends - starts, starts)
        self.first = span_hashes(self.sums, self.at, self.at + SHARED_BYTES)
        self.low = np.maximum(self.at - PERIOD + 1, starts[row])
        around = span_hashes(self.sums, self.low, np.minimum(self.at + LENGTH, ends[row]))
        self.around = mix(around + (self.at - self.low).astype(np.uint64))
        self.high = np.minimum(self.at, ends[row] - LENGTH) + 1

    def starts_near(self, chosen: np.ndarray) -> np.ndarray:
        """Mask of the string starts from which chosen suffixes are reached."""
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, self.low[chosen], 1)
        np.add.at(change, self.high[chosen], -1)
        return np.cumsum(change[:-1]) > 0

    def strings(self, starts: np.ndarray) -> np.ndarray:
        return span_hashes(self.sums, starts, starts + LENGTH)


def _slices(texts: pa.Table) -> Iterator[Slice]:
    data, bounds = utf8(texts["text"])
    for first, last in row_groups(bounds):
        yield Slice(data, bounds[first:last + 1])


def _suffixes(unit: pa.Table, buckets: int) -> pa.Table:
    """What a unit tells of its picked suffixes, once for equal surroundings:
    their fingerprint, and 32 bits of that of the first bytes. Its other bits
    choose the bucket."""
    found = [(s.around, s.first) for s in _slices(merged(unit))]
    around, first = (np.concatenate(part) for part in zip(*found, strict=True))
    around, at = np.unique(around, return_index=True)
    first = first[at]
    deal = (first & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
    return messages(unit["unit"][0].as_py(), deal.astype(np.int32), around, (first >> np.uint64(32)).astype(np.uint32))


def _rank(bucket: pa.Table) -> pa.Table:
    """Sort one bucket of suffixes; tell each unit which of its own are equal to
    others, as fingerprints of their surroundings followed by one byte of what is
    to be done for each."""
    facts = bucket["facts"].to_pylist()
    parts = [np.frombuffer(part, np.uint64, len(part) // 12) for part in facts]
    around = np.concatenate(parts)
    first = np.concatenate([np.frombuffer(part, np.uint32, offset=len(part) // 12 * 8) for part in facts])
    order = np.lexsort((around, first))
    around, first = around[order], first[order]
    new = np.concatenate([[True], (around[1:] != around[:-1]) | (first[1:] != first[:-1])])
    run, size = np.cumsum(new) - 1, np.diff(np.append(np.flatnonzero(new), len(around)))
    first = first[new]
    mixed = np.zeros(len(first), bool)
    mixed[1:] |= first[1:] == first[:-1]
    mixed[:-1] |= first[1:] == first[:-1]
    to_do = np.empty(len(around), np.uint8)
    to_do[order] = (size[run] > 1) * _LONG_TIE + (mixed[run] & new) * _COMPARE
    return _answers(bucket, parts, to_do, lambda part, chosen, flags: part[chosen].tobytes() + flags[chosen].tobytes())


def _repeated(bucket: pa.Table) -> pa.Table:
    """Tell each unit which of its strings other units have as well."""
    parts = unpacked(bucket["facts"], np.uint64)
    _, run, size = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    return _answers(bucket, parts, (size[run] > 1).astype(np.uint8), lambda part, chosen, flags: part[chosen].tobytes())


def _answers(bucket: pa.Table, parts: list[np.ndarray], flags: np.ndarray, packed) -> pa.Table:
    units, facts, at = [], [], 0
    for unit, part in zip(bucket["unit"].to_pylist(), parts, strict=True):
        own = flags[at:at + len(part)]
        at += len(part)
        if own.any():
            units.append(unit)
            facts.append(packed(part, own > 0, own))
    return pa.table({"unit": pa.array(units, pa.int32()), "bucket": pa.array([bucket["bucket"][0].as_py()] * len(units), pa.int32()), "facts": pa.array(facts, pa.binary())})


class _Told:
    """What the first round told a unit about its suffixes."""

    def __init__(self, answers: pa.Table, slices: list[Slice]) -> None:
        keys, to_do = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
        for facts in answers["facts"].to_pylist():
            n = len(facts) // 9
            keys.append(np.frombuffer(facts, np.uint64, n))
            to_do.append(np.frombuffer(facts, np.uint8, n, 8 * n))
        keys, to_do = np.concatenate(keys), np.concatenate(to_do)
        order = np.argsort(keys)
        keys, to_do = keys[order], to_do[order]
        around, copies = np.unique(np.concatenate([s.around for s in slices]), return_counts=True)
        own = around[copies > 1]
        self.long_ties, self.compare = [], []
        for s in slices:
            at = np.minimum(np.searchsorted(keys, s.around), max(len(keys) - 1, 0))
            flags = np.where(keys[at] == s.around, to_do[at], 0) if len(keys) else np.zeros(len(s.around), np.uint8)
            self.long_ties.append(s.starts_near((flags & _LONG_TIE > 0) | np.isin(s.around, own)))
            self.compare.append(np.flatnonzero(s.starts_near(flags & _COMPARE > 0)))


def _strings(unit: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """What a unit tells of the strings that ranks could not settle."""
    if not unit.num_rows or not answers.num_rows:
        return pa.table({"unit": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "facts": pa.array([], pa.binary())})
    slices = list(_slices(merged(unit)))
    told = _Told(answers, slices)
    strings = np.unique(np.concatenate([s.strings(at) for s, at in zip(slices, told.compare, strict=True)]))
    return messages(unit["unit"][0].as_py(), (strings % np.uint64(buckets)).astype(np.int32), strings)


CLEANED = "text_key binary, n_bytes long, n_removed long, n_spans long, kept binary"


def _cleaned(unit: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts of a unit without their repeated passages."""
    unit = merged(unit)
    slices = list(_slices(unit))
    second = np.array(answers["bucket"].to_pylist(), np.int64) < 0 if answers.num_rows else np.zeros(0, bool)
    told = _Told(answers.filter(pa.array(~second)), slices)
    found = [np.concatenate([np.zeros(0, np.uint64), *unpacked(answers.filter(pa.array(second))["facts"], np.uint64)])]
    hashes = [s.strings(at) for s, at in zip(slices, told.compare, strict=True)]
    own, copies = np.unique(np.concatenate(hashes), return_counts=True)
    repeated = np.concatenate([*found, own[copies > 1]])
    copies, lengths, removed, spans, kept, row = unit["copies"].to_pylist(), [], [], [], [], 0
    for s, start, at, strings in zip(slices, told.long_ties, told.compare, hashes, strict=True):
        start[at[np.isin(strings, repeated)]] = True
        change = np.zeros(len(s.data) + LENGTH + 1, np.int32)
        change[:len(start)] += start
        change[LENGTH:LENGTH + len(start)] -= start
        gone = np.cumsum(change[:len(s.data)]) > 0
        for a, b in zip(s.bounds[:-1].tolist(), s.bounds[1:].tolist(), strict=True):
            out = gone[a:b]
            if copies[row] > 1 and b - a >= LENGTH:
                out = np.ones(b - a, bool)
            row += 1
            lengths.append(b - a)
            removed.append(int(out.sum()))
            spans.append(int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()))
            kept.append(s.data[a:b][~out].tobytes())
    return pa.table({"text_key": unit["text_key"], "n_bytes": pa.array(lengths, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """The distinct texts of ``docs`` (text) without every byte that lies in a
    string of ``LENGTH`` bytes which also starts elsewhere, in the same text or
    another; exact copies of a text count as elsewhere.

    Returns text_key, n_bytes, n_removed, n_spans (removed runs) and kept (the
    remaining bytes, which may begin or end inside a character). A null text
    counts as empty; an empty table gives no rows.
    """
    units, buckets = stored_units(docs, {"copies": F.lit(1)})
    suffixes = units.groupBy("unit").applyInArrow(lambda unit: _suffixes(unit, buckets), MESSAGE)
    ranks = save_and_reload(suffixes.groupBy("bucket").applyInArrow(_rank, MESSAGE), "suffix-ranks")
    strings = units.groupBy("unit").cogroup(ranks.groupBy("unit")).applyInArrow(lambda unit, told: _strings(unit, told, buckets), MESSAGE)
    repeated = strings.groupBy("bucket").applyInArrow(_repeated, MESSAGE)
    answers = ranks.union(repeated.withColumn("bucket", -1 - F.col("bucket")))
    return units.groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(_cleaned, CLEANED)


def per_document(docs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The result of ``without_repeats`` for each row's doc_id."""
    return docs.select("doc_id", text_key().alias("text_key")).join(cleaned, "text_key").drop("text_key")


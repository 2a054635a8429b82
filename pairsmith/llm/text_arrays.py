"""Words and hashes of Arrow text columns as NumPy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
Those bytes never occur inside a multi-byte UTF-8 character, so words are
found on bytes. All functions work in slices, so that temporary arrays stay
small however long a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {_STEP: np.ones(1, np.uint64), _STEP_INVERSE: np.ones(1, np.uint64)}


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row starts in them (one more
    entry than rows). A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls up to
    a few slices."""
    known = _powers[base]
    if len(known) < n:
        known = np.full(n, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of bytes, from which ``span_hashes`` gets the
    hash of any span in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(_STEP, len(data)) if len(data) else sums[:0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes get equal hashes wherever they
    stand."""
    inverse = powers(_STEP_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other bytes unchanged."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a row's border ends a word."""
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends, before = [], [], False
    for at in range(bounds[0], bounds[-1], SLICE_BYTES):
        part = data[at:min(at + SLICE_BYTES, bounds[-1])]
        word = (part != 32) & ((part < 9) | (part > 13))
        previous = np.concatenate([[before], word[:-1]])
        cut = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, at + len(part))] - at
        fresh = np.zeros(len(part), bool)
        fresh[cut] = True
        starts.append(np.flatnonzero(word & (fresh | ~previous)) + at)
        ends.append(np.flatnonzero(previous & (fresh | ~word)) + at)
        before = word[-1]
    if before:
        ends.append(bounds[-1:])
    return np.concatenate(starts), np.concatenate(ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word with A-Z lower-cased."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES)))
        low, high = starts[first], ends[last - 1]
        sums = prefix_sums(lower_ascii(data[low:high]))
        out[first:last] = span_hashes(sums, starts[first:last] - low, ends[first:last] - low)
        first = last
    return out


def row_word_bounds(bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each row, the index of its first word (one more entry than rows)."""
    return np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, row borders ignored."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + n]
    return mix(total)


def row_groups(bounds: np.ndarray, size: int = 4 * SLICE_BYTES) -> list[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; a longer row is alone."""
    out, first = [], 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        out.append((first, last))
        first = last
    return out


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int):
    """For each text, the sorted distinct hashes of its runs of ``size``
    lower-cased words; a shorter text counts as one run, an empty one as none."""
    data, bounds = utf8(column)
    for first, last in row_groups(bounds):
        rows = bounds[first:last + 1]
        starts, ends = word_spans(data, rows)
        words, at = word_hashes(data, starts, ends), row_word_bounds(rows, starts)
        runs = shingle_hashes(words, size)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= size:
                found = np.sort(runs[a:b - size + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                yield shingle_hashes(words[a:b], b - a) if b > a else words[:0]

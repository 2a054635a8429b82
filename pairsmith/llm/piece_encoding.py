"""SentencePiece encoding by a score-ordered agenda, and decoding.

For merge-type (BPE) vocabularies. An agenda holds every adjacent pair of
symbols whose concatenation is a piece; the pair with the best score, leftmost
among equals, merges next. Merges never reach across a border that no piece
spans, so a text is cut there and each distinct part is encoded once per task.

The pieces, scores and settings come from the model file. Every distinct part
is also encoded with the sentencepiece library, in Arrow batches, and any
difference stops the job.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pairsmith.functions.shipping import ship_package

SPACE = "▁"
CACHED_PARTS = 150_000
LONG_PART = 60
TEXTS_AT_ONCE = 500
PARTS_AT_ONCE = 10_000
AGENDAS_AT_ONCE = 2_000
PARTS_IN_A_TEXT = 250
PLACES = 64
NEVER = 1 << 32
NO_PIECE = 1 << 24
PAD = -1


class AgendaEncoder:
    """Encodes texts with the vocabulary of a serialized model.

    ``parts`` and ``earlier`` keep the ids of the parts met lately, packed as
    32-bit numbers: once ``parts`` holds half of ``CACHED_PARTS``, it takes the
    place of ``earlier``, and parts that are met again move back. While parts merge, a symbol is
    the id of its piece, or ``NO_PIECE`` plus the code point of a character that
    is no piece.
    """

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        plain = [k for k in range(lib.get_piece_size()) if not (lib.is_control(k) or lib.is_unknown(k) or lib.is_byte(k) or lib.is_unused(k))]
        self.ids = {lib.id_to_piece(k): k for k in plain}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        joined = [piece for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in joined):
            raise ValueError("this vocabulary joins words across spaces")
        merging = re.escape("".join(sorted(set("".join(joined)) - {SPACE})))
        self.split = re.compile(f" *[{merging}]+| +|[^{merging} ]").findall
        self.parts: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

        self.symbols = np.arange(NO_PIECE, NO_PIECE + sys.maxunicode + 1, dtype=np.int32)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = k
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        pairs = []
        for piece in joined:
            for cut in range(1, len(piece)):
                halves = [self.ids.get(half, self.symbols[ord(half)] if len(half) == 1 else None) for half in (piece[:cut], piece[cut:])]
                if None not in halves:
                    pairs.append((int(halves[0]) << 32 | int(halves[1]), self.ids[piece]))
        found = np.array(sorted(pairs) or [(-1, 0)], np.int64)
        self.pairs, self.joined = found[:, 0].copy(), found[:, 1].copy()
        # Pieces of equal scores share a rank; the best has 0.
        self.ranks = np.unique([-lib.get_score(int(k)) for k in self.joined], return_inverse=True)[1]

    def _joins(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols makes, and its rank."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return self.joined[at], np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def merge(self, parts: list[str]) -> list[bytes]:
        """The packed ids of each part, by the agenda."""
        out = [b""] * len(parts)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        by_length, long = lengths.argsort(kind="stable").tolist(), int((lengths <= LONG_PART).sum())
        for k in by_length[long:]:
            out[k] = self._packed(self._merge_long(parts[k]))
        for at in range(0, long, AGENDAS_AT_ONCE):
            lot = by_length[at:min(at + AGENDAS_AT_ONCE, long)]
            for k, symbols in zip(lot, self._merge_short([parts[k] for k in lot]), strict=True):
                out[k] = symbols
        return out

    def _packed(self, symbols: list[int]) -> bytes:
        """Symbols as ids, those without a piece as the ids of their bytes."""
        ids = chain.from_iterable([s] if s < NO_PIECE else [self.bytes[b] for b in chr(s - NO_PIECE).encode()] for s in symbols)
        return np.fromiter(ids, np.int32).tobytes()

    def _merge_short(self, parts: list[str]) -> list[bytes]:
        """Many agendas at once, one in each column: a pair's rank and the place of
        its left symbol, as one number. Each pass joins the least of every column,
        so the best pair and the leftmost among equals, until none is left.

        ``before`` and ``after`` link the symbols that remain; a column begins and
        ends with padding, which makes no pair.
        """
        lengths, n = np.fromiter(map(len, parts), np.int64, len(parts)), len(parts)
        places = np.arange(int(lengths.max(initial=0)) + 2)
        table = np.full((len(places), n), PAD)
        table.T[(places > 0) & (places <= lengths[:, None])] = self.symbols[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        symbols, at = table.ravel(), np.arange(table.size)
        before, after = at - n, at + n
        joined, rank = self._joins(symbols, np.roll(symbols, -n))
        agenda = rank * PLACES + at // n
        while len(column := np.flatnonzero((least := agenda.reshape(table.shape).min(0)) < NEVER * PLACES)):
            one = least[column] % PLACES * n + column
            two = after[one]
            later = after[two]
            symbols[one], symbols[two], agenda[two] = joined[one], PAD, NEVER * PLACES
            after[one], before[later] = later, one
            left, right = np.concatenate([one, before[one]]), np.concatenate([later, one])
            joined[left], rank = self._joins(symbols[left], symbols[right])
            agenda[left] = rank * PLACES + left // n
        done = table.T
        kept = done != PAD
        packed, ends = done[kept].astype(np.int32).tobytes(), 4 * np.cumsum(kept.sum(1))
        out = [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for k in np.flatnonzero((done >= NO_PIECE).any(1)).tolist():
            out[k] = self._packed(done[k][kept[k]].tolist())
        return out

    def _merge_long(self, part: str) -> list[int]:
        """The agenda is a heap; pairs that changed since are skipped."""
        symbols = [int(self.symbols[ord(c)]) for c in part]
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        agenda: list[tuple[int, int, int, int, int, int]] = []

        def offer(left: list[int], right: list[int]) -> None:
            pairs = [(a, b) for a, b in zip(left, right, strict=True) if a >= 0 and b < len(symbols)]
            ones, twos = ([symbols[pair[side]] for pair in pairs] for side in (0, 1))
            joined, ranks = self._joins(np.array(ones, np.int64), np.array(twos, np.int64))
            for (a, b), one, two, piece, rank in zip(pairs, ones, twos, joined.tolist(), ranks.tolist(), strict=True):
                if rank < NEVER:
                    heapq.heappush(agenda, (rank, a, b, one, two, piece))

        offer(before[1:], after[:-1])
        while agenda:
            _, a, b, one, two, piece = heapq.heappop(agenda)
            if symbols[a] == one and symbols[b] == two and after[a] == b:
                symbols[a], symbols[b], after[a] = piece, PAD, after[b]
                if after[b] < len(symbols):
                    before[after[b]] = a
                offer([a, before[a]], [after[a], a])
        return [s for s in symbols if s != PAD]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the end id last."""
        # Parts with plain spaces take half of the memory in most languages.
        split = [self.split(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.parts) > CACHED_PARTS // 2:
            self.parts, self.earlier = {}, self.parts
        parts, earlier = self.parts, self.earlier
        missing = [part for part in set(chain.from_iterable(split)) if part not in parts]
        fresh = [part for part in missing if part not in earlier]
        if len(fresh) < len(missing):
            parts.update({part: earlier[part] for part in missing if part in earlier})
        for at in range(0, len(fresh), PARTS_AT_ONCE):
            self._add(fresh[at:at + PARTS_AT_ONCE])
        end = np.int32(self.library.eos_id()).tobytes()
        return [np.frombuffer(b"".join([*map(parts.__getitem__, row), end]), np.int32) for row in split]

    def _add(self, fresh: list[str]) -> None:
        """Merge new parts, and raise unless the library encodes them alike. It
        gets many parts as one text, each after a line break, which merges with
        nothing."""
        if "\n" in "".join(self.ids):
            raise ValueError("this vocabulary has pieces with line breaks")
        merged = self.merge(fresh)
        lots = [slice(at, at + PARTS_IN_A_TEXT) for at in range(0, len(fresh), PARTS_IN_A_TEXT)]
        first, *line_break = (np.int32(k).tobytes() for k in self.library.encode("\n"))
        line_break = b"".join(line_break)
        expected = self.library.encode(["\n" + "\n".join(fresh[lot]).replace(" ", SPACE) for lot in lots], num_threads=1)
        for lot, ids in zip(lots, expected, strict=True):
            if np.array(ids, np.int32).tobytes() != first + line_break + line_break.join(merged[lot]):
                alone = (part for part, own in zip(fresh[lot], merged[lot], strict=True)
                         if np.array(self.library.encode("\n" + part.replace(" ", SPACE)), np.int32).tobytes() != first + line_break + own)
                raise ValueError(f"the sentencepiece library and the agenda encode {next(alone, fresh[lot])!r} differently")
        self.parts.update(zip(fresh, merged, strict=True))


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> AgendaEncoder:
    """One encoder for each worker process, so that tasks share known parts."""
    return AgendaEncoder(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file; ``path`` may be local to the driver or in any
    store that Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first().content)
    with open(path, "rb") as file:
        return file.read()


def with_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` (text) with ``piece_ids``, the ids of each whole text with the end
    id last, and ``decoded``, the text that they decode to.

    A null text counts as empty. Columns of those names are replaced. Results
    leave a task in small batches, so it holds few encoded texts at a time.
    """
    docs = docs.drop("piece_ids", "decoded")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = encoder.encode([t or "" for t in part["text"].to_pylist()])
                decoded = pa.array([encoder.library.decode(row.tolist()) for row in rows], pa.string())
                yield part.append_column("piece_ids", pa.array(rows, pa.list_(pa.int32()))).append_column("decoded", decoded)

    added = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return docs.mapInArrow(encode_batches, T.StructType([*docs.schema.fields, *added]))

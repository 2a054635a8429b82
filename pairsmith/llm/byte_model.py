"""Score texts with a byte model and with word frequencies.

The byte model predicts by partial matching: contexts of up to ``LONGEST`` bytes
tell what followed them in all training texts, and what a context leaves open is
shared out as the next shorter one says.

* Contexts of up to two bytes form a trie of 2**24 counters at most, whatever
  the size of the corpus, so it can be handed to every task. A byte that never
  followed a context is escaped to the next shorter one, where the bytes already
  ruled out no longer count, down to an even chance.
* Longer contexts grow in number with the corpus, as words do. Each unit of texts
  asks for its own contexts and words only, and the corpus-wide counts come back
  in the same order. Their escapes are blended: the shorter context's chances
  are added for all bytes, so a context needs to know no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.text_arrays import mix, row_groups, row_word_bounds, utf8, word_hashes, word_spans
from pairsmith.llm.text_units import MESSAGE, merged, messages, stored_units, unpacked
from pairsmith.plans.storage import save_and_reload

#: Bytes of the longest context.
LONGEST = 4
#: A byte that UTF-8 never uses: it fills the context before a text and stands
#: once after it.
BORDER = 0xFF
END_OF_TEXT = np.uint64(0)


@dataclass
class ByteModel:
    """``row[context]`` leads to 256 log10 chances; unseen contexts have row 0
    to 255, that of their last byte."""

    row: np.ndarray
    chances: np.ndarray


def _framed(texts: pa.ChunkedArray | pa.Array, context: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts with ``context`` borders before each text and one after it;
    a mask of the places where a context and its next byte are of one text; and
    the first such place of each text, counted among them."""
    data, bounds = utf8(texts)
    for first, last in row_groups(bounds):
        rows = bounds[first:last + 1] - bounds[first]
        n, size = len(rows) - 1, context + 1
        framed = np.full(int(rows[-1]) + size * n, BORDER, np.uint8)
        shift = np.repeat(size * np.arange(n) + context, np.diff(rows))
        framed[np.arange(rows[-1]) + shift] = data[bounds[first]:bounds[last]]
        starts = rows[:-1] + size * np.arange(n)
        inside = np.ones(len(framed) - context, bool)
        for k in range(1, size):
            inside[starts[1:] - k] = False
        yield framed, inside, rows[:-1] + np.arange(n)


def count_contexts(texts: DataFrame) -> DataFrame:
    """``key`` (two bytes of context and the next byte) and ``n``, how often it
    occurs in ``texts`` (text, trained: how many times to count the text)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 24, np.int64)
        for batch in batches:
            weights, at = batch["trained"].to_numpy(), 0
            for framed, inside, starts in _framed(batch["text"], 2):
                framed = framed.astype(np.uint32)
                keys = ((framed[:-2] << 16) | (framed[1:-1] << 8) | framed[2:])[inside]
                weight = np.repeat(weights[at:at + len(starts)], np.diff(np.append(starts, len(keys))))
                total += np.bincount(keys, weight, 1 << 24).astype(np.int64)
                at += len(starts)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["key", "n"])

    return texts.select("text", "trained").mapInArrow(counted, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of all bytes after contexts (rows of ``counts``), given those after
    the shorter contexts. The escape weighs as many bytes as differ; what it
    leaves is shared among the bytes not seen here."""
    seen = counts > 0
    kinds, total = seen.sum(axis=1, keepdims=True), counts.sum(axis=1, keepdims=True)
    kinds = np.where(kinds == 256, 0, kinds)
    rest = np.where(seen, 0, shorter)
    left = rest.sum(axis=1, keepdims=True)
    return np.where(seen, counts / np.maximum(total + kinds, 1), rest * np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1) / np.where(left > 0, left, 1))


def build(keys: np.ndarray, counts: np.ndarray) -> ByteModel:
    """The model for the given counters, with all chances worked out."""
    last = np.zeros((256, 256))
    np.add.at(last, ((keys >> 8) & 255, keys & 255), counts)
    none = _escaped(last.sum(axis=0, keepdims=True), np.full((1, 256), 1 / 256))
    one = _escaped(last, np.repeat(none, 256, axis=0))
    contexts, row = np.unique(keys >> 8, return_inverse=True)
    two = np.zeros((len(contexts), 256), np.int64)
    np.add.at(two, (row, keys & 255), counts)
    rows = np.tile(np.arange(256, dtype=np.int32), 256)
    rows[contexts] = 256 + np.arange(len(contexts))
    chances = [one, *(_escaped(part, one[ctx & 255]) for part, ctx in ((two[k:k + 4096], contexts[k:k + 4096]) for k in range(0, len(contexts), 4096)))]
    return ByteModel(rows, np.log10(np.concatenate(chances)).astype(np.float32))


def _numbered(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes (below ``limit``) in order, and the place of each code
    among them."""
    if limit > 1 << 24:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(limit, bool)
    seen[codes] = True
    held, place = np.flatnonzero(seen), np.empty(limit, np.int32)
    place[held] = np.arange(len(held))
    return held, place[codes]


def _long_keys(texts: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: the distinct keys (``LONGEST`` bytes of context and the
    next byte) in order, the place among them of the key at each byte, and the
    first byte of each text; a last byte is the text's end."""
    for framed, inside, starts in _framed(texts, LONGEST):
        symbols, code = _numbered(framed, 256)
        keys, place = symbols.astype(np.uint64), code
        for k in range(1, LONGEST + 1):
            codes = place[:-1].astype(np.int64) * len(symbols) + code[k:]
            held, place = _numbered(codes[inside] if k == LONGEST else codes, len(keys) * len(symbols))
            keys = (keys[held // len(symbols)] << np.uint64(8)) | symbols[held % len(symbols)].astype(np.uint64)
        yield keys, place, starts


def _shortened(keys: np.ndarray, context: int) -> np.ndarray:
    """Keys with only the last ``context`` bytes of context, marked by that length."""
    return (keys & np.uint64((1 << 8 * (context + 1)) - 1)) | np.uint64(context << 56)


def _contexts(unit: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a unit with three bytes of context to ``LONGEST``, in
    order, and their counts in training texts."""
    weights, at, found, counts = unit["trained"].to_numpy(), 0, [], []
    for keys, place, starts in _long_keys(unit["text"]):
        weight = np.repeat(weights[at:at + len(starts)], np.diff(np.append(starts, len(place))))
        found.append(keys)
        counts.append(np.bincount(place, weight, len(keys)))
        at += len(starts)
    keys, counts = np.concatenate(found), np.concatenate(counts)
    out = []
    for context in range(3, LONGEST + 1):
        held, place = np.unique(_shortened(keys, context), return_inverse=True)
        out.append((held, np.bincount(place, counts, len(held)).astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def _context_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys >> np.uint64(8)) % np.uint64(buckets)).astype(np.int32)


def _contexts_asked(unit: pa.Table, buckets: int) -> pa.Table:
    keys, counts = _contexts(merged(unit))
    return messages(unit["unit"][0].as_py(), _context_buckets(keys, buckets), keys, counts)


def _contexts_answered(bucket: pa.Table) -> pa.Table:
    """For the keys that each unit asked for: the chance that the context gives
    to the next byte, and what it leaves to the shorter context. The escape
    weighs as many bytes as differ."""
    parts = [part.reshape(2, -1) for part in unpacked(bucket["facts"], np.int64)]
    keys, counts = np.concatenate(parts, axis=1)
    keys, place = np.unique(keys, return_inverse=True)
    counts = np.bincount(place, counts)
    _, context = np.unique(keys >> 8, return_inverse=True)
    total, kinds = np.bincount(context, counts), np.bincount(context, counts > 0)
    weight = np.maximum(total + kinds, 1)
    chances = np.stack([counts / weight[context], np.where(total > 0, kinds / weight, 1)[context]]).astype(np.float32)
    facts, at = [], 0
    for part in parts:
        facts.append(chances[:, place[at:at + part.shape[1]]].tobytes())
        at += part.shape[1]
    return pa.table({"unit": bucket["unit"], "bucket": bucket["bucket"], "facts": pa.array(facts, pa.binary())})


def _in_order(buckets: np.ndarray, answers: pa.Table, kind: type, rows: int) -> np.ndarray:
    """The answers to a unit's questions, ``rows`` values each, in the order of the
    questions; ``buckets`` is where each was sent."""
    out = np.zeros((rows, len(buckets)), kind)
    told = sorted(zip(answers["bucket"].to_pylist(), unpacked(answers["facts"], kind), strict=True), key=lambda x: x[0])
    out[:, np.argsort(buckets, kind="stable")] = np.concatenate([facts.reshape(rows, -1) for _, facts in told], axis=1)
    return out


def score(model: ByteModel, texts: pa.ChunkedArray | pa.Array, known: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """log10 of the chance of each whole text, its end included. ``known`` has all
    longer keys of the texts in order, and ``chances`` what their contexts say."""
    out = []
    for keys, place, starts in _long_keys(texts):
        last = keys.astype(np.int64)
        chance = 10 ** model.chances[model.row[(last >> 8) & 0xFFFF], last & 255].astype(np.float64)
        for context in range(3, LONGEST + 1):
            own, left = chances[:, np.searchsorted(known, _shortened(keys, context))]
            chance = own + left * chance
        out.append(np.add.reduceat(np.log10(chance)[place], starts))
    return np.concatenate(out) if out else np.zeros(0)


def _tokens(texts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes in slices of texts, and the first word of each text with the
    total last. The end of a text is not among them."""
    data, bounds = utf8(texts["text"])
    for first, last in row_groups(bounds):
        rows = bounds[first:last + 1]
        starts, ends = word_spans(data, rows)
        yield word_hashes(data, starts, ends), row_word_bounds(rows, starts)


def _vocabulary(unit: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a unit and their counts in training texts."""
    weights, at = unit["trained"].to_numpy(), 0
    words, counts = [np.array([END_OF_TEXT])], [np.array([weights.sum()])]
    for hashes, first in _tokens(unit):
        words.append(hashes)
        counts.append(np.repeat(weights[at:at + len(first) - 1], np.diff(first)))
        at += len(first) - 1
    words, place = np.unique(np.concatenate(words), return_inverse=True)
    return words, np.bincount(place, np.concatenate(counts), len(words)).astype(np.int64)


def _asked(unit: pa.Table, buckets: int) -> pa.Table:
    words, counts = _vocabulary(merged(unit))
    return messages(unit["unit"][0].as_py(), (words % np.uint64(buckets)).astype(np.int32), words, counts)


def _answered(bucket: pa.Table) -> pa.Table:
    """Corpus-wide counts for the words that each unit asked for; ``tokens`` and
    ``kinds`` are this bucket's training tokens and distinct ones."""
    parts = [part.reshape(2, -1) for part in unpacked(bucket["facts"], np.int64)]
    words, counts = np.concatenate(parts, axis=1)
    _, place = np.unique(words, return_inverse=True)
    total = np.bincount(place, counts).astype(np.int64)
    facts, at = [], 0
    for part in parts:
        facts.append(total[place[at:at + part.shape[1]]].tobytes())
        at += part.shape[1]
    tokens, kinds = ([int(value)] * len(parts) for value in (total.sum(), (total > 0).sum()))
    return pa.table({"unit": bucket["unit"], "bucket": bucket["bucket"], "facts": pa.array(facts, pa.binary()), "tokens": pa.array(tokens, pa.int64()), "kinds": pa.array(kinds, pa.int64())})


SCORED = "text_key binary, n_tokens long, n_known long, base_score double, score double"


def _scored(unit: pa.Table, answers: pa.Table, buckets: int, model: ByteModel, tokens: int, kinds: int) -> pa.Table:
    unit = merged(unit)
    words, _ = _vocabulary(unit)
    of_contexts = np.array(answers["bucket"].to_pylist()) < 0
    counts = _in_order((words % np.uint64(buckets)).astype(np.int32), answers.filter(pa.array(~of_contexts)), np.int64, 1)[0]
    keys, _ = _contexts(unit)
    chances = _in_order(-1 - _context_buckets(keys, buckets), answers.filter(pa.array(of_contexts)), np.float32, 2)
    chance = np.log10((counts + 1) / (tokens + kinds + 1))
    end = int(np.searchsorted(words, END_OF_TEXT))
    n_tokens, n_known, base = [], [], []
    for hashes, first in _tokens(unit):
        place = np.searchsorted(words, hashes)
        for values, out in ((counts[place] > 0, n_known), (chance[place], base)):
            sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
            out.append(sums[first[1:]] - sums[first[:-1]])
        n_tokens.append(np.diff(first) + 1)
    return pa.table({
        "text_key": unit["text_key"], "n_tokens": pa.array(np.concatenate(n_tokens), pa.int64()),
        "n_known": pa.array((np.concatenate(n_known) + (counts[end] > 0)).astype(np.int64)),
        "base_score": pa.array(np.concatenate(base) + chance[end], pa.float64()), "score": pa.array(score(model, unit["text"], keys, chances), pa.float64())})


def scored_texts(docs: DataFrame, trained) -> tuple[DataFrame, int]:
    """Scores of the distinct texts of ``docs`` (text), learned from the rows where
    ``trained`` holds; and the number of training tokens.

    ``base_score`` is the sum over the text's lower-cased words and its end of
    ``log10((c + 1) / (N + V + 1))``: the word's count, all tokens and distinct
    tokens in training. ``score`` is the byte model's log10 chance of the text. A
    null text counts as empty. Without any training text, all words are new and
    all bytes equally likely.
    """
    units, buckets = stored_units(docs, {"trained": trained})
    answers = units.groupBy("unit").applyInArrow(lambda unit: _asked(unit, buckets), MESSAGE).groupBy("bucket").applyInArrow(_answered, MESSAGE + ", tokens long, kinds long")
    answers = save_and_reload(answers, "word-counts")
    totals = answers.groupBy("bucket").agg(F.first("tokens").alias("tokens"), F.first("kinds").alias("kinds")).agg(F.sum("tokens"), F.sum("kinds")).first()
    tokens, kinds = (int(t or 0) for t in totals)
    counters = count_contexts(units).toArrow()
    model = docs.sparkSession.sparkContext.broadcast(build(counters["key"].to_numpy(), counters["n"].to_numpy()))
    contexts = units.groupBy("unit").applyInArrow(lambda unit: _contexts_asked(unit, buckets), MESSAGE).groupBy("bucket").applyInArrow(_contexts_answered, MESSAGE)
    told = answers.select("unit", "bucket", "facts").union(contexts.withColumn("bucket", -1 - F.col("bucket")))
    scored = units.groupBy("unit").cogroup(told.groupBy("unit")).applyInArrow(lambda unit, told: _scored(unit, told, buckets, model.value, tokens, kinds), SCORED)
    return scored, tokens

"""Personal data in texts: patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that
pass their checks. The field then labels every word with a digit or ``@``: its
potentials join a word to its label, to the label of the next word, and, by skip
edges, to the labels of similar words anywhere before it in the text. Loopy
message passing lets these agree, so data that no pattern accepts, such as a
mistyped card number, is found by its looks and its company.

The field learns from what the patterns find in a bounded sample. Words in
matches that failed a check are left out of training: they may be either.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package
from pairsmith.llm.text_units import smallest_draws

KINDS = ("email", "ip", "card", "phone")
FEATURE_BUCKETS = 1 << 12
PASSES = 8

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# A run of digits is tried from its start alone and never given back, which finds the same matches in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+").finditer
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer
_DIGIT = re.compile(r"[0-9]").search
_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+").finditer
_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"[0-9]")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        found = _DOMAIN(text, at + 1) if name else None
        if found:
            yield at - name, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """(start, kind, end) of all pattern matches that pass their checks, in
    order; and start and end of those that fail."""
    found, failed = [(a, 0, b) for a, b in _emails(text)], []
    if _DIGIT(text):
        for kind, matches in ((1, _IP), (2, _CARD), (3, _PHONE)):
            for m in matches(text):
                if kind == 1:
                    good = all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split("."))
                else:
                    digits = "".join(_DIGITS.findall(m[0]))
                    good = 14 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 10 <= len(digits) <= 15
                if good:
                    found.append((m.start(), kind, m.end()))
                elif kind != 2 or len(digits) >= 14:
                    failed.append(m.span())
    return sorted(found), failed


@dataclass
class Field:
    """Log potentials: ``word[feature bucket, label]``, and for label pairs of
    neighbours and of similar words. Label 0 is no personal data."""

    word: np.ndarray
    neighbour: np.ndarray
    similar: np.ndarray


@dataclass
class Graph:
    """The words to label in some texts, and the edges between them."""

    spans: list[tuple[int, int, int]]
    features: np.ndarray
    neighbours: np.ndarray
    similar: np.ndarray


def _shape(word: str) -> str:
    """Letters as one ``a`` and digits as 9s; codes that mix both are alike."""
    shape = _DIGITS.sub("9", _LETTERS.sub("a", word.strip(".,;:!?\"'#$%&*<>|")))
    return "mixed" if "a" in shape and "9" in shape and "@" not in shape else shape


def graph_of(texts: list[str]) -> Graph:
    """Words as (text number, start, end). Each is tied to the next if only
    blanks lie between them, and to the last one before it of the same shape."""
    spans, features, neighbours, similar = [], [], [], []
    for k, text in enumerate(texts):
        latest, last_end, shapes, first = {}, -9, [], len(spans)
        for m in _WORD(text):
            shape, here = _shape(m[0]), len(spans)
            if m.start() == last_end + 1:
                neighbours.append((here - 1, here))
            if shape in latest:
                similar.append((latest[shape], here))
            latest[shape], last_end = here, m.end()
            spans.append((k, m.start(), m.end()))
            shapes.append(shape)
        touching = [spans[first + j][1] == spans[first + j - 1][2] + 1 for j in range(1, len(shapes))]
        for j, shape in enumerate(shapes):
            near = shapes[j - 1] if j and touching[j - 1] else "", shapes[j + 1] if j < len(touching) and touching[j] else ""
            names = (shape, f"n{min(shape.count('9'), 20)}", f"@{shape.count('@')}", f".{min(shape.count('.'), 5)}", f"<{near[0]}", f">{near[1]}")
            features.append([zlib.crc32(name.encode()) % FEATURE_BUCKETS for name in names])
    return Graph(spans, np.array(features, np.intp).reshape(-1, 6), np.array(neighbours, np.intp).reshape(-1, 2), np.array(similar, np.intp).reshape(-1, 2))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def train(texts: list[str], epochs: int = 60) -> Field | None:
    """Fit the field piece by piece: word potentials by softmax regression, and
    edge potentials from how often labels meet against chance."""
    graph, labels = graph_of(texts), []
    known = [pattern_spans(text) for text in texts]
    for k, start, end in graph.spans:
        found = next((kind + 1 for a, kind, b in known[k][0] if a < end and start < b), None)
        failed = any(a < end and start < b for a, b in known[k][1])
        labels.append(found if found else -1 if failed else 0)
    label = np.array(labels, np.intp)
    use = np.flatnonzero(label >= 0)
    if not len(use):
        return None
    n, word = len(KINDS) + 1, np.zeros((FEATURE_BUCKETS, len(KINDS) + 1))
    x, target = graph.features[use], np.eye(n)[label[use]]
    weight = np.minimum(10, len(use) / (n * np.maximum(1, target.sum(axis=0))))[label[use]]
    seen = np.bincount(x.ravel(), np.repeat(weight, x.shape[1]), FEATURE_BUCKETS)[:, None] + 1
    for _ in range(epochs):
        error = (target - np.exp(_log_softmax(word[x].sum(axis=1)))) * weight[:, None]
        step = np.zeros_like(word)
        np.add.at(step, x, error[:, None, :])
        word += step / seen
    edges = []
    for pairs in (graph.neighbours, graph.similar):
        both = pairs[(label[pairs] >= 0).all(axis=1)]
        meet = np.ones((n, n)) + 2 * np.eye(n)
        np.add.at(meet, (label[both[:, 0]], label[both[:, 1]]), 1)
        chance = meet.sum(axis=1, keepdims=True) * meet.sum(axis=0) / meet.sum()
        edges.append(np.log(meet / chance).clip(-3, 3))
    return Field(word, *edges)


def labels_of(field: Field, graph: Graph) -> np.ndarray:
    """The likeliest label of each word after loopy message passing."""
    own = _log_softmax(field.word[graph.features].sum(axis=1))
    edges = np.concatenate([graph.neighbours, graph.similar])
    tie = np.concatenate([np.repeat(p[None], len(e), axis=0) for p, e in ((field.neighbour, graph.neighbours), (field.similar, graph.similar))])
    source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
    tie, back = np.concatenate([tie, tie.transpose(0, 2, 1)]), np.roll(np.arange(2 * len(edges)), len(edges))
    sent, belief = np.zeros((len(source), own.shape[1])), own
    for _ in range(PASSES):
        sent = 0.5 * sent + 0.5 * _log_softmax(np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + tie, axis=1))
        belief = own.copy()
        np.add.at(belief, target, sent)
    return belief.argmax(axis=1)


def all_spans(field: Field | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and the spans that the field adds:
    neighbouring words of one kind are one span, without outer punctuation."""
    out = [(pattern_spans(text)[0], []) for text in texts]
    graph = graph_of(texts) if field else None
    if not graph or not graph.spans:
        return out
    starts = [[a for a, _, _ in base] for base, _ in out]
    reach = [list(accumulate((b for _, _, b in base), max)) for base, _ in out]
    last = None
    for (k, start, end), label in zip(graph.spans, labels_of(field, graph).tolist(), strict=True):
        before = bisect_left(starts[k], end)
        if not label or before and reach[k][before - 1] > start:
            continue
        word = texts[k][start:end]
        start += len(word) - len(word.lstrip(".,;:!?\"'#$%&*<>|"))
        end -= len(word) - len(word.rstrip(".,;:!?\"'#$%&*<>|"))
        added = out[k][1]
        if added and last == k and added[-1][1] == label - 1 == KINDS.index("phone") and added[-1][2] + 1 == start:
            added[-1] = (added[-1][0], label - 1, end)
        elif end > start:
            added.append((start, label - 1, end))
        last = k
    return out


def fit(docs: DataFrame, max_texts: int = 4000, chars: int = 4000) -> Field | None:
    """Train on passages of ``chars`` characters from ``max_texts`` distinct texts with a
    digit or ``@``, both drawn by hash; None if there is no such text."""
    draw = F.xxhash64("text")
    start = (F.lit(1) + F.pmod(draw, F.greatest(F.lit(1), F.char_length("text") - chars))).cast("int")
    rows = docs.where(F.col("text").rlike("[0-9@]")).select(draw.alias("draw"), F.substring("text", start, F.lit(chars)).alias("text"))
    return train([row.text for row in smallest_draws(rows, max_texts).collect()])


def found_spans(docs: DataFrame, field: Field | None) -> Column:
    """Column ``struct<base, added>`` of spans ``struct<start, kind, end>`` in
    code points, for the column ``text``. A null text has none."""
    ship_package(docs.sparkSession)
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    @F.arrow_udf("struct<base: array<struct<start: long, kind: int, end: long>>, added: array<struct<start: long, kind: int, end: long>>>")
    def spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = all_spans(field, [t or "" for t in column.to_pylist()])
            sides = [pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in row[side]] for row in rows], span) for side in (0, 1)]
            yield pa.StructArray.from_arrays(sides, ["base", "added"])

    return spans("text")


def redacted(docs: DataFrame, field: Field | None) -> Column:
    """The column ``text`` with each piece of personal data replaced by its kind
    in angle brackets; overlapping spans become one. A null stays null."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def redact(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = column.to_pylist()
            out = []
            for text, (base, added) in zip(texts, all_spans(field, [t or "" for t in texts]), strict=True):
                parts, done = [], 0
                for start, kind, end in sorted(base + added):
                    if start >= done:
                        parts += [text[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                out.append("".join(parts) + text[done:] if parts else text)
            yield pa.array(out, pa.string())

    return redact("text")

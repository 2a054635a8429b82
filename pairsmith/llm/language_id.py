"""Language identification with a small byte convolutional network.

Filters of two, three and four bytes slide over the UTF-8 bytes of fixed
windows; the strongest response of each filter in a window feeds a softmax
over the languages. A text's score for a language is the mean over all its
windows, so every byte counts, however long the text is.

The network is trained on the driver with NumPy from a bounded sample of
labelled rows; its tables are a few hundred kilobytes and are sent to the
tasks, which classify Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package
from pairsmith.llm.text_units import smallest_draws

WINDOW = 256
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``filters[k]`` has a weight for each (offset, byte value, filter)."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def by_byte(self) -> list[list[tuple]]:
        """Look-ups (offset, bytes taken, table) whose sum is a response."""
        return [[(j, 1, table) for j, table in enumerate(f)] for f in self.filters]

    def by_pair(self) -> list[list[tuple]]:
        """The same with tables over byte pairs: half the look-ups."""
        out = []
        for f in self.filters:
            f = f.astype(np.float32)
            steps = [(j, 2, (f[j][:, None] + f[j + 1][None]).reshape(65536, -1)) for j in range(0, len(f) - 1, 2)]
            out.append(steps + [(len(f) - 1, 1, f[-1])] * (len(f) % 2))
        return out


def _responses(look_ups: list[list[tuple]], data: np.ndarray) -> list[np.ndarray]:
    """Filter responses at each byte of padded windows, by filter width."""
    n = len(data)
    data = np.concatenate([data, np.zeros(max(WIDTHS), np.uint8)]).astype(np.intp)
    pairs = (data[:-1] << 8) | data[1:]
    out = []
    for steps in look_ups:
        total = None
        for offset, taken, table in steps:
            found = np.take(table, (data if taken == 1 else pairs)[offset:offset + n], axis=0, mode="clip")
            total = found if total is None else np.add(total, found, out=total)
        out.append(total)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _padded(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Texts filled up to whole windows, with three zero bytes at least after
    each, so that no filter sees the next text; and their window counts."""
    counts = np.array([-(-(len(t) + 3) // WINDOW) for t in texts], np.int64)
    return b"".join(t.ljust(int(c) * WINDOW, b"\0") for t, c in zip(texts, counts, strict=True)), counts


def train(texts: list[str], languages: list[str], filters: int = 8, epochs: int = 6, seed: int = 7) -> ByteNetwork:
    """Fit the network on labelled texts by Adam on the cross-entropy.

    Windows are also cut short at random, so that short texts are learned.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(languages))
    windows, target = [], []
    for text, language in zip(texts, languages, strict=True):
        raw = text.encode()
        for at in range(0, max(1, len(raw)), WINDOW):
            part = raw[at:at + WINDOW]
            if rng.random() < 0.4:
                part = part[:int(rng.integers(8, WINDOW))]
            windows.append(part[:WINDOW - 3].ljust(WINDOW, b"\0"))
            target.append(labels.index(language))
    x = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
    y = np.array(target)
    share = np.bincount(y, minlength=len(labels)) / len(y)
    net = ByteNetwork(labels, [rng.normal(0, 0.3, (w, 256, filters)) for w in WIDTHS], rng.normal(0, 0.1, (filters * len(WIDTHS), len(labels))), np.zeros(len(labels)))
    params = [*net.filters, net.weights, net.bias]
    moment = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, batch = 0, 128
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
            sub = x[rows]
            best, where = [], []
            for response in _responses(net.by_byte(), sub.ravel()):
                response = response.reshape(len(rows), WINDOW, filters)[:, :WINDOW - 3]
                at = response.argmax(axis=1)
                where.append(at)
                best.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
            top = np.concatenate(best, axis=1)
            hidden = np.maximum(top, 0)
            error = _softmax(hidden @ net.weights + net.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= (1 / (share[y[rows]] * len(labels)))[:, None] / len(rows)
            back = (error @ net.weights.T) * (top > 0)
            grads = []
            for k, width in enumerate(WIDTHS):
                grad = np.zeros_like(net.filters[k])
                part = back[:, k * filters:(k + 1) * filters]
                for j in range(width):
                    seen = np.take_along_axis(sub, where[k] + j, axis=1)
                    np.add.at(grad[j], (seen, np.arange(filters)[None, :]), part)
                grad[:, 0] = 0
                grads.append(grad)
            grads += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moment, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def classify(net: ByteNetwork, look_ups: list, texts: list[bytes], slice_bytes: int = 1 << 17) -> np.ndarray:
    """Mean class probabilities of each text over all its windows."""
    padded, counts = _padded(texts)
    data = np.frombuffer(padded, np.uint8)
    parts = []
    for at in range(0, len(data), slice_bytes):
        part = data[at:at + slice_bytes]
        top = [r.reshape(-1, WINDOW, r.shape[1]).max(axis=1) for r in _responses(look_ups, part)]
        parts.append(_softmax(np.maximum(np.concatenate(top, axis=1), 0) @ net.weights + net.bias))
    rows = np.concatenate([[0], np.cumsum(counts)[:-1]])
    return np.add.reduceat(np.concatenate(parts), rows, axis=0) / counts[:, None]


def fit(labelled: DataFrame, max_texts: int = 3000, chars: int = 1000) -> ByteNetwork | None:
    """Train on a sample of ``labelled`` (text, lang): ``max_texts`` distinct
    rows drawn by hash, and of each a passage of ``chars`` characters from a place drawn
    by hash. Rows without text or language teach nothing; without any labelled
    row there is no model (None)."""
    draw = F.xxhash64("text", "lang")
    rows = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.col("text") != ""))
        .select("lang", draw.alias("draw"), F.substring("text", (F.lit(1) + F.pmod(draw, F.greatest(F.lit(1), F.char_length("text") - chars))).cast("int"), F.lit(chars)).alias("text"))
    )
    sample = smallest_draws(rows, max_texts).toPandas()
    return train(list(sample["text"]), list(sample["lang"])) if len(sample) else None


def has_letter() -> Column:
    """Whether ``text`` has a letter of any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its mean probability, 0 to 1)
    in place of any columns of those names; other columns pass unchanged.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text when there is no model.
    """
    docs = docs.drop("lang_pred", "score")
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<lang: string, score: double>")
    def classified(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        look_ups = net.by_pair()
        for column in columns:
            texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
            chances = classify(net, look_ups, texts) if texts else np.zeros((0, len(net.languages)))
            best = chances.argmax(axis=1)
            names = pa.array([net.languages[k] for k in best], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(chances[np.arange(len(best)), best].clip(0, 1), pa.float64())], ["lang", "score"])

    # Spark would run a deterministic function again for a filter on its result.
    found = classified.asNondeterministic()("text")
    return docs.withColumn("lang_pred", found).withColumns({
        "score": F.when(has_letter(), F.col("lang_pred.score")).otherwise(0.0),
        "lang_pred": F.when(has_letter(), F.col("lang_pred.lang")).otherwise(UNDETERMINED),
    })

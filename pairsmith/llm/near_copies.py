"""Near-duplicate documents by one-permutation MinHash.

1. Each text becomes its set of word shingles, and the set a signature: one
   hash function deals the shingles into bins, the smallest hash of a bin is
   its value, and an empty bin borrows from a bin chosen by a fixed random
   sequence (optimal densification). Equal sets are one node from here on.
2. Bands of the signature are bucket keys. In each bucket every node is tied
   to the smallest node alone, so a bucket of n nodes gives n - 1 candidate
   edges, however large it is.
3. Nodes joined by candidate edges form a family. Inside a family the full
   shingle sets decide which nodes are linked. Large families are compared in
   pairs of blocks over many tasks, and each returns at most a spanning tree of
   the links that it found.

With 32 bands of four bins, a pair at similarity 0.8 shares no band with a
chance of less than one in ten million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package
from pairsmith.llm.components import components
from pairsmith.llm.text_arrays import mix, shingle_sets
from pairsmith.plans.storage import save_and_reload

BINS = 128
BANDS = 32
BLOCK = 512
_ROUND = 64

SKETCH = "doc_id long, text_key long, n_shingles long, node long, bands array<long>"


def _lenders(attempt: int) -> np.ndarray:
    """For each bin, the bins it would borrow from at ``_ROUND`` attempts."""
    ask = np.arange(BINS, dtype=np.uint64)[:, None] * np.uint64(1 << 32) + np.arange(attempt, attempt + _ROUND, dtype=np.uint64)[None]
    return (mix(ask + np.uint64(1)) % np.uint64(BINS)).astype(np.intp)


_FIRST_LENDERS = _lenders(0)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Bin values of a non-empty sorted array of distinct shingle hashes."""
    bins = (shingles >> np.uint64(57)).astype(np.intp)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = shingles[first], True
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        lenders = (_FIRST_LENDERS if not attempt else _lenders(attempt))[empty]
        found = filled[lenders]
        any_found = found.any(axis=1)
        values[empty[any_found]] = values[lenders[any_found, found[any_found].argmax(axis=1)]]
        empty, attempt = empty[~any_found], attempt + _ROUND
    return values


def _bands(values: np.ndarray) -> np.ndarray:
    """Bucket keys of each row of signatures, one for each band; the band's
    number is part of the key."""
    key = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(values), axis=0)
    values = values.reshape(len(values), BANDS, -1)
    for k in range(values.shape[2]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    return key.view(np.int64)


def _set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each non-empty set."""
    first = np.cumsum([0, *(len(s) for s in sets)])[:-1]
    return mix(np.add.reduceat(mix(np.concatenate(sets) * np.uint64(3)), first)).view(np.int64)


def row_key() -> Column:
    """``doc_id`` and ``text_key`` as one key to join and group by. Null ids are
    equal inside it. Tables must agree on its type, or Spark shuffles rows anew
    to group what a join by this key has brought together."""
    return F.struct("doc_id", "text_key").cast("struct<doc_id: long, text_key: long>")


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` (doc_id, text_key, text) as shingle counts, set hash and bands;
    a text without words has 0 shingles, no node and no bands."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], size))
            full = [s for s in sets if len(s)]
            node, bands = iter(()), iter(())
            if full:
                node, bands = iter(_set_hashes(full).tolist()), iter(_bands(np.stack([signature(s) for s in full])))
            count = [len(s) for s in sets]
            node = [next(node) if n else None for n in count]
            bands = [next(bands) if n else None for n in count]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(count, pa.int64()), pa.array(node, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "node", "bands"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text_key", "text").mapInArrow(sketched, SKETCH)


def star_edges(nodes: DataFrame) -> DataFrame:
    """Distinct candidate edges ``a``, ``b`` from each node to the smallest
    node of each bucket that it is in."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    centre = F.min("node").over(Window.partitionBy("bucket"))
    return buckets.select(centre.alias("a"), F.col("node").alias("b")).where("a <> b").distinct()


def _links(group: pa.Table, percent: int) -> pa.Table:
    """Links that connect the nodes of two blocks of a family, or of one."""
    node, block = group["node"].to_numpy(), group["block"].to_numpy()
    order = np.argsort(node)
    bands = np.stack(group["bands"].to_numpy(zero_copy_only=False))[order]
    sets = [group["shingles"][int(k)].values.to_numpy() for k in order]
    node, block = node[order], block[order]
    sizes, root = np.array([len(s) for s in sets]), np.arange(len(node))
    two_blocks, found = block.min() != block.max(), []
    for i in range(len(node) - 1):
        later = np.arange(i + 1, len(node))
        near = later[(bands[later] == bands[i]).any(axis=1) & (100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i]))]
        if two_blocks:
            near = near[block[near] != block[i]]
        for j in near.tolist():
            if root[i] != root[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    root[root == root[j]] = root[i]
                    found.append((node[i], node[j]))
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def confirmed_links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all nodes which full shingle sets at
    ``percent`` similarity or more connect."""
    families = components(star_edges(nodes))
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(sizes, "component").join(nodes, "node").select("node", "component", "blocks", "bands", "first")

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = pa.array([s.view(np.int64) for s in shingle_sets(batch["text"], size)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "component", "blocks", "bands")), shingles], ["node", "component", "blocks", "bands", "shingles"])

    texts = docs.select(row_key().alias("first"), "text").join(members, "first").dropDuplicates(["first"])
    sets = texts.select("node", "component", "blocks", "bands", "text").mapInArrow(with_shingles, "node long, component long, blocks int, bands array<long>, shingles array<long>")
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.withColumn("block", block).withColumn("partner", partner).withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
    return dealt.groupBy("component", "low", "high").applyInArrow(lambda group: _links(group, percent), "a long, b long")


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose sets of ``size``-word shingles have
    ``100 * intersection >= percent * union``, directly or through others.

    Returns for each row doc_id, text_key (hash of the text), n_shingles,
    component_id (the smallest doc_id of its group) and kept (the row has that
    id). A row whose text is null or has no word is in no group. A null doc_id
    counts as larger than any other; repeated rows get the same answer.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sketches = save_and_reload(sketch(docs, size), "near-copy-sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min_by(row_key(), F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first"), F.first("bands").alias("bands"))
    nodes = save_and_reload(nodes, "near-copy-nodes")
    groups = components(confirmed_links(docs, nodes, size, percent))
    ids = nodes.select("node", F.col("first.doc_id").alias("first_id")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = sketches.drop("bands").join(ids.join(smallest, "component").select("node", "component_id"), "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))

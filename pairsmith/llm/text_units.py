"""Exchange facts between all distinct texts of a corpus without moving texts.

The distinct texts are stored once, dealt into units of a few megabytes. A step
reads whole units, packs what it has to tell about them (hashes, counts) into
byte strings by bucket, and Spark shuffles those. The task that gets a bucket
sees the facts of all units about the same things and sends its answers back to
the units. The table is bucketed by unit, so answers meet their texts without
another shuffle of the texts.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package
from pairsmith.plans.storage import scratch_path

UNIT_BYTES = 8 << 20
MESSAGE = "unit int, bucket int, facts binary"


def text_key() -> Column:
    """A 128-bit hash of the column ``text``; a null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def smallest_draws(rows: DataFrame, most: int) -> DataFrame:
    """One row for each of the ``most`` smallest values of the column ``draw``,
    in their order.

    The limit is found from the values alone, so tasks send no more rows with
    texts than the result has, however many tasks there are. Rows with equal
    values must be equal.
    """
    last = rows.select("draw").distinct().orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    return rows.where(F.col("draw") <= F.lit(last).cast("long")).dropDuplicates(["draw"]).orderBy("draw").limit(most)


def stored_units(docs: DataFrame, weights: dict[str, Column]) -> tuple[DataFrame, int]:
    """The distinct texts of ``docs`` (text) as a table of text_key, text, the
    sum of each weight, and ``unit``; and the number of units.

    Copies within one input partition are merged before the shuffle, so a text
    with very many copies sends one row for each partition. Those rows stand in
    the same unit; ``merged`` brings them together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    units = max(1, math.ceil(total / UNIT_BYTES))
    buckets = max(1, units // 2)

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from merged(pa.Table.from_batches([batch])).to_batches()

    rows = docs.select(text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"), *(w.cast("long").alias(name) for name, w in weights.items()))
    rows = rows.mapInArrow(combined, rows.schema).withColumn("unit", F.pmod(F.xxhash64("text_key"), F.lit(units)).cast("int"))
    name = f"text_units_{uuid.uuid4().hex}"
    rows.repartition(buckets, "unit").write.bucketBy(buckets, "unit").option("path", scratch_path(spark, "text-units")).option("compression", "zstd").saveAsTable(name)
    return spark.table(name), units


def merged(rows: pa.Table) -> pa.Table:
    """One row for each text_key, with the weights summed."""
    keys = rows["text_key"].to_pylist()
    first: dict[bytes, int] = {}
    place = np.array([first.setdefault(key, len(first)) for key in keys], np.intp)
    if len(first) == len(keys):
        return rows
    kept = np.unique(place, return_index=True)[1]
    out = rows.take(pa.array(kept))
    for k, field in enumerate(rows.schema):
        if field.name not in ("text_key", "text", "unit"):
            out = out.set_column(k, field, pa.array(np.bincount(place, rows[field.name].to_numpy()).astype(np.int64)))
    return out


def messages(unit: int, buckets: np.ndarray, *facts: np.ndarray) -> pa.Table:
    """A row for each bucket with its part of the facts, one array after the
    other, in their order."""
    order = np.argsort(buckets, kind="stable")
    held, start = np.unique(buckets[order], return_index=True)
    facts = [f[order] for f in facts]
    ends = np.append(start, len(order))[1:]
    parts = [b"".join(f[a:b].tobytes() for f in facts) for a, b in zip(start, ends, strict=True)]
    return pa.table({"unit": pa.array([unit] * len(held), pa.int32()), "bucket": pa.array(held, pa.int32()), "facts": pa.array(parts, pa.binary())})


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The facts of each message as an array."""
    return [np.frombuffer(part, kind) for part in column.to_pylist()]

"""Exact duplicate removal that keeps the first row in source order.

``dropDuplicates`` keeps an arbitrary row per key. Here the first row per
key is chosen by an explicit order (file order), with
``row_number() == 1`` over a window partitioned by the key. Spark plans that
as a ``WindowGroupLimit`` on both sides of the shuffle, so every map task
keeps only its own first row per key before anything moves: a key that
holds a third of all rows still sends just one row per map task to the
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File order of staged snapshot rows: dataset, then shard file, then line.
FILE_ORDER = ("dataset", "shard", "line_no")


def _col(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of ``df`` in ``order`` for each distinct ``key``.

    Comparison is exact; nulls in the key are equal to each other, NaN equals
    NaN, lists compare element by element, structs field by field, and maps by
    their entries in any order.
    ``order`` should end in a unique column so the choice is repeatable.
    """
    rank = "__first_rank"
    keys = [comparable(_col(k), df.schema[k].dataType) for k in key]
    window = Window.partitionBy(_key_hash(df, key, keys), *keys).orderBy(*[_col(o) for o in order])
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def _has_map(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return any(_has_map(f.dataType) for f in kind.fields)
    return isinstance(kind, T.MapType) or isinstance(kind, T.ArrayType) and _has_map(kind.elementType)


def comparable(value: Column, kind: T.DataType) -> Column:
    """``value`` in a form that Spark can compare: maps, at any depth, become
    their entries sorted by key, so that the order of keys doesn't matter."""
    if not _has_map(kind):
        return value
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: comparable(v, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [comparable(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    entries = F.transform(F.map_entries(value), lambda e: F.struct(
        comparable(e["key"], kind.keyType).alias("key"), comparable(e["value"], kind.valueType).alias("value")))
    return F.array_sort(entries)


def _key_hash(df: DataFrame, key: Sequence[str], values: Sequence[Column]) -> Column:
    """A 64-bit hash of the key, placed first in the window's partition
    keys: the sort then orders by the hash and compares long texts only on
    hash ties, while the exact key columns still decide equality. Floats
    are normalized first (``-0.0`` to ``0.0``) so equal values hash alike."""
    floats = (T.DoubleType, T.FloatType)
    return F.xxhash64(*[v + F.lit(0.0) if isinstance(df.schema[k].dataType, floats) else v for k, v in zip(key, values)])


def dedup_by_column(df: DataFrame, column: str, order: Sequence[str] = FILE_ORDER + ("row_id",)) -> DataFrame:
    """Keep the first whole row per exact value of ``column`` (nulls equal)."""
    if column not in df.columns:
        raise ValueError(f"column '{column}' not found. Available columns: {list(df.columns)}")
    return first_per_key(df, [column], order)


def dedup_rows(
    df: DataFrame,
    ignore: Sequence[str] = ("row_id", "shard", "line_no"),
    order: Sequence[str] = FILE_ORDER + ("row_id",),
) -> DataFrame:
    """Drop rows equal in every data column, keeping the first in ``order``.

    Data columns are all columns except ``ignore`` (identity and position).
    Map columns have no equality in Spark; they are compared through their
    entries sorted by key.
    """
    key = []
    for field in df.schema.fields:
        if field.name in ignore:
            continue
        key.append(field.name)
    return first_per_key(df, key, order)

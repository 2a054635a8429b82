"""Dense 0-based row positions in a given order, without a global window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead rows are range-partitioned on the order (Spark samples the
bounds), numbered inside each sorted partition with
``monotonically_increasing_id`` (partition id in the upper bits, offset in
the lower 33), and shifted by the row count of all earlier partitions. The
per-partition counts are one row per partition, so broadcasting them is
bounded by the partition count, not by the data.

Running sums within groups (:func:`running_total`) work the same way at a
smaller grain: fixed-size chunks are summed first, then each chunk runs its
own window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_position(
    df: DataFrame,
    order: Sequence[str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ``order``, 0..n-1.

    ``order`` must be a total order (end it in a unique column); then the
    positions do not depend on how the input is partitioned. The numbered
    rows are saved once to the session's shared folder, so the range
    shuffle runs once and a retried task cannot renumber rows.
    """
    ranged = _numbered_by_task(df, order, partitions)
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + F.col("__local"))
        .drop("__part", "__local", "__offset")
    )


def _numbered_by_task(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, saved with the number of
    its range (``__part``) and the row's number in it (``__local``)."""
    from pairsmith.plans.storage import save_and_reload

    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(f"`{o}`") for o in order]
    return save_and_reload(
        df.repartitionByRange(n_parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)),
        "positions",
    )


def position_in_group(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based rank of each row among the rows with its
    ``groups`` values (never null), in ``order``.

    A group of any size spreads over many tasks: only the row counts of each
    group in each range are added up.
    """
    ranged = _numbered_by_task(df, [*groups, *order])
    sizes = ranged.groupBy(*groups, "__part").agg(F.count(F.lit(1)).alias("__rows"), F.min("__local").alias("__first"))
    before = F.sum("__rows").over(Window.partitionBy(*groups).orderBy("__part")) - F.col("__rows")
    shifts = sizes.select(*groups, "__part", (before - F.col("__first")).alias("__shift"))
    return (
        ranged.join(shifts, [*groups, "__part"])
        .withColumn(name, F.col("__local") + F.col("__shift"))
        .drop("__part", "__local", "__shift")
    )


def running_total(df: DataFrame, partition: list[str], order: str, value: str, name: str,
                  chunk: int = 1 << 16, chunk_column: str = "__chunk") -> DataFrame:
    """Add ``name``: the running sum of ``value`` within ``partition`` in
    ``order`` (inclusive), without putting a whole partition in one task.

    Rows are cut into chunks of ``chunk`` consecutive ``order`` values
    (column ``chunk_column``, kept in the output so a later running total
    over the same rows reuses the partitioning). Inside each chunk a window
    gives the running sum and the chunk total in one pass; the chunk totals
    (one row per chunk) get their own running sum per partition and are
    joined back. A partition of any size therefore spreads over many
    tasks, and the full rows are shuffled once.
    """
    keyed = df if chunk_column in df.columns else df.withColumn(
        chunk_column, F.floor(F.col(order) / F.lit(chunk)).cast("long"))
    by_chunk = Window.partitionBy(*partition, chunk_column)
    within = by_chunk.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    windowed = keyed.withColumn("__in_chunk", F.sum(value).over(within)).withColumn(
        "__chunk_sum", F.sum(value).over(by_chunk))
    totals = windowed.groupBy(*partition, chunk_column).agg(F.first("__chunk_sum").alias("__chunk_sum"))
    before = totals.select(
        *partition, chunk_column,
        F.coalesce(
            F.sum("__chunk_sum").over(
                Window.partitionBy(*partition).orderBy(chunk_column).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__before"),
    )
    return (
        windowed.join(before, [*partition, chunk_column])
        .withColumn(name, F.col("__before") + F.col("__in_chunk"))
        .drop("__before", "__in_chunk", "__chunk_sum")
    )

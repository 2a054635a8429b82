"""Byte-balanced shards through a fixed ring of virtual slots.

Every record hashes into one of some thousand slots, for good. A small map
says which shard holds each slot. Balancing shards means editing that map:
whole slots move, and records never hash anew. Each edit is stored as a new
version beside the older ones, so a reader can keep using the version that it
started with.

Only per-slot totals (``SLOTS`` rows) ever reach the driver.
"""

from __future__ import annotations

import heapq
import json
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """``shard_of[slot]`` for every slot; ``version`` counts the edits."""

    version: int
    shards: int
    shard_of: tuple[int, ...]


def with_slots(records: DataFrame, keys: list[str], slots: int = SLOTS) -> DataFrame:
    """``records`` with ``virtual_slot``, the hash of the ``keys`` columns.

    Rows equal in all keys share a slot; a null counts as a value of its own.
    """
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes (column ``size``) and rows of each slot that has records."""
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return {r.virtual_slot: (r.bytes, r.rows) for r in totals.collect()}


def first_map(loads: dict[int, tuple[int, int]], shards: int, slots: int = SLOTS) -> SlotMap:
    """Place slots, heaviest first, on the shard with the fewest bytes so far."""
    shard_of = [0] * slots
    filled = [(0, 0, shard) for shard in range(shards)]
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, (0, 0))[0], s)):
        size, held, shard = filled[0]
        shard_of[slot] = shard
        heapq.heapreplace(filled, (size + loads.get(slot, (0, 0))[0], held + 1, shard))
    return SlotMap(0, shards, tuple(shard_of))


def rebalance(current: SlotMap, loads: dict[int, tuple[int, int]], shards: int, tolerance: float = 0.02) -> SlotMap:
    """The next version of a map for new loads or another number of shards.

    Slots of shards that no longer exist move, and then slots leave shards
    more than ``tolerance`` above the mean for the lightest shard, as long as
    a move evens the two out. All other slots stay where they are.
    """
    size = {s: loads.get(s, (0, 0))[0] for s in range(len(current.shard_of))}
    held: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(current.shard_of):
        held[shard].add(slot) if shard < shards else homeless.append(slot)
    total = [sum(size[s] for s in h) for h in held]
    for slot in sorted(homeless, key=lambda s: (-size[s], s)):
        light = min(range(shards), key=lambda k: (total[k], k))
        held[light].add(slot)
        total[light] += size[slot]
    limit = (1 + tolerance) * sum(total) / shards
    while True:
        heavy, light = max(range(shards), key=lambda k: (total[k], k)), min(range(shards), key=lambda k: (total[k], k))
        gap = total[heavy] - total[light]
        fitting = [s for s in held[heavy] if 0 < size[s] < gap]
        if total[heavy] <= limit or not fitting:
            break
        slot = min(fitting, key=lambda s: (abs(size[s] - gap / 2), s))
        held[heavy].remove(slot)
        held[light].add(slot)
        total[heavy] -= size[slot]
        total[light] += size[slot]
    shard_of = {slot: shard for shard, slots in enumerate(held) for slot in slots}
    return replace(current, version=current.version + 1, shards=shards, shard_of=tuple(shard_of[s] for s in range(len(shard_of))))


def save_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> None:
    """Store a version under ``folder``; an existing version is never changed."""
    line = json.dumps({"version": slot_map.version, "shards": slot_map.shards, "shard_of": slot_map.shard_of})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(os.path.join(folder, f"version-{slot_map.version:06d}"))


def load_map(spark: SparkSession, folder: str, version: int) -> SlotMap:
    """Read one stored version."""
    stored = json.loads(spark.read.text(os.path.join(folder, f"version-{version:06d}")).first().value)
    return SlotMap(stored["version"], stored["shards"], tuple(stored["shard_of"]))


def place(records: DataFrame, slot_map: SlotMap, loads: dict[int, tuple[int, int]], order: list[str]) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the row's place in its shard.

    Places run from 0 without gaps. A shard's slots follow one another, so a
    row is numbered only among the rows of its own virtual slot (by the
    ``order`` columns), and no task holds a whole shard.
    """
    after, filled = [], [0] * slot_map.shards
    for slot, shard in enumerate(slot_map.shard_of):
        after.append((slot, shard, filled[shard]))
        filled[shard] += loads.get(slot, (0, 0))[1]
    starts = records.sparkSession.createDataFrame(after, "virtual_slot int, shard int, first_place long")
    numbered = records.withColumn("place", F.row_number().over(W.partitionBy("virtual_slot").orderBy(*order)) - 1)
    return numbered.join(F.broadcast(starts), "virtual_slot").withColumn("slot", F.col("first_place") + F.col("place")).drop("first_place", "place")

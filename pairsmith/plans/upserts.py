"""A keyed output table kept current by upserts that never rewrite old data.

The table is an append log. An upsert writes the best record for each key of its
batch as new files and then publishes a version, a small file that lists the
folders that make up the table. Readers merge them: of all records of a key the
best one counts. Which is best depends on the values of the records alone, so
applying records again, in another order or in other batches changes nothing.

* A stop before a version is published leaves the table as it was; the files
  written so far are never read. A truncated version file is passed over.
* Once ``COMPACT_AFTER`` batches have piled up, they are merged into one folder,
  which costs one rewrite for that many upserts. Readers of an earlier version
  keep its files.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairsmith.operators.dedup import first_per_key
from pairsmith.plans import outputs
from pairsmith.plans.storage import scratch_path

COMPACT_AFTER = 16
VERSIONS = "versions"


def _published(spark: SparkSession, table: str) -> tuple[int, dict | None]:
    """The number of the last version file and the newest version that can be read."""
    folder = os.path.join(table, VERSIONS)
    if not outputs.exists(spark, folder):
        return 0, None
    fs, path = outputs._fs(spark, folder)
    numbers = sorted((int(f.getPath().getName().split(".")[0]) for f in fs.listStatus(path) if f.getPath().getName().endswith(".json")), reverse=True)
    for number in numbers:
        try:
            return numbers[0], json.loads(outputs._read_text_file(spark, os.path.join(folder, f"{number}.json")) or "")
        except json.JSONDecodeError:
            continue
    return (numbers[0] if numbers else 0), None


def _publish(spark: SparkSession, table: str, number: int, version: dict) -> None:
    """Write a version file. Another writer that took the number first makes this
    fail, and then nothing of this upsert counts."""
    fs, path = outputs._fs(spark, os.path.join(table, VERSIONS, f"{number}.json"))
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(json.dumps(version).encode("utf-8")))
    finally:
        stream.close()


def _best(rows: DataFrame, version: dict) -> DataFrame:
    return first_per_key(rows, version["key"], [F.col(name).desc_nulls_last() for name in version["latest_by"]])


def _write(rows: DataFrame, table: str) -> str:
    name = os.path.join("data", uuid.uuid4().hex)
    rows.write.parquet(os.path.join(table, name))
    return name


def exists(spark: SparkSession, table: str) -> bool:
    """Whether a version of the table was published."""
    return _published(spark, table)[1] is not None


def upsert(spark: SparkSession, table: str, records: DataFrame, key: Sequence[str], latest_by: Sequence[str]) -> None:
    """Apply ``records`` to the table at ``table``, which is created if absent.

    Of the records of one ``key`` the one with the greatest ``latest_by`` counts,
    compared column by column, nulls least. Both are kept with the table, and
    later upserts must name the same. An empty batch is allowed, also as the first.
    """
    last, version = _published(spark, table)
    rule = {"key": list(key), "latest_by": list(latest_by)}
    if version is None:
        version = {**rule, "schema": records.schema.json(), "folders": []}
    elif rule != {name: version[name] for name in rule}:
        raise ValueError(f"{table} keeps the greatest {version['latest_by']} of each {version['key']}, not {rule}")
    columns = T.StructType.fromJson(json.loads(version["schema"])).fieldNames()
    folder = _write(_best(records.select(*columns), version), table)
    version["folders"].append(folder)
    _publish(spark, table, last + 1, version)
    if len(version["folders"]) > COMPACT_AFTER:
        compact(spark, table)


def compact(spark: SparkSession, table: str) -> None:
    """Merge the table's folders into one and publish it."""
    last, version = _published(spark, table)
    if version is None:
        raise FileNotFoundError(f"{table} holds no published version")
    version["folders"] = [_write(read(spark, table), table)]
    _publish(spark, table, last + 1, version)


def read(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows: the best record of each key."""
    _, version = _published(spark, table)
    if version is None:
        raise FileNotFoundError(f"{table} holds no published version")
    schema = T.StructType.fromJson(json.loads(version["schema"]))
    rows = spark.read.schema(schema).parquet(*(os.path.join(table, folder) for folder in version["folders"]))
    return rows if len(version["folders"]) == 1 else _best(rows, version)


def new_table(spark: SparkSession, name: str) -> str:
    """A fresh table path under the session's shared folder."""
    return os.path.join(scratch_path(spark, "tables"), name)

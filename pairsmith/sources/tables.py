"""Named Parquet tables under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its stored schema.

    Parquet keeps column pruning and filter pushdown available to every
    later step, so callers select and filter instead of reading ahead.
    """
    return spark.read.parquet(table_path(root, name))

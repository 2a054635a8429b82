"""Named streaming jobs: each streams a table folder's Parquet file(s) to
completion (``availableNow``) with its state under the session's shared
folder, then returns the result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pairsmith.operators.backends import BackendSpec
from pairsmith.plans.storage import scratch_path
from pairsmith.sources.tables import read_table, table_path
from pairsmith.streaming import incremental

RUN_TEMPLATE = "Generate a response for: {text}"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, "streams")
    return os.path.join(base, name), os.path.join(base, "_checkpoint")


def stream_dedup_texts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The first arriving row of every distinct text, all columns."""
    schema = read_table(spark, root, "source_rows").schema
    out, checkpoint = _paths(spark, "first_rows")
    incremental.dedup_stream(spark, table_path(root, "source_rows"), schema, out, checkpoint, max_files=max_files)
    return spark.read.schema(schema).parquet(out)


def stream_generate_records(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """One response (stand-in model) per distinct text, as rows arrive."""
    schema = read_table(spark, root, "source_rows").schema
    out, checkpoint = _paths(spark, "responses")
    incremental.generation_stream(spark, table_path(root, "source_rows"), schema, out, checkpoint,
                                  BackendSpec("digest", {}), RUN_TEMPLATE, max_files=max_files)
    return spark.read.parquet(out).select("row_id", "instruction", "prompt", "generated_response")


def stream_completion_ingest(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The best reply per (run_id, row_id), upserted batch by batch."""
    schema = read_table(spark, root, "completion_calls").schema
    table, checkpoint = _paths(spark, "replies")
    incremental.reply_ingest_stream(spark, table_path(root, "completion_calls"), schema, table, checkpoint,
                                    max_files=max_files)
    return incremental.read_table(spark, table).select(
        "run_id", "row_id", "call_id", "attempt", "received_at", "generated_response"
    )


def stream_stage_counts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Running per-dataset counts of arrived rows, distinct and null texts."""
    schema = read_table(spark, root, "source_rows").schema
    folder, checkpoint = _paths(spark, "counts")
    incremental.count_streams(spark, table_path(root, "source_rows"), schema, folder, checkpoint,
                              max_files=max_files)
    return incremental.read_counts(spark, folder)

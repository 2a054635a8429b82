"""Saving run outputs and opening them again by experiment name.

A run output is a folder ``<output_dir>/<experiment_name>.<format>`` of
part files, written once with ``mode("overwrite")`` so a rerun replaces it
wholly. Spark's commit protocol writes ``_SUCCESS`` only when every task
has committed, so a stopped or failed write never looks complete; readers
here require that marker. The table's schema is saved beside the parts (in
``_schema.json``, which Spark's readers skip) so text formats come back
with their types and column order.

Formats:

* ``jsonl``   one JSON object per line, every column present (nulls as
  null), timestamps to the microsecond, UTF-8 text;
* ``csv``     header, fields with commas, quotes, CR or LF quoted, quotes
  doubled, no trimming; lists and structs as JSON text; empty strings,
  nulls and NaN all written as empty fields;
* ``parquet`` types and values as they are;
* ``json``    every part file is one JSON array of records (brackets and
  commas are added per partition, so no task sees more than its rows).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairsmith.functions.shipping import ship_package

# Output formats, in the order a lookup without a format tries them.
FORMATS = ("jsonl", "csv", "parquet", "json")
SCHEMA_FILE = "_schema.json"
SUCCESS_FILE = "_SUCCESS"
SUPERSEDED_FILE = "_superseded"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def output_path(output_dir: str, experiment_name: str, fmt: str) -> str:
    return os.path.join(output_dir, f"{experiment_name}.{fmt}")


def check_format(fmt: str | None) -> str:
    """The normalized format name, or ``ValueError`` before any job."""
    name = (fmt or "jsonl").lower()
    if name not in FORMATS:
        raise ValueError(f"cannot save as {fmt!r}; formats are {', '.join(FORMATS)}")
    return name


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` committed: its ``_SUCCESS`` and, written last,
    its schema exist."""
    return all(exists(spark, os.path.join(path, name)) for name in (SUCCESS_FILE, SCHEMA_FILE))


def _write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _read_text_file(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _csv_cell(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c).alias(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c.cast("string")).alias(field.name)
    return c.cast("string").alias(field.name)


def _frame_json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = True
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = batch.column(0).to_pylist()
        lines = []
        for value in values:
            lines.append(("[" if first else ",") + value)
            first = False
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["value"])
    yield pa.RecordBatch.from_arrays([pa.array(["[]" if first else "]"], pa.string())], names=["value"])


def write(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` to ``path`` in ``fmt``, replacing whatever was there."""
    fmt = check_format(fmt)
    spark = df.sparkSession
    if fmt == "jsonl":
        (df.write.mode("overwrite").option("ignoreNullFields", "false")
         .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
    elif fmt == "csv":
        (
            df.select(*[_csv_cell(f) for f in df.schema.fields])
            .write.mode("overwrite")
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("escapeQuotes", "true")
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        ship_package(spark)
        record = F.to_json(
            F.struct(*[F.col(f"`{c}`") for c in df.columns]),
            {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT},
        )
        framed = df.select(record.alias("value")).mapInArrow(_frame_json_array, "value string")
        framed.write.mode("overwrite").text(path)
    _write_text_file(spark, os.path.join(path, SCHEMA_FILE), df.schema.json())


def saved_schema(spark: SparkSession, path: str) -> T.StructType | None:
    text = _read_text_file(spark, os.path.join(path, SCHEMA_FILE))
    return T.StructType.fromJson(json.loads(text)) if text else None


def read(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None,
         as_text: bool = False) -> DataFrame:
    """Read a saved output; ``as_text`` keeps CSV fields as strings."""
    fmt = check_format(fmt)
    schema = schema or saved_schema(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt in ("jsonl", "json"):
        reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST")
        if fmt == "json":
            reader = reader.option("multiLine", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]) if schema else None
    reader = (
        spark.read.option("header", "true").option("multiLine", "true").option("quote", '"')
        .option("escape", '"').option("mode", "FAILFAST")
    )
    raw = reader.schema(text_schema).csv(path) if text_schema else reader.csv(path)
    if as_text or schema is None:
        return raw
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def save(df: DataFrame, output_dir: str, experiment_name: str, fmt: str | None) -> str:
    """Save a run output under its experiment name; returns the path."""
    fmt = check_format(fmt)
    path = output_path(output_dir, experiment_name, fmt)
    write(df, path, fmt)
    return path


def supersede_other_formats(spark: SparkSession, output_dir: str, experiment_name: str, fmt: str | None) -> None:
    """Mark an experiment's outputs in formats other than ``fmt`` as replaced by a
    later run. Their files stay; a lookup without a format passes them by until
    they are written again."""
    for name in FORMATS:
        path = output_path(output_dir, experiment_name, name)
        if name != check_format(fmt) and is_complete(spark, path):
            _write_text_file(spark, os.path.join(path, SUPERSEDED_FILE), "")


def find(spark: SparkSession, output_dir: str, experiment_name: str, fmt: str | None = None) -> tuple[str, str]:
    """``(path, format)`` of an experiment's completed output.

    With ``fmt`` only that format is tried; otherwise jsonl, csv, parquet
    and json, in that order, passing by those that a later run replaced.
    Unfinished outputs are skipped.
    """
    candidates = [check_format(fmt)] if fmt else list(FORMATS)
    for name in candidates:
        path = output_path(output_dir, experiment_name, name)
        replaced = not fmt and exists(spark, os.path.join(path, SUPERSEDED_FILE))
        if is_complete(spark, path) and not replaced:
            return path, name
    raise FileNotFoundError(f"{output_dir} holds no finished output of {experiment_name!r}")


def open_output(spark: SparkSession, output_dir: str, experiment_name: str, fmt: str | None = None) -> DataFrame:
    """The saved records of an experiment, every column with its saved type."""
    path, name = find(spark, output_dir, experiment_name, fmt)
    return read(spark, path, name)

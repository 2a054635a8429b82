"""Incremental versions of dedup, generation, reply ingestion and counts.

Rows are read with Structured Streaming from Parquet files as they land
(any arrival order, any batching). State lives in Spark's state store under
a checkpoint folder on shared storage, so a restarted query resumes where
the last committed micro-batch ended:

* first arrivals of each exact text: each reading task drops its own repeats,
  then streaming ``dropDuplicates`` keyed on the text -- the state is one entry per distinct text, spread over the
  shuffle partitions, and a value is never emitted twice, also after a
  restart;
* generation: the same dedup, then the backend in ``mapInArrow``; the
  file sink commits each batch exactly once, so a row emitted is never
  regenerated;
* reply ingestion: each micro-batch's good replies are upserted into a
  keyed table (:mod:`pairsmith.plans.upserts`); the upsert is idempotent,
  so a replayed batch changes nothing;
* running counts: per-dataset arrivals and null texts in a streaming
  aggregation (small state: one row per dataset), and distinct texts as
  the first arrivals of each (dataset, text) pair.

Queries here run with ``availableNow`` triggers (process what has arrived,
then stop); pass ``trigger`` for a continuously running query.
"""

from __future__ import annotations

import os
from collections import OrderedDict
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairsmith.functions.shipping import ship_package
from pairsmith.operators import inference, prompts
from pairsmith.operators.backends import BackendSpec
from pairsmith.operators.calls import with_reply
from pairsmith.plans import upserts

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet files at ``path`` (a folder, a
    glob or a single file), in arrival order of the files."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        # A single file: an exact-match glob keeps the source from treating
        # the file as its partition base folder.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def use_rocksdb(spark: SparkSession) -> None:
    """Keep large dedup state off the JVM heap, unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(query_writer, trigger: dict | None):
    writer = query_writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if trigger is None or "availableNow" in trigger:
        query.awaitTermination()
    return query


def _drop_repeats(column: str, remembered: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's rows without those whose ``column`` value is among the last
    ``remembered`` distinct ones that the task has seen."""
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: OrderedDict[bytes | None, None] = OrderedDict()
        for batch in batches:
            new = []
            for row, value in enumerate(batch.column(column).to_pylist()):
                digest = None if value is None else blake2b(str(value).encode("utf-8", "surrogatepass"), digest_size=16).digest()
                if digest not in seen:
                    new.append(row)
                seen[digest] = None
                seen.move_to_end(digest)
                if len(seen) > remembered:
                    seen.popitem(last=False)
            yield batch.take(pa.array(new, pa.int64()))

    return drop


def first_arrivals(stream: DataFrame, column: str, remembered: int = 100_000) -> DataFrame:
    """Each row whose exact ``column`` text (null as one value) arrives for
    the first time.

    Every task that reads rows first drops the repeats among its own, so a text
    that fills most of a batch reaches the task with its state about once for
    each reading task. What a task forgets, beyond its last ``remembered`` texts,
    only costs rows in the shuffle.
    """
    ship_package(stream.sparkSession)
    return stream.mapInArrow(_drop_repeats(column, remembered), stream.schema).dropDuplicates([column])


def dedup_stream(spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str,
                 column: str = "instruction", trigger: dict | None = None, max_files: int | None = None):
    """Append the first row of every new text value to Parquet at ``output``."""
    use_rocksdb(spark)
    rows = first_arrivals(file_stream(spark, source, schema, max_files), column)
    return _run(rows.writeStream.format("parquet").option("path", output)
                .option("checkpointLocation", checkpoint).outputMode("append"), trigger)


def generation_stream(spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str,
                      spec: BackendSpec, template: str, column: str = "instruction",
                      trigger: dict | None = None, max_files: int | None = None):
    """Generate one response for each new text value as rows arrive."""
    use_rocksdb(spark)
    rows = first_arrivals(file_stream(spark, source, schema, max_files).select("row_id", column), column)
    with_prompt = rows.withColumn("prompt", prompts.prompt_column(rows, template, column))
    generated = inference.generate(with_prompt, spec)
    return _run(generated.writeStream.format("parquet").option("path", output)
                .option("checkpointLocation", checkpoint).outputMode("append"), trigger)


def reply_ingest_stream(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                        trigger: dict | None = None, max_files: int | None = None):
    """Upsert each micro-batch's good replies into the table at ``table``,
    keyed by (run_id, row_id), keeping the reply received last."""
    calls = file_stream(spark, source, schema, max_files)
    good = with_reply(calls).where("ok").select(
        "run_id", "row_id", "call_id", "attempt", "received_at", F.col("text").alias("generated_response")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upserts.upsert(batch.sparkSession, table, batch, ["run_id", "row_id"], ("received_at", "call_id", "attempt"))

    return _run(good.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger)


def count_streams(spark: SparkSession, source: str, schema: T.StructType, folder: str, checkpoint: str,
                  column: str = "instruction", trigger: dict | None = None, max_files: int | None = None):
    """Two queries: per-dataset arrivals and null texts (a streaming
    aggregation kept as a small table), and the first arrival of each
    (dataset, text) pair. :func:`read_counts` combines them."""
    use_rocksdb(spark)
    rows = file_stream(spark, source, schema, max_files)
    per_dataset = rows.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col(column).isNull(), 1)).alias("n_null_texts")
    )
    counts_table = os.path.join(folder, "arrivals")

    def save_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_table)

    q1 = _run(per_dataset.writeStream.outputMode("complete").foreachBatch(save_counts)
              .option("checkpointLocation", os.path.join(checkpoint, "arrivals")), trigger)
    texts = rows.select("dataset", column).dropDuplicates(["dataset", column])
    q2 = _run(texts.writeStream.format("parquet").option("path", os.path.join(folder, "texts"))
              .option("checkpointLocation", os.path.join(checkpoint, "texts")), trigger)
    return q1, q2


def read_counts(spark: SparkSession, folder: str, column: str = "instruction") -> DataFrame:
    """dataset, n_rows, n_texts and n_null_texts from :func:`count_streams`."""
    arrivals = spark.read.parquet(os.path.join(folder, "arrivals"))
    texts = spark.read.parquet(os.path.join(folder, "texts")).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_texts")
    )
    return arrivals.join(texts, "dataset", "left").select(
        "dataset", "n_rows", F.coalesce("n_texts", F.lit(0)).alias("n_texts"), "n_null_texts"
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of an upserted table."""
    return upserts.read(spark, table)

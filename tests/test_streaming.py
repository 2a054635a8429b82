"""Streams fed in several files and restarted midway match the batch results."""

import os
import shutil
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from pairsmith.operators.backends import BackendSpec
from pairsmith.plans import call_log_jobs as C
from pairsmith.streaming import incremental
from tests.oracle import connect, rows_of_spark


def _split_into_files(df, folder, n):
    """Write ``df`` as ``n`` Parquet files, in a shuffled arrival order."""
    parts = df.withColumn("__part", F.pmod(F.xxhash64("*"), F.lit(n)))
    for i in range(n):
        parts.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"p{i:02d}"))


def _stage(folder, staged, names):
    for name in names:
        shutil.copytree(os.path.join(staged, name), os.path.join(folder, name))


def test_dedup_stream_survives_restart(spark, root, tmp_path):
    rows = spark.read.parquet(f"{root}/source_rows.parquet")
    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    os.makedirs(live)
    _split_into_files(rows, staged, 6)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    pattern = os.path.join(live, "*", "*.parquet")
    _stage(live, staged, ["p00", "p01", "p02"])
    incremental.dedup_stream(spark, pattern, rows.schema, out, ckpt, max_files=1)
    _stage(live, staged, ["p03", "p04", "p05"])
    incremental.dedup_stream(spark, pattern, rows.schema, out, ckpt, max_files=2)
    got = spark.read.parquet(out)
    values = [r.instruction for r in got.select("instruction").collect()]
    assert len(values) == len(set(values))
    assert set(values) == {r.instruction for r in rows.select("instruction").distinct().collect()}
    source = Counter(rows_of_spark(rows))
    assert all(source[r] > 0 for r in rows_of_spark(got))


def test_tasks_drop_their_own_repeats_before_the_shuffle():
    texts = ["a", None, "a", "A", None, "b", "a", "c", "b"]
    batches = [pa.RecordBatch.from_pydict({"n": pa.array(range(i, i + 3)), "t": pa.array(texts[i:i + 3], pa.string())}) for i in (0, 3, 6)]
    kept = [n for b in incremental._drop_repeats("t", 100)(iter(batches)) for n in b.column("n").to_pylist()]
    assert kept == [0, 1, 3, 5, 7]
    short = [n for b in incremental._drop_repeats("t", 1)(iter(batches)) for n in b.column("n").to_pylist()]
    assert short == list(range(9)) and all(b.num_rows == 0 for b in incremental._drop_repeats("t", 9)(iter([batches[0].slice(0, 0)])))


def test_generation_stream_emits_each_text_once(spark, root, tmp_path):
    rows = spark.read.parquet(f"{root}/source_rows.parquet")
    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    os.makedirs(live)
    _split_into_files(rows, staged, 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    pattern = os.path.join(live, "*", "*.parquet")
    for batch in (["p00", "p01"], ["p02", "p03"]):
        _stage(live, staged, batch)
        incremental.generation_stream(spark, pattern, rows.schema, out, ckpt, BackendSpec("digest", {}),
                                      "Generate a response for: {text}")
    got = spark.read.parquet(out).collect()
    assert len(got) == len({r.instruction for r in got}) == rows.select("instruction").distinct().count()
    assert all(r.generated_response.startswith("r-") for r in got)


def test_reply_ingest_equals_batch_upsert(spark, root, tmp_path):
    log = spark.read.parquet(f"{root}/completion_calls.parquet")
    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    os.makedirs(live)
    _split_into_files(log, staged, 5)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    pattern = os.path.join(live, "*", "*.parquet")
    _stage(live, staged, ["p00", "p01"])
    incremental.reply_ingest_stream(spark, pattern, log.schema, table, ckpt, max_files=1)
    _stage(live, staged, ["p02", "p03", "p04"])
    incremental.reply_ingest_stream(spark, pattern, log.schema, table, ckpt, max_files=1)
    got = incremental.read_table(spark, table).select(
        "run_id", "row_id", "call_id", "attempt", "received_at", "generated_response"
    )
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(C.upsert_run_output(spark, root)))


def test_stage_count_streams_equal_batch_counts(spark, root, tmp_path):
    rows = spark.read.parquet(f"{root}/source_rows.parquet")
    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    os.makedirs(live)
    _split_into_files(rows, staged, 3)
    folder, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    pattern = os.path.join(live, "*", "*.parquet")
    for batch in (["p00"], ["p01", "p02"]):
        _stage(live, staged, batch)
        incremental.count_streams(spark, pattern, rows.schema, folder, ckpt)
    got = {tuple(r) for r in incremental.read_counts(spark, folder).collect()}
    want = set(connect(root).sql(
        "SELECT dataset, count(*), count(DISTINCT instruction) + max(CASE WHEN instruction IS NULL THEN 1 ELSE 0 END),"
        " count(*) FILTER (WHERE instruction IS NULL) FROM source_rows GROUP BY dataset"
    ).fetchall())
    assert got == want

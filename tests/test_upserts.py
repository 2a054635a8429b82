"""The append-log table: replays, stops half way and compaction."""

import glob
import os

import pytest

from pairsmith.plans import upserts

SCHEMA = "k long, at int, text string"
RULE = (["k"], ["at", "text"])


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def held(spark, table):
    return sorted(tuple(r) for r in upserts.read(spark, table).collect())


def test_first_batch_may_be_empty_and_replays_change_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    assert not upserts.exists(spark, table)
    upserts.upsert(spark, table, rows(spark), *RULE)
    assert held(spark, table) == []
    for _ in range(2):
        upserts.upsert(spark, table, rows(spark, (1, 5, "new"), (1, 3, "old"), (2, None, "b"), (1, 5, "new")), *RULE)
        upserts.upsert(spark, table, rows(spark, (2, 1, "c"), (1, 4, "late")), *RULE)
    assert held(spark, table) == [(1, 5, "new"), (2, 1, "c")]
    with pytest.raises(ValueError):
        upserts.upsert(spark, table, rows(spark), ["k"], ["text"])


def test_old_files_stay_untouched(spark, tmp_path):
    table = str(tmp_path / "t")
    upserts.upsert(spark, table, rows(spark, *((k, 1, "x") for k in range(50))), *RULE)
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/data/*/*.parquet")}
    upserts.upsert(spark, table, rows(spark, (3, 2, "y")), *RULE)
    assert before == {p: os.stat(p).st_mtime_ns for p in before}
    assert len(held(spark, table)) == 50


def test_a_stop_before_publishing_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    upserts.upsert(spark, table, rows(spark, (1, 1, "a")), *RULE)

    def stop(*args):
        raise RuntimeError("stopped")

    for step in ("_publish", "_write"):
        with monkeypatch.context() as patched, pytest.raises(RuntimeError):
            patched.setattr(upserts, step, stop)
            upserts.upsert(spark, table, rows(spark, (1, 2, "b")), *RULE)
        assert held(spark, table) == [(1, 1, "a")]
    # A version file cut off while it was written is passed over.
    with open(os.path.join(table, "versions", "2.json"), "w", encoding="utf-8") as file:
        file.write('{"key": ["k"')
    assert held(spark, table) == [(1, 1, "a")]
    upserts.upsert(spark, table, rows(spark, (1, 2, "b")), *RULE)
    assert held(spark, table) == [(1, 2, "b")]


def test_many_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", 2)
    table = str(tmp_path / "t")
    for k in range(5):
        upserts.upsert(spark, table, rows(spark, (k % 2, k, f"v{k}")), *RULE)
    assert held(spark, table) == [(0, 4, "v4"), (1, 3, "v3")]
    assert len(upserts._published(spark, table)[1]["folders"]) <= 2

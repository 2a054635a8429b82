"""Retry rounds against recorded replies, and records compared as maps."""

import json

import pytest

from pairsmith.operators import dedup
from pairsmith.plans import bundle_jobs, retry_rounds
from pairsmith.sources import bundles
from pairsmith.sources.tables import read_table
from tests.oracle import assert_same, connect


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rounds_match_sql_and_a_second_run_sends_nothing(spark, data_dir, which, tmp_path):
    root, log = f"{data_dir}/{which}", str(tmp_path / "sent")
    first = retry_rounds.drive_retry_rounds(spark, root, log)
    assert_same(first, connect(root), retry_rounds.RETRIED_CALLS_SQL)

    def nobody(calls):
        raise AssertionError("nothing is left to send")

    again = retry_rounds.drive(read_table(spark, root, "completion_calls"), nobody, log)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    sent = spark.read.parquet(log)
    assert sent.count() == sent.select("call_id", "attempt").distinct().count() and sent.agg({"round": "max"}).first()[0] <= 3


def _record(line):
    """A line's object as text values, or None."""
    try:
        found = json.loads(line, parse_int=lambda n: ("n", n), parse_float=lambda n: ("n", n))
    except ValueError:
        return None
    if not isinstance(found, dict):
        return None
    return {k: v if isinstance(v, str) else v[1] if isinstance(v, tuple) else json.dumps(v) for k, v in found.items() if v is not None}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_uploaded_objects_are_compared_as_maps(spark, data_dir, which):
    root, groups = f"{data_dir}/{which}", {}
    lines = [r for r in read_table(spark, root, "bundle_lines").collect() if r.file_name.endswith(".jsonl")]
    for r in sorted(lines, key=lambda r: (r.bundle, r.file_name, r.line_no, r.line_id)):
        if (record := _record(r.line)) is not None:
            groups.setdefault((r.bundle, *sorted(record.items())), []).append((r.line_id, r.bundle, r.file_name, r.line_no, record))
    found = {r.line_id: (*tuple(r)[:5], r.copies) for r in bundle_jobs.dedup_uploaded_objects(spark, root).collect()}
    assert found == {g[0][0]: (*g[0], len(g)) for g in groups.values()}


def test_odd_objects(spark):
    # Made-up lines with repeated keys, nesting, escapes and near-JSON.
    lines = ['{"a":1,"b":"x"}', ' {"b":"\\u0078", "a":1} ', '{"a":2,"a":1,"b":"x"}', '{"a":1.0,"b":"x"}', '{"a":1,"b":"x","c":null}',
             '{"n":{"q":[1, true],"p":null}}', '{"n": {"p":null,"q":[1,true]}}', "{}", '{"a":NaN}', "[1]", '{"a":1} x', "", '{"s":"\\ud800"}']
    table = spark.createDataFrame([(k, "b", "r.jsonl", k + 1, line) for k, line in enumerate(lines)], "line_id long, bundle string, file_name string, line_no long, line string")
    found = {r.line_id: (r.record, r.copies) for r in bundles.distinct_objects(table).collect()}
    assert found == {0: ({"a": "1", "b": "x"}, 4), 3: ({"a": "1.0", "b": "x"}, 1), 5: ({"n": '{"p":null,"q":[1,true]}'}, 2), 7: ({}, 1), 12: ({"s": "?"}, 1)}
    repeated = spark.createDataFrame([(1, "b", "r.jsonl", 1, '{"text":"old","text":"new","label":1}')], table.schema)
    assert [(r.text, r.label) for r in bundles.jsonl_rows(repeated).collect()] == [("new", "1")]


def test_rows_with_maps_are_compared_in_any_order(spark):
    table = spark.sql("""SELECT * FROM VALUES
        (1, map('a', 1, 'b', 2), array(named_struct('m', map('x', map('p', 1, 'q', 2))))),
        (2, map('b', 2, 'a', 1), array(named_struct('m', map('x', map('q', 2, 'p', 1))))),
        (3, map('b', 2), array(named_struct('m', map('x', map('q', 2))))),
        (4, null, null), (5, null, null), (6, map('b', 2), array(null)) AS t(row_id, tags, deep)""")
    assert sorted(r.row_id for r in dedup.dedup_rows(table, order=["row_id"]).collect()) == [1, 3, 4, 6]

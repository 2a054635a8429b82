import json

import pytest
from pyspark.sql import functions as F

from pairsmith.operators import calls
from pairsmith.plans import call_log_jobs as C
from pairsmith.plans import reuse, upserts
from tests.oracle import assert_same, connect

CASES = [
    (C.completion_response, C.REPLY_TEXT_SQL),
    (C.latest_attempt_per_call, C.LATEST_ATTEMPT_SQL),
    (C.call_outcome_summary, C.RUN_OUTCOMES_SQL),
    (C.run_token_bill, C.TOKEN_BILLS_SQL),
    (reuse.generate_from_log, reuse.ANSWERED_TEXTS_SQL),
    (C.prompt_completion_pairs, C.GOOD_PAIRS_SQL),
    (C.http_bodies_to_pairs, C.LATEST_GOOD_PAIR_SQL),
    (C.upsert_run_output, C.UPSERTED_OUTPUT_SQL),
    (C.retry_failed_calls, C.CALL_STATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, which):
    root = f"{data_dir}/{which}"
    assert_same(job(spark, root), connect(root), sql)


def test_reply_text_edge_cases(spark):
    # Made-up reply bodies covering the shapes a completion service returns.
    bodies = [
        (1, 200, '{"choices":[{"text":"hi"}]}', "hi", True),
        (2, 200, '{"choices":[{"text":""}]}', "", True),
        (3, 200, '{"choices":[]}', None, False),
        (4, 200, '{"error":{"message":"x"}}', None, False),
        (5, 200, '{"choices":[{"text":"cut', None, False),
        (6, 502, "<html>bad gateway</html>", None, False),
        (7, None, None, None, False),
        (8, 200, '{"choices":[{"text":5}]}', None, False),
        (9, 200, '{"choices":[{"text":"\\u00e9"},{"text":"second"}]}', "é", True),
        (10, 500, '{"choices":[{"text":"late"}]}', "late", False),
    ]
    df = spark.createDataFrame(
        [(i, 1, s, b) for i, s, b, _, _ in bodies], "call_id long, attempt int, status int, response_body string"
    )
    got = {r.call_id: (r.text, r.ok) for r in calls.replies(df).collect()}
    assert got == {i: (t, ok) for i, _, _, t, ok in bodies}


def test_latency_quantiles_within_rank_error(spark, root):
    got = C.completion_latency_quantiles(spark, root).collect()
    con = connect(root)
    exact = con.sql(
        "SELECT run_id, model, list_sort(list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL)) AS v "
        "FROM (SELECT * FROM completion_calls QUALIFY row_number() OVER (PARTITION BY call_id, attempt) = 1) "
        "GROUP BY run_id, model"
    ).fetchall()
    values = {(r[0], r[1]): r[2] for r in exact}
    for row in got:
        v = values[(row.run_id, row.model)]
        assert row.n == len(v)
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if not v:
                assert p is None
                continue
            ranks = [i for i, x in enumerate(v) if x == p]
            assert ranks, "a percentile must be a latency of the group"
            assert min(abs(r + 1 - q * len(v)) for r in ranks) <= 0.01 * len(v) + 1


def test_upsert_is_idempotent_and_order_free(spark, root):
    records = C._counting_records(C.log(spark, root))
    a = upserts.new_table(spark, "a")
    b = upserts.new_table(spark, "b")
    upserts.upsert(spark, a, records, ["run_id", "row_id"], C.LATEST_REPLY)
    upserts.upsert(spark, a, records, ["run_id", "row_id"], C.LATEST_REPLY)
    late = records.where(F.col("received_at") >= F.lit("2026-03-01"))
    early = records.where((F.col("received_at") < F.lit("2026-03-01")) | F.col("received_at").isNull())
    upserts.upsert(spark, b, late, ["run_id", "row_id"], C.LATEST_REPLY)
    upserts.upsert(spark, b, early, ["run_id", "row_id"], C.LATEST_REPLY)
    rows_a = sorted(map(tuple, upserts.read(spark, a).collect()))
    rows_b = sorted(map(tuple, upserts.read(spark, b).collect()))
    assert rows_a == rows_b
    assert len(rows_a) == C.upsert_run_output(spark, root).count()


def test_upsert_of_the_same_records_keeps_one_row_a_key(spark, root):
    records = C._counting_records(C.log(spark, root))
    table = upserts.new_table(spark, "recorded")
    upserts.upsert(spark, table, records, ["run_id", "row_id"], C.LATEST_REPLY)
    upserts.upsert(spark, table, records, ["run_id", "row_id"], C.LATEST_REPLY)
    got = upserts.read(spark, table)
    assert got.count() == got.select("run_id", "row_id").distinct().count() == C.upsert_run_output(spark, root).count()


def test_completion_request_bodies(spark, root):
    from pairsmith.plans import snapshot_jobs

    bodies = {r.row_id: json.loads(r.body) for r in C.completion_request(spark, root, model="m-1").collect()}
    prompts = {r.row_id: r.prompt for r in snapshot_jobs.build_prompts(spark, root).collect()}
    assert set(bodies) == set(prompts)
    for row_id, body in bodies.items():
        assert body == {"model": "m-1", "prompt": prompts[row_id], "max_tokens": 512, "temperature": 0.7}

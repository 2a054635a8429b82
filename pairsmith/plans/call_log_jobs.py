"""Named jobs over the completion-service call log (``completion_calls``).

They turn the raw, out-of-order, partly duplicated log into reports (per
call, per run), clean prompt/completion pairs, an upserted run output, and
restarts of stopped runs that only request what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.replies import json_string_at
from pairsmith.operators import calls, http, inference
from pairsmith.plans import upserts
from pairsmith.plans.snapshot_jobs import rows as snapshot_rows
from pairsmith.plans.snapshot_jobs import template_text
from pairsmith.sources.tables import read_table
from pairsmith.operators import prompts

LOG = "completion_calls"
MODEL = "acme-completions-1"
# Of several replies for one row the one received last counts, then the larger call id, then the larger attempt.
LATEST_REPLY = ("received_at", "call_id", "attempt")


def log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG)


def completion_response(spark: SparkSession, root: str) -> DataFrame:
    """choices[0].text of each distinct attempt's reply, and whether it is good."""
    return calls.replies(log(spark, root))


def completion_request(spark: SparkSession, root: str, model: str = MODEL, template_id: int | None = None,
                       max_tokens: int = 512, temperature: float = 0.7) -> DataFrame:
    """The JSON request body for each snapshot row's prompt."""
    from pairsmith.functions.replies import request_body

    df = snapshot_rows(spark, root)
    prompt = prompts.prompt_column(df, template_text(spark, root, template_id), "instruction")
    return df.select("row_id", request_body(model, prompt, max_tokens, temperature).alias("body"))


def latest_attempt_per_call(spark: SparkSession, root: str) -> DataFrame:
    """The highest attempt of each call, duplicates and log order ignored."""
    return calls.latest_attempts(log(spark, root)).select(
        "call_id", "run_id", "row_id", "attempt", "status", "sent_at", "received_at", "latency_ms"
    )


def call_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """How the service behaved for each run."""
    return calls.outcome_summary(log(spark, root))


def run_token_bill(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that each run paid for, those it paid for in vain, and cut replies."""
    return calls.token_bill(log(spark, root))


def completion_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per run and model."""
    return calls.latency_quantiles(log(spark, root))


def prompt_completion_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each good attempt as a prompt/completion pair."""
    return calls.request_pairs(log(spark, root))


def http_bodies_to_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One clean pair per (run, source row): its latest good reply."""
    best = calls.best_replies(log(spark, root))
    datasets = snapshot_rows(spark, root).select("row_id", "dataset")
    return best.join(datasets, "row_id", "left").select(
        "run_id", "row_id", "dataset",
        json_string_at(F.col("request_body"), "$.prompt").alias("prompt"),
        F.col("text").alias("completion"),
    )


def _counting_records(df: DataFrame) -> DataFrame:
    """Good replies as records of a run output; repeated deliveries may repeat."""
    return calls.with_reply(df).where("ok").select(
        "run_id", "row_id", "call_id", "attempt", "received_at", F.col("text").alias("generated_response"))


def upsert_run_output(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Apply every good logged reply as an upsert keyed by (run_id, row_id)
    to a run output table, and return the table."""
    table = table or upserts.new_table(spark, "run_output")
    upserts.upsert(spark, table, _counting_records(log(spark, root)), ["run_id", "row_id"], LATEST_REPLY)
    return upserts.read(spark, table).select(
        "run_id", "row_id", "call_id", "attempt", "received_at", "generated_response"
    )


def retry_failed_calls(spark: SparkSession, root: str) -> DataFrame:
    """Each call's state after the logged retry rounds."""
    return calls.call_states(log(spark, root))


def resume_generation(spark: SparkSession, root: str, output: str | None = None,
                      spec: http.HttpSpec | None = None) -> DataFrame:
    """Restart stopped runs: reuse logged responses, request the rest.

    Pairs with a good logged reply -- or already in the ``output`` table from
    an earlier restart -- send nothing. The others are requested again with
    the prompt and model of their latest request, and every response is
    merged into ``output`` by (run_id, row_id). Without a spec, requests go
    to the stand-in transport.
    """
    spec = spec or http.HttpSpec(endpoint="https://completions.invalid", transport=http.StandInTransport())
    output = output or upserts.new_table(spark, "resumed_output")
    records = log(spark, root)
    latest = calls.latest_requests(records).select(
        "run_id", "row_id", "prompt", json_string_at(F.col("request_body"), "$.model").alias("model")
    )
    best = calls.best_replies(records).select("run_id", "row_id", F.col("text").alias("generated_response"), *LATEST_REPLY)
    columns = ["run_id", "row_id", "prompt", "generated_response", "reused", *LATEST_REPLY]
    reused = latest.join(best, ["run_id", "row_id"]).withColumn("reused", F.lit(True)).select(columns)
    todo = latest.join(best, ["run_id", "row_id"], "left_anti")
    if upserts.exists(spark, output):
        todo = todo.join(upserts.read(spark, output).select("run_id", "row_id"), ["run_id", "row_id"], "left_anti")
    fresh = http.generate_http(todo, spec, F.coalesce(F.col("model"), F.lit(MODEL)), partitions=inference.task_count(todo))
    fresh = fresh.withColumns({"reused": F.lit(False), "received_at": F.current_timestamp(), "call_id": F.lit(None).cast("long"), "attempt": F.lit(None).cast("int")})
    # A logged reply counts before a new one, also if it is logged after the restart.
    upserts.upsert(spark, output, reused.union(fresh.select(columns)), ["run_id", "row_id"], ("reused", *LATEST_REPLY))
    return upserts.read(spark, output).select("run_id", "row_id", "prompt", "generated_response", "reused")


# Reference SQL (DuckDB dialect) for the jobs above.

_GOOD = """
  coalesce(CASE WHEN json_valid(response_body)
                THEN json_type(response_body, '$.choices[0].text') = 'VARCHAR' END, false)
"""

REPLY_TEXT_SQL = f"""
WITH a AS (SELECT * FROM completion_calls QUALIFY row_number() OVER (PARTITION BY call_id, attempt) = 1)
SELECT call_id, attempt, status,
       CASE WHEN {_GOOD} THEN json_extract_string(response_body, '$.choices[0].text') END AS text,
       coalesce(status = 200 AND {_GOOD}, false) AS ok
FROM a
"""

LATEST_ATTEMPT_SQL = """
SELECT call_id, run_id, row_id, attempt, status, sent_at, received_at, latency_ms
FROM completion_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY attempt DESC) = 1
"""

RUN_OUTCOMES_SQL = f"""
WITH a AS (
  SELECT run_id, call_id, attempt, count(*) AS copies, any_value(row_id) AS row_id,
         any_value(status) AS status, any_value(response_body) AS response_body
  FROM completion_calls GROUP BY run_id, call_id, attempt
), c AS (
  SELECT run_id, call_id, max(attempt) AS last_attempt,
         arg_max(coalesce(status = 200 AND {_GOOD}, false), attempt) AS last_ok
  FROM a GROUP BY run_id, call_id
)
SELECT a1.run_id, n_records, n_attempts, n_records - n_attempts AS n_duplicates, n_calls, n_rows, n_ok,
       n_retried, n_timeouts, n_rate_limited
FROM (SELECT run_id, sum(copies)::BIGINT AS n_records, count(*) AS n_attempts,
             count(*) FILTER (WHERE status IS NULL) AS n_timeouts,
             count(*) FILTER (WHERE status = 429) AS n_rate_limited,
             count(DISTINCT row_id) AS n_rows
      FROM a GROUP BY run_id) a1
JOIN (SELECT run_id, count(*) AS n_calls, count(*) FILTER (WHERE last_ok) AS n_ok,
             count(*) FILTER (WHERE last_attempt > 1) AS n_retried
      FROM c GROUP BY run_id) c1 USING (run_id)
"""

TOKEN_BILLS_SQL = f"""
WITH a AS (SELECT * FROM completion_calls QUALIFY row_number() OVER (PARTITION BY call_id, attempt) = 1),
r AS (
  SELECT *, coalesce(status = 200, false) AS replied, coalesce(status = 200 AND {_GOOD}, false) AS good,
         CASE WHEN json_valid(response_body) THEN response_body::JSON END AS body
  FROM a
), t AS (
  SELECT *, CASE WHEN replied THEN coalesce(TRY_CAST(body->'$.usage.prompt_tokens' AS BIGINT), 0) ELSE 0 END AS asked,
         CASE WHEN replied THEN coalesce(TRY_CAST(body->'$.usage.completion_tokens' AS BIGINT), 0) ELSE 0 END AS written,
         good AND row_number() OVER (PARTITION BY run_id, row_id, good
                                     ORDER BY received_at DESC NULLS LAST, call_id DESC, attempt DESC) = 1 AS kept
  FROM r
)
SELECT run_id, count(*) FILTER (WHERE replied) AS n_replies, sum(asked)::BIGINT AS prompt_tokens, sum(written)::BIGINT AS completion_tokens,
       coalesce(sum(asked + written) FILTER (WHERE NOT kept), 0)::BIGINT AS unused_tokens,
       count(*) FILTER (WHERE replied AND body->>'$.choices[0].finish_reason' = 'length') AS n_cut_short
FROM t GROUP BY run_id
"""

GOOD_PAIRS_SQL = f"""
WITH a AS (SELECT * FROM completion_calls QUALIFY row_number() OVER (PARTITION BY call_id, attempt) = 1)
SELECT call_id, attempt,
       CASE WHEN json_type(request_body, '$.prompt') = 'VARCHAR' THEN json_extract_string(request_body, '$.prompt') END AS prompt,
       json_extract_string(response_body, '$.choices[0].text') AS completion
FROM a WHERE status = 200 AND {_GOOD}
"""

LATEST_GOOD_PAIR_SQL = f"""
WITH a AS (SELECT * FROM completion_calls QUALIFY row_number() OVER (PARTITION BY call_id, attempt) = 1),
g AS (
  SELECT * FROM a WHERE status = 200 AND {_GOOD}
  QUALIFY row_number() OVER (PARTITION BY run_id, row_id
                             ORDER BY received_at DESC NULLS LAST, call_id DESC, attempt DESC) = 1
)
SELECT g.run_id, g.row_id, s.dataset,
       CASE WHEN json_type(g.request_body, '$.prompt') = 'VARCHAR' THEN json_extract_string(g.request_body, '$.prompt') END AS prompt,
       json_extract_string(g.response_body, '$.choices[0].text') AS completion
FROM g LEFT JOIN source_rows s USING (row_id)
"""

UPSERTED_OUTPUT_SQL = f"""
WITH a AS (SELECT * FROM completion_calls QUALIFY row_number() OVER (PARTITION BY call_id, attempt) = 1)
SELECT run_id, row_id, call_id, attempt, received_at,
       json_extract_string(response_body, '$.choices[0].text') AS generated_response
FROM a WHERE status = 200 AND {_GOOD}
QUALIFY row_number() OVER (PARTITION BY run_id, row_id
                           ORDER BY received_at DESC NULLS LAST, call_id DESC, attempt DESC) = 1
"""

CALL_STATES_SQL = f"""
WITH l AS (SELECT * FROM completion_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY attempt DESC) = 1)
SELECT call_id, run_id, row_id, attempt AS attempts, status AS final_status,
       CASE WHEN status = 200 AND {_GOOD} THEN 'ok'
            WHEN status = 200 THEN 'bad_reply'
            WHEN status IS NOT NULL AND status NOT IN (429, 500, 502, 503) THEN 'permanent'
            WHEN attempt >= 4 THEN 'exhausted'
            ELSE 'pending' END AS outcome
FROM l
"""


def drive_retry_rounds(spark: SparkSession, log_path: str, spec: http.HttpSpec,
                       max_attempts: int = calls.MAX_ATTEMPTS) -> DataFrame:
    """Run retry rounds over the call log stored at ``log_path``.

    Each round re-sends every pending call (latest attempt retryable, fewer
    than ``max_attempts`` attempts) once, with its latest request body, and
    appends the replies to the log as the next attempt. Rounds stop when no
    call is pending; attempts are bounded, so at most ``max_attempts``
    rounds run. Returns each call's final state. Running it again on the
    same log sends only calls that are still pending.
    """
    from pyspark.sql import types as T

    from pairsmith.functions.shipping import ship_package

    http.check_no_speculation(spark)
    ship_package(spark)
    schema = spark.read.parquet(log_path).schema
    for _ in range(max_attempts):
        log_now = spark.read.parquet(log_path)
        pending = calls.call_states(log_now, max_attempts).where(F.col("outcome") == "pending")
        latest = calls.latest_attempts(log_now).select("call_id", "model", "request_body")
        todo = pending.join(latest, "call_id").select(
            "call_id", "run_id", "row_id", (F.col("attempts") + 1).alias("attempt"), "model", "request_body"
        )
        if todo.isEmpty():
            break
        out_schema = T.StructType(todo.schema.fields + [
            T.StructField("sent_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
            T.StructField("status", T.IntegerType()), T.StructField("response_body", T.StringType()),
            T.StructField("latency_ms", T.LongType()),
        ])
        replies = todo.mapInArrow(lambda b: http.post_once_batches(b, spec, "request_body"), out_schema)
        replies.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("append").parquet(log_path)
    return calls.call_states(spark.read.parquet(log_path), max_attempts)

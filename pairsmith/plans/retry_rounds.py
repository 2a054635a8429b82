"""Retry rounds over the call log until no call is left to send.

Each round sends every retryable call once more, as its next attempt, and
appends what came back to a log of sent attempts. The state of a call follows
from both logs alone, so rounds that were stopped go on where they ended, and a
second run sends nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.operators.calls import MAX_ATTEMPTS, with_reply
from pairsmith.operators.dedup import first_per_key
from pairsmith.plans import outputs
from pairsmith.plans.storage import scratch_path
from pairsmith.sources.tables import read_table

SENT = "call_id long, attempt int, status int, text string, round int"
Sender = Callable[[DataFrame], DataFrame]


def retryable(status: Column) -> Column:
    """Timeouts (null), rate limits and server errors are worth another attempt."""
    return status.isNull() | (status == 429) | status.between(500, 599)


def recorded_replies(replies: DataFrame) -> Sender:
    """A sender that answers from recorded replies (call_id, attempt, status,
    response_body); an attempt without one times out."""
    known = with_reply(replies).select("call_id", "attempt", "status", "text").dropDuplicates(["call_id", "attempt"])
    return lambda calls: calls.join(known, ["call_id", "attempt"], "left")


def _last(attempts: DataFrame) -> DataFrame:
    return first_per_key(attempts, ["call_id"], [F.col("attempt").desc()])


def drive(log: DataFrame, send: Sender, sent_log: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Send rounds until none is left, and return each call's final state.

    ``log`` holds the logged attempts; repeated records count once. ``send`` gets
    call_id and attempt and adds status and text. ``sent_log`` is the table of
    sent attempts, made if absent; its ``round`` tells when each was sent. A call
    is in one round at most once, and rounds end after ``max_attempts`` at the latest.
    """
    spark = log.sparkSession
    logged = _last(with_reply(log).select("call_id", "run_id", "row_id", "attempt", "status", "text"))

    def sent() -> DataFrame:
        if outputs.exists(spark, sent_log):
            return spark.read.schema(SENT).parquet(sent_log)
        return spark.createDataFrame([], SENT)

    def states() -> DataFrame:
        latest = _last(sent()).select("call_id", *(F.col(c).alias(f"sent_{c}") for c in ("attempt", "status", "text")))
        both = logged.join(latest, "call_id", "left")
        newer = F.coalesce(F.col("sent_attempt") > F.col("attempt"), F.lit(False))
        return both.select("call_id", "run_id", "row_id", F.col("attempt").alias("logged"), *(
            F.when(newer, F.col(f"sent_{c}")).otherwise(F.col(c)).alias(c) for c in ("attempt", "status", "text")))

    done = sent().agg(F.max("round")).first()[0] or 0
    while True:
        due = states().where(retryable(F.col("status")) & (F.col("attempt") < max_attempts))
        due = due.select("call_id", (F.col("attempt") + 1).cast("int").alias("attempt"))
        if due.isEmpty():
            break
        done += 1
        send(due).select("call_id", "attempt", "status", "text", F.lit(done).alias("round")).write.mode("append").parquet(sent_log)
    status = F.col("status")
    good = F.coalesce(status == 200, F.lit(False))
    outcome = (F.when(good & F.col("text").isNotNull(), "ok").when(good, "bad_reply")
               .when(retryable(status), "exhausted").otherwise("permanent"))
    return states().select(
        "call_id", "run_id", "row_id", F.col("attempt").alias("attempts"), status.alias("final_status"),
        (F.col("attempt") - F.col("logged")).cast("int").alias("sent"), outcome.alias("outcome"),
        F.when(outcome == "ok", F.col("text")).alias("generated_response"))


def drive_retry_rounds(spark: SparkSession, root: str, sent_log: str | None = None) -> DataFrame:
    """Final states of all logged calls after retry rounds against the recorded
    replies of the service."""
    replies = read_table(spark, root, "completion_replies")
    return drive(read_table(spark, root, "completion_calls"), recorded_replies(replies), sent_log or scratch_path(spark, "sent-attempts"))


# Reference SQL (DuckDB dialect): final states by following each call's replies.
RETRIED_CALLS_SQL = """
WITH RECURSIVE good(body, text) AS (
  SELECT DISTINCT response_body, json_extract_string(response_body, '$.choices[0].text')
  FROM (SELECT response_body FROM completion_calls UNION SELECT response_body FROM completion_replies)
  WHERE CASE WHEN json_valid(response_body) THEN json_type(response_body, '$.choices[0].text') = 'VARCHAR' END
), last AS (
  SELECT DISTINCT call_id, run_id, row_id, attempt, status, response_body FROM completion_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY attempt DESC) = 1
), replies AS (SELECT DISTINCT call_id, attempt, status, response_body FROM completion_replies),
rounds AS (
  SELECT call_id, run_id, row_id, attempt AS logged, attempt, status, response_body FROM last
  UNION ALL
  SELECT r.call_id, run_id, row_id, logged, r.attempt + 1, p.status, p.response_body
  FROM rounds r LEFT JOIN replies p ON p.call_id = r.call_id AND p.attempt = r.attempt + 1
  WHERE (r.status IS NULL OR r.status = 429 OR r.status BETWEEN 500 AND 599) AND r.attempt < 4
)
SELECT call_id, run_id, row_id, attempt AS attempts, status AS final_status, attempt - logged AS sent,
       CASE WHEN status = 200 AND text IS NOT NULL THEN 'ok' WHEN status = 200 THEN 'bad_reply'
            WHEN status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 THEN 'exhausted'
            ELSE 'permanent' END AS outcome,
       CASE WHEN status = 200 THEN text END AS generated_response
FROM rounds LEFT JOIN good ON body = response_body
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY attempt DESC) = 1
"""

"""The log of completion-service calls: attempts, outcomes, best replies.

Log records arrive in arrival order, some late and some delivered twice
(exact copies share ``(call_id, attempt)``). Every function here is
order-free: duplicates are collapsed per ``(call_id, attempt)`` with a
partially aggregated ``dropDuplicates``, and "latest" is always decided by
values (attempt number, receive time, ids), never by log position. Picking
one record per key uses ``row_number() == 1``, which Spark plans with a
map-side ``WindowGroupLimit``, so a key with very many records still sends
one row per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.functions.replies import json_number_at, json_string_at, reply_text, request_prompt
from pairsmith.operators.dedup import first_per_key

ATTEMPT_KEY = ("call_id", "attempt")
# Final statuses a retry round sends again; null is a timeout.
RETRY_STATUSES = (429, 500, 502, 503)
MAX_ATTEMPTS = 4


def attempts(log: DataFrame) -> DataFrame:
    """One record per ``(call_id, attempt)``; repeated deliveries count once."""
    return log.dropDuplicates(list(ATTEMPT_KEY))


def with_reply(df: DataFrame) -> DataFrame:
    """Add ``text`` (a string ``choices[0].text`` or null) and ``ok``."""
    text = reply_text(F.col("response_body"))
    return df.withColumn("text", text).withColumn(
        "ok", F.coalesce((F.col("status") == 200) & F.col("text").isNotNull(), F.lit(False))
    )


def answered(log: DataFrame) -> DataFrame:
    """Each distinct attempt with its reply's ``text`` and ``ok``. Replies are
    parsed where they are read, so their bodies are never shuffled."""
    return attempts(with_reply(log).drop("response_body"))


def replies(log: DataFrame) -> DataFrame:
    """call_id, attempt, status, text and ok for each distinct attempt."""
    return answered(log).select("call_id", "attempt", "status", "text", "ok")


def latest_attempts(log: DataFrame) -> DataFrame:
    """The record with the highest attempt of each call."""
    return first_per_key(attempts(log), ["call_id"], [F.col("attempt").desc()])


def _desc(*names: str) -> list[Column]:
    return [F.col(n).desc_nulls_last() for n in names]


def best_replies(log: DataFrame) -> DataFrame:
    """Per ``(run_id, row_id)``, the good reply received last.

    Good means status 200 with a string ``choices[0].text``; ties on
    ``received_at`` go to the larger ``call_id``, then ``attempt``.
    """
    good = with_reply(log).drop("response_body").where("ok")
    return first_per_key(good, ["run_id", "row_id"], _desc("received_at", "call_id", "attempt"))


def latest_requests(log: DataFrame) -> DataFrame:
    """Per ``(run_id, row_id)``, the record sent last (ties by call_id,
    then attempt), with its request's ``prompt``."""
    sent = first_per_key(log.drop("response_body"), ["run_id", "row_id"], _desc("sent_at", "call_id", "attempt"))
    return sent.withColumn("prompt", request_prompt(F.col("request_body")))


def outcome_summary(log: DataFrame) -> DataFrame:
    """Per run: records, attempts, duplicates, calls, rows, successes,
    retried calls, timeouts and rate-limited attempts.

    One chain of aggregations -- attempts, then calls, then runs -- so the
    log is read once. A call is for one row, so distinct rows per run are
    counted at the call level.
    """
    per_attempt = with_reply(log).groupBy("run_id", "call_id", "attempt").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("row_id").alias("row_id"),
        F.first("status").alias("status"),
        F.first("ok").alias("ok"),
    )
    per_call = per_attempt.groupBy("run_id", "call_id").agg(
        F.first("row_id").alias("row_id"),
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("timeouts"),
        F.count(F.when(F.col("status") == 429, 1)).alias("rate_limited"),
        F.max("attempt").alias("last_attempt"),
        F.max_by("ok", "attempt").alias("last_ok"),
    )
    return (
        per_call.groupBy("run_id")
        .agg(
            F.sum("records").alias("n_records"),
            F.sum("attempts").alias("n_attempts"),
            F.count(F.lit(1)).alias("n_calls"),
            F.count_distinct("row_id").alias("n_rows"),
            F.count(F.when(F.col("last_ok"), 1)).alias("n_ok"),
            F.count(F.when(F.col("last_attempt") > 1, 1)).alias("n_retried"),
            F.sum("timeouts").alias("n_timeouts"),
            F.sum("rate_limited").alias("n_rate_limited"),
        )
        .select(
            "run_id", "n_records", "n_attempts",
            (F.col("n_records") - F.col("n_attempts")).alias("n_duplicates"),
            "n_calls", "n_rows", "n_ok", "n_retried", "n_timeouts", "n_rate_limited",
        )
    )


def latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 latency per (run_id, model) over distinct attempts.

    ``percentile_approx`` keeps a bounded sketch per group and returns a
    value that occurs in the group, with rank error at most ``1/accuracy``
    of the group size.
    """
    lat = F.col("latency_ms")
    return (
        attempts(log)
        .groupBy("run_id", "model")
        .agg(
            F.count(lat).alias("n"),
            F.percentile_approx(lat, [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "run_id", "model", "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def call_states(log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Each call's state after the rounds logged so far.

    outcome: ``ok`` (final 200 with text), ``bad_reply`` (200 without),
    ``permanent`` (another final status), ``exhausted`` (retryable, out of
    attempts) or ``pending`` (retryable; the next round sends it).
    """
    last = first_per_key(with_reply(log).drop("response_body", "request_body"), ["call_id"], [F.col("attempt").desc()])
    retryable = F.col("status").isNull() | F.col("status").isin(*RETRY_STATUSES)
    outcome = (
        F.when(F.col("ok"), F.lit("ok"))
        .when(F.col("status") == 200, F.lit("bad_reply"))
        .when(~retryable, F.lit("permanent"))
        .when(F.col("attempt") >= max_attempts, F.lit("exhausted"))
        .otherwise(F.lit("pending"))
    )
    return last.select(
        "call_id", "run_id", "row_id",
        F.col("attempt").alias("attempts"),
        F.col("status").alias("final_status"),
        outcome.alias("outcome"),
    )


def request_pairs(log: DataFrame) -> DataFrame:
    """call_id, attempt, prompt and completion of each good attempt."""
    good = attempts(with_reply(log).drop("response_body").where("ok"))
    return good.select(
        "call_id", "attempt", request_prompt(F.col("request_body")).alias("prompt"), F.col("text").alias("completion")
    )


def token_bill(log: DataFrame) -> DataFrame:
    """Per run: replies with status 200, their prompt and completion tokens, the
    tokens of replies that no output keeps, and the replies cut short.

    An output keeps the good reply received last for each of a run's rows. A
    reply without token numbers counts none.
    """
    body, status = F.col("response_body"), F.coalesce(F.col("status") == 200, F.lit(False))
    tokens = {f"{kind}_tokens": F.when(status, F.coalesce(json_number_at(body, f"$.usage.{kind}_tokens").cast("long"), F.lit(0))).otherwise(0)
              for kind in ("prompt", "completion")}
    cut = status & F.coalesce(json_string_at(body, "$.choices[0].finish_reason") == "length", F.lit(False))
    found = attempts(with_reply(log).withColumns({**tokens, "replied": status, "cut_short": cut}).drop("response_body", "request_body"))
    latest = Window.partitionBy("run_id", "row_id").orderBy(F.col("ok").desc(), *_desc("received_at", "call_id", "attempt"))
    kept = found.withColumn("kept", F.row_number().over(latest) == 1).withColumn("kept", F.col("kept") & F.col("ok"))
    spent = F.col("prompt_tokens") + F.col("completion_tokens")
    return kept.groupBy("run_id").agg(
        F.count_if("replied").alias("n_replies"), F.sum("prompt_tokens").alias("prompt_tokens"), F.sum("completion_tokens").alias("completion_tokens"),
        F.sum(F.when(F.col("kept"), 0).otherwise(spent)).alias("unused_tokens"), F.count_if("cut_short").alias("n_cut_short"))

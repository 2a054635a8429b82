"""Generation that pays for no response twice.

A response depends on its prompt alone, so one that a saved output or the call
log already holds is taken from there, and only the remaining prompts are sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.replies import json_number_at, json_string_at
from pairsmith.operators import calls, dedup, inference, prompts
from pairsmith.operators.backends import BackendSpec
from pairsmith.plans import upserts
from pairsmith.plans.storage import latest_version, next_version, save_and_reload
from pairsmith.sources.tables import read_table

RESPONSE = "generated_response"
LOG_TEMPLATE = "You are a careful assistant. Give a detailed answer to: {text}"


def texts_with_prompts(rows: DataFrame, template: str, column: str = "instruction") -> DataFrame:
    """row_id, text and prompt of the first row of each distinct text."""
    first = dedup.dedup_by_column(rows.select("row_id", column, *dedup.FILE_ORDER), column)
    return first.select("row_id", column, prompts.prompt_column(first, template, column).alias("prompt"))


def save_output(records: DataFrame, output: str) -> None:
    """Save a run output so that :func:`refresh_output` can replace it safely."""
    records.write.parquet(next_version(records.sparkSession, output))


def refresh_output(revision: DataFrame, output: str, template: str, backend: BackendSpec, column: str = "instruction") -> DataFrame:
    """Bring the saved output at ``output`` in line with a ``revision`` of its rows.

    Texts that it has keep their response, new ones get one from ``backend``, and
    those that are gone are dropped. The old output stays readable until the new
    one is finished. Returns the new output: row_id, text, prompt and response.
    """
    spark = revision.sparkSession
    wanted = texts_with_prompts(revision, template, column)
    saved = spark.read.parquet(latest_version(spark, output)).select(F.col(column).alias("__text"), RESPONSE)
    same = F.col(column).eqNullSafe(F.col("__text"))
    missing = save_and_reload(wanted.join(saved, same, "left_anti"), "new-texts")
    made = inference.generate(missing, backend, partitions=inference.task_count(missing))
    kept = wanted.join(saved, same).drop("__text")
    save_output(kept.unionByName(made), output)
    return spark.read.parquet(latest_version(spark, output))


def _is_request(body: Column, model: str, max_tokens: int, temperature: float) -> Column:
    """Whether a request asks ``model`` for a prompt with these settings and no others."""
    keys = F.array_sort(F.json_object_keys(body)) == F.array(*map(F.lit, ("max_tokens", "model", "prompt", "temperature")))
    return (keys & (json_string_at(body, "$.model") == model) & (json_number_at(body, "$.max_tokens") == max_tokens)
            & (json_number_at(body, "$.temperature") == temperature))


def answer_from_log(texts: DataFrame, log: DataFrame, replies: str, backend: BackendSpec, model: str,
                    max_tokens: int = 512, temperature: float = 0.7) -> DataFrame:
    """``texts`` (with ``prompt``) answered from the call ``log`` of any run, with the
    call_id of the answer, or else by ``backend`` with a null call_id.

    Of several answers the one received last counts. Each prompt without one is
    sent once, however many texts share it. New responses are kept in the table
    ``replies``, so a second run sends nothing.
    """
    spark = texts.sparkSession
    asked = log.where(_is_request(F.col("request_body"), model, max_tokens, temperature))
    good = calls.with_reply(asked).where("ok").select(
        json_string_at(F.col("request_body"), "$.prompt").alias("prompt"), F.col("text").alias("answer"), "received_at", "call_id", "attempt")
    latest = [F.col(c).desc_nulls_last() for c in ("received_at", "call_id", "attempt")]
    answers = dedup.first_per_key(good, ["prompt"], latest).select("prompt", "answer", "call_id")
    matched = save_and_reload(texts.join(answers, "prompt", "left"), "logged-answers")
    missing = matched.where("call_id is null").select("prompt").distinct()
    if upserts.exists(spark, replies):
        missing = missing.join(upserts.read(spark, replies), "prompt", "left_anti")
    missing = save_and_reload(missing, "unanswered-prompts")
    made = inference.generate(missing, backend, key=["prompt"], partitions=inference.task_count(missing))
    upserts.upsert(spark, replies, made.withColumn("made_at", F.current_timestamp()), ["prompt"], ["made_at"])
    own = upserts.read(spark, replies).select("prompt", RESPONSE)
    return matched.join(own, "prompt", "left").select(*texts.columns, F.coalesce("answer", RESPONSE).alias(RESPONSE), "call_id")


def generate_from_log(spark: SparkSession, root: str, replies: str | None = None, backend: BackendSpec = BackendSpec("digest", {}),
                      model: str = "acme-completions-1") -> DataFrame:
    """Every distinct text of the snapshot answered from the call log, and by
    ``backend`` where no run has asked yet."""
    texts = texts_with_prompts(read_table(spark, root, "source_rows"), LOG_TEMPLATE)
    return answer_from_log(texts, read_table(spark, root, "completion_calls"), replies or upserts.new_table(spark, "replies"), backend, model)


# Reference SQL (DuckDB dialect): texts answered from the log or by the stand-in model.
ANSWERED_TEXTS_SQL = """
WITH texts AS (
  SELECT row_id, instruction, 'You are a careful assistant. Give a detailed answer to: ' || coalesce(instruction, 'None') AS prompt
  FROM source_rows QUALIFY row_number() OVER (PARTITION BY instruction ORDER BY dataset, shard, line_no, row_id) = 1
), answers AS (
  SELECT json_extract_string(request_body, '$.prompt') AS prompt, json_extract_string(response_body, '$.choices[0].text') AS answer, call_id
  FROM completion_calls
  WHERE status = 200 AND CASE WHEN json_valid(response_body) THEN json_type(response_body, '$.choices[0].text') = 'VARCHAR' END
    AND list_sort(json_keys(request_body)) = ['max_tokens', 'model', 'prompt', 'temperature']
    AND json_extract_string(request_body, '$.model') = 'acme-completions-1'
    AND json_extract(request_body, '$.max_tokens')::DOUBLE = 512 AND json_extract(request_body, '$.temperature')::DOUBLE = 0.7
  QUALIFY row_number() OVER (PARTITION BY prompt ORDER BY received_at DESC NULLS LAST, call_id DESC, attempt DESC) = 1
)
SELECT row_id, instruction, prompt, coalesce(answer, 'r-' || md5(prompt)) AS generated_response, call_id
FROM texts LEFT JOIN answers USING (prompt)
"""

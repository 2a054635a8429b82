"""Named inference jobs: one response per snapshot row, per backend.

Each job renders ``'Generate a response for: ' + instruction`` for every
row of the snapshot, runs a backend on the executors and saves the result
once under the session's shared folder, returning a scan of the saved rows:
responses are never computed twice, whatever the caller does with the
result. These jobs run the backends in dry-run mode (the model is replaced
by a digest of the prompt), which exercises the full data path and gives an
exact, checkable output; pass ``dry_run=False`` and a ``model_name`` to run
a real model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.text import seed_of_key
from pairsmith.operators import http, inference, prompts
from pairsmith.operators.backends import BackendSpec
from pairsmith.plans.storage import save_and_reload
from pairsmith.sources.tables import read_table

RUN_TEMPLATE = "Generate a response for: {text}"
TEXT_COLUMN = "instruction"
MODEL = "acme-7b-instruct"


def prompted_rows(spark: SparkSession, root: str) -> DataFrame:
    """row_id and the rendered run prompt of every snapshot row."""
    df = read_table(spark, root, "source_rows").select("row_id", TEXT_COLUMN)
    return df.select("row_id", prompts.prompt_column(df, RUN_TEMPLATE, TEXT_COLUMN).alias("prompt"))


def _run(spark: SparkSession, root: str, backend: str, options: dict) -> DataFrame:
    spec = BackendSpec(backend, {"model_name": MODEL, **options})
    rows = prompted_rows(spark, root)
    out = inference.generate(rows, spec, partitions=inference.task_count(rows))
    return save_and_reload(out.select("row_id", "prompt", "generated_response"), "responses")


def generate(spark: SparkSession, root: str, dry_run: bool = True) -> DataFrame:
    """Responses from the stand-in model: ``'r-' + md5(prompt)``."""
    return _run(spark, root, "digest", {"dry_run": dry_run})


def generate_minibatch(spark: SparkSession, root: str, batch_size: int = 4, dry_run: bool = True) -> DataFrame:
    """Transformers backend in mini-batches; the text repeats the prompt."""
    return _run(spark, root, "hf_transformers", {"batch_size": batch_size, "dry_run": dry_run})


def generate_bulk(spark: SparkSession, root: str, dry_run: bool = True) -> DataFrame:
    """vLLM backend, one call per batch; completion text only."""
    return _run(spark, root, "vllm", {"dry_run": dry_run})


def generate_rowwise(spark: SparkSession, root: str, dry_run: bool = True) -> DataFrame:
    """Unsloth backend, one prompt at a time; whole decoded sequence."""
    return _run(spark, root, "unsloth", {"dry_run": dry_run})


def generate_seeded(spark: SparkSession, root: str, seed: int = 42, dry_run: bool = True) -> DataFrame:
    """Each row gets its own seed from the run seed and its row_id, passed
    with the prompt, so a rerun gives the same responses on any layout."""
    rows = prompted_rows(spark, root).withColumn("row_seed", seed_of_key(seed, F.col("row_id")))
    spec = BackendSpec("digest", {"model_name": MODEL, "dry_run": dry_run})
    out = inference.generate(rows, spec, seed="row_seed", partitions=inference.task_count(rows))
    return save_and_reload(out.select("row_id", "row_seed", "prompt", "generated_response"), "responses")


def generate_http(spark: SparkSession, root: str, endpoint: str = "https://completions.invalid",
                  transport: http.Transport | None = None, model: str = "acme-completions-1") -> DataFrame:
    """One completion request per row. Without a transport, the stand-in
    transport answers locally; pass ``UrllibTransport()`` for a real service."""
    spec = http.HttpSpec(endpoint=endpoint, transport=transport or http.StandInTransport())
    rows = prompted_rows(spark, root)
    out = http.generate_http(rows, spec, model, partitions=inference.task_count(rows))
    return save_and_reload(out.select("row_id", "prompt", "generated_response"), "responses")


# Reference SQL (DuckDB dialect) for the dry-run outputs above.

STAND_IN_RESPONSES_SQL = """
SELECT row_id, 'Generate a response for: ' || coalesce(instruction, 'None') AS prompt,
       'r-' || md5('Generate a response for: ' || coalesce(instruction, 'None')) AS generated_response
FROM source_rows
"""

ECHOED_STAND_IN_RESPONSES_SQL = """
SELECT row_id, 'Generate a response for: ' || coalesce(instruction, 'None') AS prompt,
       'Generate a response for: ' || coalesce(instruction, 'None')
       || 'r-' || md5('Generate a response for: ' || coalesce(instruction, 'None')) AS generated_response
FROM source_rows
"""

SEEDED_STAND_IN_RESPONSES_SQL = """
WITH s AS (
  SELECT row_id, 'Generate a response for: ' || coalesce(instruction, 'None') AS prompt,
         CAST(('0x' || substr(md5('42:' || row_id), 1, 16))::UBIGINT AS DECIMAL(20, 0)) AS row_seed
  FROM source_rows
)
SELECT row_id, row_seed, prompt, 'r-' || md5(prompt || ':' || CAST(row_seed AS VARCHAR)) AS generated_response
FROM s
"""

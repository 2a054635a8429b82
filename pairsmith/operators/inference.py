"""Batch inference as a Spark operator.

Rows stay on the executors: ``mapInArrow`` streams each partition to Python
as Arrow record batches, the task builds its backend on the first batch,
calls it on slices of the backend's batch size, appends the response column
to the batch unchanged otherwise, and releases the backend in ``finally``.
Arrow keeps every pass-through column bit-exact (no pandas conversion of
integers with nulls). A backend that returns the wrong number of responses
fails the task with the offending row keys.

Inference is the costly step, and Spark recomputes a plan for every action.
Callers that use the result more than once should save it first -- see
:func:`pairsmith.plans.storage.scratch_path` and the run functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairsmith.functions.shipping import ship_package
from pairsmith.operators.backends import BackendSpec

RESPONSE = "generated_response"
ROWS_PER_TASK = 5_000


def task_count(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Inference tasks for ``df``: one for each ``rows_per_task`` rows, so that a
    failed task repeats a bounded number of model calls, and one for each task
    slot at least."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def _apply(batches: Iterator[pa.RecordBatch], spec: BackendSpec, prompt: str, seed: str | None,
           key: Sequence[str], out: str) -> Iterator[pa.RecordBatch]:
    backend = None
    try:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if backend is None:
                backend = spec.build()
                backend.load()
            prompts = batch.column(prompt).to_pylist()
            seeds = batch.column(seed).to_pylist() if seed else None
            size = max(1, backend.batch_size)
            responses: list[str] = []
            for start in range(0, len(prompts), size):
                part = prompts[start:start + size]
                got = backend.generate(part, seeds[start:start + size] if seeds else None)
                if len(got) != len(part):
                    keys = [batch.column(k).to_pylist()[start:start + size] for k in key]
                    raise RuntimeError(
                        f"backend returned {len(got)} responses for {len(part)} prompts; rows {list(zip(*keys))}"
                    )
                responses.extend(got)
            if any(r is None for r in responses):
                bad = [batch.column(key[0])[i].as_py() for i, r in enumerate(responses) if r is None]
                raise RuntimeError(f"backend returned no text for rows {bad}")
            yield batch.append_column(out, pa.array(responses, type=pa.string()))
    finally:
        if backend is not None:
            backend.unload()


def generate(
    df: DataFrame,
    spec: BackendSpec,
    prompt: str = "prompt",
    out: str = RESPONSE,
    seed: str | None = None,
    key: Sequence[str] = ("row_id",),
    partitions: int | None = None,
) -> DataFrame:
    """Append ``out``: one backend response per row of ``df``.

    Exactly one backend call is made per input row. ``partitions``, when
    given, hash-partitions rows on ``key`` first, which spreads work evenly
    over that many tasks (one model load each) and is repeatable on retry.
    Filter and project before this step: Spark cannot push either through
    the Python map.
    """
    ship_package(df.sparkSession)
    if out in df.columns:
        df = df.drop(out)
    if partitions:
        df = df.repartition(int(partitions), *[F.col(k) for k in key])
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.StringType(), True)])
    key = list(key)

    def run(batches):
        return _apply(batches, spec, prompt, seed, key, out)

    return df.mapInArrow(run, schema)

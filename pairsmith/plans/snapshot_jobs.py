"""Named jobs over a staged dataset snapshot (the ``source_rows`` table).

Each job takes a Spark session and the folder holding the tables, and
returns a lazy DataFrame. Parameters default to the shipped run presets:
source cap 1,000 rows (seed 42), run sample 100 rows (seed 42), text column
``instruction``, template ``{text}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions import templates
from pairsmith.functions.text import text_of
from pairsmith.operators import dedup, ordering, profiles, prompts, sampling
from pairsmith.sources import snapshot
from pairsmith.sources.tables import read_table

SNAPSHOT = "source_rows"
TEMPLATES = "prompt_templates"
TEXT_COLUMN = "instruction"
# Prompt template of the default generation preset.
RUN_TEMPLATE = "Generate a response for: {text}"
SOURCE_CAP = 1000
RUN_SAMPLE = 100
SEED = 42


def rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOT)


def template_text(spark: SparkSession, root: str, template_id: int | None) -> str:
    """The template with ``template_id``, or ``{text}`` when none is given."""
    if template_id is None:
        return prompts.DEFAULT_TEMPLATE
    found = (
        read_table(spark, root, TEMPLATES)
        .where(F.col("template_id") == F.lit(int(template_id)))
        .select("template")
        .limit(1)
        .collect()
    )
    if not found:
        raise ValueError(f"no prompt template with template_id {template_id}")
    return found[0]["template"]


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with its stored schema, nulls and NaN kept."""
    return rows(spark, root)


def scan_dataset_split(spark: SparkSession, root: str) -> DataFrame:
    """Every split present, read from the snapshot staged in split folders.

    The splits are selected by one predicate on the partition columns, so
    the scan opens exactly the listed splits' files, once each -- the same
    rows as reading each split on its own and stacking the results, without
    a plan branch per split. Equal to the whole snapshot as a bag of rows.
    """
    from pairsmith.plans.storage import scratch_path

    df = rows(spark, root)
    staged = scratch_path(spark, "staged-snapshot")
    snapshot.stage_snapshot(df, staged)
    splits = [tuple(r) for r in df.select("dataset", "subset", "split").distinct().collect()]
    return snapshot.read_staged_splits(spark, staged, df.schema, splits)


def stage_snapshot(spark: SparkSession, root: str, path: str | None = None,
                   rows_per_file: int = snapshot.ROWS_PER_FILE) -> DataFrame:
    """The whole snapshot staged in files of bounded size for each split, under
    ``path`` or a fresh folder; returns each row's file and place in it."""
    from pairsmith.plans.storage import scratch_path

    df = rows(spark, root)
    path = path or scratch_path(spark, "staged-snapshot")
    snapshot.stage_snapshot(df, path, rows_per_file)
    return snapshot.staged_positions(spark, path, df.schema)


def text_as_string(spark: SparkSession, root: str, column: str = TEXT_COLUMN) -> DataFrame:
    """row_id and the text column rendered as text (null as ``None``)."""
    df = rows(spark, root)
    return df.select("row_id", text_of(df, column).alias("text"))


def build_prompts(spark: SparkSession, root: str, template_id: int | None = None,
                  column: str = TEXT_COLUMN) -> DataFrame:
    """row_id and the prompt: the template filled with each row's text."""
    df = rows(spark, root)
    template = template_text(spark, root, template_id)
    return df.select("row_id", prompts.prompt_column(df, template, column).alias("prompt"))


def _run_prompt(df: DataFrame):
    return prompts.prompt_column(df, RUN_TEMPLATE, TEXT_COLUMN)


def attach_responses(spark: SparkSession, root: str) -> DataFrame:
    """Source columns, then the stand-in response, then the prompt."""
    from pairsmith.functions.text import md5_hex

    df = rows(spark, root)
    prompt = _run_prompt(df)
    return prompts.attach_responses(df, F.concat(F.lit("r-"), md5_hex(prompt)), prompt)


def dedup_by_column(spark: SparkSession, root: str, column: str = TEXT_COLUMN) -> DataFrame:
    """First row in file order per exact text value."""
    return dedup.dedup_by_column(rows(spark, root), column)


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """First row in file order per group of rows equal in all data columns."""
    return dedup.dedup_rows(rows(spark, root))


def cap_source_rows(spark: SparkSession, root: str, n: int | None = SOURCE_CAP) -> DataFrame:
    """Exactly ``n`` uniformly drawn rows, seed 42."""
    return sampling.sample_exact(rows(spark, root), n, seed=SEED)


def sample_exact(spark: SparkSession, root: str, n: int | None = RUN_SAMPLE, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` uniformly drawn rows for ``seed``."""
    return sampling.sample_exact(rows(spark, root), n, seed=seed)


def cap_then_sample(spark: SparkSession, root: str, m: int | None = SOURCE_CAP, n: int | None = RUN_SAMPLE,
                    seed: int = SEED) -> DataFrame:
    """The source cap (seed 42) followed by the run's sample (its own seed)."""
    capped = sampling.sample_exact(rows(spark, root), m, seed=SEED)
    return sampling.sample_exact(capped, n, seed=seed)


def sample_then_dedup(spark: SparkSession, root: str, n: int | None = RUN_SAMPLE, seed: int = SEED,
                      column: str = TEXT_COLUMN) -> DataFrame:
    """Sample first, then keep the first drawn row per text value."""
    drawn = sampling.sample_exact(rows(spark, root), n, seed=seed)
    return dedup.dedup_by_column(drawn, column)


def row_position(spark: SparkSession, root: str) -> DataFrame:
    """row_id and its 0-based rank in file order over the whole table."""
    df = rows(spark, root).select("row_id", *dedup.FILE_ORDER)
    return ordering.dense_position(df, list(dedup.FILE_ORDER) + ["row_id"]).select("row_id", "position")


def dedup_then_prompt(spark: SparkSession, root: str, template_id: int | None = None) -> DataFrame:
    """Dedup the whole snapshot on its text, then render every kept prompt."""
    df = rows(spark, root)
    template = template_text(spark, root, template_id)
    kept = dedup.dedup_by_column(df.select("row_id", *dedup.FILE_ORDER, TEXT_COLUMN), TEXT_COLUMN)
    return kept.select("row_id", "dataset", prompts.prompt_column(kept, template, TEXT_COLUMN).alias("prompt"))


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct texts, shards and time range per dataset split."""
    return profiles.split_sizes(rows(spark, root), TEXT_COLUMN)


def null_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose text is null, empty, blank or a missing-value token."""
    return profiles.null_text_report(rows(spark, root), TEXT_COLUMN)


def prompt_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rendered prompt lengths per dataset."""
    df = rows(spark, root)
    return profiles.length_profile(df, _run_prompt(df))


def duplicate_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated text with its copies and first occurrence."""
    return profiles.duplicate_text_report(rows(spark, root), TEXT_COLUMN)


def dedup_ratio_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and dropped by exact dedup within each dataset."""
    return profiles.dedup_ratio(rows(spark, root), TEXT_COLUMN)


def top_repeated_texts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most repeated texts and their share of all rows."""
    return profiles.top_repeated(rows(spark, root), k, TEXT_COLUMN)


def template_check(spark: SparkSession, root: str, sample_text: str = "abc") -> DataFrame:
    """Validity, field count and a sample rendering of every template."""
    return templates.check_templates(read_table(spark, root, TEMPLATES), sample_text)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names.

SNAPSHOT_ROWS_SQL = "SELECT * FROM source_rows"

RENDERED_TEXT_SQL = "SELECT row_id, coalesce(instruction, 'None') AS text FROM source_rows"

DEFAULT_PROMPTS_SQL = "SELECT row_id, coalesce(instruction, 'None') AS prompt FROM source_rows"

ROWS_WITH_STAND_IN_RESPONSES_SQL = """
SELECT *,
       'r-' || md5('Generate a response for: ' || coalesce(instruction, 'None')) AS generated_response,
       'Generate a response for: ' || coalesce(instruction, 'None') AS prompt
FROM source_rows
"""

FIRST_ROW_PER_TEXT_SQL = """
SELECT * FROM source_rows
QUALIFY row_number() OVER (PARTITION BY instruction ORDER BY dataset, shard, line_no, row_id) = 1
"""

FIRST_ROW_PER_RECORD_SQL = """
SELECT * FROM source_rows
QUALIFY row_number() OVER (
  PARTITION BY dataset, subset, split, instruction, input, output, category, lang, added_at, tags, meta, score
  ORDER BY dataset, shard, line_no, row_id) = 1
"""

FILE_ORDER_POSITION_SQL = """
SELECT row_id, row_number() OVER (ORDER BY dataset, shard, line_no, row_id) - 1 AS position
FROM source_rows
"""

PROMPTS_OF_FIRST_ROWS_SQL = """
SELECT row_id, dataset, coalesce(instruction, 'None') AS prompt FROM source_rows
QUALIFY row_number() OVER (PARTITION BY instruction ORDER BY dataset, shard, line_no, row_id) = 1
"""

STAGED_PLACES_SQL = """
SELECT row_id, dataset, subset, split, place // 5000 AS file_no, place % 5000 AS position
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, subset, split ORDER BY shard, line_no, row_id) - 1 AS place
      FROM source_rows)
"""

SPLIT_SIZES_SQL = """
SELECT dataset, subset, split, count(*) AS n_rows,
       count(DISTINCT instruction) + max(CASE WHEN instruction IS NULL THEN 1 ELSE 0 END) AS n_texts,
       count(DISTINCT shard) AS n_shards, min(added_at) AS first_added, max(added_at) AS last_added
FROM source_rows GROUP BY dataset, subset, split
"""

PLACEHOLDER_TEXTS_SQL = """
SELECT row_id, dataset,
       CASE WHEN instruction IS NULL THEN 'null'
            WHEN instruction = '' THEN 'empty'
            WHEN regexp_full_match(instruction, '[ \t\r\n]+') THEN 'blank'
            ELSE 'token' END AS kind
FROM source_rows
WHERE instruction IS NULL OR instruction = '' OR regexp_full_match(instruction, '[ \t\r\n]+')
   OR instruction IN ('NA', 'null', 'None', 'N/A', 'nan', '#N/A')
"""

PROMPT_LENGTHS_SQL = """
WITH p AS (
  SELECT dataset, length('Generate a response for: ' || coalesce(instruction, 'None')) AS n FROM source_rows
)
SELECT dataset, count(*) AS n_rows, min(n) AS min_chars, max(n) AS max_chars, avg(n) AS mean_chars,
       sum(n)::BIGINT AS total_chars, count(*) FILTER (WHERE n > 8000) AS n_over_8000
FROM p GROUP BY dataset
"""

REPEATED_TEXTS_SQL = """
SELECT instruction, count(*) AS n_rows, count(DISTINCT dataset) AS n_datasets,
       first(row_id ORDER BY dataset, shard, line_no, row_id) AS first_row_id, count(*) - 1 AS dropped
FROM source_rows GROUP BY instruction HAVING count(*) >= 2
"""

KEPT_PER_DATASET_SQL = """
WITH g AS (SELECT dataset, instruction, count(*) AS n FROM source_rows GROUP BY dataset, instruction)
SELECT dataset, sum(n)::BIGINT AS n_rows, count(*) AS n_kept, sum(n)::BIGINT - count(*) AS n_dropped,
       count(*) / sum(n) AS kept_ratio
FROM g GROUP BY dataset
"""

MOST_REPEATED_TEXTS_SQL = """
WITH c AS (
  SELECT instruction, count(*) AS n_rows FROM source_rows WHERE instruction IS NOT NULL GROUP BY instruction
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, instruction) AS INTEGER) AS rank, instruction, n_rows,
       n_rows / (SELECT count(*) FROM source_rows) AS share
FROM c ORDER BY n_rows DESC, instruction LIMIT 20
"""


def approx_distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct texts per dataset, from a HyperLogLog sketch."""
    from pairsmith.operators import sketches

    return sketches.approx_distinct(rows(spark, root), TEXT_COLUMN)


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of instruction plus input length per dataset."""
    from pairsmith.operators import sketches

    return sketches.approx_length_quantiles(rows(spark, root), (TEXT_COLUMN, "input"))


def approx_heavy_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts frequent enough to skew dedup and inference partitions."""
    from pairsmith.operators import sketches

    return sketches.heavy_hitters(rows(spark, root), TEXT_COLUMN)

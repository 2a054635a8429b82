"""Whether prompts fit their model: token counts before a run spends anything.

Every row of each valid hub spec's split is rendered with the spec's template and
counted with the joins of the spec's model, all specs in one pass over the
snapshot. Specs, templates and model cards are small configuration tables.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.merges import token_count
from pairsmith.operators import prompts
from pairsmith.plans.run_jobs import valid_specs
from pairsmith.plans.spec import RunSpec
from pairsmith.sources.snapshot import DEFAULT_SPLIT
from pairsmith.sources.tables import read_table

DEFAULT_MAX_NEW_TOKENS = 512
BUDGET = ("run_id long, dataset_name string, subset_name string, split_name string, model_name string, "
          "max_new_tokens int, context_length int")


def _budgets(spark: SparkSession, root: str, specs: list[RunSpec]) -> tuple[DataFrame, dict[str, list[str]]]:
    """What each run loads and how many tokens it has, and the joins of all models."""
    cards = {r.model_name: r for r in read_table(spark, root, "model_cards").collect()}
    rows = [(s.run_id, s.dataset_name, s.subset, s.split or DEFAULT_SPLIT, s.model_name,
             DEFAULT_MAX_NEW_TOKENS if s.max_new_tokens is None else s.max_new_tokens,
             cards[s.model_name].context_length if s.model_name in cards else None) for s in specs]
    return spark.createDataFrame(rows, BUDGET), {name: card.merges for name, card in cards.items()}


def context_overflow_check(spark: SparkSession, root: str) -> DataFrame:
    """Every prompt of every valid hub spec with its tokens, and whether they and
    the new tokens exceed the model's context. Models without a card give nulls."""
    specs = valid_specs(spark, root, "huggingface")
    budgets, merges = _budgets(spark, root, specs)
    rows = read_table(spark, root, "source_rows")
    same = ((F.col("dataset") == F.col("dataset_name")) & F.col("subset").eqNullSafe(F.col("subset_name"))
            & (F.col("split") == F.col("split_name")))
    alike = defaultdict(list)
    for s in specs:
        alike[s.template, s.text].append(s.run_id)
    prompt = F.lit(None).cast("string")
    for (template, text), ids in alike.items():
        prompt = F.when(F.col("run_id").isin(ids), prompts.prompt_column(rows, template, text)).otherwise(prompt)
    tokens = token_count(F.col("prompt"), F.col("model_name"), merges)
    counted = rows.join(F.broadcast(budgets), same).select("run_id", "row_id", "model_name", "max_new_tokens", "context_length", prompt.alias("prompt"))
    return counted.withColumn("prompt_tokens", tokens).select(
        "run_id", "row_id", "prompt_tokens", "max_new_tokens", "context_length",
        (F.col("prompt_tokens") + F.col("max_new_tokens") > F.col("context_length")).alias("overflow"))


def split_token_budget(spark: SparkSession, root: str) -> DataFrame:
    """For every valid hub spec, how many prompts of its split fit the model's
    context together with the new tokens."""
    budgets, merges = _budgets(spark, root, valid_specs(spark, root, "huggingface"))
    per_run = context_overflow_check(spark, root).groupBy("run_id").agg(
        F.count("*").alias("prompts"), F.count(F.when(~F.col("overflow"), 1)).alias("fit"),
        F.sum("prompt_tokens").alias("tokens"), F.max("prompt_tokens").alias("longest"))
    known = F.col("context_length").isNotNull()
    return budgets.join(per_run, "run_id", "left").select(
        "run_id", "dataset_name", F.col("subset_name").alias("subset"), F.col("split_name").alias("split"), "model_name",
        F.coalesce("prompts", F.lit(0)).cast("long").alias("n_prompts"), F.when(known, F.coalesce("fit", F.lit(0))).cast("long").alias("n_fit"),
        F.when(known, F.coalesce("tokens", F.lit(0))).cast("long").alias("prompt_tokens"), "longest")

"""Prompt columns: the rendered text, the filled template, attached outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from pairsmith.functions import templates
from pairsmith.functions.text import NULL_TEXT, text_of

DEFAULT_TEMPLATE = "{text}"
RESPONSE = "generated_response"
PROMPT = "prompt"


def text_as_string(df: DataFrame, column: str, name: str = "text", null_text: str = NULL_TEXT) -> DataFrame:
    """Add ``name`` holding ``column`` rendered as text.

    ``column`` is matched case-sensitively; an absent column is a
    ``ValueError`` naming ``text_column`` and listing the columns, raised
    while the plan is built, before any job runs.
    """
    return df.withColumn(name, text_of(df, column, null_text))


def prompt_column(df: DataFrame, template: str = DEFAULT_TEMPLATE, text_column: str = "text",
                  null_text: str = NULL_TEXT) -> Column:
    """The prompt expression: ``template`` filled with the row's text."""
    return templates.render(template, text_of(df, text_column, null_text))


def build_prompts(df: DataFrame, template: str = DEFAULT_TEMPLATE, text_column: str = "text",
                  name: str = PROMPT, null_text: str = NULL_TEXT) -> DataFrame:
    """Add (or replace in place) ``name`` with the rendered prompt.

    The template is validated before the plan is built; a template with a
    field other than ``text``, a positional field or a lone brace raises
    ``TemplateError``. The prompt is never null.
    """
    check_output_names(df, [name])
    return df.withColumn(name, prompt_column(df, template, text_column, null_text))


def check_output_names(df: DataFrame, names: list[str]) -> None:
    """Reject source columns that differ from an output name only in case.

    Spark resolves names case-insensitively, so ``Prompt`` would be silently
    replaced by ``prompt``; an exact match is replaced on purpose.
    """
    for name in names:
        for col in df.columns:
            if col != name and col.lower() == name.lower():
                raise ValueError(f"source column '{col}' clashes with output column '{name}'")


def attach_responses(df: DataFrame, responses: Column, prompts: Column,
                     response_name: str = RESPONSE, prompt_name: str = PROMPT) -> DataFrame:
    """Source columns in order, then ``response_name``, then ``prompt_name``.

    A source column named exactly like an output is replaced in place, as
    assigning a column in a data frame does.
    """
    check_output_names(df, [response_name, prompt_name])
    return df.withColumns({response_name: responses}).withColumns({prompt_name: prompts})

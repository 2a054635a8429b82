"""JSON bodies of completion requests and replies, as column expressions.

Bodies are parsed with Spark's variant type (``try_parse_json``): a body
that is cut off, HTML or otherwise not JSON parses to null instead of
failing the job, and a field counts only when its JSON type is a string,
so ``{"text": 5}`` is not mistaken for the text ``"5"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string_at(body: Column, path: str) -> Column:
    """The string at JSON ``path`` of ``body``, or null when the body is not
    JSON or the value there is missing, null or not a string. Escapes are
    decoded, so escaped and raw Unicode give the same value."""
    parsed = F.try_parse_json(body)
    at = F.try_variant_get(parsed, path, "string")
    kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    return F.when(kind == F.lit("STRING"), at)


def json_number_at(body: Column, path: str) -> Column:
    """The number at JSON ``path`` of ``body`` as a double, or null when the body
    is not JSON or the value there is missing or not a number."""
    parsed = F.try_parse_json(body)
    kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.try_variant_get(parsed, path, "double"))


def reply_text(body: Column) -> Column:
    """``choices[0].text`` of a completion reply when it is a string, else null."""
    return json_string_at(body, "$.choices[0].text")


def request_prompt(body: Column) -> Column:
    """The ``prompt`` field of a completion request body."""
    return json_string_at(body, "$.prompt")


def request_body(model: str | Column, prompt: Column, max_tokens: int = 512, temperature: float = 0.7) -> Column:
    """JSON request body ``{model, prompt, max_tokens, temperature}``.

    No ``top_p`` is sent, matching the completion service's request shape.
    """
    return F.to_json(
        F.struct(
            (model if isinstance(model, Column) else F.lit(model)).alias("model"),
            prompt.alias("prompt"),
            F.lit(int(max_tokens)).alias("max_tokens"),
            F.lit(float(temperature)).alias("temperature"),
        )
    )


def good_reply(status: Column, body: Column) -> Column:
    """A reply that counts: HTTP 200 with a string ``choices[0].text``."""
    return F.coalesce((status == 200) & reply_text(body).isNotNull(), F.lit(False))

"""Render values as prompt text, and related per-row text measures.

Prompts are built from one column of a table, whatever its type. Strings pass
unchanged (no trimming, case or Unicode change); the other types follow
Python's ``str`` where Spark can express it with built-in functions, so the
rendering stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text a null value renders as: Python's str(None).
NULL_TEXT = "None"

# Values that stand for "no value" in uploaded text files, compared exactly.
MISSING_TOKENS = ("NA", "null", "None", "N/A", "nan", "#N/A")


def require_column(df: DataFrame, column: str, parameter: str = "text_column") -> None:
    """Fail before any job when ``column`` is not a column of ``df``.

    The match is case-sensitive, unlike Spark's resolver, so ``Instruction``
    does not stand in for ``instruction``.
    """
    if column not in df.columns:
        raise ValueError(
            f"{parameter} names the column {column!r}, but the rows have {', '.join(df.columns)}"
        )


def render_text(column: Column, data_type: T.DataType, null_text: str = NULL_TEXT) -> Column:
    """Render ``column`` of type ``data_type`` as a never-null string.

    Strings are unchanged, integers are decimal, booleans are ``True`` /
    ``False`` and floats use ``nan`` / ``inf`` for their special values, as
    Python prints them. Other types use Spark's cast to string.
    """
    if isinstance(data_type, T.StringType):
        rendered = column
    elif isinstance(data_type, T.BooleanType):
        rendered = F.when(column, F.lit("True")).when(~column, F.lit("False"))
    elif isinstance(data_type, (T.FloatType, T.DoubleType)):
        rendered = (
            F.when(F.isnan(column), F.lit("nan"))
            .when(column == float("inf"), F.lit("inf"))
            .when(column == float("-inf"), F.lit("-inf"))
            .otherwise(column.cast("string"))
        )
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        rendered = F.to_json(column)
    else:
        rendered = column.cast("string")
    return F.coalesce(rendered, F.lit(null_text))


def text_of(df: DataFrame, column: str, null_text: str = NULL_TEXT) -> Column:
    """The rendered text of ``df[column]``, after a case-sensitive check."""
    require_column(df, column)
    return render_text(F.col(f"`{column}`"), df.schema[column].dataType, null_text)


def code_points(column: Column) -> Column:
    """Length in Unicode code points (Spark counts characters that way)."""
    return F.char_length(column)


def md5_hex(column: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a string column."""
    return F.md5(column.cast("binary"))


def seed_of_key(seed: int, key: Column) -> Column:
    """A per-row seed: the first 8 bytes of MD5('<seed>:<key>') as an
    unsigned big-endian integer, typed ``decimal(20,0)``.

    The seed depends only on the run seed and the row key, so it is the same
    whichever task or batch the row lands in.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(20,0)")

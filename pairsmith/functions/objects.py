"""JSON objects with varying keys as comparable lists of entries."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package

ENTRIES = "array<struct<key: string, value: string>>"


class _Number(str):
    """A number as it was written."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _text(value: object) -> str:
    """A value as text: strings as they are, others as compact JSON with sorted keys."""
    return value if isinstance(value, str) else _json(value)


def _json(value: object) -> str:
    if isinstance(value, _Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json(v)}" for k, v in sorted(value.items())) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def entries_of(line: str | None) -> list[dict[str, str]] | None:
    """The keys of the JSON object in ``line`` with their values as text, sorted by
    key; None if the line is anything else. Keys without a value (null) are left
    out, and of a key given twice the last value counts."""
    try:
        found = json.loads(line or "", parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    entries = sorted((k, _text(v)) for k, v in found.items() if v is not None)
    # Half of a surrogate pair is no text; it is read as a question mark.
    return [{"key": k.encode("utf-8", "replace").decode(), "value": v.encode("utf-8", "replace").decode()} for k, v in entries]


def object_entries(line: Column) -> Column:
    """:func:`entries_of` for a text column, as an array that compares and groups
    like any value."""
    ship_package(SparkSession.active())

    @F.arrow_udf(ENTRIES)
    def parse(lines: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
        return pa.array([entries_of(line) for line in lines.to_pylist()], kind)

    return parse(line)

"""Prompt templates: Python format strings with one field named ``text``.

A template is checked and split once, on the driver, with the standard
library's ``string.Formatter().parse``. Literal parts become Spark literals
and each ``{text...}`` field becomes a column expression, so Catalyst folds
the literals and the rendering runs in generated code. Fields Spark cannot
express exactly (``!r`` / ``!a`` conversions, attribute access, nested
specs) are filled by Python's own ``str.format`` in an Arrow-batched UDF.

Semantics follow ``template.format(text=value)``: ``{{`` and ``}}`` are
literal braces, the field may repeat or be absent, format specs apply to the
rendered text, braces inside the data are inert.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package

FIELD = "text"

# [[fill]align][width][.precision][s] -- the string specs rendered natively.
_NATIVE_SPEC = re.compile(r"^(?:(?P<fill>.)?(?P<align>[<>^]))?(?P<width>[1-9]\d*)?(?:\.(?P<precision>\d+))?s?$", re.S)
_INDEX = re.compile(r"^text\[(\d+)\]$")


class TemplateError(ValueError):
    """A template that cannot be filled with a single ``text`` field."""


@dataclass(frozen=True)
class Part:
    literal: str
    field: str | None
    spec: str
    conversion: str | None


def _base_name(field: str) -> str:
    return re.split(r"[.\[]", field, maxsplit=1)[0]


def parse(template: str) -> list[Part]:
    """Split ``template`` into literal and field parts, or raise TemplateError.

    Errors: a lone ``{`` or ``}``, a positional field (``{}``, ``{0}``), or a
    field, also one nested in a format spec, named other than ``text``.
    """
    if template is None:
        raise TemplateError("template is null")
    try:
        raw = list(string.Formatter().parse(template))
    except ValueError as exc:
        raise TemplateError(f"malformed template {template!r}: {exc}") from exc
    parts = []
    for literal, field, spec, conversion in raw:
        if field is not None:
            _check_field(template, field)
            for inner in _nested_fields(template, spec or ""):
                _check_field(template, inner)
        parts.append(Part(literal, field, spec or "", conversion))
    return parts


def _check_field(template: str, field: str) -> None:
    base = _base_name(field)
    if base == "" or base.isdigit():
        raise TemplateError(f"template {template!r} has a positional field; use {{text}}")
    if base != FIELD:
        raise TemplateError(f"template {template!r} has a field {base!r}; only {{text}} is filled")


def _nested_fields(template: str, spec: str) -> list[str]:
    try:
        return [f for _, f, _, _ in string.Formatter().parse(spec) if f is not None]
    except ValueError as exc:
        raise TemplateError(f"malformed format spec in {template!r}: {exc}") from exc


def field_count(parts: list[Part]) -> int:
    """Replacement fields named ``text``, nested ones included."""
    n = 0
    for part in parts:
        if part.field is not None:
            n += 1 + sum(1 for _, f, _, _ in string.Formatter().parse(part.spec) if f is not None)
    return n


def fill(template: str, text: str) -> str:
    """Python's own filling of ``template`` with ``text``."""
    parse(template)
    return template.format(text=text)


def _native(part: Part) -> bool:
    if part.conversion not in (None, "s"):
        return False
    if part.field != FIELD and not _INDEX.match(part.field):
        return False
    return _NATIVE_SPEC.match(part.spec) is not None


def _pad(fill_char: str, n: Column) -> Column:
    return F.repeat(F.lit(fill_char), F.greatest(n, F.lit(0)))


def _field_column(part: Part, text: Column) -> Column:
    value = text
    index = _INDEX.match(part.field)
    if index:
        value = F.substring(value, int(index.group(1)) + 1, 1)
    m = _NATIVE_SPEC.match(part.spec)
    if m.group("precision") is not None:
        value = F.substring(value, 1, int(m.group("precision")))
    if m.group("width") is not None:
        width = int(m.group("width"))
        fill_char = m.group("fill") or " "
        align = m.group("align") or "<"
        missing = F.lit(width) - F.char_length(value)
        if align == "<":
            value = F.concat(value, _pad(fill_char, missing))
        elif align == ">":
            value = F.concat(_pad(fill_char, missing), value)
        else:
            left = F.floor(missing / 2).cast("int")
            value = F.concat(_pad(fill_char, left), value, _pad(fill_char, missing - left))
    return value


def _python_fill(template: str):
    ship_package(SparkSession.active())
    @F.pandas_udf("string")
    def fill_batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: template.format(text=t))

    return fill_batch


def render(template: str, text: Column) -> Column:
    """Column expression filling ``template`` with the (never-null) ``text``.

    Beyond :func:`parse`, a field nested in a format spec is rejected too:
    its value would come from the data, not from the template.
    """
    parts = parse(template)
    for part in parts:
        if part.field is not None and _nested_fields(template, part.spec):
            raise TemplateError(f"template {template!r} nests a field in a format spec")
    if not all(_native(p) for p in parts if p.field is not None):
        return _python_fill(template)(text)
    pieces: list[Column] = []
    for part in parts:
        if part.literal:
            pieces.append(F.lit(part.literal))
        if part.field is not None:
            pieces.append(_field_column(part, text))
    if not pieces:
        return F.lit("")
    return pieces[0] if len(pieces) == 1 else F.concat(*pieces)


def describe(template: str | None, sample_text: str = "abc") -> tuple[bool, int | None, str | None]:
    """(valid, n_fields, example) for one template.

    ``example`` is the template filled with ``sample_text``; it is null when
    the template is invalid or Python cannot fill it (a bad format spec).
    """
    try:
        parts = parse(template)
    except TemplateError:
        return False, _text_fields_of_invalid(template), None
    try:
        example = template.format(text=sample_text)
    except (ValueError, IndexError, KeyError, AttributeError, TypeError):
        example = None
    return True, field_count(parts), example


def _text_fields_of_invalid(template: str | None) -> int | None:
    """Fields named ``text`` in a template that parses but names other
    fields too; null when the template does not parse at all."""
    if template is None:
        return None
    try:
        raw = list(string.Formatter().parse(template))
        n = 0
        for _, field, spec, _ in raw:
            if field is not None and _base_name(field) == FIELD:
                n += 1
            if field is not None:
                n += sum(1 for _, f, _, _ in string.Formatter().parse(spec or "") if f is not None and _base_name(f) == FIELD)
        return n
    except ValueError:
        return None


def check_templates(df, sample_text: str = "abc", column: str = "template"):
    """template_id, valid, n_fields and example for each template row.

    Templates are few and short; each is checked with Python's own format
    parser so validity matches what a run would do.
    """
    ship_package(SparkSession.active())

    @F.pandas_udf("struct<valid:boolean,n_fields:int,example:string>")
    def check(values: pd.Series) -> pd.DataFrame:
        rows = [describe(v, sample_text) for v in values]
        return pd.DataFrame(
            {
                "valid": [r[0] for r in rows],
                "n_fields": pd.array([r[1] for r in rows], dtype="Int32"),
                "example": [r[2] for r in rows],
            }
        )

    c = check(F.col(column))
    return df.select("template_id", c["valid"].alias("valid"), c["n_fields"].alias("n_fields"),
                     c["example"].alias("example"))

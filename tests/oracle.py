"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as a bag: order is ignored, floats are compared to 9
significant digits, NaN equals NaN, timestamps are compared as UTC
microseconds, lists and structs element by element.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, Decimal):
        return ("f", float(f"{float(value):.9g}"))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(f"{value:.9g}")) if abs(value) > 2**53 else ("i", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dict):
        return ("s", tuple(canon(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(canon(v) for v in value))
    return ("v", value)


def rows_of_spark(df) -> list[tuple]:
    table = df.toArrow()
    return [tuple(canon(v) for v in row.values()) for row in table.to_pylist()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    table = con.sql(sql).to_arrow_table()
    return [tuple(canon(v) for v in row.values()) for row in table.to_pylist()]


def assert_same(df, con, sql: str) -> None:
    got = Counter(rows_of_spark(df))
    want = Counter(rows_of_sql(con, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )

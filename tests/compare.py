"""Helpers comparing a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tradelens.schemas import EXTRACTS

EXTRACT_NAMES = list(EXTRACTS)


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def as_rows(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str, tables: dict | None = None):
    """Run ``sql`` in DuckDB over the extracts in ``folder`` (or over the
    given pandas frames) registered under their own names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACT_NAMES if tables is None else tables:
        if tables is not None:
            con.register(name, tables[name])
        else:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def assert_same_rows(spark_df, columns, rows, label=""):
    """The Spark result has the same columns and the same multiset of rows."""
    assert spark_df.columns == columns, f"{label}: columns {spark_df.columns} != {columns}"
    got = as_rows(spark_df.collect())
    want = as_rows(rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )

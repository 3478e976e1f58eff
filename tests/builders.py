"""Small hand-built extract frames for unit tests."""

from __future__ import annotations

import datetime as dt

from tradelens.schemas import EXTRACTS

_BASE_TS = dt.datetime(2026, 1, 1, 0, 0, 0)


def frame(spark, table: str, rows: list[dict]):
    """A frame with ``table``'s declared schema; unnamed columns are null."""
    schema = EXTRACTS[table]
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    data = []
    for r in rows:
        values = dict(r)
        if "extracted_at" in names and "extracted_at" not in values:
            values["extracted_at"] = _BASE_TS
        data.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(data, schema)

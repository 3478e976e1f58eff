"""Ordering helpers for ranked breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, key: str, k: int | None) -> DataFrame:
    """Rows ordered by ``metric`` descending (nulls last), ties by ``key``.

    With ``k`` the plan becomes a ``TakeOrderedAndProject``: each task keeps
    its own best ``k`` rows and only those reach the final merge, so the
    result never needs a full sort of the groups.
    """
    ordered = df.orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc())
    return ordered.limit(k) if k is not None else ordered

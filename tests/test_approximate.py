"""Approximate answers stay within their stated error of the exact ones."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradelens.plans import queries
from tradelens.sources import Extracts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, folder):
    source = os.path.join(data_dir(), folder)
    trading = Extracts(spark, source).trading
    exact = trading.agg(
        F.count_distinct("contract_ref").alias("c"),
        F.count_distinct("counterparty_id").alias("p"),
        F.count_distinct("product").alias("m"),
    ).collect()[0]
    approx = queries.approx_distinct_counts(spark, source).collect()[0]
    for est, true in [(approx.approx_contracts, exact.c), (approx.approx_counterparties, exact.p), (approx.approx_products, exact.m)]:
        assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_lag_quantiles_bracket_the_rank(spark, folder):
    source = os.path.join(data_dir(), folder)
    lags = [r.lc_bl_lag_days for r in queries.lc_bl_lag_distribution(spark, source).collect() for _ in range(r["count"])]
    n = len(lags)
    out = queries.approx_lc_lag_quantiles(spark, source).collect()
    assert [r.quantile for r in out] == [0.5, 0.9, 0.99]
    for r in out:
        assert r.lag_days in set(lags)
        at_or_below = sum(1 for x in lags if x <= r.lag_days) / n
        below = sum(1 for x in lags if x < r.lag_days) / n
        assert below - 0.01 <= r.quantile <= at_or_below + 0.01


def test_lag_quantiles_without_lags_are_null(spark):
    from tests.builders import frame
    from tradelens.operators import approximate, silver

    rows = [{"shipment_id": "S1", "bl_date": "TBC", "lc_number": "LC-1", "lc_issue_date": "2025-01-01"}]
    out = approximate.approx_lc_lag_quantiles(silver.silver_shipment(frame(spark, "trading", rows))).collect()
    assert [(r.quantile, r.lag_days) for r in out] == [(0.5, None), (0.9, None), (0.99, None)]
    empty = approximate.approx_distinct_counts(frame(spark, "trading", [])).collect()[0]
    assert (empty.approx_contracts, empty.approx_counterparties, empty.approx_products) == (0.0, 0.0, 0.0)

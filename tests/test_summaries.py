"""Periods answered from stored monthly summaries against exact figures."""

import os

import numpy as np
from pyspark.sql import functions as F

from tests.compare import as_rows
from tests.conftest import data_dir
from tradelens.operators.summaries import SUMMARY, rolling_years
from tradelens.plans.publishing import rolling_year_summary, update_monthly_summaries
from tradelens.sources import Extracts
from tradelens.sources.published import published_parts, read_published


def check(result, trading):
    rows = trading.where(trading["shipment_month"].str.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", na=False))
    months = sorted(set(rows["shipment_month"].dropna()))
    assert sorted(r["period_end"] for r in result) == months
    for r in result:
        year, month = map(int, r["period_end"].split("-"))
        first = f"{year - (month < 12)}-{month % 12 + 1:02}"
        own = rows[(rows["shipment_month"] >= first) & (rows["shipment_month"] <= r["period_end"])]
        assert r["row_count"] == len(own)
        for name, column in (("contracts", "contract_ref"), ("counterparties", "counterparty_id"), ("products", "product")):
            assert abs(r[f"approx_{name}"] - own[column].nunique()) <= 0.05 * own[column].nunique()
        amounts = own["invoice_amount_usd"].dropna().to_numpy()
        for name, q in (("median", 0.5), ("p90", 0.9)):
            value = r[f"{name}_invoice_usd"]
            if not len(amounts):
                assert value is None
                continue
            assert np.mean(amounts < value) <= q + 0.01 and np.mean(amounts <= value) >= q - 0.01


def test_rolling_years_are_close(spark):
    for folder in ("odd", "sf0.1"):
        source = os.path.join(data_dir(), folder)
        check(rolling_year_summary(spark, source).collect(), Extracts(spark, source).trading.toPandas())


def test_new_rows_renew_only_their_months(spark, scratch):
    trading = Extracts(spark, os.path.join(data_dir(), "sf0.01")).trading
    late = F.coalesce((F.col("shipment_month") >= "2026-03") & (F.xxhash64("shipment_id") % 3 == 0), F.lit(False))
    update_monthly_summaries(spark, trading.where(~late), scratch)
    before = {r["part"]: r["version"] for r in published_parts(spark, scratch).collect()}
    for _ in range(2):  # the second time adds nothing
        update_monthly_summaries(spark, trading.where(late), scratch)
    after = published_parts(spark, scratch).collect()
    assert {r["part"] for r in after if before.get(r["part"]) != r["version"]} == {p for p in before if p >= "2026-03"}
    assert all(r["row_count"] == 1 for r in after)
    check(rolling_years(read_published(spark, scratch, SUMMARY)).collect(), trading.toPandas())


def test_no_rows(spark, scratch):
    trading = Extracts(spark, os.path.join(data_dir(), "odd")).trading
    update_monthly_summaries(spark, trading.limit(0), scratch)
    assert as_rows(rolling_years(read_published(spark, scratch, SUMMARY)).collect()) == as_rows([])

"""Totals and means do not depend on the order or the number of rows."""

import pytest
from pyspark.sql import functions as F

from tradelens.functions import exact_mean, exact_sum
from tradelens.operators import approximate, overview
from tradelens.sources.extracts import read_extract


def test_large_total_is_exact(spark):
    rows = spark.range(2_000_000).select(F.lit(98_765_432.11).alias("v"))
    assert rows.agg(exact_sum("v")).first()[0] == 197_530_864_220_000.00


def test_mean_rounds_a_tie_to_even_in_any_order(spark):
    values = [0.1, 0.15, 0.1, 0.15]
    for order in (values, values[::-1], sorted(values)):
        rows = spark.createDataFrame([(v,) for v in order], "v double").coalesce(1)
        assert rows.agg(exact_mean("v", 2)).first()[0] == 0.12
    assert spark.createDataFrame([], "v double").agg(exact_mean("v", 2)).first()[0] is None


def test_distinct_counts_include_empty_text(spark):
    rows = spark.createDataFrame([(v,) for v in ["", "a", "b", "c", None]], "v string")
    assert round(rows.agg(approximate.distinct_estimate("v")).first()[0]) == 4


def test_csv_reads_missing_columns_as_null_and_rejects_bad_numbers(spark, scratch):
    with open(f"{scratch}/good.csv", "w") as f:
        f.write("shipment_id,quantity_mt,invoice_amount_usd\nS1,2.5,10\nS2,,\n")
    rows = read_extract(spark, f"{scratch}/good.csv", "trading", "csv")
    assert [tuple(r) for r in rows.select("shipment_id", "quantity_mt", "extracted_at").collect()] == [("S1", 2.5, None), ("S2", None, None)]
    assert overview.overview_kpis(rows).first()["total_contract_value_usd"] == 10
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write('shipment_id,quantity_mt\nS1,"1,000"\n')
    with pytest.raises(Exception, match="quantity_mt is not a double"):
        read_extract(spark, f"{scratch}/bad.csv", "trading", "csv").select("quantity_mt").collect()

"""Updates of a published table: only touched parts change, and repeated or
stopped updates add nothing twice."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import as_rows
from tests.conftest import data_dir
from tradelens.plans.publishing import refresh_shipment_months
from tradelens.schemas import TRADING
from tradelens.sources import Extracts, published


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{path}/data") for f in names}


@pytest.fixture
def extracts(spark):
    """Odd trading rows in three extracts; the last holds two months only."""
    trading = Extracts(spark, os.path.join(data_dir(), "odd")).trading
    late = F.col("shipment_month").isin("2026-01", "") & (F.xxhash64("shipment_id") % 2 == 0)
    late = F.coalesce(late, F.lit(False))
    odd_month = trading.limit(3).withColumn("shipment_month", F.lit(""))
    first = F.xxhash64("contract_ref") % 3 == 0
    return trading.where(first & ~late), trading.where(~first & ~late), trading.where(late).unionByName(odd_month)


def test_table_is_as_if_built_at_once(spark, extracts, scratch):
    for extract in extracts:
        result = refresh_shipment_months(spark, extract, scratch)
    everything = extracts[0].unionByName(extracts[1]).unionByName(extracts[2])
    assert as_rows(published.read_published(spark, scratch, TRADING).collect()) == as_rows(everything.collect())
    counts = {r["shipment_month"]: r["count"] for r in everything.groupBy("shipment_month").count().collect()}
    new = {r["shipment_month"]: r["count"] for r in extracts[2].groupBy("shipment_month").count().collect()}
    assert {r["shipment_month"]: r["row_count"] for r in result.collect()} == counts
    assert {r["shipment_month"]: r["new_rows"] for r in result.collect() if r["rewritten"]} == new
    assert None in counts and "" in counts


def test_other_months_stay_untouched_and_repeats_add_nothing(spark, extracts, scratch):
    refresh_shipment_months(spark, extracts[0], scratch)
    before = files(scratch)
    first = refresh_shipment_months(spark, extracts[2], scratch).collect()
    after = files(scratch)
    assert {f: after[f] for f in before} == before
    assert len({os.path.dirname(f) for f in set(after) - set(before) if f.endswith(".parquet")}) == 2
    again = refresh_shipment_months(spark, extracts[2].repartition(7), scratch).collect()
    assert as_rows(again) == as_rows(first) and files(scratch) == after


def test_a_stopped_update_is_not_seen_and_can_be_repeated(spark, extracts, scratch, monkeypatch):
    refresh_shipment_months(spark, extracts[0], scratch)
    before = as_rows(published.read_published(spark, scratch, TRADING).collect())

    def stop(*_):
        raise KeyboardInterrupt

    # Stopped with the data written and the commit record not.
    monkeypatch.setattr(spark.__class__, "createDataFrame", stop)
    with pytest.raises(KeyboardInterrupt):
        published.add_rows(spark, scratch, extracts[1], "shipment_month", "second")
    monkeypatch.undo()
    assert len([d for d in os.listdir(f"{scratch}/data") if d.startswith("version=")]) == 2
    assert as_rows(published.read_published(spark, scratch, TRADING).collect()) == before
    published.add_rows(spark, scratch, extracts[1], "shipment_month", "second")
    assert as_rows(published.read_published(spark, scratch, TRADING).collect()) == before + as_rows(extracts[1].collect())


def test_empty_extract_and_empty_table(spark, extracts, scratch):
    assert published.read_published(spark, scratch, TRADING).count() == 0
    refresh_shipment_months(spark, extracts[0].limit(0), scratch)
    assert published.read_published(spark, scratch, TRADING).count() == 0

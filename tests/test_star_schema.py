"""The star schema has one row per key, and a rerun leaves one copy of it."""

import os

from tests.compare import as_rows
from tests.conftest import data_dir
from tradelens.plans.publishing import build_star_schema
from tradelens.sources import Extracts

KEYS = {
    "fact_trade_shipment": "shipment_id",
    "dim_product": "material_code",
    "dim_counterparty": "counterparty_id",
    "dim_logistics": "shipment_id",
    "fact_document_compliance": "shipment_id",
    "fact_risk_exposure": "contract_ref",
}


def test_keys_are_unique_complete_and_kept_by_a_rerun(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    first = as_rows(build_star_schema(spark, source, scratch).collect())
    assert as_rows(build_star_schema(spark, source, scratch).collect()) == first
    tables = {name: spark.read.parquet(f"{scratch}/{name}") for name in KEYS}
    for name, key in KEYS.items():
        assert tables[name].count() == tables[name].select(key).distinct().count(), name
    fact = tables["fact_trade_shipment"]
    for dimension in ("dim_product", "dim_counterparty", "dim_logistics"):
        assert fact.join(tables[dimension], KEYS[dimension], "left_anti").count() == 0
    master = Extracts(spark, source).product_master.select("material_code")
    lacking = fact.select("material_code").distinct().join(master, "material_code", "left_anti")
    added = tables["dim_product"].where("NOT in_master")
    assert lacking.count() > 0 and as_rows(added.select("material_code").collect()) == as_rows(lacking.collect())

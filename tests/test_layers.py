"""Silver layer, gold reports, risk export and bundle: outputs, reruns and
round trips."""

import glob
import gzip
import json
import os

from tests.compare import as_rows
from tests.conftest import data_dir
from tradelens.plans import layers, queries
from tradelens.sources import read_extract


def test_silver_layer_writes_ten_tables_and_reruns_cleanly(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    out = os.path.join(scratch, "silver")
    first = {r.table_name: r.row_count for r in layers.build_silver_layer(spark, source, out).collect()}
    second = {r.table_name: r.row_count for r in layers.build_silver_layer(spark, source, out).collect()}
    assert first == second and len(first) == 10
    trading_rows = spark.read.parquet(os.path.join(source, "trading.parquet")).count()
    assert first["silver_contract"] == first["silver_shipment"] == first["silver_invoice"] == trading_rows
    hs = spark.read.parquet(os.path.join(out, "silver_product_hs"))
    assert dict(hs.dtypes)["commodity_code_hs"] == "string"
    codes = {r.commodity_code_hs for r in hs.collect() if r.commodity_code_hs}
    assert any(c.endswith("0") for c in codes)


def test_csv_extracts_read_by_name_keep_text(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    product = spark.read.parquet(os.path.join(source, "product_master.parquet"))
    # Reverse the column order: columns must bind by name, not position.
    csv_dir = os.path.join(scratch, "product_csv")
    product.select(*reversed(product.columns)).coalesce(1).write.option("header", True).csv(csv_dir)
    back = read_extract(spark, csv_dir, "product_master", "csv")
    assert back.columns == product.columns
    original = {r.material_code: r.commodity_code_hs for r in product.collect()}
    assert {r.material_code: r.commodity_code_hs for r in back.collect() if r.commodity_code_hs} == {
        k: v for k, v in original.items() if v
    }


def test_gold_reports_write_summaries_details_and_export(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch, "gold")
    counts = {r.report: r.detail_rows for r in layers.build_gold_reports(spark, source, out).collect()}
    assert set(counts) == set(layers.REPORTS)
    assert counts["trade_overview"] == 0 and counts["duty_exposure"] == 0
    assert counts["trade_risk_score"] == queries.risk_score_detail(spark, source).count()
    for report in layers.REPORTS:
        files = glob.glob(os.path.join(out, report, "summary", "part-*"))
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert len(lines) == 1
        json.loads(lines[0])
    risk_doc = json.loads(open(glob.glob(os.path.join(out, "trade_risk_score", "summary", "part-*"))[0]).read())
    assert [b["rag"] for b in risk_doc["rag_distribution"]] == ["Green", "Amber", "Red"]
    duty = json.loads(open(glob.glob(os.path.join(out, "duty_exposure", "summary", "part-*"))[0]).read())
    assert "label" in duty
    detail = spark.read.json(os.path.join(out, "shipment_bl_monitoring", "detail"))
    assert detail.count() == counts["shipment_bl_monitoring"]
    first_lines = [
        json.loads(gzip.open(f, "rt").readline())
        for f in glob.glob(os.path.join(out, "shipment_bl_monitoring", "detail", "part-*"))
        if os.path.getsize(f)
    ]
    assert all(len(line) == 14 for line in first_lines)
    # Rerunning replaces every output instead of adding to it.
    again = {r.report: r.detail_rows for r in layers.build_gold_reports(spark, source, out).collect()}
    assert again == counts
    assert spark.read.json(os.path.join(out, "shipment_bl_monitoring", "detail")).count() == counts["shipment_bl_monitoring"]


def test_gold_details_take_little_space(spark, scratch):
    source = os.path.join(data_dir(), "sf0.01")
    out = os.path.join(scratch, "gold_space")
    layers.build_gold_reports(spark, source, out)
    for report in ("customs_document_compliance", "shipment_bl_monitoring", "fta_opportunity", "trade_risk_score"):
        detail = os.path.join(out, report, "detail")
        plain = sum(len(r.value) + 1 for r in spark.read.text(detail).toLocalIterator())
        assert sum(map(os.path.getsize, glob.glob(f"{detail}/part-*"))) < plain / 4


def test_gold_summary_keeps_null_fields(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch, "gold")
    layers.build_gold_reports(spark, source, out).collect()
    doc = json.loads(open(glob.glob(os.path.join(out, "customs_document_compliance", "summary", "part-*"))[0]).read())
    assert set(doc["doc_completion_pct"]) == {
        "k2", "k2_chit", "customs_release", "customs_official_receipt", "certificate_of_origin",
        "bill_of_lading", "shipment_tender", "loi",
    }


def test_risk_export_round_trips(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    out = os.path.join(scratch, "risk.csv")
    back = layers.risk_detail_export(spark, source, out)
    want = queries.risk_factors(spark, source)
    assert back.columns[:17] == want.columns
    assert back.columns[17:] == ["risk_score", "rag"]
    assert as_rows(back.drop("risk_score", "rag").collect()) == as_rows(want.collect())
    header = open(sorted(glob.glob(os.path.join(out, "part-*")))[0]).readline().strip()
    assert header.split(",") == back.columns


def test_bundle_holds_all_reports(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch, "bundle")
    rows = layers.build_report_bundle(spark, source, out, generated_at="2026-08-06").collect()
    assert sorted(r.report for r in rows) == sorted(layers.REPORTS)
    files = glob.glob(os.path.join(out, "bundle", "part-*"))
    assert len(files) == 1
    doc = json.loads(open(files[0]).read())
    assert doc["generated_at"] == "2026-08-06"
    assert set(doc) - {"generated_at"} == set(layers.REPORTS)
    assert doc["trade_overview"]["total_contracts"] > 0
    # Each bundled report is exactly the summary document returned for it.
    for r in rows:
        assert doc[r.report] == json.loads(r.summary_json)
    kpis = queries.overview_kpis(spark, source).collect()[0]
    assert doc["trade_overview"]["total_contracts"] == kpis.total_contracts
    assert doc["trade_overview"]["total_contract_value_usd"] == kpis.total_contract_value_usd


def test_grouping_set_breakdowns_equal_stand_alone_operators(spark):
    from tradelens.operators import overview
    from tradelens.sources import Extracts

    trading = Extracts(spark, os.path.join(data_dir(), "odd")).trading
    got = overview.breakdowns_from_groups(overview.overview_groups(trading))
    want = {
        "by_product": overview.value_by_product(trading),
        "by_counterparty": overview.top_counterparties_by_value(trading),
        "by_incoterm": overview.contracts_by_incoterm(trading),
        "by_port": overview.top_ports_by_volume(trading),
        "payment_term_mix": overview.payment_term_mix(trading),
        "monthly_value": overview.monthly_contract_value(trading),
    }
    for name, df in want.items():
        assert got[name].columns == df.columns, name
        assert [tuple(r) for r in got[name].collect()] == [tuple(r) for r in df.collect()], name


def test_csv_extracts_give_the_same_reports(spark, scratch):
    from tradelens.operators import documents, overview, risk, silver, tariffs
    from tradelens.sources import Extracts

    source = os.path.join(data_dir(), "odd")
    parquet = Extracts(spark, source)
    folder = os.path.join(scratch, "csv")
    for table in ["trading", "logistics", "product_master", "risk_positions", "mfn_rates", "fta_rates"]:
        (
            parquet.table(table)
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(folder, f"{table}.csv"))
        )
    text = Extracts(spark, folder, "csv")

    def reports(x):
        scored = risk.scored_risk(
            risk.risk_factors(x.trading, x.logistics, silver.silver_product_hs(x.product_master), x.risk_positions)
        )
        lookup = tariffs.tariff_lookup(x.trading, x.product_master, x.logistics, x.mfn_rates, x.fta_rates)
        return [
            overview.overview_kpis(x.trading),
            overview.top_ports_by_volume(x.trading),
            documents.document_completion_pct(x.logistics),
            risk.rag_distribution(scored),
            tariffs.tariff_optimisation_kpis(lookup),
        ]

    for from_csv, from_parquet in zip(reports(text), reports(parquet)):
        assert as_rows(from_csv.collect()) == as_rows(from_parquet.collect())


def test_month_partitioned_shipments_prune_by_month(spark, scratch):
    import contextlib
    import io

    from pyspark.sql import functions as F

    source = os.path.join(data_dir(), "odd")
    out = os.path.join(scratch, "silver")
    counts = {r.table_name: r.row_count for r in layers.build_silver_layer(spark, source, out, partition_by_month=True).collect()}
    assert counts["silver_shipment"] == spark.read.parquet(os.path.join(source, "trading.parquet")).count()
    shipments = spark.read.parquet(os.path.join(out, "silver_shipment"))
    month = shipments.where(F.col("shipment_month") == "2025-03")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        month.explain()
    assert "PartitionFilters: [isnotnull(shipment_month" in buffer.getvalue()
    assert month.count() == queries.silver_shipment(spark, source).where(F.col("shipment_month") == "2025-03").count()


def test_validated_reads_reject_missing_columns(spark, scratch):
    import pytest

    from tradelens.sources import read_extract

    source = os.path.join(data_dir(), "sf0.001")
    path = os.path.join(scratch, "product_master.parquet")
    spark.read.parquet(os.path.join(source, "product_master.parquet")).drop("commodity_code_hs").write.parquet(path)
    assert read_extract(spark, path, "product_master").where("commodity_code_hs IS NOT NULL").count() == 0
    with pytest.raises(ValueError, match="commodity_code_hs"):
        read_extract(spark, path, "product_master", validate=True)
    orc = os.path.join(scratch, "product_master.orc")
    spark.read.parquet(os.path.join(source, "product_master.parquet")).write.orc(orc)
    back = read_extract(spark, orc, "product_master", "orc", validate=True)
    assert as_rows(back.collect()) == as_rows(read_extract(spark, os.path.join(source, "product_master.parquet"), "product_master").collect())


def test_silver_layer_as_csv_counts_records(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch, "silver_csv")
    counts = {r.table_name: r.row_count for r in layers.build_silver_layer(spark, source, out, out_format="csv").collect()}
    assert counts["silver_contract"] == spark.read.parquet(os.path.join(source, "trading.parquet")).count()
    header = open(sorted(glob.glob(os.path.join(out, "silver_product_hs", "part-*")))[0]).readline().strip()
    assert header.split(",")[-2:] == ["has_hs_code", "hs_expired"]


def test_bundle_reuses_gold_summaries(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    gold = os.path.join(scratch, "gold")
    layers.build_gold_reports(spark, source, gold).collect()
    rows = layers.build_report_bundle(spark, source, os.path.join(scratch, "bundle"), "2026-08-06", gold_dir=gold).collect()
    for r in rows:
        written = open(glob.glob(os.path.join(gold, r.report, "summary", "part-*"))[0]).read().strip()
        assert json.loads(r.summary_json) == json.loads(written)
    doc = json.loads(open(glob.glob(os.path.join(scratch, "bundle", "bundle", "part-*"))[0]).read())
    assert set(doc) == {"generated_at", *layers.REPORTS}


def test_bundle_leads_to_every_breakdown(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    rows = {r.report: json.loads(r.summary_json) for r in layers.build_report_bundle(spark, source, scratch).collect()}
    breakdowns = {
        "trade_overview": {"by_product": "value_by_product", "by_incoterm": "contracts_by_incoterm", "payment_term_mix": "payment_term_mix", "monthly_value": "monthly_contract_value"},
        "customs_document_compliance": {"orders_by_stage_gate": "orders_by_stage_gate"},
        "shipment_bl_monitoring": {"by_load_port": "shipments_by_load_port", "lc_bl_lag_distribution": "lc_bl_lag_distribution"},
        "hs_code_governance": {"high_volume_products_missing_hs": "volume_missing_hs"},
        "fta_opportunity": {"by_country_opportunity": "fta_opportunity_by_country"},
        "trade_risk_score": {"high_risk_products": "high_risk_products"},
    }
    for report, names in breakdowns.items():
        assert set(rows[report]["datasets"]) == set(names)
        for name, query in names.items():
            expected = getattr(queries, query)(spark, source)
            found = spark.read.schema(expected.schema).json(rows[report]["datasets"][name])
            assert as_rows(found.collect()) == as_rows(expected.collect()), name


def test_reports_from_one_join_equal_the_queries(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    layers.build_gold_reports(spark, source, scratch).collect()
    for report, query in (("fta_opportunity", "tariff_optimisation_detail"), ("trade_risk_score", "risk_score_detail")):
        expected = getattr(queries, query)(spark, source)
        found = spark.read.schema(expected.schema).json(f"{scratch}/{report}/detail")
        assert as_rows(found.collect()) == as_rows(expected.collect()), report

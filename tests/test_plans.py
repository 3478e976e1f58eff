"""Plan checks: every query stays in the JVM, never builds a cartesian
product, and reads only the columns it needs; results are invariant under
repartitioning."""

import contextlib
import io
import os

import pytest

from tests.compare import as_rows
from tests.conftest import data_dir
from tradelens.plans import queries, report_jobs
from tradelens.sources import Extracts

QUERY_NAMES = sorted(report_jobs(queries))

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_plan_is_jvm_only_and_has_no_cartesian_product(spark, name):
    text = plan_text(getattr(queries, name)(spark, os.path.join(data_dir(), "sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


def test_overview_scan_reads_only_needed_columns(spark):
    text = plan_text(queries.overview_kpis(spark, os.path.join(data_dir(), "sf0.001")))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "counterparty_name" not in schema_line and "vessel" not in schema_line
    assert "invoice_amount_usd" in schema_line


def test_status_filter_reaches_the_scan(spark):
    text = plan_text(queries.status_mismatches(spark, os.path.join(data_dir(), "sf0.001")))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(sap_status,Delivered)" in pushed


@pytest.mark.parametrize("name", ["risk_score_detail", "fta_eligibility", "tariff_optimisation_detail", "latest_shipment_versions"])
def test_results_do_not_depend_on_partitioning(spark, name):
    source = os.path.join(data_dir(), "odd")
    first = as_rows(getattr(queries, name)(spark, source).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert as_rows(getattr(queries, name)(spark, source).collect()) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_invariants_on_odd_tables(spark):
    source = os.path.join(data_dir(), "odd")
    detail = queries.risk_score_detail(spark, source)
    scores = [r.risk_score for r in detail.collect()]
    assert all(0 <= s <= 7 for s in scores)
    bands = {r.rag: r["count"] for r in queries.rag_distribution(spark, source).collect()}
    assert sum(bands.values()) == len(scores)
    x = Extracts(spark, source)
    trading_rows = x.trading.count()
    assert queries.silver_shipment(spark, source).count() == trading_rows
    assert queries.fta_scheme_assignment(spark, source).count() == trading_rows


def test_report_job_plans_are_jvm_only_and_have_no_cartesian_product(spark, scratch):
    from tradelens.plans import layers

    keep = layers._Intermediates(spark, scratch, "persist")
    try:
        parts = layers._report_parts(Extracts(spark, os.path.join(data_dir(), "sf0.001")), keep, "2026-08-06", False)
        for report, part in parts.items():
            for name, df in {"summary": part.summary, **part.datasets}.items():
                text = plan_text(df)
                for word in FORBIDDEN:
                    assert word not in text, f"{report}/{name} plan contains {word}"
    finally:
        keep.release()

"""The scorecard rates the same KPI values the report queries return, with
the rating rule applied in plain Python as the check."""

import os

from tests.conftest import data_dir
from tradelens.operators import scorecard
from tradelens.plans import queries


def expected_status(value, cutoff):
    if value is None:
        return None
    if cutoff.higher_is_better:
        good, fair = value >= cutoff.on_target, value >= cutoff.watch
    else:
        good, fair = value <= cutoff.on_target, value <= cutoff.watch
    return "On Target" if good else "Watch" if fair else "At Risk"


def test_scorecard_matches_report_kpis(spark):
    source = os.path.join(data_dir(), "odd")
    rows = {r.kpi: r for r in queries.kpi_scorecard(spark, source).collect()}
    assert len(rows) == len(scorecard.DEFAULT_CUTOFFS)
    completion = [r.completion_pct for r in queries.document_completion_pct(spark, source).collect()]
    present = [c for c in completion if c is not None]
    monitoring = queries.shipment_monitoring_kpis(spark, source).collect()[0]
    risk = queries.risk_kpis(spark, source).collect()[0]
    expected = {
        "avg_document_completion_pct": round(sum(present) / len(present), 1),
        "missing_bl_pct": monitoring.missing_bl_pct,
        "hs_coverage_pct": queries.hs_coverage_kpis(spark, source).collect()[0].hs_coverage_pct,
        "avg_freight_duty_pct_of_invoice": queries.duty_exposure_kpis(spark, source).collect()[0].avg_freight_duty_pct_of_invoice,
        "coo_completion_pct": queries.fta_coo_kpis(spark, source).collect()[0].coo_completion_pct,
        "high_risk_share_pct": round(100.0 * risk.high_risk_shipment_count / risk.scored_shipments, 1),
    }
    for cutoff in scorecard.DEFAULT_CUTOFFS:
        row = rows[cutoff.kpi]
        assert abs(row.value - expected[cutoff.kpi]) < 0.051, cutoff.kpi
        assert row.status == expected_status(row.value, cutoff)


def test_caller_cutoffs_change_the_rating(spark):
    source = os.path.join(data_dir(), "sf0.001")
    strict = [scorecard.Cutoff("hs_code_governance", "hs_coverage_pct", True, 101.0, 100.5)]
    lenient = [scorecard.Cutoff("hs_code_governance", "hs_coverage_pct", True, 0.0, 0.0)]
    value = queries.hs_coverage_kpis(spark, source)
    headlines = {"hs_coverage_pct": value.selectExpr("hs_coverage_pct AS value")}
    assert scorecard.kpi_scorecard(headlines, strict).collect()[0].status == "At Risk"
    assert scorecard.kpi_scorecard(headlines, lenient).collect()[0].status == "On Target"

"""Scorecard: one headline KPI per report rated against cut-offs.

The cut-offs are the caller's: a compliance team sets its own targets. The
defaults below are examples only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import exact_mean, ratio, round_half_even

ON_TARGET = "On Target"
WATCH = "Watch"
AT_RISK = "At Risk"


@dataclass(frozen=True)
class Cutoff:
    """Rating rule for one KPI.

    With ``higher_is_better`` a value at or above ``on_target`` is On
    Target, at or above ``watch`` is Watch and anything lower At Risk; the
    comparisons flip when lower is better. A missing value is not rated.
    """

    report: str
    kpi: str
    higher_is_better: bool
    on_target: float
    watch: float


# Example cut-offs, one headline KPI per report.
DEFAULT_CUTOFFS = [
    Cutoff("customs_document_compliance", "avg_document_completion_pct", True, 95.0, 85.0),
    Cutoff("shipment_bl_monitoring", "missing_bl_pct", False, 5.0, 10.0),
    Cutoff("hs_code_governance", "hs_coverage_pct", True, 95.0, 85.0),
    Cutoff("duty_exposure", "avg_freight_duty_pct_of_invoice", False, 10.0, 15.0),
    Cutoff("fta_opportunity", "coo_completion_pct", True, 95.0, 85.0),
    Cutoff("trade_risk_score", "high_risk_share_pct", False, 2.0, 5.0),
]


def rating(value, cutoff: Cutoff):
    on_target = F.lit(float(cutoff.on_target))
    watch = F.lit(float(cutoff.watch))
    if cutoff.higher_is_better:
        good, fair = value >= on_target, value >= watch
    else:
        good, fair = value <= on_target, value <= watch
    return F.when(value.isNull(), F.lit(None).cast("string")).when(good, ON_TARGET).when(fair, WATCH).otherwise(AT_RISK)


def headline_kpis(
    document_completion: DataFrame,
    shipment_kpis: DataFrame,
    hs_kpis: DataFrame,
    exposure_kpis: DataFrame,
    coo_kpis: DataFrame,
    risk_kpis: DataFrame,
) -> dict[str, DataFrame]:
    """One single-column, single-row frame ``value`` per headline KPI."""
    return {
        "avg_document_completion_pct": document_completion.agg(
            exact_mean("completion_pct", 1).alias("value")
        ),
        "missing_bl_pct": shipment_kpis.select(F.col("missing_bl_pct").alias("value")),
        "hs_coverage_pct": hs_kpis.select(F.col("hs_coverage_pct").alias("value")),
        "avg_freight_duty_pct_of_invoice": exposure_kpis.select(
            F.col("avg_freight_duty_pct_of_invoice").alias("value")
        ),
        "coo_completion_pct": coo_kpis.select(F.col("coo_completion_pct").alias("value")),
        "high_risk_share_pct": risk_kpis.select(
            round_half_even(
                ratio(F.col("high_risk_shipment_count"), F.col("scored_shipments")) * F.lit(100.0), 1
            ).alias("value")
        ),
    }


def kpi_scorecard(headlines: dict[str, DataFrame], cutoffs: list[Cutoff] | None = None) -> DataFrame:
    """Rated rows ``report, kpi, value, on_target, watch, status`` for every
    cut-off whose KPI is among ``headlines``; six rows by default."""
    rows = []
    for c in cutoffs or DEFAULT_CUTOFFS:
        value = F.col("value").cast("double")
        rows.append(
            headlines[c.kpi].select(
                F.lit(c.report).alias("report"),
                F.lit(c.kpi).alias("kpi"),
                value.alias("value"),
                F.lit(float(c.on_target)).alias("on_target"),
                F.lit(float(c.watch)).alias("watch"),
                rating(value, c).alias("status"),
            )
        )
    return reduce(DataFrame.unionByName, rows)

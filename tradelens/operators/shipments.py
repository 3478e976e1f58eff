"""Shipment and bill-of-lading monitoring over standardised shipment rows.

The operators take the output of ``silver_shipment`` (or any frame with its
columns), so BL and LC dates are parsed once and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import exact_mean, is_present, parse_iso_date, ratio, round_half_even
from tradelens.operators.silver import lc_bl_timing_columns

# BL-versus-contract quantity deviation, in percent, above which a row is an exception.
DEFAULT_TOLERANCE_PCT = 1.5
# Stage gate reached when the vessel has sailed.
DEFAULT_FINAL_GATE = "SG10"


def _pct(part, whole, digits: int = 1):
    return round_half_even(ratio(part, whole) * F.lit(100.0), digits)


def _missing_bl():
    return ~F.col("bl_available")


def _exception(tolerance: float):
    return F.abs(F.col("qty_variance_pct")) > F.lit(float(tolerance))


def _applicable():
    return F.col("lc_available") & F.col("bl_available")


def missing_bl_summary(shipment: DataFrame) -> DataFrame:
    """Rows without a usable BL date, as a count and a percentage of all rows."""
    return shipment.agg(
        F.count_if(_missing_bl()).alias("missing_bl_date_count"), F.count(F.lit(1)).alias("_rows")
    ).select("missing_bl_date_count", _pct(F.col("missing_bl_date_count"), F.col("_rows")).alias("missing_bl_pct"))


def quantity_variance_exceptions(shipment: DataFrame, tolerance: float = DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Rows whose BL quantity deviates by more than ``tolerance`` percent
    (strictly), and the mean absolute deviation over all rows that have one."""
    return shipment.agg(
        F.count_if(_exception(tolerance)).alias("qty_variance_exception_count"),
        exact_mean(F.abs(F.col("qty_variance_pct")), 2).alias("avg_qty_variance_pct"),
    )


def pending_sailings(logistics: DataFrame, final_gate: str = DEFAULT_FINAL_GATE) -> DataFrame:
    """Logistics rows not yet at ``final_gate``; null and blank gates are pending."""
    return logistics.agg(F.count_if(~F.col("stage_gate").eqNullSafe(final_gate)).alias("pending_vessel_sailed"))


def shipments_by_load_port(shipment: DataFrame) -> DataFrame:
    """Rows with a shipment id per loading port, compared as exact text;
    null ports left out. Works on trading rows or standardised shipments."""
    return (
        shipment.where(F.col("load_port").isNotNull())
        .groupBy("load_port")
        .agg(F.count("shipment_id").alias("count"))
        .orderBy("load_port")
    )


def lc_backdating_summary(shipment: DataFrame) -> DataFrame:
    """LC-and-BL rows, those with the LC dated on or after the BL, and their
    share in percent (0.0 when no row has both)."""
    return shipment.agg(
        F.count_if(_applicable()).alias("lc_bl_applicable_count"),
        F.count_if(F.col("lc_backdated_vs_bl")).alias("lc_backdated_count"),
    ).select(
        "lc_bl_applicable_count",
        "lc_backdated_count",
        F.coalesce(_pct(F.col("lc_backdated_count"), F.col("lc_bl_applicable_count")), F.lit(0.0)).alias(
            "lc_backdated_pct"
        ),
    )


def lc_bl_lag_distribution(shipment: DataFrame) -> DataFrame:
    """Frequency of each LC-minus-BL lag in days among LC-and-BL rows whose
    LC date parsed. Lags are bounded by the calendar, so the result is small."""
    return (
        shipment.where(_applicable() & F.col("lc_bl_lag_days").isNotNull())
        .groupBy("lc_bl_lag_days")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("lc_bl_lag_days")
    )


def backdate_label():
    """``N/A`` without an LC or a BL, else ``Backdated`` or ``OK``."""
    return (
        F.when(~F.col("lc_available"), F.lit("N/A"))
        .when(~F.col("bl_available"), F.lit("N/A"))
        .when(F.col("lc_backdated_vs_bl"), F.lit("Backdated"))
        .otherwise(F.lit("OK"))
    )


def shipment_bl_detail(shipment: DataFrame) -> DataFrame:
    """Row-level BL and LC record with ISO date text and a backdating label."""
    return shipment.select(
        "shipment_id",
        "contract_ref",
        "vessel",
        "load_port",
        "discharge_port",
        "shipment_month",
        F.date_format("bl_date", "yyyy-MM-dd").alias("bl_date"),
        "bl_quantity_mt",
        "quantity_mt",
        "qty_variance_pct",
        "bl_available",
        "lc_number",
        F.date_format("lc_issue_date", "yyyy-MM-dd").alias("lc_issue_date"),
        backdate_label().alias("lc_backdated_vs_bl"),
    )


def shipment_monitoring_kpis(
    shipment: DataFrame,
    logistics: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE_PCT,
    final_gate: str = DEFAULT_FINAL_GATE,
) -> DataFrame:
    """All scalar figures of the monitoring report in one row.

    Shipment rows and logistics rows are stacked with a source marker and
    reduced by one aggregate, so the two extracts are each scanned once and
    never joined.
    """
    from_shipments = shipment.select(
        F.lit(True).alias("_is_shipment"),
        _missing_bl().alias("_missing_bl"),
        _exception(tolerance).alias("_exception"),
        F.abs(F.col("qty_variance_pct")).alias("_abs_pct"),
        _applicable().alias("_applicable"),
        F.col("lc_backdated_vs_bl").alias("_backdated"),
        F.lit(None).cast("boolean").alias("_pending"),
    )
    from_logistics = logistics.select(
        F.lit(False).alias("_is_shipment"),
        *[F.lit(None).cast("boolean").alias(c) for c in ("_missing_bl", "_exception")],
        F.lit(None).cast("double").alias("_abs_pct"),
        *[F.lit(None).cast("boolean").alias(c) for c in ("_applicable", "_backdated")],
        (~F.col("stage_gate").eqNullSafe(final_gate)).alias("_pending"),
    )
    counts = from_shipments.unionByName(from_logistics).agg(
        F.count_if(F.col("_is_shipment")).alias("total_shipments"),
        F.count_if(F.col("_missing_bl")).alias("missing_bl_date_count"),
        F.count_if(F.col("_exception")).alias("qty_variance_exception_count"),
        exact_mean("_abs_pct", 2).alias("avg_qty_variance_pct"),
        F.count_if(F.col("_pending")).alias("pending_vessel_sailed"),
        F.count_if(F.col("_applicable")).alias("lc_bl_applicable_count"),
        F.count_if(F.col("_backdated")).alias("lc_backdated_count"),
    )
    return counts.select(
        "total_shipments",
        "missing_bl_date_count",
        _pct(F.col("missing_bl_date_count"), F.col("total_shipments")).alias("missing_bl_pct"),
        "qty_variance_exception_count",
        "avg_qty_variance_pct",
        "pending_vessel_sailed",
        "lc_bl_applicable_count",
        "lc_backdated_count",
        F.coalesce(_pct(F.col("lc_backdated_count"), F.col("lc_bl_applicable_count")), F.lit(0.0)).alias(
            "lc_backdated_pct"
        ),
    )


def lc_backdating_by_counterparty(trading: DataFrame) -> DataFrame:
    """Per counterparty name: LC-and-BL rows, those with the LC dated on or
    after the BL and their share, most backdated first, to target
    trade-finance reviews."""
    bl_date = parse_iso_date("bl_date")
    lc_available = is_present("lc_number")
    _, backdated = lc_bl_timing_columns(bl_date, parse_iso_date("lc_issue_date"), lc_available)
    rows = trading.where(F.col("counterparty_name").isNotNull()).select(
        "counterparty_name",
        (lc_available & bl_date.isNotNull()).alias("_applicable"),
        backdated.alias("_backdated"),
    )
    counts = rows.groupBy("counterparty_name").agg(
        F.count_if("_applicable").alias("lc_bl_applicable_count"),
        F.count_if("_backdated").alias("lc_backdated_count"),
    )
    return counts.withColumn(
        "lc_backdated_pct",
        F.coalesce(_pct(F.col("lc_backdated_count"), F.col("lc_bl_applicable_count")), F.lit(0.0)),
    ).orderBy(F.col("lc_backdated_count").desc(), "counterparty_name")

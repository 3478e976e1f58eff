"""Customs document compliance over the logistics extract.

Logistics text is read with blanks as values: a null flag counts as ``''``,
which is applicable (not ``N/A``) but not complete. Comparisons are exact, so
a lower-case ``'y'`` is not a held document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import CORE_DOCUMENT_FLAGS, TRACKED_FLAGS, blank_if_null, null_if_token, ratio, round_half_even


def _flag(name: str):
    return blank_if_null(name)


def completion_columns():
    """Per tracked flag: rows holding it and rows it applies to."""
    cols = []
    for c in TRACKED_FLAGS:
        cols.append(F.count_if(_flag(c) == "Y").alias(f"{c}__held"))
        cols.append(F.count_if(_flag(c) != "N/A").alias(f"{c}__applicable"))
    return cols


def completion_rows(counts: DataFrame) -> DataFrame:
    """Turn the one-row output of ``completion_columns`` into eight rows."""
    rows = [
        F.struct(
            F.lit(c[: -len("_flag")]).alias("document"),
            round_half_even(ratio(F.col(f"{c}__held"), F.col(f"{c}__applicable")) * F.lit(100.0), 1).alias(
                "completion_pct"
            ),
        )
        for c in TRACKED_FLAGS
    ]
    return counts.select(F.inline(F.array(*rows)))


def document_completion_pct(logistics: DataFrame) -> DataFrame:
    """Share of applicable rows holding each tracked document, in percent.

    One aggregate computes all sixteen counts in a single pass; the result is
    null for a document that applies to no row.
    """
    return completion_rows(logistics.agg(*completion_columns()))


def missing_cells():
    """Number of tracked flags exactly ``'N'`` in a row."""
    return sum((F.when(F.col(c) == "N", 1).otherwise(0) for c in TRACKED_FLAGS), F.lit(0))


def missing_document_count(logistics: DataFrame) -> DataFrame:
    """Cells exactly ``'N'`` across the eight tracked flags (cells, not shipments)."""
    return logistics.agg(F.coalesce(F.sum(missing_cells()), F.lit(0)).cast("bigint").alias("missing_document_count"))


def orders_by_stage_gate(logistics: DataFrame) -> DataFrame:
    """Rows per stage gate, the blank gate being its own group; text order."""
    gate = blank_if_null("stage_gate").alias("stage_gate")
    return logistics.groupBy(gate).agg(F.count(F.lit(1)).alias("count")).orderBy("stage_gate")


def _mismatch():
    return (F.col("sap_status") == "Delivered") & ~F.col("lct_status").eqNullSafe("Complete")


def status_mismatches(logistics: DataFrame) -> DataFrame:
    """Rows the ERP marks delivered while logistics tracking is not complete."""
    return logistics.where(_mismatch()).select(
        *[blank_if_null(c).alias(c) for c in ("shipment_id", "contract_ref", "sap_status", "lct_status")]
    )


DETAIL_COLUMNS = [
    "shipment_id",
    "contract_ref",
    "delivery_mode",
    "stage_gate",
    "lct_status",
    "sap_status",
    *TRACKED_FLAGS,
]


def document_detail(logistics: DataFrame) -> DataFrame:
    """Row-level document status for every logistics row."""
    return logistics.select(*[blank_if_null(c).alias(c) for c in DETAIL_COLUMNS], "ocr_confidence_pct")


def document_compliance_kpis(logistics: DataFrame) -> DataFrame:
    """Row count, missing document cells and status mismatches in one pass."""
    return logistics.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.coalesce(F.sum(missing_cells()), F.lit(0)).cast("bigint").alias("missing_document_count"),
        F.count_if(_mismatch()).alias("sap_complete_lct_open_count"),
    )


def document_backlog_by_gate(logistics: DataFrame) -> DataFrame:
    """Per stage gate (blank gate its own group): rows, rows missing at least
    one core customs document and the number of missing core documents,
    showing where shipments stall for paperwork."""
    missing = sum((F.when(F.col(c) == "N", 1).otherwise(0) for c in CORE_DOCUMENT_FLAGS), F.lit(0))
    return (
        logistics.select(blank_if_null("stage_gate").alias("stage_gate"), missing.alias("_missing"))
        .groupBy("stage_gate")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_missing") > 0).alias("rows_missing_core_documents"),
            F.sum("_missing").cast("bigint").alias("missing_core_documents"),
        )
        .orderBy("stage_gate")
    )


def documented_shipments(trading: DataFrame, logistics: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the trading rows with their tracked flags, joined once for all
    reports that need both. ``documented`` is true where a logistics row was found;
    repeated ones multiply, and an id that means "no value" finds none."""
    flags = logistics.select(null_if_token("shipment_id").alias("__id"), *TRACKED_FLAGS, F.lit(True).alias("documented"))
    return trading.select(columns).join(flags, F.col("shipment_id") == F.col("__id"), "left").drop("__id")

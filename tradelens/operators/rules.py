"""Deterministic business rules that derive or cross-check extract fields:
invoice value, expected document readiness, logistics status, limit
utilisation and free-trade scheme assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import CORE_DOCUMENT_FLAGS, blank_if_null, parse_iso_date, ratio, round_half_even

# Highest utilisation a position is reported with, in percent.
DEFAULT_UTILISATION_CAP = 140.0
# Scheme text of a lane without a preferential tariff.
NO_SCHEME = "None"


def invoice_value_check(trading: DataFrame) -> DataFrame:
    """Invoice value recomputed as quantity times unit price, beside the amount on file."""
    return trading.select(
        "shipment_id",
        "quantity_mt",
        "price_usd_per_mt",
        "invoice_amount_usd",
        round_half_even(F.col("quantity_mt") * F.col("price_usd_per_mt"), 2).alias("invoice_value_usd"),
    )


def document_readiness(logistics: DataFrame) -> DataFrame:
    """Missing core documents per logistics row and the stage-gate range and
    tracking status that count implies: 3 or more missing means SG3-SG6,
    1-2 means SG6-SG9, none means SG10 and ``Complete``."""
    missing = sum((F.when(F.col(c) == "N", 1).otherwise(0) for c in CORE_DOCUMENT_FLAGS), F.lit(0)).cast("int")
    return (
        logistics.select(
            *[blank_if_null(c).alias(c) for c in ("shipment_id", "stage_gate", "lct_status")],
            missing.alias("core_missing_count"),
        )
        .withColumns(
            {
                "expected_gate_from": F.when(F.col("core_missing_count") >= 3, "SG3")
                .when(F.col("core_missing_count") >= 1, "SG6")
                .otherwise("SG10"),
                "expected_gate_to": F.when(F.col("core_missing_count") >= 3, "SG6")
                .when(F.col("core_missing_count") >= 1, "SG9")
                .otherwise("SG10"),
                "expected_lct_status": F.when(F.col("core_missing_count") == 0, "Complete").otherwise("In Progress"),
            }
        )
    )


def logistics_status_derivation(trading: DataFrame) -> DataFrame:
    """ERP status, BL flag and certificate applicability implied by a trading row."""
    return trading.select(
        "shipment_id",
        "status",
        F.when(F.col("status") == "Fulfilled", F.lit("Delivered")).otherwise(F.col("status")).alias("sap_status"),
        F.when(parse_iso_date("bl_date").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("bill_of_lading_flag"),
        F.col("mode_of_transport").alias("delivery_mode"),
        F.coalesce(F.col("mode_of_transport") == "Sea", F.lit(False)).alias("coo_applicable"),
    )


def limit_utilisation(
    risk_positions: DataFrame, trading: DataFrame, cap: float = DEFAULT_UTILISATION_CAP
) -> DataFrame:
    """Utilisation recomputed for positions of contracts with an open trading
    row: position over limit in percent, capped, one decimal.

    The semi join keeps each position row once however many open rows its
    contract has; open contracts are reduced to distinct references first. A null ratio stays null rather than becoming the cap.
    """
    open_contracts = trading.where(F.col("status") == "Open").select("contract_ref").distinct()
    raw = ratio(F.col("open_position_usd"), F.col("limit_usd")) * F.lit(100.0)
    capped = F.when(raw > F.lit(float(cap)), F.lit(float(cap))).otherwise(raw)
    return risk_positions.join(open_contracts, "contract_ref", "left_semi").select(
        "contract_ref",
        "open_position_usd",
        "limit_usd",
        "limit_utilisation_pct",
        round_half_even(capped, 1).alias("utilisation_pct"),
    )


def scheme_by_lane(fta_rates: DataFrame) -> DataFrame:
    """One scheme per (origin, destination): the smallest scheme name among
    the preferential tariff rows of that pair, whatever their HS code."""
    return fta_rates.groupBy("country_of_origin", "destination_country").agg(F.min("fta_scheme").alias("_scheme"))


def fta_scheme_assignment(trading: DataFrame, fta_rates: DataFrame) -> DataFrame:
    """The preferential scheme for each trading row's origin and destination,
    or ``None``; the per-pair lookup never multiplies rows."""
    lanes = scheme_by_lane(fta_rates).withColumnsRenamed(
        {"country_of_origin": "_origin", "destination_country": "_dest"}
    )
    rows = trading.select(
        "shipment_id", "country_of_origin", F.col("discharge_port_country").alias("destination_country")
    )
    joined = rows.join(
        lanes,
        (F.col("country_of_origin") == F.col("_origin")) & (F.col("destination_country") == F.col("_dest")),
        "left",
    )
    return joined.select(
        "shipment_id",
        "country_of_origin",
        "destination_country",
        F.coalesce(F.col("_scheme"), F.lit(NO_SCHEME)).alias("fta_scheme"),
    )

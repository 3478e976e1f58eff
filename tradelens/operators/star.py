"""Facts and dimensions of the shipment star schema, one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import TRACKED_FLAGS, null_if_token, parse_iso_date, round_half_even


def greatest_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the greatest, its columns compared in order. Combined
    in every task first, so a key on many rows is no burden; null keys are left out."""
    others = [c for c in df.columns if c != key]
    found = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*others)).alias("__row"))
    return found.select(*[F.col(key) if c == key else F.col(f"__row.{c}") for c in df.columns])


def _cents(amount: Column) -> Column:
    return round_half_even(amount, 2)


def fact_trade_shipment(shipments: DataFrame, shipment_costs: DataFrame) -> DataFrame:
    """One row per shipment with its freight and duty cost, null without a cost row."""
    costs = greatest_rows(shipment_costs, "shipment_id")
    costs = costs.select("shipment_id", "freight_cost_usd_per_mt", "standard_duty_rate_pct")
    return shipments.join(costs, "shipment_id", "left").select(
        "shipment_id",
        "contract_ref",
        "sales_order",
        "material_code",
        "counterparty_id",
        parse_iso_date("contract_date").alias("contract_date"),
        parse_iso_date("bl_date").alias("bl_date"),
        "quantity_mt",
        "invoice_amount_usd",
        _cents(F.col("freight_cost_usd_per_mt") * F.col("quantity_mt")).alias("freight_cost_usd"),
        _cents(F.col("invoice_amount_usd") * F.col("standard_duty_rate_pct") / 100).alias("duty_cost_usd"),
        F.col("incoterms").alias("incoterm"),
        F.col("payment_terms_id").alias("payment_term"),
    )


def dim_product(shipments: DataFrame, product_master: DataFrame) -> DataFrame:
    """Every product of the master, and one row for each traded material that the
    master lacks, with the name it was traded under."""
    master = greatest_rows(product_master, "material_code").select(
        "material_code",
        "product",
        "product_group",
        null_if_token("commodity_code_hs").alias("hs_code"),
        parse_iso_date("hs_valid_from").alias("hs_valid_from"),
        parse_iso_date("hs_valid_to").alias("hs_valid_to"),
        F.lit(True).alias("in_master"),
    )
    traded = shipments.where("material_code IS NOT NULL").groupBy("material_code").agg(F.max("product").alias("traded_product"))
    return master.join(traded, "material_code", "full").select(
        "material_code",
        F.coalesce("product", "traded_product").alias("product"),
        "product_group",
        "hs_code",
        "hs_valid_from",
        "hs_valid_to",
        F.coalesce("in_master", F.lit(False)).alias("in_master"),
    )


def dim_counterparty(shipments: DataFrame) -> DataFrame:
    """Name and broker of each counterparty as most recently extracted."""
    latest = F.max(F.struct("extracted_at", "counterparty_name", "broker")).alias("latest")
    found = shipments.where("counterparty_id IS NOT NULL").groupBy("counterparty_id").agg(latest)
    return found.select("counterparty_id", "latest.counterparty_name", "latest.broker")


def dim_logistics(shipments: DataFrame) -> DataFrame:
    """How each shipment travels and on what terms."""
    return shipments.select(
        "shipment_id",
        "load_port",
        "discharge_port",
        "discharge_port_country",
        "vessel",
        F.col("incoterms").alias("incoterm"),
        F.col("payment_terms_id").alias("payment_term"),
        "mode_of_transport",
    )


def fact_document_compliance(logistics: DataFrame) -> DataFrame:
    """Document flags of each shipment as most recently extracted."""
    columns = ["shipment_id", "extracted_at", "stage_gate", *TRACKED_FLAGS, "commercial_invoice_flag", "ocr_confidence_pct"]
    return greatest_rows(logistics.select(columns), "shipment_id").drop("extracted_at")


def fact_risk_exposure(risk_positions: DataFrame) -> DataFrame:
    """The latest risk position of each contract."""
    columns = ["contract_ref", "as_of_date", "open_position_usd", "mark_to_market_usd", "var_usd", "limit_usd", "limit_utilisation_pct"]
    return greatest_rows(risk_positions.select(columns), "contract_ref")

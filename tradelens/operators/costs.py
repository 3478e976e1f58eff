"""Landed cost and duty exposure.

Each derived money figure is rounded to cents before it feeds the next one,
and the operand order is fixed, so results are reproducible to the cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import exact_mean, exact_sum, ratio, round_half_even
from tradelens.functions.ranking import top_k


def landed_cost(shipment_costs: DataFrame, trading: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Costs matched to trading rows on ``shipment_id`` (inner; repeats on
    either side multiply) with freight, port, estimated duty, landed cost and
    the freight-plus-duty share of invoice. ``carry`` names further trading
    columns to keep at the end, such as ``shipment_month``."""
    extra = list(carry or [])
    facts = trading.select("shipment_id", "product", "quantity_mt", "invoice_amount_usd", *extra)
    joined = shipment_costs.join(facts, "shipment_id", "inner")
    freight = round_half_even(F.col("freight_cost_usd_per_mt") * F.col("quantity_mt"), 2)
    port = round_half_even(F.col("port_cost_usd_per_mt") * F.col("quantity_mt"), 2)
    duty = round_half_even(F.col("invoice_amount_usd") * F.col("standard_duty_rate_pct") / F.lit(100.0), 2)
    priced = joined.select(
        "shipment_id",
        "product",
        "quantity_mt",
        "invoice_amount_usd",
        "discharge_country",
        "fta_scheme",
        "standard_duty_rate_pct",
        "preferential_duty_rate_pct",
        "freight_cost_usd_per_mt",
        "port_cost_usd_per_mt",
        "documentation_cost_usd",
        freight.alias("freight_total_usd"),
        port.alias("port_total_usd"),
        duty.alias("est_export_duty_usd"),
        *extra,
    )
    landed = round_half_even(
        F.col("invoice_amount_usd")
        + F.col("freight_total_usd")
        + F.col("port_total_usd")
        + F.col("est_export_duty_usd")
        + F.col("documentation_cost_usd"),
        2,
    )
    burden = round_half_even(
        ratio(F.col("freight_total_usd") + F.col("est_export_duty_usd"), F.col("invoice_amount_usd")) * F.lit(100.0),
        2,
    )
    columns = [c for c in priced.columns if c not in extra]
    return priced.withColumns({"landed_cost_usd": landed, "freight_duty_pct_of_invoice": burden}).select(
        *columns, "landed_cost_usd", "freight_duty_pct_of_invoice", *extra
    )


def duty_exposure_kpis(landed: DataFrame) -> DataFrame:
    """Unweighted means of per-row cost figures and the total landed cost."""
    return landed.agg(
        exact_mean("freight_cost_usd_per_mt", 2).alias("avg_freight_cost_per_mt"),
        exact_mean(ratio(F.col("est_export_duty_usd"), F.col("quantity_mt")), 2).alias(
            "avg_export_duty_per_mt"
        ),
        exact_mean("port_cost_usd_per_mt", 2).alias("avg_port_cost_per_mt"),
        exact_mean("freight_duty_pct_of_invoice", 2).alias("avg_freight_duty_pct_of_invoice"),
        round_half_even(F.coalesce(exact_sum("landed_cost_usd"), F.lit(0.0)), 2).alias(
            "total_estimated_landed_cost_usd"
        ),
    )


def _burden_by(landed: DataFrame, key: str, k: int | None) -> DataFrame:
    grouped = (
        landed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(exact_mean("freight_duty_pct_of_invoice", 2).alias("freight_duty_pct_of_invoice"))
    )
    return top_k(grouped, "freight_duty_pct_of_invoice", key, k)


def top_products_by_burden(landed: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` products with the highest mean freight-plus-duty burden."""
    return _burden_by(landed, "product", k)


def top_lanes_by_burden(landed: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` destination countries (lanes) with the highest mean burden."""
    return _burden_by(landed, "discharge_country", k)


def duty_exposure_by_month(landed: DataFrame) -> DataFrame:
    """Per shipment month: costed rows, total landed cost and mean burden, to
    follow cost trends. Needs ``landed`` built with ``shipment_month`` carried."""
    return (
        landed.where(F.col("shipment_month").isNotNull())
        .groupBy("shipment_month")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            round_half_even(F.coalesce(exact_sum("landed_cost_usd"), F.lit(0.0)), 2).alias("total_landed_cost_usd"),
            exact_mean("freight_duty_pct_of_invoice", 2).alias("avg_freight_duty_pct_of_invoice"),
        )
        .orderBy("shipment_month")
    )

"""Trade overview: headline figures and value, volume and count breakdowns.

No status filter applies, so cancelled contracts count; repeated extract rows
count each time. Group keys compare as exact text and null keys are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import exact_sum, is_present, round_half_even
from tradelens.functions.ranking import top_k


def _sum0(col: str):
    return F.coalesce(exact_sum(col), F.lit(0.0))


def overview_kpis(trading: DataFrame) -> DataFrame:
    """One row: total value and quantity, distinct contracts, open rows and
    LC-backed rows, from a single aggregate over the trading scan."""
    return trading.agg(
        round_half_even(_sum0("invoice_amount_usd"), 2).alias("total_contract_value_usd"),
        round_half_even(_sum0("quantity_mt"), 1).alias("total_quantity_mt"),
        F.count_distinct("contract_ref").alias("total_contracts"),
        F.count_if(F.col("status") == "Open").alias("open_contracts"),
        F.count_if(is_present("lc_number")).alias("lc_transaction_count"),
    )


def _value_by(trading: DataFrame, key: str, column: str, digits: int) -> DataFrame:
    return (
        trading.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(round_half_even(_sum0(column), digits).alias(column))
    )


def value_by_product(trading: DataFrame) -> DataFrame:
    """Contract value per product name, largest first."""
    return top_k(_value_by(trading, "product", "invoice_amount_usd", 2), "invoice_amount_usd", "product", None)


def top_counterparties_by_value(trading: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` counterparty names (not ids) with the largest contract value."""
    grouped = _value_by(trading, "counterparty_name", "invoice_amount_usd", 2)
    return top_k(grouped, "invoice_amount_usd", "counterparty_name", k)


def top_ports_by_volume(trading: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` discharge ports receiving the largest contracted quantity."""
    return top_k(_value_by(trading, "discharge_port", "quantity_mt", 1), "quantity_mt", "discharge_port", k)


def contracts_by_incoterm(trading: DataFrame) -> DataFrame:
    """Trading rows with a contract reference per incoterm (rows, not distinct contracts)."""
    return (
        trading.where(F.col("incoterms").isNotNull())
        .groupBy("incoterms")
        .agg(F.count("contract_ref").alias("contract_count"))
        .orderBy("incoterms")
    )


def payment_term_mix(trading: DataFrame) -> DataFrame:
    """Trading rows with a contract reference per payment term, spelled exactly."""
    return (
        trading.where(F.col("payment_terms_id").isNotNull())
        .groupBy(F.col("payment_terms_id").alias("payment_term"))
        .agg(F.count("contract_ref").alias("contract_count"))
        .orderBy("payment_term")
    )


def monthly_contract_value(trading: DataFrame) -> DataFrame:
    """Contract value per planned shipment month, in month order; months with
    no rows are not filled in."""
    return _value_by(trading, "shipment_month", "invoice_amount_usd", 2).orderBy("shipment_month")


# Keys of the overview breakdowns that a single grouping-sets pass computes.
BREAKDOWN_KEYS = ["product", "counterparty_name", "incoterms", "discharge_port", "payment_terms_id", "shipment_month"]


def overview_groups(trading: DataFrame) -> DataFrame:
    """Value, quantity and contract-row counts per value of every breakdown
    key, from one scan of trading.

    A grouping-sets aggregate expands each row once per key and combines
    map-side, so the six breakdowns of the report cost one pass and one
    shuffle instead of six. ``_in_<key>`` is 0 on the rows of ``key``'s set.
    """
    sets = [[k] for k in BREAKDOWN_KEYS]
    return trading.groupingSets(sets, *BREAKDOWN_KEYS).agg(
        *[F.grouping(k).alias(f"_in_{k}") for k in BREAKDOWN_KEYS],
        exact_sum("invoice_amount_usd").alias("_value"),
        exact_sum("quantity_mt").alias("_quantity"),
        F.count("contract_ref").alias("_contract_rows"),
    )


def _from_groups(groups: DataFrame, key: str) -> DataFrame:
    return groups.where((F.col(f"_in_{key}") == 0) & F.col(key).isNotNull())


def breakdowns_from_groups(groups: DataFrame, k_counterparties: int = 10, k_ports: int = 10) -> dict[str, DataFrame]:
    """The six overview breakdowns, equal to their stand-alone operators,
    read from the output of ``overview_groups``."""
    value = round_half_even(F.coalesce(F.col("_value"), F.lit(0.0)), 2).alias("invoice_amount_usd")
    quantity = round_half_even(F.coalesce(F.col("_quantity"), F.lit(0.0)), 1).alias("quantity_mt")
    return {
        "by_product": top_k(_from_groups(groups, "product").select("product", value), "invoice_amount_usd", "product", None),
        "by_counterparty": top_k(
            _from_groups(groups, "counterparty_name").select("counterparty_name", value),
            "invoice_amount_usd",
            "counterparty_name",
            k_counterparties,
        ),
        "by_incoterm": _from_groups(groups, "incoterms")
        .select("incoterms", F.col("_contract_rows").alias("contract_count"))
        .orderBy("incoterms"),
        "by_port": top_k(
            _from_groups(groups, "discharge_port").select("discharge_port", quantity),
            "quantity_mt",
            "discharge_port",
            k_ports,
        ),
        "payment_term_mix": _from_groups(groups, "payment_terms_id")
        .select(F.col("payment_terms_id").alias("payment_term"), F.col("_contract_rows").alias("contract_count"))
        .orderBy("payment_term"),
        "monthly_value": _from_groups(groups, "shipment_month").select("shipment_month", value).orderBy("shipment_month"),
    }

"""Where trading and the other systems disagree about a shipment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import is_present

# Trading's column and the column of the other system that should agree with it.
LOGISTICS_PAIRS = {"contract_ref": "contract_ref", "sales_order": "sales_order", "mode_of_transport": "delivery_mode", "status": "sap_status"}
COST_PAIRS = {"contract_ref": "contract_ref", "discharge_port_country": "discharge_country"}
RISK_PAIRS = {"product": "product", "counterparty_id": "counterparty_id"}


def _current(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct latest rows of each shipment, all of them if tied."""
    latest = rows.groupBy("shipment_id").agg(F.max("extracted_at").alias("latest"))
    current = rows.join(latest, "shipment_id").where(F.col("extracted_at").eqNullSafe(F.col("latest")))
    return current.select("shipment_id", *columns).distinct()


def _disagreements(trading: DataFrame, other: DataFrame, system: str, key: str, pairs: dict[str, str]) -> DataFrame:
    ours = trading.select("shipment_id", *{key, *pairs} - {"shipment_id"}).distinct()
    theirs = other.select(F.col(key).alias("other_key"), *[F.col(c).alias(f"other_{i}") for i, c in enumerate(pairs.values())]).distinct()
    compared = []
    for i, name in enumerate(pairs):
        # Fulfilled in trading is Delivered elsewhere.
        expected = F.when(F.col(name) == "Fulfilled", "Delivered").otherwise(F.col(name)) if name == "status" else F.col(name)
        differs = is_present(name) & is_present(f"other_{i}") & (expected != F.col(f"other_{i}"))
        compared.append(F.when(differs, F.struct(F.lit(name).alias("attribute"), F.col(name).alias("trading_value"), F.col(f"other_{i}").alias("other_value"))))
    found = ours.join(theirs, F.col(key) == F.col("other_key")).select("shipment_id", F.explode(F.array_compact(F.array(*compared))).alias("d"))
    return found.select("shipment_id", "d.attribute", F.lit(system).alias("other_system"), "d.trading_value", "d.other_value")


def cross_system_reconciliation(trading: DataFrame, logistics: DataFrame, shipment_costs: DataFrame, risk_positions: DataFrame) -> DataFrame:
    """One row per distinct disagreement between a shipment's current trading
    rows and logistics, costs or risk positions. Absent values never disagree."""
    ours = _current(trading, list(dict.fromkeys([*LOGISTICS_PAIRS, *COST_PAIRS, *RISK_PAIRS])))
    parts = [
        _disagreements(ours, _current(logistics, list(LOGISTICS_PAIRS.values())), "logistics", "shipment_id", LOGISTICS_PAIRS),
        _disagreements(ours, shipment_costs, "shipment_costs", "shipment_id", COST_PAIRS),
        _disagreements(ours, risk_positions, "risk_positions", "contract_ref", RISK_PAIRS),
    ]
    return reduce(DataFrame.union, parts).distinct()

"""Data-quality checks on the raw extracts and the current-state view.

No job removes repeated rows, so these checks make repeats, unparsable dates,
name variants and orphan keys visible instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import is_present, parse_iso_date


def latest_shipment_versions(trading: DataFrame) -> DataFrame:
    """The most recently extracted row of each shipment, all columns unchanged.

    A grouped ``max`` of a struct led by ``extracted_at`` picks the newest
    row; it aggregates partially in every map task, so a shipment with many
    re-extracts sends one row per task through the shuffle, and exact repeats
    collapse. Ties on ``extracted_at`` resolve by the remaining columns, so
    the choice is deterministic.
    """
    others = [c for c in trading.columns if c not in ("shipment_id", "extracted_at")]
    latest = (
        trading.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.max(F.struct("extracted_at", *others)).alias("_row"))
    )
    return latest.select(*[F.col("shipment_id") if c == "shipment_id" else F.col(f"_row.{c}") for c in trading.columns])


def counterparty_name_variants(trading: DataFrame) -> DataFrame:
    """Counterparty ids seen with more than one exact (name, broker) spelling.

    Counting distinct structs keeps a null member as its own value.
    """
    return (
        trading.where(F.col("counterparty_id").isNotNull())
        .groupBy("counterparty_id")
        .agg(
            F.count_distinct(F.struct("counterparty_name", "broker")).alias("variant_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("variant_count") > 1)
        .orderBy("counterparty_id")
    )


TRADING_DATE_COLUMNS = ["contract_date", "bl_date", "lc_issue_date"]
PRODUCT_DATE_COLUMNS = ["hs_valid_from", "hs_valid_to", "reclassification_date"]


def _date_failures(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    counts = df.agg(
        *[
            agg
            for c in columns
            for agg in (
                F.count_if(is_present(c)).alias(f"{c}__present"),
                F.count_if(is_present(c) & parse_iso_date(c).isNull()).alias(f"{c}__bad"),
            )
        ]
    )
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"{c}__present").alias("present_rows"),
            F.col(f"{c}__bad").alias("unparsable_rows"),
        )
        for c in columns
    ]
    return counts.select(F.inline(F.array(*rows)))


def date_parse_failures(trading: DataFrame, product_master: DataFrame) -> DataFrame:
    """Present date texts that are not valid ``yyyy-MM-dd`` dates, per column.

    One aggregate per extract computes all its columns' counts in a single scan.
    """
    return _date_failures(trading, "trading", TRADING_DATE_COLUMNS).unionByName(
        _date_failures(product_master, "product_master", PRODUCT_DATE_COLUMNS)
    )


def _key_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    # Count each distinct whole row, then roll those counts up per key: one
    # scan, and both aggregates combine map-side, so a heavily repeated row
    # or key reaches the shuffle once per task.
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.coalesce(F.sum("_rows"), F.lit(0))).cast("bigint").alias(
            "exact_repeat_rows"
        ),
    )


def repeated_key_counts(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per (table, key, frame): rows, distinct keys, keys on more than one
    row, and rows that exactly repeat another row.

    Whole rows are counted first and the counts rolled up per key, so each
    table is scanned once.
    """
    return reduce(DataFrame.unionByName, [_key_profile(df, t, k) for t, k, df in tables])


def unmatched_count(left: DataFrame, right: DataFrame, left_key: str, right_key: str, name: str) -> DataFrame:
    """Rows of ``left`` whose key has no partner in ``right``; a null key never matches.

    The partner side is reduced to distinct keys first (combined map-side),
    so a key repeated on many rows costs one row per task in the join.
    """
    partners = right.select(F.col(right_key).alias("_partner")).where(F.col("_partner").isNotNull()).distinct()
    orphans = left.select(left_key).join(partners, F.col(left_key) == F.col("_partner"), "left_anti")
    return orphans.agg(F.lit(name).alias("relationship"), F.count(F.lit(1)).alias("unmatched_rows"))


def unmatched_keys(
    trading: DataFrame,
    logistics: DataFrame,
    shipment_costs: DataFrame,
    risk_positions: DataFrame,
    product_master: DataFrame,
) -> DataFrame:
    """Orphan rows per relationship between the extracts, as anti joins."""
    checks = [
        unmatched_count(trading, logistics, "shipment_id", "shipment_id", "trading_without_logistics"),
        unmatched_count(logistics, trading, "shipment_id", "shipment_id", "logistics_without_trading"),
        unmatched_count(trading, shipment_costs, "shipment_id", "shipment_id", "trading_without_cost"),
        unmatched_count(trading, product_master, "material_code", "material_code", "trading_without_product"),
        unmatched_count(risk_positions, trading, "contract_ref", "contract_ref", "positions_without_trading"),
    ]
    return reduce(DataFrame.unionByName, checks)

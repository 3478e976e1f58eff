"""HS-code governance over the product master.

The operators take ``silver_product_hs`` output, where ``has_hs_code`` and
``hs_expired`` are already derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import blank_if_null, exact_sum, null_if_token, parse_iso_date, ratio, round_half_even


def hs_coverage_kpis(product_hs: DataFrame) -> DataFrame:
    """Share of master rows with an HS code, rows missing one and rows whose
    code has expired (an expired code still counts as covered)."""
    return product_hs.agg(
        round_half_even(ratio(F.count_if("has_hs_code"), F.count(F.lit(1))) * F.lit(100.0), 1).alias(
            "hs_coverage_pct"
        ),
        F.count_if(~F.col("has_hs_code")).alias("products_missing_hs"),
        F.count_if("hs_expired").alias("products_hs_expired"),
    )


def classification_by_name(product_hs: DataFrame) -> DataFrame:
    """One row per product name: ``has_hs_code`` of its lowest material code.

    Trading rows name products, and a name can be shared by two material
    codes; the lowest code decides, so a lookup by name never multiplies rows.
    """
    return (
        product_hs.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.min_by("has_hs_code", "material_code").alias("has_hs_code"))
    )


def volume_missing_hs(trading: DataFrame, product_hs: DataFrame) -> DataFrame:
    """Traded quantity of each product name whose master record has no HS code.

    Trading is reduced to one row per product before the semi join, so the
    join sees distinct names, not shipment rows. Names absent from the master
    are left out.
    """
    unclassified = classification_by_name(product_hs).where(~F.col("has_hs_code")).select("product")
    volumes = (
        trading.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(round_half_even(F.coalesce(exact_sum("quantity_mt"), F.lit(0.0)), 1).alias("quantity_mt"))
    )
    return volumes.join(unclassified, "product", "left_semi").orderBy("product")


HS_DETAIL_TEXT = [
    "material_code",
    "product",
    "product_group",
    "commodity_code_hs",
    "hs_valid_from",
]
HS_DETAIL_TEXT_AFTER = [
    "reclassification_date",
    "created_by",
    "changed_by",
    "last_changed_date",
]


def _bool_text(col: str):
    return F.when(F.col(col), F.lit("True")).otherwise(F.lit("False"))


def hs_code_detail(product_hs: DataFrame) -> DataFrame:
    """The master with its HS flags, every value as text for the report:
    null becomes ``''``, booleans ``True``/``False``, and the validity end
    is the parsed date in ISO form."""
    return product_hs.select(
        *[blank_if_null(c).alias(c) for c in HS_DETAIL_TEXT],
        blank_if_null(F.date_format(parse_iso_date("hs_valid_to"), "yyyy-MM-dd")).alias("hs_valid_to"),
        *[blank_if_null(c).alias(c) for c in HS_DETAIL_TEXT_AFTER],
        _bool_text("has_hs_code").alias("has_hs_code"),
        _bool_text("hs_expired").alias("hs_expired"),
    )


def expired_hs_in_use(trading: DataFrame, product_master: DataFrame) -> DataFrame:
    """Shipment rows whose product's HS code had expired before the BL date.

    The tariff lookup prices every shipment with the master's current code
    regardless of its validity; these rows were shipped under a code whose
    validity had already ended, and need reclassification review.
    """
    codes = product_master.select(
        "material_code",
        null_if_token("commodity_code_hs").alias("hs_code"),
        parse_iso_date("hs_valid_to").alias("hs_valid_to"),
    ).where(F.col("hs_code").isNotNull() & F.col("hs_valid_to").isNotNull())
    shipped = trading.select("shipment_id", "material_code", "product", parse_iso_date("bl_date").alias("bl_date"))
    return (
        shipped.where(F.col("bl_date").isNotNull())
        .join(codes, "material_code", "inner")
        .where(F.col("hs_valid_to") < F.col("bl_date"))
        .select(
            "shipment_id",
            "material_code",
            "product",
            "hs_code",
            "hs_valid_to",
            "bl_date",
            F.datediff("bl_date", "hs_valid_to").alias("days_after_expiry"),
        )
    )

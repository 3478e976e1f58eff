"""What a new HS code changed for the duty on a product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import parse_iso_date
from tradelens.functions.numbers import exact_sum, round_half_even
from tradelens.functions.text import null_if_token


def hs_reclassification_impact(
    trading: DataFrame, product_master: DataFrame, hs_reclassifications: DataFrame, mfn_rates: DataFrame, fta_rates: DataFrame
) -> DataFrame:
    """Duty difference and preferences lost or gained per reclassified product,
    over the shipments since its latest reclassification."""
    former = hs_reclassifications.select("material_code", F.col("reclassification_date").alias("date_text"), null_if_token("previous_hs_code").alias("old_hs_code"))
    products = (
        product_master.select(
            "material_code",
            "product",
            F.col("reclassification_date").alias("date_text"),
            parse_iso_date("reclassification_date").alias("reclassification_date"),
            null_if_token("commodity_code_hs").alias("new_hs_code"),
        )
        .where("reclassification_date IS NOT NULL")
        .join(former, ["material_code", "date_text"], "left")
        .select("material_code", "product", "reclassification_date", "old_hs_code", "new_hs_code")
    )
    shipped = trading.select(
        "material_code",
        parse_iso_date("bl_date").alias("bl_date"),
        "invoice_amount_usd",
        F.col("country_of_origin").alias("origin"),
        F.col("discharge_port_country").alias("destination"),
    )
    rows = shipped.join(products.drop("product"), "material_code").where("bl_date >= reclassification_date")
    for age in ("old", "new"):
        code = F.col("hs_code").alias(f"{age}_hs_code")
        rate = mfn_rates.select(F.col("destination_country").alias("destination"), code, F.col("standard_duty_rate_pct").alias(f"{age}_rate"))
        preference = (
            fta_rates.where("preferential_duty_rate_pct IS NOT NULL")
            .select(F.col("country_of_origin").alias("origin"), F.col("destination_country").alias("destination"), code, F.lit(True).alias(f"{age}_preference"))
            .distinct()
        )
        rows = rows.join(rate, ["destination", f"{age}_hs_code"], "left").join(preference, ["origin", "destination", f"{age}_hs_code"], "left")
    difference = F.col("invoice_amount_usd") * (F.col("new_rate") - F.col("old_rate")) / 100
    had, has = F.col("old_preference").isNotNull(), F.col("new_preference").isNotNull()
    impact = rows.groupBy("material_code").agg(
        F.count("*").alias("shipment_rows"),
        F.count(difference).alias("priced_rows"),
        round_half_even(exact_sum(difference), 2).alias("duty_difference_usd"),
        F.count_if(had & ~has).alias("preferences_lost"),
        F.count_if(has & ~had).alias("preferences_gained"),
    )
    counts = ["shipment_rows", "priced_rows", "duty_difference_usd", "preferences_lost", "preferences_gained"]
    return products.join(impact, "material_code", "left").select(*products.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])

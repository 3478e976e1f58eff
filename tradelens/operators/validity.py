"""Values that were in force on an earlier date.

A master holds today's value of a key, a change log the former ones, each with the
date until which it held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import null_if_token, parse_iso_date, round_half_even
from tradelens.functions.dates import ISO_DATE_SHAPE


def _plain_date(name: str) -> Column:
    """A date that stands without surrounding blanks, else null."""
    return F.when(F.col(name).rlike(ISO_DATE_SHAPE), F.try_to_date(name, "yyyy-MM-dd"))


def former_values(changes: DataFrame, keys: list[str], until: str, value: str, name: str) -> DataFrame:
    """One row per key with its former values as ``name``, an array of (until,
    value). The array has an entry per change of one key, which stay few."""
    dated = changes.where(F.col(until).isNotNull()).groupBy(*keys, until).agg(F.max(value).alias(value))
    return dated.groupBy(*keys).agg(F.collect_list(F.struct(F.col(until).alias("until"), F.col(value).alias("value"))).alias(name))


def value_on(date: Column, former: Column, today: Column) -> Column:
    """The value on ``date``: that of the earliest change after it, or today's.
    A change applies from its own day on; without a date the value is null."""
    change = F.array_min(F.filter(former, lambda c: c["until"] > date))
    return F.when(date.isNotNull(), F.when(change.isNotNull(), change["value"]).otherwise(today))


def duty_at_shipping_date(
    trading: DataFrame, product_master: DataFrame, hs_reclassifications: DataFrame, mfn_rates: DataFrame, mfn_rate_changes: DataFrame
) -> DataFrame:
    """Duty on each trading row at the HS code and standard rate in force on its
    bill-of-lading date, next to the duty at today's code and rate."""
    code_changes = hs_reclassifications.select("material_code", _plain_date("reclassification_date").alias("until"), null_if_token("previous_hs_code").alias("code"))
    # A reclassification missing from the log leaves the former code unknown.
    known = product_master.select("material_code", _plain_date("reclassification_date").alias("until"), F.lit(None).cast("string").alias("code"))
    codes = former_values(code_changes.unionByName(known), ["material_code"], "until", "code", "former_codes")
    products = product_master.select("material_code", null_if_token("commodity_code_hs").alias("code_today")).join(codes, "material_code", "full")

    pair = ["destination_country", "hs_code"]
    rate_changes = mfn_rate_changes.select(*pair, _plain_date("changed_on").alias("until"), "previous_duty_rate_pct")
    rates = mfn_rates.join(former_values(rate_changes, pair, "until", "previous_duty_rate_pct", "former_rates"), pair, "full")

    def priced(rows: DataFrame, code: str, rate: str, *more: str) -> DataFrame:
        """Join the rates by destination and ``code``; without a code no rate fits."""
        columns = [F.col(c).alias(f"{rate}_{c}") for c in more]
        looked_up = rates.select(*[F.col(c).alias(f"__{c}") for c in pair], F.col("standard_duty_rate_pct").alias(rate), *columns)
        on = (F.col("discharge_port_country") == F.col("__destination_country")) & (F.col(code) == F.col("__hs_code"))
        return rows.join(looked_up, on, "left").drop("__destination_country", "__hs_code")

    rows = trading.select("shipment_id", "material_code", parse_iso_date("bl_date").alias("bl_date"), "invoice_amount_usd", "discharge_port_country")
    rows = rows.join(products, "material_code", "left")
    rows = rows.withColumn("hs_code", value_on(F.col("bl_date"), F.col("former_codes"), F.col("code_today"))).drop("former_codes")
    rows = priced(priced(rows, "hs_code", "then", "former_rates"), "code_today", "today")
    rows = rows.withColumn("duty_rate_pct", value_on(F.col("bl_date"), F.col("then_former_rates"), F.col("then")))

    def duty(rate: str) -> Column:
        return round_half_even(F.col("invoice_amount_usd") * F.col(rate) / 100, 2)

    return rows.select(
        "shipment_id", "material_code", "bl_date", "hs_code", "duty_rate_pct", duty("duty_rate_pct").alias("duty_usd"), duty("today").alias("duty_today_usd")
    )

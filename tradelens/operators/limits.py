"""Unpaid invoices of counterparties against their credit limits over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import parse_iso_date
from tradelens.functions.dates import ISO_DATE_SHAPE


def credit_limit_breaches(shipments: DataFrame, counterparty_limits: DataFrame) -> DataFrame:
    """Unbroken periods in which a counterparty owed more than its limit.

    ``shipments`` has one current row per shipment. An invoice is owed from its
    bill-of-lading date for as many days as its payment term states. What changes
    on one day is added up first, so that a counterparty takes part with one row
    per day at most, however many shipments it has.
    """
    days = F.regexp_extract("payment_terms_id", r"([0-9]+)", 1).try_cast("int")
    owed = shipments.select(
        "counterparty_id",
        parse_iso_date("bl_date").alias("day"),
        days.alias("days"),
        F.rint(F.col("invoice_amount_usd") * 100).cast("decimal(20,0)").alias("cents"),
    ).where("status IS DISTINCT FROM 'Cancelled' AND day IS NOT NULL AND days > 0 AND NOT isnan(invoice_amount_usd)")
    ends = owed.select("counterparty_id", F.date_add("day", F.col("days")).alias("day"), (-F.col("cents")).alias("cents"))
    changes = owed.select("counterparty_id", "day", "cents").unionByName(ends)
    valid_from = F.when(F.col("valid_from").rlike(ISO_DATE_SHAPE), F.try_to_date("valid_from", "yyyy-MM-dd"))
    limits = counterparty_limits.select("counterparty_id", valid_from.alias("day"), "limit_usd").where("day IS NOT NULL")
    by_day = (
        changes.unionByName(limits, allowMissingColumns=True)
        .where("counterparty_id IS NOT NULL")
        .groupBy("counterparty_id", "day")
        .agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"), F.max("limit_usd").alias("limit_usd"))
    )
    own = Window.partitionBy("counterparty_id").orderBy("day")
    spans = by_day.select(
        "counterparty_id",
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(own), 1).alias("last_day"),
        (F.sum("cents").over(own).cast("double") / 100).alias("exposure"),
        F.last("limit_usd", ignorenulls=True).over(own).alias("limit_usd"),
    )
    above = F.coalesce(F.col("exposure") > F.col("limit_usd"), F.lit(False))
    own = Window.partitionBy("counterparty_id").orderBy("first_day")
    runs = spans.withColumn("above", above).withColumn("run", F.count_if(~F.col("above")).over(own))
    return (
        runs.where("above AND last_day IS NOT NULL")
        .groupBy("counterparty_id", "run")
        .agg(F.min("first_day").alias("breach_from"), F.max("last_day").alias("breach_to"), F.max("exposure").alias("peak_exposure_usd"))
        .drop("run")
    )

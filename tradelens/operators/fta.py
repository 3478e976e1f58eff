"""Free-trade opportunity from the per-shipment scheme and rates in the cost
extract, matched to each shipment's certificate of origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import exact_sum, is_present, ratio, round_half_even
from tradelens.operators import tariffs


def fta_eligibility(landed: DataFrame, logistics: DataFrame, all_eligible: bool = False) -> DataFrame:
    """Per landed-cost row: whether a scheme applies, whether its certificate
    of origin is missing and the potential saving.

    A scheme named ``Domestic`` or anything else present counts; the text
    ``None`` and other null tokens do not. ``all_eligible`` treats every row
    as eligible, which is how a reader that turns ``None`` into a missing
    value and then compares it with the text ``None`` behaves.
    """
    coo = logistics.select("shipment_id", "certificate_of_origin_flag")
    joined = landed.select(
        "shipment_id",
        "discharge_country",
        "fta_scheme",
        "standard_duty_rate_pct",
        "preferential_duty_rate_pct",
        "invoice_amount_usd",
    ).join(coo, "shipment_id", "left")
    eligible = F.lit(True) if all_eligible else is_present("fta_scheme")
    saving = round_half_even(
        (F.col("standard_duty_rate_pct") - F.col("preferential_duty_rate_pct"))
        / F.lit(100.0)
        * F.col("invoice_amount_usd"),
        2,
    )
    return joined.select(
        "shipment_id",
        "discharge_country",
        "fta_scheme",
        "certificate_of_origin_flag",
        eligible.alias("fta_eligible"),
        F.coalesce(F.col("certificate_of_origin_flag") == "N", F.lit(False)).alias("coo_missing"),
        F.when(eligible, saving).otherwise(F.lit(0.0)).alias("potential_saving_usd"),
    )


def fta_coo_kpis(eligibility: DataFrame) -> DataFrame:
    """Certificate completion (``N/A`` and unmatched rows count as complete),
    eligible and missing counts and the total potential saving."""
    counts = eligibility.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("coo_missing").alias("shipments_missing_coo"),
        F.count_if("fta_eligible").alias("fta_eligible_shipments"),
        F.count_if(F.col("fta_eligible") & F.col("coo_missing")).alias("fta_eligible_missing_coo"),
        F.coalesce(exact_sum(F.when(F.col("fta_eligible"), F.col("potential_saving_usd"))), F.lit(0.0)).alias("_saving"),
    )
    return counts.select(
        round_half_even(
            (F.lit(1.0) - ratio(F.col("shipments_missing_coo"), F.col("_rows"))) * F.lit(100.0), 1
        ).alias("coo_completion_pct"),
        "shipments_missing_coo",
        "fta_eligible_shipments",
        "fta_eligible_missing_coo",
        round_half_even(F.col("_saving"), 2).alias("total_potential_saving_usd"),
    )


def fta_opportunity_by_country(eligibility: DataFrame) -> DataFrame:
    """Eligible rows per destination country: shipments, those missing a
    certificate and their potential saving, largest saving first."""
    return (
        eligibility.where(F.col("fta_eligible") & F.col("discharge_country").isNotNull())
        .groupBy("discharge_country")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if("coo_missing").alias("missing_coo"),
            round_half_even(F.coalesce(exact_sum("potential_saving_usd"), F.lit(0.0)), 2).alias("potential_saving_usd"),
        )
        .orderBy(F.col("potential_saving_usd").desc_nulls_last(), "discharge_country")
    )


def savings_summary(eligibility: DataFrame, lookup: DataFrame) -> DataFrame:
    """Both saving totals side by side: the scheme-based potential saving of
    ``fta_eligibility`` rows and the unclaimed saving priced from the tariff
    masters (``tariff_lookup`` rows). They answer different questions and
    need not agree. The two row sets are stacked and reduced by one aggregate.
    """
    scheme_rows = eligibility.select(
        F.when(F.col("fta_eligible"), F.col("potential_saving_usd")).alias("_potential"),
        F.col("fta_eligible").alias("_eligible"),
        F.lit(None).cast("double").alias("_unclaimed"),
        F.lit(None).cast("boolean").alias("_available"),
    )
    tariff_rows = lookup.select(
        F.lit(None).cast("double").alias("_potential"),
        F.lit(None).cast("boolean").alias("_eligible"),
        tariffs.saving_amount().alias("_unclaimed"),
        (tariffs.availability() == "Yes").alias("_available"),
    )
    return scheme_rows.unionByName(tariff_rows).agg(
        round_half_even(F.coalesce(exact_sum("_potential"), F.lit(0.0)), 2).alias("total_potential_saving_usd"),
        round_half_even(F.coalesce(exact_sum("_unclaimed"), F.lit(0.0)), 2).alias("total_saving_opportunity_usd"),
        F.count_if("_eligible").alias("fta_eligible_shipments"),
        F.count_if("_available").alias("shipments_fta_available"),
    )

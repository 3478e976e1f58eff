"""HS-code and free-trade optimisation from the two tariff masters.

Each trading row is priced against the standard (MFN) rate for its
destination and HS code and the preferential rate for its origin,
destination and HS code. The origin is the rules-of-origin country, never
the load port. HS validity dates are not consulted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import blank_if_null, exact_sum, null_if_token, round_half_even

# Availability label of a shipment whose product has no HS code.
UNKNOWN_HS = "Unknown (No HS Code)"

LOOKUP_COLUMNS = [
    "shipment_id",
    "contract_ref",
    "counterparty_name",
    "product",
    "material_code",
    "country_of_origin",
    "destination_country",
    "invoice_amount_usd",
    "hs_code",
    "certificate_of_origin_flag",
    "standard_duty_rate_pct",
    "fta_scheme",
    "preferential_duty_rate_pct",
    "hs_code_known",
    "coo_present",
    "fta_rate_found",
]


def tariff_lookups(
    product_master: DataFrame, logistics: DataFrame, mfn_rates: DataFrame, fta_rates: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four lookups of the tariff view, reduced to the columns it reads:
    HS code per material, certificate flag per shipment, standard rate per
    destination and code, preferential rate and scheme per origin,
    destination and code."""
    codes = product_master.select("material_code", null_if_token("commodity_code_hs").alias("_hs_key"))
    coo = logistics.select("shipment_id", "certificate_of_origin_flag")
    mfn = mfn_rates.select(
        F.col("destination_country").alias("_mfn_dest"),
        F.col("hs_code").alias("_mfn_hs"),
        "standard_duty_rate_pct",
    )
    fta = fta_rates.select(
        F.col("country_of_origin").alias("_fta_origin"),
        F.col("destination_country").alias("_fta_dest"),
        F.col("hs_code").alias("_fta_hs"),
        "fta_scheme",
        "preferential_duty_rate_pct",
    )
    return codes, coo, mfn, fta


def join_tariff_lookups(trading: DataFrame, lookups: tuple[DataFrame, DataFrame | None, DataFrame, DataFrame]) -> DataFrame:
    """Trading rows extended by ``tariff_lookups``; every lookup keeps
    unmatched rows, and a shipment without a known code matches no tariff row.
    Rows of ``documents.documented_shipments`` need no certificate lookup (None)."""
    codes, coo, mfn, fta = lookups
    base = trading.select(
        "shipment_id",
        "contract_ref",
        "counterparty_name",
        "product",
        "material_code",
        "country_of_origin",
        F.col("discharge_port_country").alias("destination_country"),
        "invoice_amount_usd",
        *([] if coo is not None else ["certificate_of_origin_flag"]),
    )
    certified = base if coo is None else base.join(coo, "shipment_id", "left")
    joined = (
        certified.join(codes, "material_code", "left")
        .join(
            mfn,
            (F.col("destination_country") == F.col("_mfn_dest")) & (F.col("_hs_key") == F.col("_mfn_hs")),
            "left",
        )
        .join(
            fta,
            (F.col("country_of_origin") == F.col("_fta_origin"))
            & (F.col("destination_country") == F.col("_fta_dest"))
            & (F.col("_hs_key") == F.col("_fta_hs")),
            "left",
        )
    )
    return joined.select(
        *LOOKUP_COLUMNS[:8],
        blank_if_null("_hs_key").alias("hs_code"),
        "certificate_of_origin_flag",
        "standard_duty_rate_pct",
        "fta_scheme",
        "preferential_duty_rate_pct",
        F.col("_hs_key").isNotNull().alias("hs_code_known"),
        F.coalesce(F.col("certificate_of_origin_flag") == "Y", F.lit(False)).alias("coo_present"),
        F.col("preferential_duty_rate_pct").isNotNull().alias("fta_rate_found"),
    )


def tariff_lookup(
    trading: DataFrame,
    product_master: DataFrame,
    logistics: DataFrame,
    mfn_rates: DataFrame,
    fta_rates: DataFrame,
) -> DataFrame:
    """Trading rows extended with HS code, certificate flag, standard rate and
    preferential rate; every lookup keeps unmatched rows.

    A shipment without a known code joins the tariff masters on a null code,
    so it matches nothing there and all unknown codes do not pile up in one
    join partition under the ``''`` key. Adaptive execution broadcasts the
    tariff masters while their measured size is under the threshold and
    falls back to a sort-merge join beyond it.
    """
    return join_tariff_lookups(trading, tariff_lookups(product_master, logistics, mfn_rates, fta_rates))


def availability():
    """``Unknown (No HS Code)``, else ``Yes`` when a preferential rate exists, else ``No``."""
    return (
        F.when(~F.col("hs_code_known"), F.lit(UNKNOWN_HS))
        .when(F.col("fta_rate_found"), F.lit("Yes"))
        .otherwise(F.lit("No"))
    )


def duty_paid_amount():
    """Preferential duty when a preference exists and a certificate is on
    file, standard duty for any other known code, else null."""
    claimed = (availability() == "Yes") & F.col("coo_present")
    preferential = F.col("invoice_amount_usd") * F.col("preferential_duty_rate_pct") / F.lit(100.0)
    standard = F.col("invoice_amount_usd") * F.col("standard_duty_rate_pct") / F.lit(100.0)
    return round_half_even(F.when(claimed, preferential).when(F.col("hs_code_known"), standard), 2)


def saving_amount():
    """Standard minus preferential duty when a preference exists but no
    certificate is on file, else 0.0; not clamped, so it can be negative."""
    missed = (availability() == "Yes") & ~F.col("coo_present")
    saving = (
        (F.col("standard_duty_rate_pct") - F.col("preferential_duty_rate_pct"))
        / F.lit(100.0)
        * F.col("invoice_amount_usd")
    )
    return F.when(missed, round_half_even(saving, 2)).otherwise(F.lit(0.0))


def fta_availability_status(lookup: DataFrame) -> DataFrame:
    """Whether a preferential tariff exists for each row's origin, destination and code."""
    return lookup.select(
        "shipment_id", "hs_code", "hs_code_known", "fta_rate_found", availability().alias("is_fta_available")
    )


def duty_paid(lookup: DataFrame) -> DataFrame:
    """Duty assumed paid per row."""
    return lookup.select(
        "shipment_id",
        availability().alias("is_fta_available"),
        "coo_present",
        duty_paid_amount().alias("duty_paid_usd"),
    )


def unclaimed_fta_saving(lookup: DataFrame) -> DataFrame:
    """Preferential saving not claimed for lack of a certificate, per row."""
    return lookup.select(
        "shipment_id",
        availability().alias("is_fta_available"),
        "coo_present",
        saving_amount().alias("saving_opportunity_usd"),
    )


def tariff_optimisation_detail(lookup: DataFrame) -> DataFrame:
    """Row-level tariff view: origin, destination, code, duty, availability, saving."""
    return lookup.select(
        "shipment_id",
        "contract_ref",
        "product",
        "country_of_origin",
        "destination_country",
        "hs_code",
        duty_paid_amount().alias("duty_paid_usd"),
        availability().alias("is_fta_available"),
        saving_amount().alias("saving_opportunity_usd"),
    )


def tariff_optimisation_kpis(lookup: DataFrame) -> DataFrame:
    """Total unclaimed saving and counts of missed-saving, preference-available
    and unknown-code rows, from one aggregate."""
    status = availability()
    saving = saving_amount()
    return lookup.agg(
        round_half_even(F.coalesce(exact_sum(saving), F.lit(0.0)), 2).alias("total_saving_opportunity_usd"),
        F.count_if(saving > 0).alias("shipments_with_missed_saving"),
        F.count_if(status == "Yes").alias("shipments_fta_available"),
        F.count_if(status == UNKNOWN_HS).alias("shipments_unknown_hs"),
    )


def coo_gap_by_lane(lookup: DataFrame) -> DataFrame:
    """Per (origin, destination): rows with a preference available but no
    certificate of origin on file, and their unclaimed saving, largest first."""
    missed = (availability() == "Yes") & ~F.col("coo_present")
    return (
        lookup.where(missed & F.col("country_of_origin").isNotNull() & F.col("destination_country").isNotNull())
        .groupBy("country_of_origin", "destination_country")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            round_half_even(F.coalesce(exact_sum(saving_amount()), F.lit(0.0)), 2).alias("unclaimed_saving_usd"),
        )
        .orderBy(F.col("unclaimed_saving_usd").desc(), "country_of_origin", "destination_country")
    )

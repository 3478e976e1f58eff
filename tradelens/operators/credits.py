"""Whether shipments are covered by a valid letter of credit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import parse_iso_date
from tradelens.functions.text import is_present


def lc_validity_check(trading: DataFrame, letters_of_credit: DataFrame, as_of: dt.date) -> DataFrame:
    """Status of the credit behind every shipment row on letter-of-credit terms.

    The latest amendment alone sets the expiry date. A shipment without a
    bill-of-lading date is held against ``as_of``. Missing and expired credits
    score a risk point.
    """
    latest = letters_of_credit.groupBy("lc_number").agg(F.max(F.struct("amendment_no", "expiry_date")).alias("latest"))
    register = latest.select("lc_number", parse_iso_date(F.col("latest.expiry_date")).alias("expiry"), F.lit(True).alias("registered"))
    number_given = is_present("lc_number") & F.col("lc_number").rlike(r"\S")
    shipped = F.coalesce("bl_date", F.lit(as_of))
    status = (
        F.when(~number_given, "Missing")
        .when(F.col("registered").isNull(), "Unregistered")
        .when(F.col("expiry").isNull(), "No expiry")
        .when(F.col("expiry") < shipped, "Expired")
        .otherwise("Valid")
    )
    rows = trading.where(F.col("payment_terms_id").contains("LC")).select(
        "shipment_id", "contract_ref", "counterparty_name", "lc_number", parse_iso_date("bl_date").alias("bl_date")
    )
    return rows.join(register, "lc_number", "left").select(
        "shipment_id",
        "contract_ref",
        "counterparty_name",
        "lc_number",
        "bl_date",
        F.when(number_given, F.col("expiry")).alias("expiry_date"),
        status.alias("lc_status"),
        status.isin("Missing", "Expired").cast("int").alias("risk_point"),
    )

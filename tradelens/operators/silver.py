"""Standardised ("silver") tables built from the raw extracts.

Nothing is de-duplicated or dropped here except in ``silver_counterparty``;
repeated extract rows stay, as every report counts rows, not keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradelens.functions import (
    TRACKED_FLAGS,
    blank_if_null,
    is_present,
    null_if_token,
    parse_iso_date,
    ratio,
    round_half_even,
)

# Date against which HS-code validity is judged unless the caller gives one.
DEFAULT_AS_OF = "2026-08-06"


def silver_contract(trading: DataFrame) -> DataFrame:
    """Nine contract columns; ``incoterms`` and ``payment_terms_id`` renamed.

    Null tokens become null; every other value is kept exactly.
    """
    renames = [
        ("contract_ref", "contract_ref"),
        ("contract_date", "contract_date"),
        ("profit_center", "profit_center"),
        ("counterparty_id", "counterparty_id"),
        ("counterparty_name", "counterparty_name"),
        ("broker", "broker"),
        ("incoterms", "incoterm"),
        ("payment_terms_id", "payment_term"),
        ("status", "status"),
    ]
    return trading.select(*[null_if_token(src).alias(dst) for src, dst in renames])


def quantity_variance_columns(quantity: str = "quantity_mt", bl_quantity: str = "bl_quantity_mt"):
    """``qty_variance_mt`` and ``qty_variance_pct`` expressions.

    The percentage divides the already rounded ton difference by the contract
    quantity; a zero quantity gives null rather than an error.
    """
    variance_mt = round_half_even(F.col(bl_quantity) - F.col(quantity), 2)
    variance_pct = round_half_even(ratio(variance_mt, F.col(quantity)) * F.lit(100.0), 2)
    return variance_mt, variance_pct


def lc_bl_timing_columns(bl_date, lc_issue_date, lc_available):
    """``lc_bl_lag_days`` and ``lc_backdated_vs_bl`` for parsed date columns.

    An LC issued on or after the BL date is backdated; the flag is never null.
    """
    lag = F.datediff(lc_issue_date, bl_date)
    backdated = F.coalesce(bl_date.isNotNull() & lc_available & (lag >= 0), F.lit(False))
    return lag, backdated


_SHIPMENT_TEXT = [
    "shipment_id",
    "contract_ref",
    "sales_order",
    "material_code",
    "product",
]
_SHIPMENT_PLACE = [
    "load_port",
    "discharge_port",
    "discharge_port_country",
    "mode_of_transport",
    "vessel",
    "shipment_month",
]


def silver_shipment(trading: DataFrame) -> DataFrame:
    """Shipment rows with parsed BL and LC dates, availability flags,
    quantity variance and LC-versus-BL timing, one row per trading row."""
    bl_date = parse_iso_date("bl_date")
    lc_date = parse_iso_date("lc_issue_date")
    lc_available = is_present("lc_number")
    variance_mt, variance_pct = quantity_variance_columns()
    lag, backdated = lc_bl_timing_columns(bl_date, lc_date, lc_available)
    return trading.select(
        *[null_if_token(c).alias(c) for c in _SHIPMENT_TEXT],
        F.col("quantity_mt"),
        *[null_if_token(c).alias(c) for c in _SHIPMENT_PLACE],
        bl_date.alias("bl_date"),
        F.col("bl_quantity_mt"),
        null_if_token("lc_number").alias("lc_number"),
        lc_date.alias("lc_issue_date"),
        bl_date.isNotNull().alias("bl_available"),
        lc_available.alias("lc_available"),
        variance_mt.alias("qty_variance_mt"),
        variance_pct.alias("qty_variance_pct"),
        lag.alias("lc_bl_lag_days"),
        backdated.alias("lc_backdated_vs_bl"),
    )


def quantity_variance(trading: DataFrame) -> DataFrame:
    """BL quantity minus contract quantity per trading row, in tons and percent."""
    variance_mt, variance_pct = quantity_variance_columns()
    return trading.select(
        "shipment_id",
        "quantity_mt",
        "bl_quantity_mt",
        variance_mt.alias("qty_variance_mt"),
        variance_pct.alias("qty_variance_pct"),
    )


def lc_bl_timing(trading: DataFrame) -> DataFrame:
    """Days from BL date to LC issue per trading row, and the backdating flag."""
    bl_date = parse_iso_date("bl_date")
    lc_date = parse_iso_date("lc_issue_date")
    lag, backdated = lc_bl_timing_columns(bl_date, lc_date, is_present("lc_number"))
    return trading.select(
        "shipment_id",
        bl_date.alias("bl_date"),
        lc_date.alias("lc_issue_date"),
        lag.alias("lc_bl_lag_days"),
        backdated.alias("lc_backdated_vs_bl"),
    )


def silver_invoice(trading: DataFrame) -> DataFrame:
    """Invoice rows: amount, unit price, LC number and whether an LC is on file."""
    return trading.select(
        "shipment_id",
        "contract_ref",
        "invoice_amount_usd",
        "price_usd_per_mt",
        null_if_token("lc_number").alias("lc_number"),
        is_present("lc_number").alias("lc_available"),
    )


def silver_documents(logistics: DataFrame) -> DataFrame:
    """Logistics rows with null text shown as ``''`` (``N/A`` and blanks are
    values here) and a boolean ``<flag>_bool`` per tracked flag, true only
    for an exact ``'Y'``."""
    cols = []
    for f in logistics.schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(blank_if_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    flags = [F.coalesce(F.col(c) == F.lit("Y"), F.lit(False)).alias(f"{c}_bool") for c in TRACKED_FLAGS]
    return logistics.select(*cols, *flags)


def silver_product_hs(product_master: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product master rows with ``has_hs_code`` and ``hs_expired``.

    ``hs_expired`` is a strict comparison of the parsed validity end with
    ``as_of``; an unparsable or missing end is not expired. An expired code
    still counts as present.
    """
    text = [null_if_token(f.name).alias(f.name) for f in product_master.schema.fields]
    valid_to = parse_iso_date("hs_valid_to")
    return product_master.select(
        *text,
        is_present("commodity_code_hs").alias("has_hs_code"),
        F.coalesce(valid_to < F.lit(as_of).cast("date"), F.lit(False)).alias("hs_expired"),
    )


def silver_counterparty(trading: DataFrame) -> DataFrame:
    """Distinct (id, name, broker) combinations exactly as they occur.

    The distinct runs as a partial aggregate in every map task before the
    shuffle, so a counterparty holding a large share of rows sends at most one
    row per combination per task.
    """
    return trading.select("counterparty_id", "counterparty_name", "broker").distinct()


def silver_passthrough(df: DataFrame) -> DataFrame:
    """An extract carried to silver unchanged (risk, cost and both tariffs)."""
    return df.select(*df.columns)

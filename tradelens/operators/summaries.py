"""Monthly summaries of trading rows that combine to any longer period.

A summary holds a row count and sketches of fixed size: distinct counts to within
about 1%, and invoice quantiles to within 0.5% of the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
DISTINCT = {"contracts": "contract_ref", "counterparties": "counterparty_id", "products": "product"}
# Sketch sizes: 2^14 registers for distinct counts, 1000 values per level for quantiles.
REGISTERS_LOG2, QUANTILE_SIZE = 14, 1000

SUMMARY = StructType().add("shipment_month", StringType()).add("row_count", LongType())
for _name in (*DISTINCT, "invoices"):
    SUMMARY = SUMMARY.add(_name, BinaryType())


def monthly_summaries(trading: DataFrame) -> DataFrame:
    """One summary per shipment month written as ``yyyy-MM``; other rows are left out."""
    amount = F.when(~F.isnan("invoice_amount_usd"), F.col("invoice_amount_usd"))
    return (
        trading.where(F.col("shipment_month").rlike(MONTH))
        .groupBy("shipment_month")
        .agg(
            F.count("*").alias("row_count"),
            *[F.hll_sketch_agg(c, REGISTERS_LOG2).alias(name) for name, c in DISTINCT.items()],
            F.kll_sketch_agg_double(amount, QUANTILE_SIZE).alias("invoices"),
        )
    )


def merged_summaries(summaries: DataFrame, by: str = "shipment_month") -> DataFrame:
    """Summaries combined to one per ``by``."""
    return summaries.groupBy(by).agg(
        F.sum("row_count").alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in DISTINCT],
        F.kll_merge_agg_double("invoices", QUANTILE_SIZE).alias("invoices"),
    )


def rolling_years(summaries: DataFrame) -> DataFrame:
    """The twelve calendar months up to every month that has rows."""
    ends = F.transform(
        F.sequence(F.lit(0), F.lit(11)), lambda i: F.date_format(F.add_months(F.to_date("shipment_month", "yyyy-MM"), i), "yyyy-MM")
    )
    months = summaries.select(F.col("shipment_month").alias("period_end"))
    covered = summaries.withColumn("period_end", F.explode(ends)).join(months, "period_end", "left_semi")
    invoices = F.kll_sketch_get_n_double("invoices") > 0
    return merged_summaries(covered, "period_end").select(
        "period_end",
        "row_count",
        *[F.hll_sketch_estimate(name).cast("double").alias(f"approx_{name}") for name in DISTINCT],
        *[
            F.when(invoices, F.kll_sketch_get_quantile_double("invoices", F.lit(q))).alias(f"{name}_invoice_usd")
            for name, q in (("median", 0.5), ("p90", 0.9))
        ],
    )

"""Approximate distinct counts and lag quantiles for very large extracts.

Both run as mergeable sketches (HyperLogLog and a quantile summary) in a
single aggregate, so their cost stays one scan and one small merge however
many distinct values or rows there are; no exact distinct set is ever
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^16 buckets give a relative standard error near 0.4%.
DEFAULT_LG_CONFIG_K = 16
DEFAULT_QUANTILES = [0.5, 0.9, 0.99]
DEFAULT_ACCURACY = 10000


def distinct_estimate(col: str, lg_config_k: int = DEFAULT_LG_CONFIG_K):
    """Estimated number of distinct non-null values of ``col``.

    Each task updates a DataSketches HLL sketch and the final step merges
    the sketches; the sketch itself (``hll_sketch_agg``) can also be stored
    and merged later with ``hll_union_agg`` to count across extracts. Sketches
    skip empty text, so every value gets a prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_config_k)).cast("double")


def approx_distinct_counts(trading: DataFrame, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct contracts, counterparties and products traded."""
    return trading.agg(
        distinct_estimate("contract_ref", lg_config_k).alias("approx_contracts"),
        distinct_estimate("counterparty_id", lg_config_k).alias("approx_counterparties"),
        distinct_estimate("product", lg_config_k).alias("approx_products"),
    )


def approx_lc_lag_quantiles(
    shipment: DataFrame,
    quantiles: list[float] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of the LC-minus-BL lag over LC-and-BL rows whose
    LC date parsed; each answer is a lag that occurs in the data, with rank
    error about ``1 / accuracy``. No lags gives null answers."""
    qs = list(quantiles or DEFAULT_QUANTILES)
    considered = shipment.where(
        F.col("lc_available") & F.col("bl_available") & F.col("lc_bl_lag_days").isNotNull()
    )
    summary = considered.agg(
        F.percentile_approx("lc_bl_lag_days", [float(q) for q in qs], accuracy).alias("_lags")
    )
    return summary.select(
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_pos", "quantile"), "_lags"
    ).select("quantile", F.try_element_at("_lags", F.col("_pos") + 1).cast("int").alias("lag_days"))

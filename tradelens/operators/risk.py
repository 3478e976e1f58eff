"""Trade risk score: a 0-7 point score per shipment row and its
Red/Amber/Green band.

One point each for: K2, K2 chit, certificate of origin or bill of lading
exactly ``'N'``; an unclassified product; an LC payment term without an LC
number; a contract at or above the limit-utilisation threshold. A condition
on a missing value scores nothing, so shipments without a logistics row, a
master record or a risk position gain no points from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import (
    exact_sum,
    RISK_DOCUMENT_FLAGS,
    TRACKED_FLAGS,
    blank_if_null,
    null_if_token,
    ratio,
    round_half_even,
)
from tradelens.functions.ranking import top_k
from tradelens.operators.classification import classification_by_name

# Limit utilisation, in percent, at or above which a contract is near its limit.
DEFAULT_LIMIT_PCT = 80.0

# Band names in ascending order of risk.
BANDS = ["Green", "Amber", "Red"]

FACTOR_COLUMNS = [
    "shipment_id",
    "contract_ref",
    "counterparty_name",
    "product",
    "discharge_port",
    "lc_number",
    "payment_terms_id",
    *TRACKED_FLAGS,
    "has_hs_code",
    "limit_utilisation_pct",
]

DETAIL_COLUMNS = ["shipment_id", "contract_ref", "counterparty_name", "product", "discharge_port", "risk_score", "rag"]


def risk_lookups(
    logistics: DataFrame, product_hs: DataFrame, risk_positions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three lookups of the score inputs: tracked flags per shipment
    (null shown as ``''``), HS classification per product name (lowest
    material code wins) and limit utilisation per contract."""
    flags = logistics.select("shipment_id", *[blank_if_null(c).alias(c) for c in TRACKED_FLAGS])
    hs = classification_by_name(product_hs)
    limits = risk_positions.select("contract_ref", "limit_utilisation_pct")
    return flags, hs, limits


def join_risk_lookups(
    trading: DataFrame, lookups: tuple[DataFrame | None, DataFrame, DataFrame], carry: list[str] | None = None
) -> DataFrame:
    """Trading rows extended by ``risk_lookups``; unmatched rows are kept and
    null keys never match. Rows of ``documents.documented_shipments`` need no flag
    lookup (None)."""
    flags, hs, limits = lookups
    extra = list(carry or [])
    own_flags = [] if flags is not None else [F.when(F.col("documented"), blank_if_null(c)).alias(c) for c in TRACKED_FLAGS]
    base = trading.select(*[null_if_token(c).alias(c) for c in FACTOR_COLUMNS[:7]], *own_flags, *extra)
    flagged = base if flags is None else base.join(flags, "shipment_id", "left")
    return (
        flagged.join(hs, "product", "left")
        .join(limits, "contract_ref", "left")
        .select(*FACTOR_COLUMNS, *extra)
    )


def risk_factors(
    trading: DataFrame,
    logistics: DataFrame,
    product_hs: DataFrame,
    risk_positions: DataFrame,
    carry: list[str] | None = None,
) -> DataFrame:
    """Trading rows with the score inputs looked up; unmatched rows are kept.

    Flags come by ``shipment_id`` (repeated logistics rows multiply), the HS
    classification by exact product name from its lowest material code
    (never multiplies) and the limit utilisation by ``contract_ref``
    (repeated positions multiply). Three lookups on three different keys;
    adaptive execution broadcasts the small sides and splits skewed
    partitions of the rest. ``carry`` names further trading columns to keep
    after the factor columns, such as ``shipment_month`` for trends.
    """
    return join_risk_lookups(trading, risk_lookups(logistics, product_hs, risk_positions), carry)


def _point(condition):
    return F.when(condition, 1).otherwise(0)


def point_conditions(limit_pct: float = DEFAULT_LIMIT_PCT) -> dict:
    """The seven score conditions of a ``risk_factors`` row, by name. A
    condition on a null value is null, which scores nothing."""
    lc_missing = F.col("payment_terms_id").contains("LC") & (
        F.col("lc_number").isNull() | F.col("lc_number").rlike(r"^\s*$")
    )
    conditions = {f"{c[: -len('_flag')]}_missing": F.col(c) == "N" for c in RISK_DOCUMENT_FLAGS}
    conditions["hs_code_missing"] = ~F.col("has_hs_code")
    conditions["lc_missing"] = lc_missing
    conditions["near_limit"] = F.col("limit_utilisation_pct") >= F.lit(float(limit_pct))
    return conditions


def score_expression(limit_pct: float = DEFAULT_LIMIT_PCT):
    """The 0-7 score of a ``risk_factors`` row, as an integer column."""
    points = [_point(c) for c in point_conditions(limit_pct).values()]
    return sum(points[1:], points[0]).cast("int")


def band_expression(score="risk_score"):
    """``Green`` for 0-1 points, ``Amber`` for 2-3, ``Red`` for 4 or more."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s <= 1, F.lit("Green")).when(s <= 3, F.lit("Amber")).otherwise(F.lit("Red"))


def scored_risk(factors: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """``risk_factors`` rows plus ``risk_score`` and ``rag``: the nineteen
    columns of the exported risk table."""
    return factors.withColumn("risk_score", score_expression(limit_pct)).withColumn("rag", band_expression())


def risk_score(scored: DataFrame) -> DataFrame:
    return scored.select("shipment_id", "contract_ref", "risk_score")


def rag_band(scored: DataFrame) -> DataFrame:
    return scored.select("shipment_id", "contract_ref", "risk_score", "rag")


def risk_score_detail(scored: DataFrame) -> DataFrame:
    return scored.select(*DETAIL_COLUMNS)


def rag_distribution(scored: DataFrame) -> DataFrame:
    """Rows per band, always all three bands in Green, Amber, Red order.

    Three conditional counts in one aggregate; no join against a band list.
    """
    counts = scored.agg(*[F.count_if(F.col("rag") == b).alias(b) for b in BANDS])
    rows = [F.struct(F.lit(b).alias("rag"), F.col(b).alias("count")) for b in BANDS]
    return counts.select(F.inline(F.array(*rows)))


def high_risk_shipments(scored: DataFrame) -> DataFrame:
    """The Red rows of the risk detail."""
    return risk_score_detail(scored).where(F.col("rag") == "Red")


def _red_count_by(scored: DataFrame, key: str, k: int | None) -> DataFrame:
    grouped = (
        scored.where((F.col("rag") == "Red") & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k(grouped, "count", key, k)


def high_risk_counterparties(scored: DataFrame, k: int = 8) -> DataFrame:
    return _red_count_by(scored, "counterparty_name", k)


def high_risk_products(scored: DataFrame) -> DataFrame:
    """Red rows per product for every product with one; no limit."""
    return _red_count_by(scored, "product", None)


def high_risk_ports(scored: DataFrame, k: int = 8) -> DataFrame:
    return _red_count_by(scored, "discharge_port", k)


def near_limit_condition(limit_pct: float = DEFAULT_LIMIT_PCT):
    return F.col("limit_utilisation_pct") >= F.lit(float(limit_pct))


def near_limit_contracts(risk_positions: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """Position rows at or above ``limit_pct`` utilisation, counted on the
    positions themselves, not on their match with trading."""
    return risk_positions.agg(F.count_if(near_limit_condition(limit_pct)).alias("near_limit_contracts"))


def risk_kpis(scored: DataFrame, risk_positions: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """Scored rows, Red rows and near-limit positions in one row.

    Scored rows and position rows are stacked and reduced by one aggregate
    instead of joining two single-row results.
    """
    from_scored = scored.select(
        F.lit(True).alias("_scored"),
        (F.col("rag") == "Red").alias("_red"),
        F.lit(None).cast("boolean").alias("_near"),
    )
    from_positions = risk_positions.select(
        F.lit(False).alias("_scored"),
        F.lit(None).cast("boolean").alias("_red"),
        near_limit_condition(limit_pct).alias("_near"),
    )
    return from_scored.unionByName(from_positions).agg(
        F.count_if("_scored").alias("scored_shipments"),
        F.count_if("_red").alias("high_risk_shipment_count"),
        F.count_if("_near").alias("near_limit_contracts"),
    )


def monthly_rag_trend(scored: DataFrame) -> DataFrame:
    """Scored rows per shipment month and band, with the Red share in
    percent, to show whether trade risk is improving. Needs ``scored`` built
    with ``shipment_month`` carried; months compare as text."""
    counts = (
        scored.where(F.col("shipment_month").isNotNull())
        .groupBy("shipment_month")
        .agg(
            *[F.count_if(F.col("rag") == b).alias(b.lower()) for b in BANDS],
            F.count(F.lit(1)).alias("scored"),
        )
    )
    return counts.withColumn(
        "red_pct", round_half_even(ratio(F.col("red"), F.col("scored")) * F.lit(100.0), 1)
    ).orderBy("shipment_month")


def counterparty_limit_exposure(
    trading: DataFrame, risk_positions: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT
) -> DataFrame:
    """Per counterparty id: contract value and rows traded, risk positions,
    positions at or above the limit threshold and the highest utilisation.

    Trading and position rows are stacked and grouped once by counterparty
    id, so the two extracts are never joined and a counterparty with a large
    share of rows is combined map-side.
    """
    from_trading = trading.select(
        "counterparty_id",
        F.col("invoice_amount_usd").alias("_value"),
        F.lit(1).alias("_trade"),
        F.lit(None).cast("int").alias("_position"),
        F.lit(None).cast("boolean").alias("_near"),
        F.lit(None).cast("double").alias("_util"),
    )
    from_positions = risk_positions.select(
        "counterparty_id",
        F.lit(None).cast("double").alias("_value"),
        F.lit(None).cast("int").alias("_trade"),
        F.lit(1).alias("_position"),
        near_limit_condition(limit_pct).alias("_near"),
        F.col("limit_utilisation_pct").alias("_util"),
    )
    return (
        from_trading.unionByName(from_positions)
        .where(F.col("counterparty_id").isNotNull())
        .groupBy("counterparty_id")
        .agg(
            round_half_even(F.coalesce(exact_sum("_value"), F.lit(0.0)), 2).alias("contract_value_usd"),
            F.count("_trade").alias("shipment_rows"),
            F.count("_position").alias("positions"),
            F.count_if("_near").alias("near_limit_positions"),
            F.max("_util").alias("max_utilisation_pct"),
        )
        .orderBy(F.col("near_limit_positions").desc(), F.col("contract_value_usd").desc(), "counterparty_id")
    )


def risk_score_drivers(scored: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """For each of the seven score points: scored rows it applies to and Red
    rows it applies to, showing what drives high risk. One aggregate over
    the scored rows; seven rows in score order."""
    conditions = point_conditions(limit_pct)
    red = F.col("rag") == "Red"
    counts = scored.agg(
        *[
            agg
            for name, cond in conditions.items()
            for agg in (F.count_if(cond).alias(f"{name}__all"), F.count_if(cond & red).alias(f"{name}__red"))
        ]
    )
    rows = [
        F.struct(
            F.lit(name).alias("point"),
            F.col(f"{name}__all").alias("rows"),
            F.col(f"{name}__red").alias("red_rows"),
        )
        for name in conditions
    ]
    return counts.select(F.inline(F.array(*rows)))

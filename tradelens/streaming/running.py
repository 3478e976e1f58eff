"""Running aggregates over streamed extracts.

The aggregates group by report keys (shipment month, document flag, risk
band), not by event-time windows, so no watermark applies and a row that
arrives months late still adds to its own month. State holds one row per
key, which stays small however many rows stream through.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import exact_sum, round_half_even
from tradelens.operators import documents, risk
from tradelens.operators.silver import silver_product_hs


def run_complete_aggregate(
    aggregate: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
):
    """Run a streaming aggregate, overwriting ``table_path`` with the full
    current result after every micro-batch.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running and the caller owns the returned handle.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def monthly_value_aggregate(trading_stream: DataFrame) -> DataFrame:
    """Contract value per shipment month, maintained as rows arrive."""
    return (
        trading_stream.where(F.col("shipment_month").isNotNull())
        .groupBy("shipment_month")
        .agg(round_half_even(F.coalesce(exact_sum("invoice_amount_usd"), F.lit(0.0)), 2).alias("invoice_amount_usd"))
    )


def document_counts_aggregate(logistics_stream: DataFrame) -> DataFrame:
    """Running held and applicable counts for every tracked flag (one row)."""
    return logistics_stream.agg(*documents.completion_columns())


def document_completion_from_counts(counts: DataFrame) -> DataFrame:
    """Eight completion rows from the running counts."""
    return documents.completion_rows(counts)


def static_risk_lookups(
    logistics: DataFrame, product_master: DataFrame, risk_positions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The score lookups prepared once for a stream and persisted.

    A stream-static join re-runs the static side's plan in every
    micro-batch; persisting the three reduced lookups (only the columns the
    score reads, one classification row per product) means each batch reads
    them from executor memory or local disk instead of rescanning and
    re-aggregating the extracts. Call ``unpersist`` on them when the stream
    stops.
    """
    lookups = risk.risk_lookups(logistics, silver_product_hs(product_master), risk_positions)
    return tuple(df.persist(StorageLevel.MEMORY_AND_DISK) for df in lookups)


def rag_count_aggregate(
    trading_stream: DataFrame,
    lookups: tuple[DataFrame, DataFrame, DataFrame],
    limit_pct: float = risk.DEFAULT_LIMIT_PCT,
) -> DataFrame:
    """Rows per risk band, each streamed trading row scored against the
    static lookups (stream-static left joins, fan-out included)."""
    factors = risk.join_risk_lookups(trading_stream, lookups)
    return risk.scored_risk(factors, limit_pct).groupBy("rag").agg(F.count(F.lit(1)).alias("count"))


def rag_distribution_from_counts(counts: DataFrame) -> DataFrame:
    """All three bands in order, zero-filled, from the running band counts."""
    totals = counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("rag") == b, F.col("count"))), F.lit(0)).cast("bigint").alias(b) for b in risk.BANDS]
    )
    rows = [F.struct(F.lit(b).alias("rag"), F.col(b).alias("count")) for b in risk.BANDS]
    return totals.select(F.inline(F.array(*rows)))


def job_paths(folder: str) -> tuple[str, str]:
    """(result table, checkpoint) below a job folder."""
    return os.path.join(folder, "result"), os.path.join(folder, "checkpoint")


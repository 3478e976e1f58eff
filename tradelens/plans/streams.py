"""Streaming report jobs taking ``(spark, source_dir)``.

Each call streams what has arrived in the extract of ``source_dir`` and returns
the resulting table. With a ``state_dir``, progress and result are kept there, and
the next call on the same folder reads only what is new. Without one, the call
starts afresh below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import tariffs, timelines
from tradelens.schemas import STAGE_GATE_EVENTS
from tradelens.session import job_folder
from tradelens.sources import Extracts
from tradelens.streaming import overdue, running, upsert
from tradelens.streaming.sources import extract_file, extract_stream


def streaming_monthly_contract_value(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Contract value per shipment month, maintained from the trading stream."""
    table, checkpoint = running.job_paths(state_dir or job_folder(spark, "streaming_monthly_contract_value", fresh=True))
    stream = extract_stream(spark, extract_file(source_dir, "trading"), "trading")
    running.run_complete_aggregate(running.monthly_value_aggregate(stream), table, checkpoint)
    return spark.read.parquet(table).select("shipment_month", "invoice_amount_usd").orderBy("shipment_month")


def streaming_document_compliance(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-document completion, maintained from the logistics stream."""
    table, checkpoint = running.job_paths(state_dir or job_folder(spark, "streaming_document_compliance", fresh=True))
    stream = extract_stream(spark, extract_file(source_dir, "logistics"), "logistics")
    running.run_complete_aggregate(running.document_counts_aggregate(stream), table, checkpoint)
    return running.document_completion_from_counts(spark.read.parquet(table))


def streaming_rag_distribution(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Risk band counts, maintained from the trading stream scored against
    the static logistics, product and position extracts."""
    table, checkpoint = running.job_paths(state_dir or job_folder(spark, "streaming_rag_distribution", fresh=True))
    x = Extracts(spark, source_dir)
    stream = extract_stream(spark, extract_file(source_dir, "trading"), "trading")
    lookups = running.static_risk_lookups(x.logistics, x.product_master, x.risk_positions)
    try:
        running.run_complete_aggregate(running.rag_count_aggregate(stream, lookups), table, checkpoint)
    finally:
        for df in lookups:
            df.unpersist()
    return running.rag_distribution_from_counts(spark.read.parquet(table))


def streaming_shipment_upsert(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current-shipment table after streaming every trading row."""
    target, checkpoint = running.job_paths(state_dir or job_folder(spark, "streaming_shipment_upsert", fresh=True))
    stream = extract_stream(spark, extract_file(source_dir, "trading"), "trading")
    upsert.run_upsert(stream, target, checkpoint)
    return upsert.current_shipments(spark, target)


def streaming_unclaimed_saving(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Total unclaimed preferential saving and the missed-saving, preference
    and unknown-code row counts, maintained from the trading stream priced
    against the product master, certificates and tariff masters as static
    lookups."""
    table, checkpoint = running.job_paths(state_dir or job_folder(spark, "streaming_unclaimed_saving", fresh=True))
    x = Extracts(spark, source_dir)
    stream = extract_stream(spark, extract_file(source_dir, "trading"), "trading")
    # Prepared once and persisted, so micro-batches do not rescan the extracts.
    lookups = tuple(
        df.persist(StorageLevel.MEMORY_AND_DISK)
        for df in tariffs.tariff_lookups(x.product_master, x.logistics, x.mfn_rates, x.fta_rates)
    )
    try:
        kpis = tariffs.tariff_optimisation_kpis(tariffs.join_tariff_lookups(stream, lookups))
        running.run_complete_aggregate(kpis, table, checkpoint)
    finally:
        for df in lookups:
            df.unpersist()
    return spark.read.parquet(table)


def streaming_stage_gate_backlog(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Shipments now standing at each stage gate, maintained from the gate events.

    Late events never move a shipment back, and repeated ones change nothing."""
    target, checkpoint = running.job_paths(state_dir or job_folder(spark, "streaming_stage_gate_backlog", fresh=True))
    stream = extract_stream(spark, extract_file(source_dir, "stage_gate_events"), "stage_gate_events")
    upsert.run_upsert(stream, target, checkpoint, newest=timelines.current_stage_gates)
    current = upsert.current_shipments(spark, target, timelines.current_stage_gates, STAGE_GATE_EVENTS)
    return timelines.stage_gate_backlog(current)


def streaming_overdue_completion(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    grace: dt.timedelta = dt.timedelta(days=7),
    as_of: dt.datetime = dt.datetime(2026, 8, 6, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Shipments reported as fulfilled that did not pass the last stage gate within
    ``grace``, as known when both streams have been read."""
    folder = state_dir or job_folder(spark, "streaming_overdue_completion", fresh=True)
    deliveries, passages = running.job_paths(f"{folder}/deliveries"), running.job_paths(f"{folder}/passages")
    trading = extract_stream(spark, extract_file(source_dir, "trading"), "trading")
    upsert.run_upsert(overdue.reported_deliveries(trading), *deliveries, newest=overdue.first_deliveries)
    events = extract_stream(spark, extract_file(source_dir, "stage_gate_events"), "stage_gate_events")
    upsert.run_upsert(overdue.gate_passages(events), *passages, newest=overdue.standing_and_passage)
    return overdue.overdue_completions(
        upsert.current_shipments(spark, deliveries[0], overdue.first_deliveries, overdue.DELIVERIES),
        upsert.current_shipments(spark, passages[0], overdue.standing_and_passage, overdue.PASSAGES),
        grace,
        as_of,
    )

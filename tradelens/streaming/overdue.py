"""Shipments that one system reports as delivered and the other never closed.

Both streams keep a small table of what matters per shipment: when it was first
reported as fulfilled, when it first passed the last stage gate, and where it stands.
Alerts are derived from the two tables, so an event can raise, change or withdraw
one however late it comes. For that reason no watermark drops late rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

DELIVERIES = StructType().add("shipment_id", StringType()).add("delivered_at", TimestampType())
PASSAGES = (
    StructType().add("shipment_id", StringType()).add("entered_at", TimestampType()).add("stage_gate", StringType()).add("passed_at", TimestampType())
)


def reported_deliveries(trading: DataFrame) -> DataFrame:
    rows = trading.where("status = 'Fulfilled' AND shipment_id IS NOT NULL")
    return rows.select("shipment_id", F.col("extracted_at").alias("delivered_at"))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per shipment; applying it to results of parts gives that of the whole."""
    return deliveries.groupBy("shipment_id").agg(F.min("delivered_at").alias("delivered_at"))


def gate_passages(events: DataFrame, last_gate: str = "SG10") -> DataFrame:
    passed = F.when(F.col("stage_gate") == last_gate, F.col("entered_at"))
    return events.where("shipment_id IS NOT NULL").select("shipment_id", "entered_at", "stage_gate", passed.alias("passed_at"))


def standing_and_passage(passages: DataFrame) -> DataFrame:
    """Latest gate and first passage of the last one, per shipment; may be applied
    again to results of parts."""
    latest = F.max(F.struct("entered_at", "stage_gate")).alias("latest")
    found = passages.groupBy("shipment_id").agg(latest, F.min("passed_at").alias("passed_at"))
    return found.select("shipment_id", "latest.entered_at", "latest.stage_gate", "passed_at")


def overdue_completions(deliveries: DataFrame, passages: DataFrame, grace: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """Delivered shipments that were not past the last gate within ``grace``."""
    due = deliveries.withColumn("due_at", F.col("delivered_at") + F.lit(grace)).where(F.col("due_at") < F.lit(as_of))
    late = F.col("passed_at").isNull() | (F.col("passed_at") > F.col("due_at"))
    return due.join(passages, "shipment_id", "left").where(late).select("shipment_id", "delivered_at", "due_at", F.col("stage_gate").alias("last_gate"))

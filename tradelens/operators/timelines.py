"""How shipments move over time: waits at stage gates and status periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.medians import group_medians

MICROS_PER_HOUR = 3.6e9


def stage_gate_waiting_times(events: DataFrame) -> DataFrame:
    """Entries per stage gate and how long the finished ones waited, in hours.

    An entry is finished when the same shipment enters any gate at a later
    time. Exact repeats of an event count once.
    """
    # One row per shipment and time, so that the next row is strictly later.
    times = events.groupBy("shipment_id", "entered_at").agg(F.collect_set(F.struct("stage_gate")).alias("gates"))
    following = F.lead("entered_at").over(Window.partitionBy("shipment_id").orderBy("entered_at"))
    wait = F.when(F.col("shipment_id").isNotNull(), F.unix_micros(following) - F.unix_micros("entered_at"))
    entries = times.withColumn("wait", wait).select(F.explode("gates").alias("gate"), "wait")
    hours = F.col("wait") / F.lit(MICROS_PER_HOUR)
    total = F.sum(F.col("wait").cast("decimal(20,0)")).cast("double")
    entries = entries.select("gate.stage_gate", "wait")
    gates = entries.groupBy("stage_gate").agg(
        F.count("*").alias("entries"),
        F.count("wait").alias("finished_entries"),
        F.count_if(F.col("wait").isNull()).alias("open_entries"),
        (F.try_divide(total, F.count("wait")) / F.lit(MICROS_PER_HOUR)).alias("mean_wait_hours"),
        F.max(hours).alias("longest_wait_hours"),
    )
    middle = group_medians(entries, "stage_gate", "wait").withColumnRenamed("stage_gate", "__gate")
    median = (F.col("below") / F.lit(MICROS_PER_HOUR) + F.col("above") / F.lit(MICROS_PER_HOUR)) / 2
    return gates.join(middle, F.col("stage_gate").eqNullSafe(F.col("__gate")), "left").select(
        "stage_gate",
        "entries",
        "finished_entries",
        "open_entries",
        "mean_wait_hours",
        median.alias("median_wait_hours"),
        "longest_wait_hours",
    )


def current_stage_gates(events: DataFrame) -> DataFrame:
    """The latest event of every shipment; of several gates at one time, the
    one whose text is greatest. Applying it again to results of parts gives the
    result of the whole."""
    latest = events.where("shipment_id IS NOT NULL").groupBy("shipment_id").agg(F.max(F.struct("entered_at", "stage_gate")).alias("latest"))
    return latest.select("shipment_id", "latest.stage_gate", "latest.entered_at")


def stage_gate_backlog(current: DataFrame) -> DataFrame:
    """Shipments standing at each stage gate, and when the last of them came."""
    return current.groupBy("stage_gate").agg(F.count("*").alias("shipments"), F.max("entered_at").alias("latest_entry"))


def shipment_status_history(trading: DataFrame) -> DataFrame:
    """The periods in which each shipment kept one status.

    A shipment is observed at each extraction time of its rows; of several
    statuses at one time the greatest counts. The last period has no end.
    """
    observed = trading.where("extracted_at IS NOT NULL").groupBy("shipment_id", "extracted_at").agg(F.max("status").alias("status"))
    in_time = Window.partitionBy("shipment_id").orderBy("extracted_at")
    numbered = observed.select(
        "*",
        F.row_number().over(in_time).alias("number"),
        F.lag("status").over(in_time).alias("before"),
        F.count("*").over(Window.partitionBy("shipment_id")).alias("times"),
    )
    starts = numbered.where((F.col("number") == 1) | ~F.col("status").eqNullSafe(F.col("before")))
    next_number = F.coalesce(F.lead("number").over(in_time), F.col("times") + 1)
    return starts.select(
        "shipment_id",
        "status",
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(in_time).alias("valid_to"),
        (next_number - F.col("number")).cast("long").alias("observations"),
    )


GATES = [f"SG{n}" for n in range(1, 11)]


def stage_gate_conformance(events: DataFrame) -> DataFrame:
    """Every event at which a shipment left the order SG1 to SG10.

    Each event is compared with the one before it, the first with a start before
    SG1. Exact repeats count once and other gate texts are passed over.
    """
    number = F.array_position(F.array(*[F.lit(g) for g in GATES]), F.col("stage_gate")).cast("int")
    entered = events.where(F.col("stage_gate").isin(GATES) & F.col("shipment_id").isNotNull()).distinct().withColumn("number", number)
    in_order = Window.partitionBy("shipment_id").orderBy("entered_at", "number")
    steps = entered.withColumn("before", F.lag("number", 1, 0).over(in_order)).withColumn("from_gate", F.lag("stage_gate").over(in_order))
    ahead = F.col("number") - F.col("before")
    deviation = F.when(ahead > 1, "Skipped").when(ahead == 0, "Repeated").otherwise("Backward")
    return steps.where(ahead != 1).select(
        "shipment_id", "entered_at", "from_gate", F.col("stage_gate").alias("to_gate"), deviation.alias("deviation"),
        F.greatest(ahead - 1, F.lit(0)).alias("skipped_gates"),
    )

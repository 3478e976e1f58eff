"""When shipments under way will pass the last stage gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_GATE = "SG10"
HOUR, DAY = 3_600_000_000, 24


def _hours(start: Column, end: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(HOUR))


def sailing_forecast(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """When each shipment under way at ``cutoff`` will enter the last stage gate, and
    when it did.

    A shipment is compared with those that got through before ``cutoff``: from the
    same gate, after a journey up to there that was as quick (a third each counts as
    quick, usual and slow), and after waiting at least as many days. The forecast is
    the median of their waits. Where none waited as long, it is ``cutoff``.

    Waits are counted per hour before any median is taken, so the tables of waits
    grow with the time covered and not with the number of shipments.
    """
    now = F.lit(cutoff)
    events = events.where("shipment_id IS NOT NULL AND entered_at IS NOT NULL")
    before, at_end = F.col("entered_at") < now, F.col("stage_gate") == LAST_GATE
    journeys = events.groupBy("shipment_id").agg(
        F.min("entered_at").alias("started"),
        F.max(F.when(before, F.struct("entered_at", "stage_gate"))).alias("latest"),
        F.min(F.when(before & at_end, F.col("entered_at"))).alias("finished"),
        F.min(F.when(~before & at_end, F.col("entered_at"))).alias("actual_at"),
    )
    done = journeys.where("finished IS NOT NULL").select("shipment_id", "started", "finished")
    passed = events.where(before).distinct().join(done, "shipment_id").where("entered_at < finished")
    waits = passed.groupBy(
        "stage_gate", _hours(F.col("started"), F.col("entered_at")).alias("travelled"), _hours(F.col("entered_at"), F.col("finished")).alias("wait")
    ).agg(F.count("*").alias("shipments"))

    thirds = waits.groupBy("stage_gate").agg(F.percentile("travelled", [1 / 3, 2 / 3], F.col("shipments")).alias("thirds"))

    pace = F.size(F.filter("thirds", lambda t: F.col("travelled") > t)).alias("pace")

    per_hour = waits.join(thirds, "stage_gate").groupBy("stage_gate", pace, "wait").agg(F.sum("shipments").alias("shipments"))
    waited = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("wait") / DAY))).alias("days")
    expected = per_hour.select("*", waited).groupBy("stage_gate", "pace", "days").agg(F.percentile("wait", 0.5, F.col("shipments")).alias("expected"))

    under_way = journeys.where("latest IS NOT NULL AND finished IS NULL").select(
        "shipment_id", F.col("latest.entered_at").alias("last_entry"), F.col("latest.stage_gate").alias("stage_gate"), "started", "actual_at"
    )
    standing = under_way.select(
        "*", _hours(F.col("started"), F.col("last_entry")).alias("travelled"), F.floor(_hours(F.col("last_entry"), now) / DAY).alias("days")
    )
    forecast = standing.join(thirds, "stage_gate", "left").select(*standing.columns, pace).join(expected, ["stage_gate", "pace", "days"], "left")
    arrival = F.timestamp_micros((F.unix_micros("last_entry") + F.col("expected") * HOUR).cast("long"))
    return forecast.select("shipment_id", "last_entry", F.greatest(arrival, now).alias("forecast_at"), "actual_at")

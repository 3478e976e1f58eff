"""Tables of the newest row per shipment, kept up to date from a stream.

Each micro-batch is reduced to the newest row per shipment and written to
its own folder ``changes/batch=<id>``; a replayed batch overwrites exactly
that folder, so a restart never doubles or loses a shipment. The current
table is the newest row per shipment across the latest compacted base and
the change folders after it, so a late row older than the one already held
never rolls a shipment back, whatever order or batch split the rows arrive
in. ``compact`` folds the changes into a new base so reads stay bounded as
batches accumulate; older folders are left in place for the owner of the
storage to expire.

The table holds trading rows unless the caller names another reduction to the
newest rows and its schema.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.operators.validation import latest_shipment_versions
from tradelens.schemas import TRADING


def changes_path(target: str) -> str:
    return os.path.join(target, "changes")


def base_path(target: str) -> str:
    return os.path.join(target, "base")


def run_upsert(
    trading_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
    newest: Callable[[DataFrame], DataFrame] = latest_shipment_versions,
):
    """Start the upsert stream into ``target``; with ``available_now`` it
    processes what has arrived and stops."""
    changes = changes_path(target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest(batch).write.mode("overwrite").parquet(os.path.join(changes, f"batch={batch_id}"))

    writer = (
        trading_stream.writeStream.outputMode("append")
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


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a folder of partition-style sub-folders, or None if it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_shipments(
    spark: SparkSession,
    target: str,
    newest: Callable[[DataFrame], DataFrame] = latest_shipment_versions,
    schema: StructType = TRADING,
) -> DataFrame:
    """The current-shipment table: newest row per shipment over the latest
    compacted base and the change folders written after it.

    Change folders are ``batch=<id>`` partitions, so the ``batch > upto``
    filter prunes folders already folded into the base without listing them.
    """
    columns = schema.fieldNames()
    changes = _read(spark, changes_path(target))
    base = _read(spark, base_path(target))
    parts = []
    if base is not None:
        upto = base.agg(F.max("upto")).first()[0]
        parts.append(base.where(F.col("upto") == upto).select(*columns))
        if changes is not None:
            changes = changes.where(F.col("batch") > upto)
    if changes is not None:
        parts.append(changes.select(*columns))
    if not parts:
        return spark.createDataFrame([], schema)
    return newest(reduce(DataFrame.unionByName, parts))


def compact(
    spark: SparkSession,
    target: str,
    newest: Callable[[DataFrame], DataFrame] = latest_shipment_versions,
    schema: StructType = TRADING,
) -> str:
    """Write the current table as a new base covering every change so far;
    later reads start from it instead of replaying all change folders. A table
    other than that of trading rows takes the arguments that it is read with."""
    changes = _read(spark, changes_path(target))
    if changes is None:
        return ""
    upto = changes.agg(F.max("batch")).first()[0]
    path = os.path.join(base_path(target), f"upto={upto}")
    base = _read(spark, base_path(target))
    if base is not None and base.agg(F.max("upto")).first()[0] == upto:
        return path  # nothing has arrived since; the base must not replace itself
    current_shipments(spark, target, newest, schema).write.mode("overwrite").parquet(path)
    return path


__all__ = ["compact", "current_shipments", "run_upsert"]

"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions (one
# counterparty or product can hold a large share of all rows) and turns a join
# into a broadcast only when the measured side is under its threshold. Before
# execution, a side is broadcast only when its estimated size is under
# ``spark.sql.autoBroadcastJoinThreshold``; the compression factor scales
# Parquet file sizes to their decoded size, so a compressed file that would
# expand past the threshold in memory is not broadcast. Everything larger is
# joined by sort-merge. Shuffle partitions are coalesced towards the advisory
# size, so ``spark.sql.shuffle.partitions`` can be set high for the largest
# shuffle without leaving small stages with thousands of tiny tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key also where a later join reuses the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.fileCompressionFactor": "4.0",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tradelens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` applied.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one partition of the largest shuffle fits in an
    executor's memory (adaptive execution coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        # On a cluster, coalesce shuffle partitions towards the advisory size
        # instead of keeping as many as possible, so tasks stay large enough
        # to amortise their scheduling cost.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their streaming checkpoints, written intermediate tables and
    default outputs below it, so every executor sees them and they survive the
    loss of any one machine. On a local master with no setting, a fresh folder
    is created and registered for the session; on a cluster the setting is
    required, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tradelens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for ``job`` under the checkpoint root.

    With ``fresh`` the folder name carries a unique suffix, for state that must
    not be shared between runs.
    """
    name = f"{job}-{uuid.uuid4().hex[:12]}" if fresh else job
    return os.path.join(checkpoint_root(spark), "tradelens", name)

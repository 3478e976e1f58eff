"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import job_folder


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, its smallest connected node, for every node of the
    two columns of ``links``.

    Nodes are tied to ever smaller neighbours until each group is a star around its
    smallest node. The number of rounds grows with the logarithm of the longest
    chain. Each round is written to the shared folder, so that a lost executor
    costs no more than one. Links to null are ignored.
    """
    spark, (a, b) = links.sparkSession, links.columns
    ties = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(f"`{a}` <> `{b}`").distinct()
    before = None
    while True:
        path = job_folder(spark, "linked-records", fresh=True)
        ties.write.parquet(path)
        ties = spark.read.parquet(path)
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # Everything larger than a node moves to the smallest of its neighbours ...
        lowest = ties.groupBy("node").agg(F.min("low").alias("lowest"))
        moved = ties.join(lowest.withColumnRenamed("node", "low"), "low", "left").select("node", F.coalesce("lowest", "low").alias("low")).distinct()
        # ... and so do its smaller neighbours.
        lowest = moved.groupBy("node").agg(F.min("low").alias("lowest"))
        others = moved.join(lowest, "node").where("low <> lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        ties = lowest.select("node", F.col("lowest").alias("low")).unionByName(others).distinct()
    centres = ties.select(F.col("low").alias("node"), F.col("low").alias("group")).distinct()
    return ties.select("node", F.col("low").alias("group")).unionByName(centres)

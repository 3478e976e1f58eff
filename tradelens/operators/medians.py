"""Exact medians of groups of any size.

The middle value is found digit by digit: each pass counts the rows per next digit
among those that share the digits found so far. Counts are combined in every task
before they are sent, so no task ever holds or sorts the values of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIGIT_BITS = 16
VALUE_BITS = 48


def group_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and the values ``below`` and ``above`` the middle of each one's
    non-null ``value``, equal if their number is odd.

    Values are whole numbers of less than 2^48 either way; a null group is one of
    its own.
    """
    rows = values.where(F.col(value).isNotNull()).select(F.struct(group).alias("key"), F.col(value).cast("long").alias("value"))
    count = F.col("count")
    ranks = F.array(F.struct(F.lit("below").alias("side"), F.floor((count + 1) / 2).alias("rank")), F.struct(F.lit("above").alias("side"), F.floor(count / 2 + 1).alias("rank")))
    targets = rows.groupBy("key").count().select("key", F.inline(ranks))
    for shift in range(VALUE_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        step = rows.withColumn("digits", F.shiftright("value", shift))
        on = ["key"]
        if "digits" in targets.columns:
            step = step.withColumn("leading", F.shiftright("value", shift + DIGIT_BITS))
            targets, on = targets.withColumnRenamed("digits", "leading"), ["key", "leading"]
        counted = step.groupBy(*on, "digits").count().join(targets, on)
        upto = F.sum("count").over(Window.partitionBy("key", "side").orderBy("digits"))
        found = counted.withColumn("upto", upto).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("count") < F.col("rank")))
        targets = found.select("key", "side", "digits", (F.col("rank") - F.col("upto") + F.col("count")).alias("rank"))
    sides = [F.max(F.when(F.col("side") == s, F.col("digits"))).alias(s) for s in ("below", "above")]
    return targets.groupBy("key").agg(*sides).select(F.col(f"key.{group}").alias(group), "below", "above")

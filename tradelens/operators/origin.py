"""Which products count as home-made under rules of origin."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import round_half_even
from tradelens.session import job_folder


def _amount(value: Column) -> Column:
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def _total(amounts: Column) -> Column:
    """Sum from the smallest up, so that the order of components changes nothing."""
    return F.aggregate(F.array_sort(amounts), F.lit(0.0), lambda a, b: a + b)


def originating_shares(product_specs: DataFrame, origin: str) -> DataFrame:
    """``material_code`` and ``share``, the part of each product's cost that
    originates in ``origin``, through all levels of its recipe.

    Null where the cost is 0, where a product contains itself, and for all that
    contains such a product. Products are settled from the bottom up, one level of
    recipes per round. Each round is written to the shared folder and covers only
    the products still open.
    """
    spark = product_specs.sparkSession
    rows = product_specs.select("material_code", _amount(F.col("processing_cost_usd_per_mt")).alias("processing"), F.explode_outer("components").alias("part"))
    products = product_specs.select(F.col("material_code").alias("component"))
    part, cost = F.col("part"), _amount(F.col("part.cost_usd_per_mt"))
    rows = rows.join(products, F.col("part.material_code") == F.col("component"), "left")
    bought = F.when(part["country_of_origin"] == origin, cost).otherwise(0.0)
    state = rows.groupBy("material_code", "processing").agg(
        F.collect_list(F.when(part.isNotNull(), cost)).alias("costs"),
        F.collect_list(F.when(part.isNotNull() & F.col("component").isNull(), bought)).alias("settled"),
        F.collect_list(F.when(F.col("component").isNotNull(), F.struct("component", cost.alias("cost")))).alias("open"),
        F.lit(False).alias("unknown"),
    )
    found = []
    while True:
        path = job_folder(spark, "recipes", fresh=True)
        state.write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        total = F.col("processing") + _total(F.col("costs"))
        share = F.when(~F.col("unknown") & (total != 0), (F.col("processing") + _total(F.col("settled"))) / total)
        ready, waiting = state.where(F.size("open") == 0), state.where(F.size("open") > 0)
        found.append(ready.select("material_code", share.alias("share")))
        if not all(state.agg(F.count_if(F.size("open") == 0), F.count_if(F.size("open") > 0)).first()):
            break
        known = found[-1].select(F.col("material_code").alias("component"), "share", F.lit(True).alias("known"))
        parts = waiting.select("*", F.explode("open").alias("part")).withColumn("component", F.col("part.component")).join(known, "component", "left")
        state = parts.groupBy("material_code", "processing").agg(
            F.first("costs").alias("costs"),
            F.concat(F.first("settled"), F.collect_list(F.col("part.cost") * F.col("share"))).alias("settled"),
            F.collect_list(F.when(F.col("known").isNull(), F.col("part"))).alias("open"),
            (F.first("unknown") | F.bool_or(F.col("known").isNotNull() & F.col("share").isNull())).alias("unknown"),
        )
    circular = waiting.select("material_code", F.lit(None).cast("double").alias("share"))
    return reduce(DataFrame.unionByName, [*found, circular])


def origin_qualification(product_specs: DataFrame, trading: DataFrame, origin: str, threshold: float) -> DataFrame:
    """Each product's originating percentage, whether it reaches ``threshold``, and
    the trading rows that claim ``origin`` for it."""
    claims = trading.where(F.col("country_of_origin") == origin).groupBy("material_code").agg(F.count("*").alias("claimed"))
    percent = round_half_even(F.col("share") * 100, 4)
    return originating_shares(product_specs, origin).join(claims, "material_code", "left").select(
        "material_code",
        percent.alias("originating_pct"),
        F.coalesce(percent >= threshold, F.lit(False)).alias("qualifies"),
        F.coalesce("claimed", F.lit(0).cast("long")).alias("claimed_rows"),
    )

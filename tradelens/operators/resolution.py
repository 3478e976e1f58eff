"""Which counterparty records of several systems describe the same firm."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.groups import connected_groups

GAP = "\u0000"


def text_key(text: Column) -> Column:
    """Lower-case letters and digits of a text; null if there are none."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def similar_names(names: DataFrame, within: str, name: str, member: str) -> DataFrame:
    """Links (``a``, ``b``) that connect all members of one ``within`` whose names
    differ by one inserted, deleted or replaced character.

    No two names are compared. Names that differ in one place share the text with
    a gap there, and a name that lacks a character equals the other without it. So
    the work grows with the length of the names, not with the number of pairs.
    """
    places = F.sequence(F.lit(1), F.length(name))

    def around(i: Column, gap: str) -> Column:
        return F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.lit(gap), F.substring(F.col(name), i + 1, F.length(name)))

    gapped = names.select(within, member, F.explode(F.transform(places, lambda i: around(i, GAP))).alias("gapped"))
    # As many names as there are characters to fill a gap, at most.
    fillings = gapped.groupBy(within, "gapped").agg(F.collect_set(member).alias("members")).where(F.size("members") > 1)
    replaced = fillings.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    shorter = names.select(within, F.col(member).alias("a"), F.explode(F.array_distinct(F.transform(places, lambda i: around(i, "")))).alias(name))
    deleted = shorter.join(names.select(within, name, F.col(member).alias("b")), [within, name]).select("a", "b")
    return replaced.unionByName(deleted)


def counterparty_resolution(records: DataFrame) -> DataFrame:
    """The group of each record, linked by registration number or by country and
    nearly equal name, with the group's size and number of counterparty ids."""
    keyed = records.select(
        "record_id", "counterparty_id", text_key(F.col("registration_no")).alias("number"), text_key(F.col("country")).alias("country"), text_key(F.col("name")).alias("name")
    )
    links = []
    for keys in (["number"], ["country", "name"]):
        present = keyed.where(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]))
        firsts = present.groupBy(*keys).agg(F.min("record_id").alias("b"))
        links.append(present.select(*keys, F.col("record_id").alias("a")).join(firsts, keys).where("a <> b").select("a", "b"))
    links.append(similar_names(firsts, "country", "name", "b"))
    groups = connected_groups(reduce(DataFrame.unionByName, links)).withColumnRenamed("node", "record_id")
    placed = keyed.join(groups, "record_id", "left").select("record_id", "counterparty_id", F.coalesce("group", "record_id").alias("group_id"))
    sizes = placed.groupBy("group_id", "counterparty_id").count().groupBy("group_id").agg(
        F.sum("count").alias("group_records"), F.count("counterparty_id").alias("group_counterparties")
    )
    return placed.join(sizes, "group_id").select("record_id", "group_id", "group_records", "group_counterparties")

"""Tables published in parts, of which an update replaces only some.

A table is split by a text column with few values, such as the shipment month.
Each update writes the parts that it changes to a folder of its own and then adds
one commit record that says where every part now lies. Readers follow the newest
record, so they see an update as a whole or not at all, and parts that it does
not change stay untouched. What a stopped update has written is never read, and
the next attempt writes it anew.

One update runs at a time. Folders that no record needs any more are left to the
owner of the storage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# part: the column's value. folder, version: where the part lies. new_rows: what
# the update of this record added. update_id: tells updates apart.
RECORD = "part string, folder string, version string, row_count long, new_rows long, update_id string"


def _folder(part: Column) -> Column:
    """A folder name for a value; null and '' get different ones."""
    return F.when(part.isNull(), "none").otherwise(F.concat(F.lit("is-"), part))


def _commits(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(f"{RECORD}, number long").parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{RECORD}, number long")


def published_parts(spark: SparkSession, path: str) -> DataFrame:
    """The newest commit record: one row per part of the table at ``path``."""
    commits = _commits(spark, path)
    newest = commits.agg(F.max("number")).first()[0]
    return commits.where(F.col("number").eqNullSafe(F.lit(newest)))


def read_published(spark: SparkSession, path: str, schema: StructType, folders: list[str] | None = None) -> DataFrame:
    """The table at ``path``, or only its parts in ``folders``."""
    places: dict[str, list[str]] = {}
    for r in published_parts(spark, path).select("folder", "version").collect():
        if folders is None or r["folder"] in folders:
            places.setdefault(r["version"], []).append(r["folder"])
    if not places:
        return spark.createDataFrame([], schema)
    full = StructType([*schema.fields]).add("version", StringType()).add("folder", StringType())
    rows = spark.read.schema(full).option("basePath", f"{path}/data").parquet(*[f"{path}/data/version={v}" for v in sorted(places)])
    live = F.lit(False)
    for version, own in sorted(places.items()):
        live = live | ((F.col("version") == version) & F.col("folder").isin(own))
    return rows.where(live).select(*schema.fieldNames())


def content_id(rows: DataFrame) -> str:
    """An id for a set of rows that does not depend on their order or files."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum(row), F.lit(0))).first()
    return f"{count} rows, {total}"


def add_rows(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    part_column: str,
    update_id: str | None = None,
    combine: Callable[[DataFrame], DataFrame] = lambda whole: whole,
) -> DataFrame:
    """Add ``rows`` to the table at ``path``, rewriting only the parts they touch.
    ``combine`` may reduce the old and new rows of these parts, keeping their columns.

    Returns the commit record: every part with its rows, and how many of them are
    new. An update that was committed before changes nothing and returns its
    record of then; ``update_id`` tells it, by default the rows' content.
    """
    update_id = content_id(rows) if update_id is None else update_id
    done = _commits(spark, path).where(F.col("update_id") == update_id)
    number = done.agg(F.max("number")).first()[0]
    if number is not None:
        return done.where(F.col("number") == number).drop("number")

    part = F.col(part_column)
    touched = {r["part"]: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}
    before = published_parts(spark, path).collect()
    folders = ["none" if p is None else f"is-{p}" for p in touched]
    stored = []
    version = "v" + hashlib.sha256(update_id.encode()).hexdigest()[:16]
    if touched:
        whole = combine(read_published(spark, path, rows.schema, folders).unionByName(rows)).withColumn("folder", _folder(part))
        # Rows of one part go to few files, and a large part to several tasks.
        written = f"{path}/data/version={version}"
        whole.hint("rebalance", "folder").write.mode("overwrite").partitionBy("folder").parquet(written)
        stored = spark.read.schema("folder string").parquet(written).groupBy("folder").count().collect()
    record = [(r["part"], r["folder"], r["version"], r["row_count"], 0, update_id) for r in before if r["part"] not in touched]
    counts = {r["folder"]: r["count"] for r in stored}
    record += [(p, f, version, counts[f], n, update_id) for (p, n), f in zip(touched.items(), folders, strict=True)]
    number = max((r["number"] for r in before), default=0) + 1
    commit = f"{path}/commits/number={number}"
    spark.createDataFrame(record, RECORD).coalesce(1).write.mode("overwrite").parquet(commit)  # one file: all or nothing
    return spark.read.schema(RECORD).parquet(commit)

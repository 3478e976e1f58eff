"""Counterparties on the restricted-party list, however their names are spelled."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import parse_iso_date
from tradelens.session import job_folder

RUN = 3
# 64-bit words in the summary of a text's runs.
SUMMARY_WORDS = 4
COUNTER_BITS = 16


def word_order_key(name: Column) -> Column:
    """The lower-case words of a name, sorted and joined by blanks."""
    words = F.split(F.lower(name), r"[^\p{L}\p{Nd}]+")
    return F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), " ")


def character_runs(text: Column) -> Column:
    """The distinct runs of three characters in a text; a shorter text has none."""
    last = F.length(text) - (RUN - 1)
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(RUN)))
    return F.when(last > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


class Runs:
    """The distinct character runs of some texts, as numbers, and the text each is from."""

    def __init__(self, texts: pa.Array):
        length = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
        owner = np.repeat(np.arange(len(texts)), length)
        whole = np.flatnonzero(owner[RUN - 1 :] == owner[: len(owner) - RUN + 1]) if len(owner) >= RUN else np.empty(0, np.int64)
        run = reduce(np.bitwise_or, [points[whole + i] << np.uint64(21 * i) for i in range(RUN)])
        order = np.lexsort((run, owner[whole]))
        run, owner = run[order], owner[whole][order]
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
        self.run, self.owner = run[new], owner[new]
        mixed = self.run * np.uint64(0x9E3779B97F4A7C15)
        self.mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.counter = (self.mixed >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _run_counts(texts: DataFrame) -> DataFrame:
    """How many texts have a run, by counter. Runs that share one only make the order less sharp."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            total += np.bincount(Runs(batch.column(0)).counter, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "texts"])

    return texts.mapInArrow(count, "counter long, texts long")


def _first_runs(texts: DataFrame, frequency: np.ndarray, threshold: float, name: str) -> DataFrame:
    """The rarest runs of each text that it needs to meet all similar ones, with their
    place, the number of its runs and a summary of them."""
    bits = [f"{name}_bits_{i}" for i in range(SUMMARY_WORDS)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Runs(batch.column(0))
            order = np.lexsort((found.run, frequency[found.counter], found.owner))
            run, owner, mixed = found.run[order], found.owner[order], found.mixed[order]
            _, start, size = np.unique(owner, return_index=True, return_counts=True)
            at, sizes = np.arange(len(owner)) - np.repeat(start, size), np.repeat(size, size)
            first = at < sizes - np.ceil(threshold * sizes - 1e-9) + 1
            flips, word = np.uint64(1) << (mixed >> np.uint64(20) & np.uint64(63)), mixed >> np.uint64(26) & np.uint64(SUMMARY_WORDS - 1)
            columns = [batch.column(0).take(pa.array(owner[first])), pa.array(sizes[first].astype(np.int32))]
            for i in range(SUMMARY_WORDS):
                summary = np.bitwise_xor.reduceat(np.where(word == i, flips, np.uint64(0)), start) if len(start) else flips
                columns.append(pa.array(np.repeat(summary, size)[first].view(np.int64)))
            columns += [pa.array(at[first].astype(np.int32)), pa.array(run[first].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [name, f"{name}_size", *bits, f"{name}_at", "run"])

    return texts.mapInArrow(read, f"{name} string, {name}_size int, {', '.join(f'{b} long' for b in bits)}, {name}_at int, run long")


def similar_texts(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """All pairs of a text of ``left`` and one of ``right`` (both of one column) whose
    character runs have a Jaccard similarity of ``threshold`` or more.

    Sets that similar share a run among the first few of each, in any order common
    to all. Runs are ordered from rare to frequent, so that few texts meet at one.
    Texts that meet are first compared by a summary of their runs: each run flips one
    bit, so two texts differ in no more bits than runs. Only the rest is compared in full.
    Runs are counted when this is called.
    """
    # Texts take little space but much work: a set number of partitions keeps all cores busy.
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = [side.select(F.col(side.columns[0]).alias("text")).where("text IS NOT NULL").repartition(partitions, "text").distinct() for side in (left, right)]
    frequency = np.zeros(1 << COUNTER_BITS, np.int64)
    for row in _run_counts(texts[0]).unionByName(_run_counts(texts[1])).groupBy("counter").agg(F.sum("texts").alias("texts")).collect():
        frequency[row["counter"]] = row["texts"]

    sides = [_first_runs(side, frequency, threshold, name).repartition(partitions, "run") for side, name in zip(texts, ("left", "right"), strict=True)]
    both = F.col("left_size") + F.col("right_size")
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"left_bits_{i}").bitwiseXOR(F.col(f"right_bits_{i}"))) for i in range(SUMMARY_WORDS)])
    # At the first run they share, both texts must have enough runs left.
    remaining = F.least(F.col("left_size") - F.col("left_at"), F.col("right_size") - F.col("right_at"))
    met = (
        sides[0]
        .join(sides[1].hint("shuffle_hash"), "run")
        .where(differing <= both * ((1 - threshold) / (1 + threshold)) + 1e-9)
        .where(remaining >= both * (threshold / (1 + threshold)) - 1e-9)
        .groupBy("left", "right")
        # As an aggregate, so that the full comparison comes after it, once per pair.
        .agg(F.first(both).alias("both_sizes"))
    )
    common = F.size(F.array_intersect(character_runs(F.col("left")), character_runs(F.col("right"))))
    similarity = common / (F.col("both_sizes") - common)
    return met.select("left", "right", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


def _written(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read back from shared storage."""
    path = job_folder(rows.sparkSession, "screening", fresh=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def restricted_party_screening(records: DataFrame, parties: DataFrame, trading: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Counterparties whose name resembles that of a restricted party of the same or
    an unknown country, and the shipments to them while it was listed."""
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = records.where("counterparty_id IS NOT NULL").select("counterparty_id", "country", "name").repartition(partitions).select("counterparty_id", F.col("country").alias("own_country"), word_order_key(F.col("name")).alias("left")).distinct()
    entry = ["entry_id", "country", parse_iso_date("listed_on").alias("listed_on"), parse_iso_date("delisted_on").alias("delisted_on")]
    listed = parties.select(*entry, F.explode("names").alias("name")).withColumn("right", word_order_key(F.col("name"))).drop("name").distinct()

    # Read several times below; names are brought into word order once, on all cores.
    known, listed = _written(known), _written(listed)
    pairs = similar_texts(known.select("left"), listed.select("right"), threshold)
    same_country = F.coalesce(F.col("country") == F.col("own_country"), F.lit(True))
    matches = pairs.join(known, "left").join(listed, "right").where(same_country)
    matches = matches.groupBy("counterparty_id", "entry_id", "listed_on", "delisted_on").agg(F.max("similarity").alias("similarity"))
    # Read twice below; the search for similar names runs once.
    matches = _written(matches)

    shipped = trading.select("counterparty_id", "shipment_id", parse_iso_date("bl_date").alias("bl_date"))
    while_listed = (F.col("bl_date") >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (F.col("bl_date") < F.col("delisted_on")))
    supplied = shipped.join(matches, "counterparty_id").where(while_listed).groupBy("counterparty_id", "entry_id").agg(F.count_distinct("shipment_id").alias("shipments"))
    return matches.join(supplied, ["counterparty_id", "entry_id"], "left").select(
        "counterparty_id", "entry_id", "similarity", F.coalesce("shipments", F.lit(0).cast("long")).alias("shipments_while_listed")
    )

"""Streaming scans of extract files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradelens.schemas import EXTRACTS


def extract_stream(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of extract ``table`` with its declared schema.

    ``path`` is a folder that receives extract files, or one file (streamed
    as its folder restricted to that file name). ``max_files_per_trigger``
    bounds how much one micro-batch reads.
    """
    schema = EXTRACTS[table]
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark lists the files, as only it may reach the store.
    files = spark.read.schema(schema).format(fmt).load(path).inputFiles()
    if [os.path.basename(f) for f in files] == [os.path.basename(path)]:
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def extract_file(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Path of ``table``'s file in an extract folder laid out as ``<table>.<fmt>``."""
    return os.path.join(source_dir, f"{table}.{fmt}")

"""Extracts delivered as delimited text, loaded without losing a value unseen.

Fields are found by the names in each file's header line. A record that does not
fit is set aside with the reason, and the rest of its file is loaded.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tradelens.functions.text import NULL_TOKENS
from tradelens.schemas import EXTRACTS
from tradelens.sources.sinks import NULL_MARKER

NUMBER = r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|Infinity)\s*$"
DAMAGED = "__record"
# Reason for a record with more or fewer fields than its header has names.
WRONG_WIDTH = "number of fields"
# Extracts in which '' and 'N/A' say something and are kept.
TOKENS_ARE_VALUES = {"logistics"}


@dataclass(frozen=True)
class LoadedExtract:
    """``rows`` in the declared schema. ``quarantined``: the file, the columns at
    fault and all fields as text of every record that does not fit."""

    rows: DataFrame
    quarantined: DataFrame

    def faults(self) -> DataFrame:
        """Quarantined records per column at fault; one may count for several."""
        return self.quarantined.select(F.explode("faults").alias("column_name")).groupBy("column_name").agg(F.count("*").alias("records"))


def _layouts(spark: SparkSession, path: str, table: str, sep: str) -> dict[tuple[str, ...], list[str] | str]:
    """Header names -> the files that have them, or the whole path if all do.

    A header is a line of which half the fields or more name declared columns.
    """
    declared = F.array(*[F.lit(n) for n in EXTRACTS[table].fieldNames()])
    line = F.regexp_replace("value", "^﻿|\r$", "")
    names = F.transform(F.split(line, f"\\Q{sep}\\E"), lambda c: F.btrim(c, F.lit('"')))
    lines = spark.read.text(path).select(names.alias("names"), F.col("_metadata.file_path").alias("file"))
    headers = lines.where(2 * F.size(F.array_intersect("names", declared)) >= F.size("names"))
    found = [tuple(r["names"]) for r in headers.select("names").distinct().collect()]
    if len(found) == 1:
        return {found[0]: path}
    files = headers.groupBy("names").agg(F.collect_set("file").alias("files")).collect()
    return {tuple(r["names"]): [unquote(f) for f in sorted(r["files"])] for r in files}


def _value(text: Column, field: StructField, tokens: list[str]) -> tuple[Column, Column]:
    """A field's text as its declared type, and whether it does not fit it."""
    if field.dataType == StringType():
        return F.when(~text.isin(tokens), text) if tokens else text, F.lit(False)
    given = F.when(~F.btrim(text).isin(NULL_TOKENS), text)
    if field.dataType == DoubleType():
        value = F.when(given.rlike(NUMBER), F.btrim(given).try_cast("double"))
    else:
        value = F.btrim(given).try_cast(field.dataType)
    return value, given.isNotNull() & value.isNull()


def load_delimited(spark: SparkSession, path: str, table: str, sep: str = ",") -> LoadedExtract:
    """Load the files at ``path`` as extract ``table``.

    Each file starts with a header line; files may order their columns differently
    and lack some, which are then null. Fields may be quoted and hold separators,
    quotes and line breaks, so one task reads one file: deliver large extracts in
    many files. Null tokens become null, except in ``TOKENS_ARE_VALUES``, where
    only an empty field without quotes does. A record is quarantined if a number
    or time cannot be read or if it has a field too many or too few.
    """
    schema = EXTRACTS[table]
    tokens = [] if table in TOKENS_ARE_VALUES else NULL_TOKENS
    parts = []
    for names, files in _layouts(spark, path, table, sep).items():
        raw = (
            spark.read.schema(", ".join(f"`_{i}` string" for i in range(len(names))) + f", {DAMAGED} string")
            .options(header=True, sep=sep, quote='"', escape='"', multiLine=True, nullValue=NULL_MARKER)
            .options(columnNameOfCorruptRecord=DAMAGED, columnPruning=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(files)
        )
        place = {name: f"_{i}" for i, name in reversed(list(enumerate(names)))}
        values = {f.name: _value(F.col(place[f.name]) if f.name in place else F.lit(None).cast("string"), f, tokens) for f in schema.fields}
        faults = [F.when(F.col(DAMAGED).isNotNull(), WRONG_WIDTH), *[F.when(bad, F.lit(name)) for name, (_, bad) in values.items()]]
        fields = [F.struct(F.lit(name).alias("column_name"), F.col(f"_{i}").alias("text")) for i, name in enumerate(names)]
        parts.append(
            raw.select(
                *[value.cast(schema[name].dataType).alias(name) for name, (value, _) in values.items()],
                F.array_compact(F.array(*faults)).alias("faults"),
                F.array(*fields).alias("fields"),
                F.col("_metadata.file_path").alias("source_file"),
            )
        )
    if not parts:
        raise ValueError(f"no header line with columns of {table} in {path}")
    every = reduce(DataFrame.unionByName, parts)
    right = F.size("faults") == 0
    return LoadedExtract(every.where(right).select(*schema.fieldNames()), every.where(~right).select("source_file", "faults", "fields"))

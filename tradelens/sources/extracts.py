"""Scans of the seven raw extracts with declared types.

Columns are selected and cast by name, so a reordered or widened file still
binds correctly, and only the columns a query uses reach the Parquet reader
(Catalyst prunes the rest from the ``ReadSchema``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tradelens.schemas import EXTRACTS


def _parsed(text: Column, name: str, kind: DataType) -> Column:
    """A text as the declared type. Blank is null; anything else that does not
    fit raises, so that no value is lost from a total unseen."""
    message = F.concat(F.lit(f"{name} is not a {kind.simpleString()}: "), text)
    unfit = F.when(F.trim(text) != "", F.raise_error(message).cast(kind))
    return F.coalesce(F.trim(text).try_cast(kind), unfit)


def _typed(df: DataFrame, schema: StructType, from_text: bool) -> DataFrame:
    """The declared columns; one that the source lacks is null."""
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in found else F.lit(None)
        if f.name not in found or found[f.name] != f.dataType:
            c = _parsed(c, f.name, f.dataType) if f.name in found and from_text else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def missing_columns(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> list[str]:
    """Declared columns of ``table`` that the files at ``path`` do not carry."""
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    found = set(reader.format(fmt).load(path).columns)
    return [f.name for f in EXTRACTS[table].fields if f.name not in found]


def read_extract(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    validate: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read one extract at ``path`` as ``table``'s declared schema.

    ``fmt`` is ``parquet`` (the default), ``csv`` (header line, every field read
    as text, quoted fields may hold commas and quotes) or any other format
    Spark reads by name, such as ``orc`` or ``json``. CSV files are split among
    tasks; set ``multi_line`` where quoted fields hold line breaks, which takes
    one task per file. A source without a declared column reads it as null; with ``validate`` such a file raises
    instead (the check reads the file schema once on the driver).
    """
    schema = EXTRACTS[table]
    if validate:
        missing = missing_columns(spark, path, table, fmt)
        if missing:
            raise ValueError(f"{path} lacks declared {table} columns: {', '.join(missing)}")
    if fmt == "csv":
        # No schema is given to the reader: every column comes in as text
        # named by the header line, and the declared types are applied by
        # name afterwards, so the column order of the file does not matter.
        raw = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        return _typed(raw, schema, from_text=True)
    if fmt == "parquet":
        # Parquet resolves the requested columns by name, so handing the
        # declared schema to the reader binds by name without inferring
        # the schema from file footers first.
        return spark.read.schema(schema).parquet(path)
    raw = spark.read.format(fmt).load(path)
    return _typed(raw, schema, from_text=False)


@dataclass
class Extracts:
    """Lazy access to the extracts stored as ``<folder>/<table>.<fmt>``.

    Each attribute is read on first use; reading is lazy in Spark anyway, so
    this only saves the file listing for tables a job never touches.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    validate: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = os.path.join(self.folder, f"{name}.{self.fmt}")
            self._cache[name] = read_extract(self.spark, path, name, self.fmt, self.validate)
        return self._cache[name]

    @property
    def trading(self) -> DataFrame:
        return self.table("trading")

    @property
    def logistics(self) -> DataFrame:
        return self.table("logistics")

    @property
    def product_master(self) -> DataFrame:
        return self.table("product_master")

    @property
    def risk_positions(self) -> DataFrame:
        return self.table("risk_positions")

    @property
    def shipment_costs(self) -> DataFrame:
        return self.table("shipment_costs")

    @property
    def mfn_rates(self) -> DataFrame:
        return self.table("mfn_rates")

    @property
    def fta_rates(self) -> DataFrame:
        return self.table("fta_rates")

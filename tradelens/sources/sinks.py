"""Writers for silver tables, report documents and delimited exports.

Every writer replaces earlier output at its path, so rerunning a job, or
rerunning it after a stopped run, leaves exactly one complete copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, compression: str | None = None
) -> None:
    """Write ``df`` as a table at ``path``, replacing any earlier copy.

    Parquet by default; ``csv`` writes a header line. Partitioning by a
    low-cardinality column such as ``shipment_month`` lets later reads prune
    whole folders. ``compression`` names a codec other than the format's own;
    Spark's readers tell it from the file names.
    """
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if fmt == "json":
        # Keep null fields, so every record carries every key.
        writer = writer.option("ignoreNullFields", False)
    writer.format(fmt).save(path)


def write_document(df: DataFrame, path: str) -> None:
    """Write a small, bounded frame (one report summary row) as one JSON
    document, keeping null fields so every key is present."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with a header line.

    Fields holding the delimiter, a quote or a line break are quoted; a null
    is an empty field, an empty text is ``""`` and surrounding blanks are
    kept, so ``read_delimited`` with the same header gets the same rows back.
    Each task writes its own part file.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Read-side marker for "no value": an unquoted empty field becomes this
# marker and then null, while a quoted ``""`` stays an empty text.
NULL_MARKER = "\u0001NULL\u0001"


def read_delimited(spark, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read text written by ``write_delimited`` with its header and ``schema``."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .schema(schema)
        .csv(path)
    )

"""Jobs that publish tables for others to read and keep them up to date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import star, summaries, validation
from tradelens.plans.layers import run_concurrently
from tradelens.session import job_folder
from tradelens.sources import Extracts, write_table
from tradelens.sources.delimited import LoadedExtract, load_delimited
from tradelens.sources.published import add_rows, content_id, read_published


def refresh_shipment_months(spark: SparkSession, extract: DataFrame, path: str, update_id: str | None = None) -> DataFrame:
    """Add newly extracted trading rows to the shipment table published at
    ``path``, rewriting only the shipment months that they belong to.

    Returns one row per month of the table. The same extract can be applied again,
    also after a stopped run, without adding anything twice.
    """
    record = add_rows(spark, path, extract, "shipment_month", update_id)
    return record.select(F.col("part").alias("shipment_month"), "row_count", "new_rows", (F.col("new_rows") > 0).alias("rewritten"))


def build_star_schema(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star schema below ``out_dir`` and return the shipment fact.

    Every table is replaced as a whole, so a rerun leaves one copy of each. The
    current row of each shipment is found once and shared by the four tables that
    need it. The shipment fact is written last: once it is new, all tables are.
    """
    x = Extracts(spark, source_dir)
    out_dir = out_dir or job_folder(spark, "star-schema", fresh=True)
    current = job_folder(spark, "current-shipments", fresh=True)
    validation.latest_shipment_versions(x.trading).write.parquet(current)
    shipments = spark.read.parquet(current)
    tables = {
        "dim_product": star.dim_product(shipments, x.product_master),
        "dim_counterparty": star.dim_counterparty(shipments),
        "dim_logistics": star.dim_logistics(shipments),
        "fact_document_compliance": star.fact_document_compliance(x.logistics),
        "fact_risk_exposure": star.fact_risk_exposure(x.risk_positions),
    }
    run_concurrently([partial(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()])
    write_table(star.fact_trade_shipment(shipments, x.shipment_costs), f"{out_dir}/fact_trade_shipment")
    return spark.read.parquet(f"{out_dir}/fact_trade_shipment")


def load_text_extracts(spark: SparkSession, delivered_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ``trading`` and ``logistics`` from the delimited files in the folders of
    those names and return the trading rows.

    Below ``out_dir`` each extract is written with its quarantined records and a
    count of them per column.
    """
    out_dir = out_dir or job_folder(spark, "loaded-extracts", fresh=True)
    for table in ("trading", "logistics"):
        loaded = load_delimited(spark, f"{delivered_dir}/{table}", table)
        write_table(loaded.rows, f"{out_dir}/{table}")
        write_table(loaded.quarantined, f"{out_dir}/{table}_quarantined")
        quarantined = spark.read.parquet(f"{out_dir}/{table}_quarantined")
        write_table(LoadedExtract(loaded.rows, quarantined).faults(), f"{out_dir}/{table}_faults")
    return spark.read.parquet(f"{out_dir}/trading")


def update_monthly_summaries(spark: SparkSession, extract: DataFrame, path: str, update_id: str | None = None) -> None:
    """Add newly extracted trading rows to the monthly summaries stored at ``path``.

    Only the summaries of the months that they belong to are renewed, from the
    stored ones and the new rows alone. See ``published.add_rows`` for repeats.
    """
    update_id = content_id(extract) if update_id is None else update_id
    add_rows(spark, path, summaries.monthly_summaries(extract), "shipment_month", update_id, summaries.merged_summaries)


def rolling_year_summary(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct counts and invoice quantiles of the twelve months up to each month,
    answered from monthly summaries stored below ``out_dir``."""
    out_dir = out_dir or job_folder(spark, "monthly-summaries", fresh=True)
    update_monthly_summaries(spark, Extracts(spark, source_dir).trading, out_dir)
    return summaries.rolling_years(read_published(spark, out_dir, summaries.SUMMARY))

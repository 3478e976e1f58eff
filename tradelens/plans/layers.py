"""Batch jobs that write the silver layer, the gold reports, the risk
export and the dashboard bundle.

Every writer overwrites its target, so rerunning a job, or rerunning it after
it was stopped part-way, leaves exactly one complete copy of each output.
Shared intermediates (standardised shipments, landed cost, tariff pricing,
scored risk, overview groups) are computed once and reused by every report
that needs them. By default they are written as Parquet below the job's output
folder and read back, so a lost executor costs no more than its running tasks.
With ``intermediates="persist"`` they stay in executor memory with spill to local
disk instead, and lost blocks are recomputed from lineage.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import TRACKED_FLAGS
from tradelens.operators import (
    classification,
    costs,
    documents,
    fta,
    overview,
    risk,
    shipments,
    silver,
    tariffs,
)
from tradelens.session import job_folder
from tradelens.sources import Extracts, read_delimited, write_delimited, write_document, write_table

SILVER_TABLES = [
    "silver_contract",
    "silver_shipment",
    "silver_invoice",
    "silver_lct_document",
    "silver_product_hs",
    "silver_counterparty",
    "silver_rave_position",
    "silver_cost",
    "silver_mfn_duty_master",
    "silver_fta_preferential_master",
]

REPORTS = [
    "trade_overview",
    "customs_document_compliance",
    "shipment_bl_monitoring",
    "hs_code_governance",
    "duty_exposure",
    "fta_opportunity",
    "trade_risk_score",
]

# Disclaimers carried by the two illustrative reports.
DUTY_EXPOSURE_LABEL = (
    "Landed cost adds freight, port, documentation and a duty computed from the rate in the cost extract; no customs entry was read."
)
FTA_CAVEAT = "Savings are the rate difference in the extracts times invoice value; check a shipment's origin rules before claiming one."
TARIFF_NOTE = (
    "Rates come from the two tariff masters. Rows with an unknown HS code have no rate and add nothing to the total; "
    "a row counts as unclaimed when its lane has a lower rate and its certificate flag is not Y."
)


# Independent output jobs submitted at once. Spark runs jobs from several
# driver threads side by side, so small outputs do not leave the cluster idle
# while each waits its turn.
DEFAULT_CONCURRENT_JOBS = 4


def run_concurrently(tasks, max_workers: int = DEFAULT_CONCURRENT_JOBS) -> list:
    """Run independent Spark actions from a thread pool; re-raises the first failure."""
    if max_workers <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def silver_frames(x: Extracts, as_of: str = silver.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The ten silver tables as lazy frames, keyed by table name."""
    return {
        "silver_contract": silver.silver_contract(x.trading),
        "silver_shipment": silver.silver_shipment(x.trading),
        "silver_invoice": silver.silver_invoice(x.trading),
        "silver_lct_document": silver.silver_documents(x.logistics),
        "silver_product_hs": silver.silver_product_hs(x.product_master, as_of),
        "silver_counterparty": silver.silver_counterparty(x.trading),
        "silver_rave_position": silver.silver_passthrough(x.risk_positions),
        "silver_cost": silver.silver_passthrough(x.shipment_costs),
        "silver_mfn_duty_master": silver.silver_passthrough(x.mfn_rates),
        "silver_fta_preferential_master": silver.silver_passthrough(x.fta_rates),
    }


def _row_counts(
    spark: SparkSession, tables: dict[str, str], label: str, count: str, fmt: str = "parquet"
) -> DataFrame:
    """One row per written table with its row count.

    A Parquet row count is answered from file footers, so this reads no data.
    """
    parts = []
    for name, path in tables.items():
        if fmt == "parquet":
            written = spark.read.parquet(path)
        else:
            # Quoted fields may hold line breaks, so parse records, not lines.
            written = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        parts.append(written.agg(F.lit(name).alias(label), F.count(F.lit(1)).alias(count)))
    return reduce(DataFrame.unionByName, parts)


def build_silver_layer(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    source_format: str = "parquet",
    as_of: str = silver.DEFAULT_AS_OF,
    out_format: str = "parquet",
    concurrent_jobs: int = DEFAULT_CONCURRENT_JOBS,
    partition_by_month: bool = False,
) -> DataFrame:
    """Read the seven extracts by column name with declared types and write
    the ten silver tables under ``out_dir``, as Parquet (default) or as
    header CSV with ``out_format='csv'``. With ``partition_by_month`` the
    shipment table is written in one folder per ``shipment_month``, so
    readers filtering on a month skip the other folders.

    Returns ``(table_name, row_count)`` per written table. Nothing is dropped
    or de-duplicated except in ``silver_counterparty``.
    """
    out_dir = out_dir or job_folder(spark, "silver")
    frames = silver_frames(Extracts(spark, source_dir, source_format), as_of)
    paths = {name: os.path.join(out_dir, name) for name in SILVER_TABLES}

    def writer(name):
        if out_format == "csv":
            return lambda: write_delimited(frames[name], paths[name])
        by_month = ["shipment_month"] if partition_by_month and name == "silver_shipment" else None
        return lambda: write_table(frames[name], paths[name], fmt=out_format, partition_by=by_month)

    run_concurrently([writer(name) for name in SILVER_TABLES], concurrent_jobs)
    return _row_counts(spark, paths, "table_name", "row_count", out_format)


def _sorted_list(df: DataFrame, order: list[str], fields: list[str]):
    """A bounded frame as one array of structs in the given order.

    Only used on top-k results and fixed domains, whose size does not grow
    with the data.
    """
    keyed = df.select(F.struct(*order, F.struct(*fields).alias("_v")).alias("_k"))
    return keyed.agg(F.transform(F.array_sort(F.collect_list("_k")), lambda k: k["_v"]).alias("_list"))


def _desc_key(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Adds sort columns that order by ``metric`` descending, nulls last, then ``key``."""
    return df.withColumns(
        {
            "_null": F.col(metric).isNull(),
            "_neg": -F.col(metric).cast("double"),
            "_key": F.col(key),
        }
    )


def _top_list(df: DataFrame, metric: str, key: str, fields: list[str]):
    return _sorted_list(_desc_key(df, metric, key), ["_null", "_neg", "_key"], fields)


def _single_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row.

    Each frame becomes one row of a union with the other frames' columns
    null, and ``first(ignorenulls)`` per column folds them together: one tiny
    aggregate instead of a join of single-row results.
    """
    columns = [(c, f.schema[c].dataType) for f in frames for c in f.columns]
    parts = []
    for f in frames:
        parts.append(
            f.select(*[F.col(c) if c in f.columns else F.lit(None).cast(t).alias(c) for c, t in columns])
        )
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c, _ in columns])


class _Writer:
    """Writes one report: a one-line JSON summary plus row-level datasets."""

    def __init__(self, root: str, report: str):
        self.folder = os.path.join(root, report)
        self.datasets: dict[str, str] = {}

    def summary(self, df: DataFrame, datasets: Iterable[str] = ()) -> str:
        """``datasets`` are named in the document with their folders."""
        path = os.path.join(self.folder, "summary")
        places = [F.lit(os.path.join(self.folder, name)).alias(name) for name in datasets]
        write_document(df.withColumn("datasets", F.struct(*places)) if places else df, path)
        return path

    def dataset(self, name: str, df: DataFrame) -> str:
        path = os.path.join(self.folder, name)
        # Every record repeats all field names, so plain text would take many times the space.
        write_table(df, path, fmt="json", compression="gzip")
        self.datasets[name] = path
        return path


class _Intermediates:
    """Computes shared intermediates once, either written or persisted."""

    def __init__(self, spark: SparkSession, work: str, mode: str, concurrent_jobs: int = DEFAULT_CONCURRENT_JOBS):
        if mode not in ("persist", "write"):
            raise ValueError("intermediates must be 'persist' or 'write'")
        self.spark, self.work, self.mode, self.concurrent_jobs = spark, work, mode, concurrent_jobs
        self.persisted: list[DataFrame] = []

    def __call__(self, **frames: DataFrame) -> list[DataFrame]:
        """The frames computed side by side, in order."""
        if self.mode == "write":
            paths = {name: os.path.join(self.work, name) for name in frames}
            run_concurrently([partial(write_table, df, paths[name]) for name, df in frames.items()], self.concurrent_jobs)
            return [self.spark.read.schema(df.schema).parquet(paths[name]) for name, df in frames.items()]
        kept = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in frames.values()]
        self.persisted += kept
        run_concurrently([df.count for df in kept], self.concurrent_jobs)
        return kept

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()


class _Report:
    """One report's parts: a one-row summary, named row-level datasets and
    the frame whose row count is the number of detail records it holds."""

    def __init__(self, summary: DataFrame, datasets: dict[str, DataFrame] | None = None, detail: DataFrame | None = None):
        self.summary = summary
        self.datasets = datasets or {}
        self.detail = detail


def _report_parts(
    x: Extracts,
    keep: _Intermediates,
    as_of: str,
    all_eligible: bool,
) -> dict[str, _Report]:
    """Build the seven reports over intermediates computed once by ``keep``."""
    logistics = x.logistics
    needed = [*risk.FACTOR_COLUMNS[:7], "material_code", "country_of_origin", "discharge_port_country", "invoice_amount_usd"]
    shipment, product_hs, landed, groups, documented = keep(
        shipment=silver.silver_shipment(x.trading),
        product_hs=silver.silver_product_hs(x.product_master, as_of),
        landed=costs.landed_cost(x.shipment_costs, x.trading),
        overview_groups=overview.overview_groups(x.trading),
        documented=documents.documented_shipments(x.trading, logistics, needed),
    )
    eligibility = fta.fta_eligibility(landed, logistics, all_eligible)
    codes, _, mfn, preferences = tariffs.tariff_lookups(x.product_master, logistics, x.mfn_rates, x.fta_rates)
    _, classes, limits = risk.risk_lookups(logistics, product_hs, x.risk_positions)
    lookup, scored = keep(
        tariff_lookup=tariffs.join_tariff_lookups(documented, (codes, None, mfn, preferences)),
        scored_risk=risk.scored_risk(risk.join_risk_lookups(documented, (None, classes, limits))),
    )
    breakdowns = overview.breakdowns_from_groups(groups)
    reports: dict[str, _Report] = {}

    reports["trade_overview"] = _Report(
        _single_row(
            overview.overview_kpis(x.trading),
            _top_list(breakdowns["by_counterparty"], "invoice_amount_usd", "counterparty_name",
                      ["counterparty_name", "invoice_amount_usd"]).withColumnRenamed("_list", "by_counterparty"),
            _top_list(breakdowns["by_port"], "quantity_mt", "discharge_port",
                      ["discharge_port", "quantity_mt"]).withColumnRenamed("_list", "by_port"),
        ),
        {name: breakdowns[name] for name in ("by_product", "by_incoterm", "payment_term_mix", "monthly_value")},
    )

    completion = documents.document_completion_pct(logistics)
    reports["customs_document_compliance"] = _Report(
        _single_row(
            documents.document_compliance_kpis(logistics),
            completion.agg(
                F.map_from_entries(F.collect_list(F.struct("document", "completion_pct"))).alias("doc_completion_pct")
            ),
        ),
        {"orders_by_stage_gate": documents.orders_by_stage_gate(logistics), "detail": documents.document_detail(logistics)},
        logistics,
    )

    reports["shipment_bl_monitoring"] = _Report(
        shipments.shipment_monitoring_kpis(shipment, logistics),
        {
            "by_load_port": shipments.shipments_by_load_port(x.trading),
            "lc_bl_lag_distribution": shipments.lc_bl_lag_distribution(shipment),
            "detail": shipments.shipment_bl_detail(shipment),
        },
        shipment,
    )

    reports["hs_code_governance"] = _Report(
        classification.hs_coverage_kpis(product_hs),
        {
            "high_volume_products_missing_hs": classification.volume_missing_hs(x.trading, product_hs),
            "detail": classification.hs_code_detail(product_hs),
        },
        product_hs,
    )

    burden = ["freight_duty_pct_of_invoice"]
    reports["duty_exposure"] = _Report(
        _single_row(
            costs.duty_exposure_kpis(landed).withColumn("label", F.lit(DUTY_EXPOSURE_LABEL)),
            _top_list(costs.top_products_by_burden(landed), "freight_duty_pct_of_invoice", "product",
                      ["product", *burden]).withColumnRenamed("_list", "top_products_by_burden"),
            _top_list(costs.top_lanes_by_burden(landed), "freight_duty_pct_of_invoice", "discharge_country",
                      ["discharge_country", *burden]).withColumnRenamed("_list", "top_lanes_by_burden"),
        )
    )

    tariff_kpis = tariffs.tariff_optimisation_kpis(lookup)
    reports["fta_opportunity"] = _Report(
        _single_row(
            fta.fta_coo_kpis(eligibility).withColumn("caveat", F.lit(FTA_CAVEAT)),
            tariff_kpis.select(
                F.struct(F.lit(TARIFF_NOTE).alias("note"), *tariff_kpis.columns).alias("hs_fta_optimization")
            ),
        ),
        {
            "by_country_opportunity": fta.fta_opportunity_by_country(eligibility),
            "detail": tariffs.tariff_optimisation_detail(lookup),
        },
        lookup,
    )

    bands = risk.rag_distribution(scored).withColumn(
        "_ord", F.when(F.col("rag") == "Green", 0).when(F.col("rag") == "Amber", 1).otherwise(2)
    )
    reports["trade_risk_score"] = _Report(
        _single_row(
            risk.risk_kpis(scored, x.risk_positions),
            _sorted_list(bands, ["_ord"], ["rag", "count"]).withColumnRenamed("_list", "rag_distribution"),
            _top_list(risk.high_risk_counterparties(scored), "count", "counterparty_name",
                      ["counterparty_name", "count"]).withColumnRenamed("_list", "high_risk_counterparties"),
            _top_list(risk.high_risk_ports(scored), "count", "discharge_port",
                      ["discharge_port", "count"]).withColumnRenamed("_list", "high_risk_ports"),
        ),
        {"high_risk_products": risk.high_risk_products(scored), "detail": risk.risk_score_detail(scored)},
        scored,
    )
    reports["_scored"] = _Report(scored)
    return reports


def build_gold_reports(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    source_format: str = "parquet",
    as_of: str = silver.DEFAULT_AS_OF,
    all_eligible: bool = False,
    intermediates: str = "write",
    concurrent_jobs: int = DEFAULT_CONCURRENT_JOBS,
) -> DataFrame:
    """Compute the seven compliance reports and write each under
    ``out_dir/<report>``, plus the scored risk table as delimited text.

    A report is a folder: ``summary`` holds one JSON document with its KPI
    values, disclaimer and bounded breakdowns (top-k lists and fixed
    domains); breakdowns whose size grows with the data and the row-level
    ``detail`` are gzipped JSON-lines datasets beside it, written in parallel by
    every task rather than funnelled into one document. Null fields are kept.

    Returns ``(report, detail_rows)``: the number of detail records each
    report holds, 0 for the two reports without details.
    """
    out_dir = out_dir or job_folder(spark, "gold")
    keep = _Intermediates(spark, os.path.join(out_dir, "_work"), intermediates, concurrent_jobs)
    try:
        parts = _report_parts(Extracts(spark, source_dir, source_format), keep, as_of, all_eligible)
        tasks = []
        for report in REPORTS:
            w = _Writer(out_dir, report)
            tasks.append(lambda w=w, part=parts[report]: w.summary(part.summary, part.datasets))
            for name, df in parts[report].datasets.items():
                tasks.append(lambda w=w, name=name, df=df: w.dataset(name, df))
        scored = parts["_scored"].summary
        export = scored.select(*risk.FACTOR_COLUMNS, "risk_score", "rag")
        tasks.append(lambda: write_delimited(export, os.path.join(out_dir, "risk_detail_csv")))
        detail = [parts[report].detail for report in REPORTS]
        tasks.extend((lambda d=d: d.count() if d is not None else 0) for d in detail)
        results = run_concurrently(tasks, concurrent_jobs)
        counts = list(zip(REPORTS, results[-len(REPORTS):]))
    finally:
        keep.release()
    return spark.createDataFrame(counts, "report string, detail_rows bigint")


def risk_detail_export(
    spark: SparkSession,
    source_dir: str,
    out_path: str | None = None,
    source_format: str = "parquet",
    limit_pct: float = risk.DEFAULT_LIMIT_PCT,
) -> DataFrame:
    """Write the scored risk table (seventeen factor columns, score and band)
    as comma-separated text with a header line, and return it read back.

    Reading the file back with its header and the declared types gives the
    same rows: a null is an empty field and an empty text is ``""``.
    """
    out_path = out_path or job_folder(spark, "risk_detail_export")
    x = Extracts(spark, source_dir, source_format)
    factors = risk.risk_factors(x.trading, x.logistics, silver.silver_product_hs(x.product_master), x.risk_positions)
    scored = risk.scored_risk(factors, limit_pct).select(*risk.FACTOR_COLUMNS, "risk_score", "rag")
    write_delimited(scored, out_path)
    return read_risk_detail(spark, out_path)


RISK_DETAIL_DDL = ", ".join(
    [f"{c} string" for c in risk.FACTOR_COLUMNS[:7]]
    + [f"{c} string" for c in TRACKED_FLAGS]
    + ["has_hs_code boolean", "limit_utilisation_pct double", "risk_score int", "rag string"]
)


def read_risk_detail(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported risk table with its header and declared types."""
    return read_delimited(spark, path, RISK_DETAIL_DDL)


def build_report_bundle(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    generated_at: str | None = None,
    source_format: str = "parquet",
    concurrent_jobs: int = DEFAULT_CONCURRENT_JOBS,
    gold_dir: str | None = None,
) -> DataFrame:
    """Write one bundled JSON document holding every report summary under
    its name plus ``generated_at``, for the dashboard.

    Report summaries and breakdowns are computed (row-level details are the gold
    job's). Breakdowns that grow with the data are written beside the document, in
    the folders that ``datasets`` in each report names. Each summary is written as one line, read back as text and the seven
    small strings meet in one final task. With ``gold_dir`` the summaries
    of an earlier ``build_gold_reports`` run in that folder are bundled as
    they are, and nothing is recomputed. Returns one row per report with its
    summary JSON.
    """
    out_dir = out_dir or job_folder(spark, "bundle")
    if gold_dir is None:
        gold_dir = os.path.join(out_dir, "reports")
        keep = _Intermediates(spark, os.path.join(out_dir, "_work"), "write", concurrent_jobs)
        try:
            parts = _report_parts(Extracts(spark, source_dir, source_format), keep, silver.DEFAULT_AS_OF, False)
            tasks = []
            for report in REPORTS:
                w = _Writer(gold_dir, report)
                breakdowns = {name: df for name, df in parts[report].datasets.items() if name != "detail"}
                tasks.append(lambda w=w, df=parts[report].summary, names=tuple(breakdowns): w.summary(df, names))
                tasks += [lambda w=w, name=name, df=df: w.dataset(name, df) for name, df in breakdowns.items()]
            run_concurrently(tasks, concurrent_jobs)
        finally:
            keep.release()
    if not generated_at:
        generated_at = datetime.now(timezone.utc).isoformat(timespec="seconds")
    parts = [
        spark.read.text(os.path.join(gold_dir, report, "summary")).select(
            F.lit(report).alias("report"), F.col("value").alias("summary_json")
        )
        for report in REPORTS
    ]
    summaries = reduce(DataFrame.unionByName, parts)
    entries = F.array_sort(F.collect_list(F.struct("report", "summary_json")))
    document = summaries.agg(
        F.concat(
            F.lit('{"generated_at":' + json.dumps(generated_at) + ","),
            F.array_join(
                F.transform(entries, lambda e: F.concat(F.lit('"'), e["report"], F.lit('":'), e["summary_json"])),
                ",",
            ),
            F.lit("}"),
        ).alias("value")
    )
    document.coalesce(1).write.mode("overwrite").text(os.path.join(out_dir, "bundle"))
    return summaries.select("report", F.lit(generated_at).alias("generated_at"), "summary_json")

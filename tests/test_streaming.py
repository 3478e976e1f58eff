"""Streaming jobs end with the batch result, across restarts and late rows."""

import os

from pyspark.sql import functions as F

from tests.compare import as_rows
from tests.conftest import data_dir
from tradelens.operators import documents, overview, timelines, validation
from tradelens.plans import queries, streams
from tradelens.sources import Extracts
from tradelens.streaming import running, upsert
from tradelens.streaming.sources import extract_stream


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in separate arrival folders."""
    keyed = df.withColumn("_part", F.abs(F.hash("shipment_id")) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, path, inbox, n):
    """Copy one arrival into the folder the stream watches."""
    spark.read.parquet(path).coalesce(1).write.mode("overwrite").parquet(os.path.join(inbox, f"arrival{n}"))


def test_monthly_value_stream_survives_restart(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    trading = Extracts(spark, source).trading
    parts = _split(spark, trading, os.path.join(scratch, "parts"), 3)
    inbox = os.path.join(scratch, "inbox")
    table, checkpoint = running.job_paths(os.path.join(scratch, "job"))
    for n, part in enumerate(parts):
        _arrive(spark, part, inbox, n)
        # Each run is a restart from the same checkpoint after a stop.
        stream = spark.readStream.schema(trading.schema).parquet(os.path.join(inbox, "*"))
        running.run_complete_aggregate(running.monthly_value_aggregate(stream), table, checkpoint)
    got = spark.read.parquet(table)
    want = overview.monthly_contract_value(trading)
    assert as_rows(got.collect()) == as_rows(want.collect())


def test_rerun_with_nothing_new_changes_nothing(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    logistics_file = os.path.join(source, "logistics.parquet")
    table, checkpoint = running.job_paths(os.path.join(scratch, "job"))
    for _ in range(2):
        stream = extract_stream(spark, logistics_file, "logistics", max_files_per_trigger=1)
        running.run_complete_aggregate(running.document_counts_aggregate(stream), table, checkpoint)
    got = running.document_completion_from_counts(spark.read.parquet(table))
    want = documents.document_completion_pct(Extracts(spark, source).logistics)
    assert as_rows(got.collect()) == as_rows(want.collect())


def test_upsert_never_rolls_back_and_survives_restarts(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    trading = Extracts(spark, source).trading
    # Newest rows arrive first and older extracts later, split over restarts.
    ranked = trading.withColumn("_late", F.col("extracted_at") < F.lit("2025-09-01").cast("timestamp"))
    newer = ranked.where(~F.col("_late")).drop("_late")
    older = ranked.where(F.col("_late")).drop("_late")
    inbox = os.path.join(scratch, "inbox")
    target, checkpoint = running.job_paths(os.path.join(scratch, "job"))
    for n, df in enumerate([newer, older, trading]):
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(inbox, f"arrival{n}"))
        stream = spark.readStream.schema(trading.schema).parquet(os.path.join(inbox, "*"))
        upsert.run_upsert(stream, target, checkpoint)
    got = upsert.current_shipments(spark, target)
    want = validation.latest_shipment_versions(trading)
    assert got.count() == trading.select("shipment_id").distinct().count()
    assert as_rows(got.collect()) == as_rows(want.collect())


def test_rag_stream_matches_batch(spark):
    source = os.path.join(data_dir(), "odd")
    got = streams.streaming_rag_distribution(spark, source)
    want = queries.rag_distribution(spark, source)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_compaction_keeps_the_current_table(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    trading = Extracts(spark, source).trading
    parts = _split(spark, trading, os.path.join(scratch, "parts"), 3)
    inbox = os.path.join(scratch, "inbox")
    target, checkpoint = running.job_paths(os.path.join(scratch, "job"))
    want = as_rows(validation.latest_shipment_versions(trading).collect())
    for n, part in enumerate(parts):
        _arrive(spark, part, inbox, n)
        stream = spark.readStream.schema(trading.schema).parquet(os.path.join(inbox, "*"))
        upsert.run_upsert(stream, target, checkpoint)
        if n == 1:
            assert upsert.compact(spark, target)
    assert as_rows(upsert.current_shipments(spark, target).collect()) == want
    upsert.compact(spark, target)
    assert as_rows(upsert.current_shipments(spark, target).collect()) == want


def test_running_stream_picks_up_arriving_files(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    trading = Extracts(spark, source).trading
    parts = _split(spark, trading, os.path.join(scratch, "parts"), 3)
    inbox = os.path.join(scratch, "inbox")
    _arrive(spark, parts[0], inbox, 0)
    table, checkpoint = running.job_paths(os.path.join(scratch, "job"))
    stream = spark.readStream.schema(trading.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(inbox, "*"))
    query = running.run_complete_aggregate(running.monthly_value_aggregate(stream), table, checkpoint, available_now=False)
    try:
        query.processAllAvailable()
        for n in (1, 2):
            _arrive(spark, parts[n], inbox, n)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(table)
    assert as_rows(got.collect()) == as_rows(overview.monthly_contract_value(trading).collect())


def test_jobs_resume_from_their_state_folder(spark, scratch):
    source = os.path.join(data_dir(), "odd")
    x = Extracts(spark, source)
    cases = [
        ("trading", streams.streaming_monthly_contract_value, queries.monthly_contract_value(spark, source)),
        ("trading", streams.streaming_shipment_upsert, queries.latest_shipment_versions(spark, source)),
        ("stage_gate_events", streams.streaming_stage_gate_backlog, streams.streaming_stage_gate_backlog(spark, source)),
    ]
    for number, (table, job, want) in enumerate(cases):
        inbox, state = (os.path.join(scratch, f"{kind}{number}") for kind in ("inbox", "state"))
        for part in range(2):
            rows = x.table(table).where(F.pmod(F.xxhash64("*"), F.lit(2)) == part)
            rows.coalesce(1).write.mode("append").parquet(os.path.join(inbox, f"{table}.parquet"))
            got = job(spark, inbox, state)
        assert as_rows(got.collect()) == as_rows(want.collect())
        # One batch per call: the second call read only the new file.
        assert sorted(f for f in os.listdir(os.path.join(state, "checkpoint", "commits")) if f.isdigit()) == ["0", "1"]


def test_stage_gate_backlog_by_hand(spark):
    # Made-up events: s1 moves on, s2 has two gates at one time, s3 repeats.
    events = [("s1", "SG1", 1), ("s1", "SG2", 5), ("s2", "SG1", 3), ("s2", "SG2", 3), ("s3", "", 2), ("s3", "", 2)]
    rows = spark.createDataFrame(events, "shipment_id string, stage_gate string, entered_at long")
    rows = rows.withColumn("entered_at", F.timestamp_seconds("entered_at"))
    got = timelines.stage_gate_backlog(timelines.current_stage_gates(rows))
    assert {(r[0], r[1], r[2]) for r in got.select("stage_gate", "shipments", F.unix_seconds("latest_entry")).collect()} == {("SG2", 2, 5), ("", 1, 2)}

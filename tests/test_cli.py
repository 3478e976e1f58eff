"""The command-line runner writes a query's result and runs writing jobs."""

import os

from tests.conftest import data_dir
from tradelens.__main__ import WRITING_JOBS, available, main
from tradelens.plans import queries, streams


def test_cli_writes_a_query_result(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch, "value_by_product")
    assert main(["value_by_product", source, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, queries.value_by_product(spark, source).collect()))


def test_cli_runs_a_writing_job(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch, "silver")
    assert main(["build_silver_layer", source, "--out", out]) == 0
    assert os.path.isdir(os.path.join(out, "silver_contract"))


def test_every_job_is_offered():
    defined = {
        name
        for module in (queries, streams)
        for name, value in vars(module).items()
        if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__
    }
    assert defined | set(WRITING_JOBS) == set(available())

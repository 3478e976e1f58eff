"""Every query with reference SQL returns exactly the rows that SQL states,
on the regular extracts and on the small extracts with nulls and repeats."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tradelens.plans import layers, publishing, queries, streams
from tradelens.plans import sql as reference_sql

FOLDERS = ["sf0.01", "odd"]


def job(name):
    """The (spark, source_dir) function of a query, wherever it lives."""
    for module in (queries, streams, layers, publishing):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, name, folder):
    source = os.path.join(data_dir(), folder)
    columns, rows = duckdb_rows(source, reference_sql.load(name))
    result = job(name)(spark, source)
    assert_same_rows(result, columns, rows, f"{name}@{folder}")

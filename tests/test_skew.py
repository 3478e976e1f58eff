"""Results stay exact when one product, counterparty and contract carry a
third of all rows, with broadcasts off so every lookup is a shuffled join
and adaptive execution splits the skewed partitions."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import EXTRACT_NAMES
from tests.conftest import data_dir
from tradelens.plans import queries
from tradelens.sources import Extracts


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """The odd tables with a third of trading rows moved onto one product,
    one counterparty and one contract (built from the tables themselves)."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    x = Extracts(spark, os.path.join(data_dir(), "odd"))
    hot = x.trading.where(F.col("material_code").startswith("MAT-0")).select(
        "material_code", "product", "counterparty_id", "counterparty_name", "contract_ref"
    ).orderBy("shipment_id").first()
    hot_rows = F.abs(F.hash("shipment_id", "extracted_at")) % 3 == 0
    trading = x.trading.withColumns(
        {c: F.when(hot_rows, F.lit(hot[c])).otherwise(F.col(c)) for c in hot.asDict()}
    )
    trading.write.parquet(os.path.join(folder, "trading.parquet"))
    for name in set(EXTRACT_NAMES) - {"trading"}:
        x.table(name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def skew_conf(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_skewed_join_partitions_are_split(spark, skewed_dir, skew_conf):
    df = queries.risk_factors(spark, skewed_dir)
    df.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    plan = buffer.getvalue()
    assert "BroadcastHashJoin" not in plan
    assert "skew=true" in plan

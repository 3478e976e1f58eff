"""Session helpers: shared folders come from the checkpoint setting."""

import os

from tests.conftest import data_dir
from tradelens.__main__ import main
from tradelens.session import RECOMMENDED_CONF, checkpoint_root, job_folder


def test_job_folders_live_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root
    assert job_folder(spark, "gold").startswith(root)
    assert job_folder(spark, "gold") == job_folder(spark, "gold")
    assert job_folder(spark, "stream", fresh=True) != job_folder(spark, "stream", fresh=True)


def test_recommended_settings_are_applied(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == RECOMMENDED_CONF["spark.sql.adaptive.enabled"]
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_cli_writes_json_with_null_fields(spark, scratch):
    import glob
    import json

    source = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch, "detail")
    assert main(["shipment_bl_detail", source, "--out", out, "--format", "json"]) == 0
    first = [json.loads(open(f).readline()) for f in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(f)]
    assert first and all(len(line) == 14 for line in first)

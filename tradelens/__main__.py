"""Run one job from the command line, for example:

    spark-submit --py-files tradelens.zip tradelens/__main__.py build_gold_reports /data/extracts --out /lake/gold
    python -m tradelens overview_kpis /data/extracts --show 20
    python -m tradelens risk_score_detail /data/extracts --out /lake/risk --format parquet

Report queries print their first rows (``--show``) or, with ``--out``, are
written to that folder in ``--format`` (parquet, csv, json). Jobs that write
their own outputs (``build_silver_layer``, ``build_gold_reports``,
``build_report_bundle``, ``risk_detail_export``, ``build_star_schema``,
``load_text_extracts``) take ``--out`` as their output folder and print the rows
that they return.
"""

from __future__ import annotations

import argparse
import sys

from tradelens.plans import layers, publishing, report_jobs
from tradelens.session import build_session
from tradelens.sources import write_delimited, write_table

WRITING_JOBS = {
    "build_silver_layer": layers.build_silver_layer,
    "build_gold_reports": layers.build_gold_reports,
    "build_report_bundle": layers.build_report_bundle,
    "risk_detail_export": layers.risk_detail_export,
    "build_star_schema": publishing.build_star_schema,
    "rolling_year_summary": publishing.rolling_year_summary,
    "load_text_extracts": publishing.load_text_extracts,
}


def available() -> dict:
    """Job name -> function, for every job that needs no more than the extracts."""
    return report_jobs() | WRITING_JOBS


def main(argv: list[str] | None = None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(prog="tradelens", description="Run one tradelens job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding the extracts as <table>.parquet, or as folders of text files for load_text_extracts")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job in WRITING_JOBS:
        result = jobs[args.job](spark, args.source_dir, args.out)
        result.show(args.show, truncate=False)
    else:
        result = jobs[args.job](spark, args.source_dir)
        if args.out and args.format == "csv":
            write_delimited(result, args.out)
        elif args.out:
            write_table(result, args.out, fmt=args.format)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

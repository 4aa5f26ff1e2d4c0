"""Command-line entry point: run the six main experiments and write one report.

Meant for ``spark-submit``; the session comes from the submission's settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fitloom.plans.jobs import run_benchmark_suite
from fitloom.sources.schemas import SCHEMAS, table_path


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--tables", help="folder holding <table>.parquet for every table")
    parser.add_argument("--table", action="append", default=[],
                        help="NAME=PATH for one table, overriding --tables")
    parser.add_argument("--output", required=True, help="report folder (must not exist)")
    parser.add_argument("--models", help="folder to save the fitted pipelines under")
    return parser.parse_args(argv)


def table_paths(args: argparse.Namespace) -> dict[str, str]:
    paths = {t: table_path(args.tables, t) for t in SCHEMAS} if args.tables else {}
    for item in args.table:
        name, _, path = item.partition("=")
        if name not in SCHEMAS or not path:
            raise SystemExit(f"--table expects NAME=PATH with NAME one of {sorted(SCHEMAS)}")
        paths[name] = path
    missing = sorted(set(SCHEMAS) - set(paths) - {"mass_test"})
    if missing:
        raise SystemExit(f"no path for tables: {missing}")
    return paths


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("fitloom-suite").getOrCreate()
    report = run_benchmark_suite(spark, table_paths(args), args.output, models_root=args.models)
    report.orderBy("dataset", "model", "split", "metric").show(report.count(), truncate=False)


if __name__ == "__main__":
    main()

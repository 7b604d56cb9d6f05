"""Command line for the publishing jobs, e.g. under spark-submit.

    python -m kibble warehouse --exports /landing/sales/ --target /warehouse/current
    python -m kibble marts --warehouse /warehouse/current --target /marts/current --as-of 2025-01-31
    python -m kibble query dm_top10_products --data /data/retail --show 20
    spark-submit --py-files kibble.zip kibble/__main__.py warehouse --exports ... --target ...

The session comes from the environment (spark-submit settings); set
spark.checkpoint.dir to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

# Modules whose (spark, data_dir) functions can be run by name.
QUERY_MODULES = [
    "kibble.plans.marts", "kibble.plans.staging", "kibble.plans.warehouse", "kibble.plans.audits",
    "kibble.plans.analytics", "kibble.plans.customers", "kibble.plans.models",
    "kibble.plans.refresh", "kibble.streaming.staging_stream",
]


def _find_query(name: str):
    for module_name in QUERY_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kibble", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    wh = sub.add_parser("warehouse", help="raw exports -> validated warehouse tables and quarantine")
    wh.add_argument("--exports", required=True, nargs="+", help="Parquet or CSV export files or folders")
    wh.add_argument("--csv", action="store_true", help="exports are CSV files with a header")
    wh.add_argument("--target", required=True, help="folder that receives the warehouse tables")

    mt = sub.add_parser("marts", help="warehouse tables -> the nineteen dated marts")
    mt.add_argument("--warehouse", required=True, help="folder written by the warehouse command")
    mt.add_argument("--target", required=True, help="folder that receives the marts")
    mt.add_argument("--as-of", default=None, help="run date (ISO); today when omitted")

    q = sub.add_parser("query", help="run one named query over a folder of Parquet tables")
    q.add_argument("name")
    q.add_argument("--data", required=True, help="folder holding sale_rows and wh_* tables")
    q.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")

    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"kibble-{args.command}")
    if not args.ui:
        # Batch jobs run without the web UI unless asked for.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    from kibble.plans import refresh

    if args.command == "warehouse":
        if args.csv:
            from kibble.sources.exports import stage_exports

            staged = f"{args.target.rstrip('/')}/staging"
            stage_exports(spark, args.exports, staged)
            raw_paths = [staged]
        else:
            raw_paths = args.exports
        from kibble.schemas import STAGING_SCHEMA

        raw = spark.read.schema(STAGING_SCHEMA).parquet(*raw_paths)
        refresh.publish_warehouse(spark, raw, args.target).show(truncate=False)
    elif args.command == "marts":
        wh_tables = refresh.read_published_warehouse(spark, args.warehouse)
        refresh.publish_marts(spark, wh_tables, args.target, args.as_of).show(50, truncate=False)
    else:
        _find_query(args.name)(spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()

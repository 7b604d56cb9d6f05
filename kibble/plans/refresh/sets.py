"""Warehouse and marts published as one set, and warehouses that grow by one export at a time."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.plans.refresh import (
    WAREHOUSE_ORDER, build_warehouse_tables, materialized_marts, validate_warehouse,
)
from kibble.schemas import MART_NAMES, MART_STORAGE_KEYS
from kibble.session import resolve_as_of, run_independent, work_path
from kibble.sources.published import PublishedSet
from kibble.sources.storage import sorted_write, stored_row_counts
from kibble.sources.tables import read_staging, with_stored_position


def in_stored_order(*exports: DataFrame) -> DataFrame:
    """Exports as one table with a ``row_number``, each one's rows after those of the exports before it."""
    numbered, before = [], 0
    for export in exports:
        rows = with_stored_position(export)
        numbered.append(rows.withColumn("row_number", F.col("row_number") + F.lit(before)))
        before += export.count() if export is not exports[-1] else 0
    return reduce(DataFrame.unionByName, numbered)


def _write_warehouse(raw: DataFrame, run: str, earlier=None, on_written: Callable[[str], None] | None = None) -> dict[str, str]:
    """Build and validate the warehouse tables and the quarantine, then store those with rows in new folders."""
    tables, rejected = build_warehouse_tables(raw, earlier)
    validate_warehouse(tables)
    written = {}
    for name, table in {**{n: tables[n] for n in WAREHOUSE_ORDER}, "quarantine": rejected}.items():
        if earlier is not None and table.isEmpty():
            continue
        written[name] = f"{run}/{name}"
        table.write.parquet(written[name])
        if on_written:
            on_written(name)
    return written


def publish_all(
    spark: SparkSession, raw: DataFrame, root: str, as_of: _dt.date | str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Build the warehouse from raw rows and its nineteen marts, and publish all 27 tables together.

    ``on_written`` is called with each warehouse table's name right after it is
    stored.  Readers of ``PublishedSet(spark, root)`` see the old set until the end.
    """
    published = PublishedSet(spark, root)
    run = published.new_run()
    folders = _write_warehouse(raw, run, on_written=on_written)
    marts = materialized_marts({n: spark.read.parquet(folders[n]) for n in WAREHOUSE_ORDER}, resolve_as_of(as_of))
    run_independent([
        lambda n=name: sorted_write(marts[n], f"{run}/{n}", ["as_of_date", *MART_STORAGE_KEYS[n]]) for name in MART_NAMES])
    published.publish({name: [folder] for name, folder in folders.items()} | {n: [f"{run}/{n}"] for n in MART_NAMES})


def set_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, and the sum of its revenue where it has one."""

    def summary(name: str, table: DataFrame) -> DataFrame:
        revenue = "total_price" if name == "sales_fact" else "total_revenue"
        total = F.sum(revenue) if revenue in table.columns else F.lit(None)
        return table.agg(F.count(F.lit(1)).alias("rows"), total.cast("decimal(28,2)").alias("total_revenue")).select(
            F.lit(name).alias("table_name"), "rows", "total_revenue")

    return reduce(DataFrame.unionByName, [summary(name, table) for name, table in tables.items()])


def extend_warehouse(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Add the next export to the warehouse published under ``root``, or publish the first one.

    Stored rows keep their ids and files.  Attribute tuples that a dimension
    lacks and all valid sales are added with ids from the highest one on; rejected
    rows join the quarantine.  The new rows of all tables appear together, once,
    even if a run was stopped before.  Returns the row count of every stored table.
    """
    published = PublishedSet(spark, root)
    folders = published.folders()
    added = _write_warehouse(raw, published.new_run(), published.tables() if folders else None)
    if added:
        published.publish({n: [*folders.get(n, []), *([added[n]] if n in added else [])] for n in [*WAREHOUSE_ORDER, "quarantine"]})
    return stored_row_counts(spark, published.folders())


# ---------------------------------------------------------------- jobs over a data folder


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales fact after the first export and the next one, which marks its sales as new.

    The row counts of both loads are stored beside the warehouse.
    """
    root = work_path(spark, "growing-warehouse")
    for load, name in enumerate(("sale_rows", "sale_rows_next")):
        before = PublishedSet(spark, root).tables().get("sales_fact")
        last = 0 if before is None else before.agg(F.max("id")).first()[0] or 0
        extend_warehouse(spark, read_staging(spark, data_dir, name), root).write.parquet(f"{root}/row-counts/load={load}")
    return PublishedSet(spark, root).tables()["sales_fact"].withColumn("is_new", F.col("id") > last)

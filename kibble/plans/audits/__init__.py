"""Audits of a stored warehouse: constraints, row counts, revenue agreement, repeats.

Each audit returns a small report DataFrame; the work is aggregation over the
stored tables, so it scales with them and never gathers rows on the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.keys import dense_ids
from kibble.plans.marts import build_marts, shared_fact_totals
from kibble.schemas import WAREHOUSE_FOREIGN_KEYS, mart_column_range, required_columns
from kibble.session import checkpoint_dir, resolve_as_of
from kibble.sources.tables import read_staging, read_warehouse

Warehouse = dict[str, DataFrame]

# Marts whose rows partition the fact, and the column holding their sale count.
PARTITIONING_MARTS = {
    "dm_revenue_by_category": "sales_count",
    "dm_sales_monthly_trend": "orders_count",
    "dm_sales_yearly_trend": "orders_count",
    "dm_revenue_by_quarter": "orders_count",
    "dm_store_sales_distribution": "orders_count",
    "dm_supplier_country_sales": "orders_count",
}


def _stored_name(table: str, prefix: str) -> str:
    return f"{prefix}{table}"


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, rows)`` row per table."""
    return reduce(
        lambda a, b: a.unionByName(b),
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows") for name, df in tables.items()],
    )


def _over_marts(wh: Warehouse, as_of: _dt.date, report: Callable[[dict[str, DataFrame]], DataFrame]) -> DataFrame:
    """A report over all marts of one run date, which share one pass over the fact."""
    checkpoint_dir(wh["sales_fact"].sparkSession)
    totals, kept = shared_fact_totals(wh["sales_fact"])
    try:
        return report(build_marts(wh, as_of, totals)).checkpoint()
    finally:
        kept.unpersist()


def revenue_reconciliation_report(wh: Warehouse, marts: dict[str, DataFrame]) -> DataFrame:
    """Total revenue and sale count of the fact and of each mart that partitions it."""
    parts = [wh["sales_fact"].agg(
        F.sum("total_price").cast("decimal(38,2)").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    ).select(F.lit("wh_sales_fact").alias("source_name"), "total_revenue", "orders")]
    for name, count_col in PARTITIONING_MARTS.items():
        parts.append(marts[name].agg(
            F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
            F.sum(count_col).cast("bigint").alias("orders"),
        ).select(F.lit(name).alias("source_name"), "total_revenue", "orders"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def repeated_sales(fact: DataFrame) -> DataFrame:
    """Sales that repeat another sale in every column but the id."""
    keys = ["customer_id", "seller_id", "store_id", "product_id", "date", "sale_quantity", "total_price"]
    return (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("copies") >= 2)
        .select(
            *[F.col(k).cast("bigint") if k.endswith("_id") else F.col(k) for k in keys],
            F.col("copies").cast("bigint"), F.col("first_id").cast("bigint"),
            F.col("last_id").cast("bigint"),
        )
    )


def sale_sequence(fact: DataFrame) -> DataFrame:
    """A dense 1..N sequence number per sale in (date, keys, amount, id) order."""
    order = ["date", "customer_id", "seller_id", "store_id", "product_id", "sale_quantity",
             "total_price", "id"]
    numbered = dense_ids(fact.select(*order), order, id_col="seq", id_type="bigint")
    return numbered.df.select(F.col("id").cast("bigint"), "seq")


# ---------------------------------------------------------------- jobs over a data folder


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the staging table and each warehouse table."""
    tables = {"sale_rows": read_staging(spark, data_dir)}
    tables.update({f"wh_{t}": df for t, df in read_warehouse(spark, data_dir).items()})
    return row_counts(tables)


def revenue_reconciliation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fact revenue and sale count against every mart that partitions the fact."""
    wh = read_warehouse(spark, data_dir)
    return _over_marts(wh, resolve_as_of(as_of), lambda marts: revenue_reconciliation_report(wh, marts))


def repeated_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales repeating another sale in every column but the id."""
    return repeated_sales(read_warehouse(spark, data_dir)["sales_fact"])


def dense_sale_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense global sequence numbers for the stored sales fact."""
    return sale_sequence(read_warehouse(spark, data_dir)["sales_fact"])

"""Parquet table access: named tables in a folder, and rows in stored order."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.schemas import STAGING_SCHEMA

WAREHOUSE_TABLES = [
    "wh_customer_pet", "wh_customer", "wh_seller", "wh_store", "wh_supplier", "wh_product",
    "wh_sales_fact",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str, name: str = "sale_rows") -> DataFrame:
    """Read raw export rows with the fixed 50-column text schema (no inference)."""
    return spark.read.schema(STAGING_SCHEMA).parquet(table_path(data_dir, name))


class TableFolder(Mapping):
    """Tables of a folder by short name, each opened only when first used.

    Opening a Parquet table reads its footers; a job touching two of seven
    tables should not pay for all seven.
    """

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str, names: list[str]):
        self._spark, self._dir, self._prefix = spark, data_dir, prefix
        self._names = names
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._dir, self._prefix + name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_warehouse(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    """The seven stored warehouse tables keyed by short name (customer, product, ...)."""
    return TableFolder(spark, data_dir, "wh_", [t[len("wh_"):] for t in WAREHOUSE_TABLES])


def with_stored_position(df: DataFrame, column: str = "row_number") -> DataFrame:
    """Add the 1-based position of each row in stored order: files by name, rows in file order.

    ``df`` must come straight from a file read so the hidden ``_metadata`` column
    is available.  The position is the row's index within its file plus the row
    counts of all files whose names sort before it.  Only the per-file counts
    (one row per file, a bounded, tiny table) are gathered and broadcast; the
    rows themselves are never sorted or moved.
    """
    tagged = df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_row_in_file", F.col("_metadata.row_index")
    )
    per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_file.select(
        "_file",
        (F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_file")
        .withColumn(column, F.col("_offset") + F.col("_row_in_file") + F.lit(1))
        .drop("_file", "_row_in_file", "_offset")
    )

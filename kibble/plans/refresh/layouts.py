"""Stored layouts of the sales fact for readers who look up one value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.session import work_path
from kibble.sources.storage import two_key_write
from kibble.sources.tables import read_warehouse

LEAST_FILES = 64
ROWS_PER_FILE = 1_000_000


def sales_fact_two_key_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact for lookups by date and by product; the stored rows with the number of their file."""
    sales = read_warehouse(spark, data_dir)["sales_fact"]
    path = work_path(spark, "sales-by-date-and-product")
    two_key_write(sales, path, "date", "product_id", max(LEAST_FILES, -(-sales.count() // ROWS_PER_FILE)))
    file = F.col("_metadata.file_path")
    return spark.read.parquet(path).select(*sales.columns, F.concat(
        F.regexp_extract(file, r"band=(\d+)", 1), F.lpad(F.regexp_extract(file, r"part-(\d+)", 1), 5, "0")).cast("int").alias("file_number"))

"""Products over time: which version of a product was valid when it was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.plans.warehouse import entity_key
from kibble.sources.tables import read_warehouse

#: Columns in which versions of one product may differ.
VERSION_COLUMNS = ("id", "available_quantity", "rating")


def versions_at_sale(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For every sale the version of its product that was valid on the day.

    Rows of ``products`` that differ in stock or rating alone are versions of one
    product.  A version is valid from the day of its first sale until the next
    one starts; of several that start on one day, the one of highest id.

    Sales are reduced to the days on which each row was sold, so that the
    ordered windows hold at most one row per version and day, however often
    a product sells.
    """
    same = entity_key([F.col(c) for c in products.columns if c not in VERSION_COLUMNS])
    days = sales.select("product_id", "date").distinct()
    first = F.min("date").over(Window.partitionBy("product_id"))
    sold = days.withColumn("first", first).join(
        products.select(F.col("id").alias("product_id"), same.alias("product"), "available_quantity", "rating"), "product_id")
    version = F.struct(F.col("product_id").alias("id"), F.col("date").alias("since"), "available_quantity", "rating")
    # NULLs are left out by max, so a day without a new version has none.
    by_day = sold.groupBy("product", "date").agg(F.max(F.when(F.col("date") == F.col("first"), version)).alias("started"))
    order = Window.partitionBy("product").orderBy("date")
    valid = by_day.select(
        "product", "date", F.last("started", ignorenulls=True).over(order).alias("valid"),
        F.first("started", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))["since"].alias("next"),
    )
    told = sold.select("product_id", "product", "date").join(valid, ["product", "date"]).drop("product")
    return sales.join(told, ["product_id", "date"]).select(
        F.col("id").alias("sale_id"), "date", F.col("product_id").alias("sold_product_id"), F.col("valid.id").alias("valid_product_id"),
        F.col("valid.since").alias("valid_from"), F.date_sub("next", 1).alias("valid_to"), "valid.available_quantity", "valid.rating",
    )


def product_version_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid product version of every sale in the folder's warehouse."""
    wh = read_warehouse(spark, data_dir)
    return versions_at_sale(wh["sales_fact"], wh["product"])

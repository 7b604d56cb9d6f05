"""Customer-centred analyses: identity resolution, cross-selling pairs and estimates.

These read the stored warehouse and run as distributed Spark jobs built on the
graph, co-occurrence and sketch operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.cooccurrence import shared_basket_pairs
from kibble.operators.graph import connected_groups
from kibble.operators.sketches import distinct_estimate, heavy_hitters, quantile_estimate
from kibble.sources.tables import read_warehouse


def resolve_identities(customer: DataFrame) -> DataFrame:
    """Group customer rows that are one person.

    Rows link when their emails match ignoring case and surrounding spaces,
    or when first name, last name and a non-NULL postal code all match
    exactly; persons are the groups closed under links.  ``person_id`` is the
    smallest id in the group.
    """
    email = F.lower(F.trim(F.col("email"), F.lit(" ")))
    by_email = customer.select(
        F.col("id").alias("node"), F.when(email.isNotNull(), F.array(F.lit("email"), email)).alias("key")
    )
    name_key = F.when(
        F.col("postal_code").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull(),
        F.array(F.lit("name"), F.col("first_name"), F.col("last_name"), F.col("postal_code")),
    )
    by_name = customer.select(F.col("id").alias("node"), name_key.alias("key"))
    groups = connected_groups(by_email.unionByName(by_name))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("person_rows"))
    return groups.join(sizes, "group").select(
        F.col("node").cast("bigint").alias("customer_id"),
        F.col("group").cast("bigint").alias("person_id"),
        F.col("person_rows").cast("bigint"),
    )


def product_pairs(fact: DataFrame, min_customers: int = 5) -> DataFrame:
    """Product pairs bought by at least ``min_customers`` of the same customers."""
    pairs = shared_basket_pairs(fact, "customer_id", "product_id", min_baskets=min_customers)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "customers"
    )


def distinct_customers_by_month(fact: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++), exact sale counts."""
    est = distinct_estimate(
        fact, [F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")],
        "customer_id",
    )
    return est.select("year", "month", F.col("estimate").alias("customers_est"), F.col("rows").alias("sales"))


def sale_amount_quantiles_by_store(fact: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile sale amounts per store."""
    q = quantile_estimate(fact, ["store_id"], "total_price", [0.5, 0.9, 0.99])
    return q.select(
        F.col("store_id").cast("bigint"), F.col("rows").alias("sales"),
        *[F.col("quantiles")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def top_products_estimate(fact: DataFrame, support: float = 0.05) -> DataFrame:
    """Products holding at least ``support`` of all sales, with their counts and shares."""
    return heavy_hitters(fact, "product_id", support).select(
        F.col("product_id").cast("bigint"), "sales_est", "share_est"
    )


# ---------------------------------------------------------------- jobs over a data folder


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows grouped into persons by shared email or name and postal code."""
    return resolve_identities(read_warehouse(spark, data_dir)["customer"])


def product_pairs_by_customer(spark: SparkSession, data_dir: str, min_customers: int = 5) -> DataFrame:
    """Product pairs bought by the same customers, for cross-selling."""
    return product_pairs(read_warehouse(spark, data_dir)["sales_fact"], min_customers)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return distinct_customers_by_month(read_warehouse(spark, data_dir)["sales_fact"])


def approx_sale_amount_quantiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated sale-amount percentiles per store."""
    return sale_amount_quantiles_by_store(read_warehouse(spark, data_dir)["sales_fact"])


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter products with their sale counts."""
    return top_products_estimate(read_warehouse(spark, data_dir)["sales_fact"])

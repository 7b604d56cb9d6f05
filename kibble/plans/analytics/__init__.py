"""Analytics over the stored warehouse beyond the nineteen marts.

All of them follow the mart plan shape: aggregate the fact per key first
(map-side partial aggregation absorbs hot keys), join the small per-key result
to dimensions, and only then group by dimension attributes.  Windows run over
already-aggregated rows (months, products within a category), and per-group
top-k uses Spark's window group limit so only k rows per group and task are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.functions.reporting import full_name
from kibble.sources.tables import read_warehouse

Warehouse = dict[str, DataFrame]

PIVOT_YEARS = [2021, 2022, 2023, 2024]


def _monthly_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(F.sum("total_price").alias("revenue"))


def monthly_running_total(wh: Warehouse) -> DataFrame:
    """Monthly revenue with the cumulative revenue to date.

    The window runs over one row per month (a few hundred rows), not over sales.
    """
    months = _monthly_revenue(wh["sales_fact"])
    to_date = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "year", "month",
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("revenue").over(to_date).cast("decimal(38,2)").alias("running_revenue"),
    )


def month_over_month(wh: Warehouse) -> DataFrame:
    """Each month's revenue against the immediately preceding calendar month.

    The previous month is found by a join on a month index, so a month without
    sales yields NULL rather than an earlier month's revenue.
    """
    months = _monthly_revenue(wh["sales_fact"]).withColumn(
        "idx", F.col("year") * 12 + F.col("month") - 1
    )
    prev = months.select((F.col("idx") + 1).alias("idx"), F.col("revenue").alias("prev"))
    joined = months.join(prev, "idx", "left")
    prev_rev = F.col("prev").cast("decimal(18,2)")
    return joined.select(
        "year", "month",
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        prev_rev.alias("previous_revenue"),
        F.when(prev_rev != 0, ((F.col("revenue") - F.col("prev")) / F.col("prev")).cast("double"))
        .alias("growth"),
    )


def top_products_per_category(wh: Warehouse, k: int = 3) -> DataFrame:
    """The k products earning most within each product category."""
    per_product = wh["sales_fact"].groupBy("product_id").agg(
        F.sum("total_price").alias("revenue"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("units"),
    )
    product = wh["product"].select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
    )
    rows = per_product.join(product, "product_id")
    order = Window.partitionBy("product_category").orderBy(
        F.desc("revenue"), F.desc("units"), F.asc("product_id")
    )
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "product_category", F.col("rank").cast("int"),
        F.col("product_id").cast("bigint"), "product_name",
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.col("units").cast("bigint").alias("total_units_sold"),
    )


def store_rollup(wh: Warehouse) -> DataFrame:
    """Store sales by country and city, with country subtotals and a grand total."""
    per_store = wh["sales_fact"].groupBy("store_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("units"),
    )
    stores = wh["store"].select(
        F.col("id").alias("store_id"), F.col("country").alias("store_country"),
        F.col("city").alias("store_city"),
    )
    rolled = per_store.join(stores, "store_id").rollup("store_country", "store_city").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("sales").cast("bigint").alias("orders_count"),
        F.sum("units").cast("bigint").alias("total_items_sold"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "country").otherwise("total")
    return rolled.select(
        level.alias("level"), "store_country", "store_city", "total_revenue", "orders_count",
        "total_items_sold",
    )


def category_year_pivot(wh: Warehouse, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """Revenue per product category, one column per year (NULL when none).

    The years are given, so the pivot needs no extra pass to discover them.
    """
    per_product_year = wh["sales_fact"].groupBy(
        "product_id", F.year("date").cast("int").alias("year")
    ).agg(F.sum("total_price").alias("revenue"))
    product = wh["product"].select(F.col("id").alias("product_id"), F.col("category").alias("product_category"))
    joined = per_product_year.join(product, "product_id")
    pivoted = joined.groupBy("product_category").pivot("year", years).agg(F.sum("revenue"))
    return pivoted.select(
        "product_category",
        *[F.col(str(y)).cast("decimal(18,2)").alias(f"rev_{y}") for y in years],
    )


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Distinct customers of each first-purchase month still buying k months later."""
    active = wh["sales_fact"].select(
        "customer_id", (F.year("date") * 12 + F.month("date") - 1).alias("m")
    ).distinct()
    # A customer's group holds one row per active month, so the window stays small.
    joined = active.withColumn("c", F.min("m").over(Window.partitionBy("customer_id")))
    counts = joined.groupBy("c", (F.col("m") - F.col("c")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    sizes = counts.where(F.col("month_offset") == 0).select("c", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "c").select(
        (F.floor(F.col("c") / 12)).cast("int").alias("cohort_year"),
        (F.col("c") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("month_offset").cast("int"),
        F.col("customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
    )


def customer_lifetime(wh: Warehouse) -> DataFrame:
    """Per customer: first and last sale, sales, distinct products, spend and units."""
    return wh["sales_fact"].groupBy("customer_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.count_distinct("product_id").cast("bigint").alias("distinct_products"),
        F.sum("total_price").cast("decimal(38,2)").alias("total_spent"),
        F.sum(F.col("sale_quantity").cast("bigint")).cast("bigint").alias("total_units"),
    ).select(F.col("customer_id").cast("bigint"), "first_date", "last_date", "sales",
             "distinct_products", "total_spent", "total_units")


def product_versions(wh: Warehouse) -> DataFrame:
    """Products stored as several rows because stock or rating changed."""
    return wh["product"].groupBy("name", "supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("id").cast("bigint").alias("first_id"), F.max("id").cast("bigint").alias("last_id"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.min("available_quantity").alias("min_quantity"),
        F.max("available_quantity").alias("max_quantity"),
    ).where(F.col("versions") >= 2).select(
        "name", F.col("supplier_id").cast("bigint"), "versions", "first_id", "last_id",
        "min_rating", "max_rating", "min_quantity", "max_quantity",
    )


def seller_summary(wh: Warehouse) -> DataFrame:
    """Sales per seller, the dimension the marts do not report."""
    per_seller = wh["sales_fact"].groupBy("seller_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("units"),
    )
    sellers = wh["seller"].select(
        F.col("id").alias("seller_id"), full_name("first_name", "last_name").alias("seller_name"),
        F.col("country").alias("seller_country"),
    )
    return per_seller.join(sellers, "seller_id").select(
        F.col("seller_id").cast("bigint"), "seller_name", "seller_country",
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.col("sales").cast("bigint").alias("orders_count"),
        F.col("units").cast("bigint").alias("total_items_sold"),
    )


def seller_country_sales(wh: Warehouse) -> DataFrame:
    """Sales per seller country: per-seller totals first, then grouped by the seller's country."""
    per_seller = wh["sales_fact"].groupBy("seller_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("units"),
    )
    sellers = wh["seller"].select(F.col("id").alias("seller_id"), F.col("country").alias("seller_country"))
    return per_seller.join(sellers, "seller_id").groupBy("seller_country").agg(
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("sales").cast("bigint").alias("orders_count"),
        F.sum("units").cast("bigint").alias("total_items_sold"),
        F.count(F.lit(1)).cast("bigint").alias("sellers_count"),
    )


def repeat_purchase_gaps(wh: Warehouse) -> DataFrame:
    """Days between consecutive purchase days per customer, summarized by first-purchase month.

    The window runs over distinct (customer, day) pairs, so one customer's
    group holds at most one row per calendar day, however many sales they make.
    """
    days = wh["sales_fact"].select("customer_id", "date").distinct()
    per_customer = Window.partitionBy("customer_id").orderBy("date")
    gaps = days.select(
        "customer_id", "date",
        F.datediff("date", F.lag("date").over(per_customer)).alias("gap"),
        F.min("date").over(Window.partitionBy("customer_id")).alias("first"),
    )
    per_customer_stats = gaps.groupBy("customer_id").agg(
        F.min("first").alias("first"), F.count("gap").alias("gaps"),
        F.sum("gap").alias("gap_days"), F.max("gap").alias("max_gap"),
    )
    return per_customer_stats.groupBy(
        F.year("first").cast("int").alias("cohort_year"), F.month("first").cast("int").alias("cohort_month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("gaps") > 0).cast("bigint").alias("repeat_customers"),
        F.sum("gaps").cast("bigint").alias("gaps"),
        (F.sum("gap_days") / F.sum("gaps")).cast("double").alias("avg_gap_days"),
        F.max("max_gap").cast("int").alias("max_gap_days"),
    )


def pet_product_mix(wh: Warehouse) -> DataFrame:
    """Revenue by the buyer's pet category and the product category.

    Sales are first reduced to (customer, product) totals, then to
    (customer, product category) totals, so each join sees at most one row
    per pair rather than one per sale.
    """
    per_pair = wh["sales_fact"].groupBy("customer_id", "product_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    product = wh["product"].select(F.col("id").alias("product_id"), F.col("category").alias("product_category"))
    per_customer = per_pair.join(product, "product_id").groupBy("customer_id", "product_category").agg(
        F.sum("revenue").alias("revenue"), F.sum("sales").alias("sales")
    )
    pets = wh["customer_pet"].select(F.col("id").alias("customer_pet_id"), F.col("category").alias("pet_category"))
    customer_pet = wh["customer"].select(F.col("id").alias("customer_id"), "customer_pet_id").join(
        pets, "customer_pet_id", "left"
    )
    return per_customer.join(customer_pet, "customer_id").groupBy("pet_category", "product_category").agg(
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("sales").cast("bigint").alias("orders_count"),
    )


# ---------------------------------------------------------------- jobs over a data folder


def _job(fn, doc):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(read_warehouse(spark, data_dir))

    run.__doc__ = doc
    return run


monthly_revenue_running_total = _job(monthly_running_total, "Monthly revenue with the running total.")
month_over_month_growth = _job(month_over_month, "Monthly revenue against the previous calendar month.")
top3_products_per_category = _job(top_products_per_category, "Three top-earning products per category.")
store_sales_rollup = _job(store_rollup, "Store sales by city with country subtotals and a grand total.")
category_revenue_pivot_by_year = _job(category_year_pivot, "Category revenue, one column per year.")
customer_cohort_retention = _job(cohort_retention, "Cohort retention by first-purchase month.")
customer_lifetime_summary = _job(customer_lifetime, "Per-customer lifetime summary.")
product_version_history = _job(product_versions, "Products stored as several versions.")
seller_sales_summary = _job(seller_summary, "Sales per seller.")
pet_category_product_mix = _job(pet_product_mix, "Revenue by pet category and product category.")
seller_country_sales_summary = _job(seller_country_sales, "Sales per seller country.")
customer_repeat_purchase_gap = _job(repeat_purchase_gaps, "Gaps between purchase days per cohort.")

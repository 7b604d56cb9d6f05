"""The reporting marts: dated summaries of the sales warehouse.

Every mart takes the warehouse tables (``sales_fact``, ``product``,
``customer``, ``store``, ``supplier``, with warehouse column names) and a run
date, and returns a DataFrame led by ``as_of_date``.

Plan shape, chosen for large facts:

* The fact is always aggregated first into per-key totals (``FactTotals``:
  per product, customer, store and month).  Partial aggregation runs
  map-side, so a hot product or customer collapses before any shuffle, and
  only the small per-key totals are joined to dimensions.  Dimension-level
  groupings (category, country, city, year, quarter) re-aggregate those sums,
  which is exact for sums and counts.
* A single mart computes only the totals it uses.  The whole mart job
  computes all four in one pass over the fact (grouping sets) and keeps
  that small result, so the fact is scanned once for nineteen marts.
* Top-k marts order with ``orderBy().limit(k)``, planned as a bounded
  top-k per partition (``TakeOrderedAndProject``) instead of a full sort.
* No join is forced to broadcast: customer and product grow with the data and
  Spark's adaptive execution picks broadcast only from measured sizes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.functions.reporting import (
    exact_mean_2dp,
    full_name,
    money_avg,
    money_sum,
    pearson,
    unit_sum,
)
from kibble.operators.columns import literal_tag
from kibble.session import resolve_as_of
from kibble.sources.tables import read_warehouse

Warehouse = dict[str, DataFrame]


def snapshot_stamp(df: DataFrame, as_of: _dt.date) -> DataFrame:
    """Put the run date first as ``as_of_date`` (one literal, resolved once per run)."""
    return df.select(F.lit(as_of).cast("date").alias("as_of_date"), *df.columns)


def _measures() -> list:
    """The per-key measures every mart is built from."""
    return [
        F.sum("total_price").alias("revenue"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("sales"),
        F.avg("total_price").alias("avg_price"),
        F.count("sale_quantity").alias("qty_n"),
    ]


MEASURE_COLUMNS = ["revenue", "units", "sales", "avg_price", "qty_n"]


@dataclass(frozen=True)
class FactTotals:
    """Sales totals per product, customer, store and calendar month."""

    by_product: DataFrame
    by_customer: DataFrame
    by_store: DataFrame
    by_month: DataFrame


def _year_month(fact: DataFrame) -> list:
    return [F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")]


def fact_totals(fact: DataFrame) -> FactTotals:
    """Per-key totals straight from the fact; each one is computed only if a mart uses it."""
    return FactTotals(
        by_product=fact.groupBy("product_id").agg(*_measures()),
        by_customer=fact.groupBy("customer_id").agg(*_measures()),
        by_store=fact.groupBy("store_id").agg(*_measures()),
        by_month=fact.groupBy(*_year_month(fact)).agg(*_measures()),
    )


def shared_fact_totals(fact: DataFrame) -> tuple[FactTotals, DataFrame]:
    """All four totals from one scan of the fact (grouping sets), persisted.

    Returns the totals and the persisted frame, which the caller unpersists
    when done.  The persisted result holds one row per product, customer,
    store and month, not one per sale.
    """
    keys = ["product_id", "customer_id", "store_id", "year", "month"]
    keyed = fact.select("product_id", "customer_id", "store_id", *_year_month(fact),
                        "total_price", "sale_quantity")
    sets = keyed.groupingSets(
        [["product_id"], ["customer_id"], ["store_id"], ["year", "month"]], *keys
    ).agg(*_measures(), *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    kept = sets.persist(StorageLevel.MEMORY_AND_DISK)

    def grouped_by(*cols: str) -> DataFrame:
        cond = F.lit(True)
        for k in keys:
            cond = cond & (F.col(f"_g_{k}") == (0 if k in cols else 1))
        return kept.where(cond).select(*cols, *MEASURE_COLUMNS)

    totals = FactTotals(
        by_product=grouped_by("product_id"),
        by_customer=grouped_by("customer_id"),
        by_store=grouped_by("store_id"),
        by_month=grouped_by("year", "month"),
    )
    return totals, kept


def _totals(wh: Warehouse, totals: FactTotals | None) -> FactTotals:
    return totals if totals is not None else fact_totals(wh["sales_fact"])


# ---------------------------------------------------------------- products


def top_products(wh: Warehouse, as_of: _dt.date, k: int = 10, totals: FactTotals | None = None) -> DataFrame:
    """Best sellers by units desc, revenue desc, product id asc."""
    product = wh["product"].select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
    )
    sold = _totals(wh, totals).by_product.join(product, "product_id")
    ranked = sold.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        "product_name",
        "product_category",
        F.col("units").cast("bigint").alias("total_units_sold"),
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.col("sales").cast("bigint").alias("sales_count"),
    ).orderBy(F.desc("total_units_sold"), F.desc("total_revenue"), F.asc("product_id")).limit(k)
    return snapshot_stamp(ranked, as_of)


def revenue_by_category(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    """Revenue, units and sale count per product category."""
    product = wh["product"].select(F.col("id").alias("product_id"), F.col("category"))
    per_product = _totals(wh, totals).by_product.join(product, "product_id")
    out = per_product.groupBy(F.col("category").alias("product_category")).agg(
        money_sum("revenue").alias("total_revenue"),
        unit_sum("units").alias("total_units_sold"),
        F.sum("sales").cast("bigint").alias("sales_count"),
    )
    return snapshot_stamp(out, as_of)


def product_rating_reviews(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    """Each product's own rating and review count (not an average)."""
    out = wh["product"].select(
        F.col("id").cast("bigint").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("rating").cast("decimal(4,2)").alias("avg_rating"),
        F.col("reviews").cast("bigint").alias("reviews_count"),
    )
    return snapshot_stamp(out, as_of)


def product_rating_extremes(
    wh: Warehouse, as_of: _dt.date, k: int = 10, totals: FactTotals | None = None
) -> DataFrame:
    """The k highest and k lowest rated products; both break ties by reviews desc, id asc."""
    base = wh["product"].select(
        F.col("id").cast("bigint").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("rating").cast("decimal(4,2)").alias("rating"),
        F.col("reviews").cast("bigint").alias("reviews_count"),
    )
    highest = base.orderBy(F.desc("rating"), F.desc("reviews_count"), F.asc("product_id")).limit(k)
    lowest = base.orderBy(F.asc("rating"), F.desc("reviews_count"), F.asc("product_id")).limit(k)
    cols = ["extreme_type", *base.columns]
    out = literal_tag(highest, "extreme_type", "highest").select(cols).unionByName(
        literal_tag(lowest, "extreme_type", "lowest").select(cols)
    )
    return snapshot_stamp(out, as_of)


def rating_sales_correlation(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    """Pearson correlation of rating and units sold, one point per product that sold."""
    points = _totals(wh, totals).by_product.select("product_id", "units").join(
        wh["product"].select(F.col("id").alias("product_id"), "rating"), "product_id"
    )
    out = points.agg(pearson("rating", "units").alias("rating_sales_correlation"))
    return snapshot_stamp(out, as_of)


def top_reviewed_products(
    wh: Warehouse, as_of: _dt.date, k: int = 10, totals: FactTotals | None = None
) -> DataFrame:
    """Most reviewed products by reviews desc, rating desc, id asc."""
    out = wh["product"].select(
        F.col("id").cast("bigint").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("rating").cast("decimal(4,2)").alias("rating"),
        F.col("reviews").cast("bigint").alias("reviews_count"),
    ).orderBy(F.desc("reviews_count"), F.desc("rating"), F.asc("product_id")).limit(k)
    return snapshot_stamp(out, as_of)


# ---------------------------------------------------------------- customers


def _customer_names(wh: Warehouse) -> DataFrame:
    return wh["customer"].select(
        F.col("id").alias("customer_id"),
        full_name("first_name", "last_name").alias("customer_name"),
        F.col("country").alias("customer_country"),
    )


def top_customers(wh: Warehouse, as_of: _dt.date, k: int = 10, totals: FactTotals | None = None) -> DataFrame:
    """Biggest spenders by amount desc, sale count desc, customer id asc."""
    spent = _totals(wh, totals).by_customer.join(_customer_names(wh), "customer_id")
    out = spent.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "customer_name",
        "customer_country",
        F.col("revenue").cast("decimal(18,2)").alias("total_purchase_amount"),
        F.col("sales").cast("bigint").alias("orders_count"),
        F.col("units").cast("bigint").alias("total_items_bought"),
    ).orderBy(F.desc("total_purchase_amount"), F.desc("orders_count"), F.asc("customer_id")).limit(k)
    return snapshot_stamp(out, as_of)


def customer_country_distribution(
    wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None
) -> DataFrame:
    """Customer rows per country, with or without sales."""
    out = wh["customer"].groupBy(F.col("country").alias("customer_country")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers_count")
    )
    return snapshot_stamp(out, as_of)


def customer_avg_check(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    """Mean sale amount and sale count per customer who bought."""
    out = _totals(wh, totals).by_customer.join(_customer_names(wh), "customer_id").select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "customer_name", "customer_country",
        F.col("avg_price").cast("decimal(18,2)").alias("avg_check"),
        F.col("sales").cast("bigint").alias("orders_count"),
    )
    return snapshot_stamp(out, as_of)


# ---------------------------------------------------------------- time


def sales_monthly_trend(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    out = _totals(wh, totals).by_month.select(
        "year", "month",
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.col("sales").cast("bigint").alias("orders_count"),
        F.col("units").cast("bigint").alias("total_items_sold"),
    ).orderBy("year", "month")
    return snapshot_stamp(out, as_of)


def sales_yearly_trend(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    out = _totals(wh, totals).by_month.groupBy("year").agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("sales").cast("bigint").alias("orders_count"),
        unit_sum("units").alias("total_items_sold"),
    ).orderBy("year")
    return snapshot_stamp(out, as_of)


def revenue_by_quarter(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    quarter = F.floor((F.col("month") + 2) / 3).cast("int").alias("quarter")
    out = _totals(wh, totals).by_month.groupBy("year", quarter).agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("sales").cast("bigint").alias("orders_count"),
    ).orderBy("year", "quarter")
    return snapshot_stamp(out, as_of)


def avg_order_size_by_month(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    """Mean amount (decimal mean) and mean quantity (exact integer mean) per sale, by month."""
    out = _totals(wh, totals).by_month.select(
        "year", "month",
        F.col("avg_price").cast("decimal(18,2)").alias("avg_order_value"),
        exact_mean_2dp(F.col("units"), F.col("qty_n")).alias("avg_items_per_order"),
    ).orderBy("year", "month")
    return snapshot_stamp(out, as_of)


# ---------------------------------------------------------------- stores


def _stores(wh: Warehouse) -> DataFrame:
    return wh["store"].select(
        F.col("id").alias("store_id"), F.col("name").alias("store_name"),
        F.col("city").alias("store_city"), F.col("country").alias("store_country"),
    )


def top_stores(wh: Warehouse, as_of: _dt.date, k: int = 5, totals: FactTotals | None = None) -> DataFrame:
    """Best stores by revenue desc, sale count desc, store id asc."""
    sold = _totals(wh, totals).by_store.join(_stores(wh), "store_id")
    out = sold.select(
        F.col("store_id").cast("bigint").alias("store_id"),
        "store_name", "store_city", "store_country",
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.col("sales").cast("bigint").alias("orders_count"),
        F.col("units").cast("bigint").alias("total_items_sold"),
    ).orderBy(F.desc("total_revenue"), F.desc("orders_count"), F.asc("store_id")).limit(k)
    return snapshot_stamp(out, as_of)


def store_sales_distribution(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    """Sales per store country and city, without subtotals."""
    sold = _totals(wh, totals).by_store.join(_stores(wh), "store_id")
    out = sold.groupBy("store_country", "store_city").agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("sales").cast("bigint").alias("orders_count"),
        unit_sum("units").alias("total_items_sold"),
    )
    return snapshot_stamp(out, as_of)


def store_avg_check(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    out = _totals(wh, totals).by_store.join(_stores(wh), "store_id").select(
        F.col("store_id").cast("bigint").alias("store_id"),
        "store_name", "store_city", "store_country",
        F.col("avg_price").cast("decimal(18,2)").alias("avg_check"),
        F.col("sales").cast("bigint").alias("orders_count"),
    )
    return snapshot_stamp(out, as_of)


# ---------------------------------------------------------------- suppliers


def _sales_by_supplier(wh: Warehouse, totals: FactTotals | None) -> DataFrame:
    """Fact totals per supplier: per-product totals regrouped by the product's supplier."""
    product = wh["product"].select(F.col("id").alias("product_id"), "supplier_id")
    per_product = _totals(wh, totals).by_product.join(product, "product_id")
    return per_product.groupBy("supplier_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.sum("sales").alias("sales"),
    )


def _suppliers(wh: Warehouse) -> DataFrame:
    return wh["supplier"].select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"),
        F.col("country").alias("supplier_country"),
    )


def top_suppliers(wh: Warehouse, as_of: _dt.date, k: int = 5, totals: FactTotals | None = None) -> DataFrame:
    sold = _sales_by_supplier(wh, totals).join(_suppliers(wh), "supplier_id")
    out = sold.select(
        F.col("supplier_id").cast("bigint").alias("supplier_id"),
        "supplier_name", "supplier_country",
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.col("sales").cast("bigint").alias("orders_count"),
        F.col("units").cast("bigint").alias("total_items_sold"),
    ).orderBy(F.desc("total_revenue"), F.desc("orders_count"), F.asc("supplier_id")).limit(k)
    return snapshot_stamp(out, as_of)


def supplier_avg_price(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    """Mean list price of each supplier's product rows, unweighted by sales."""
    per_supplier = wh["product"].groupBy("supplier_id").agg(
        money_avg("price").alias("avg_product_price"),
        F.count(F.lit(1)).cast("bigint").alias("products_count"),
    )
    out = per_supplier.join(_suppliers(wh), "supplier_id").select(
        F.col("supplier_id").cast("bigint").alias("supplier_id"),
        "supplier_name", "supplier_country", "avg_product_price", "products_count",
    )
    return snapshot_stamp(out, as_of)


def supplier_country_sales(wh: Warehouse, as_of: _dt.date, totals: FactTotals | None = None) -> DataFrame:
    sold = _sales_by_supplier(wh, totals).join(_suppliers(wh), "supplier_id")
    out = sold.groupBy("supplier_country").agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("sales").cast("bigint").alias("orders_count"),
        unit_sum("units").alias("total_items_sold"),
    )
    return snapshot_stamp(out, as_of)


# ---------------------------------------------------------------- registry

MART_BUILDERS: dict[str, Callable[[Warehouse, _dt.date], DataFrame]] = {
    "dm_top10_products": top_products,
    "dm_revenue_by_category": revenue_by_category,
    "dm_product_rating_reviews": product_rating_reviews,
    "dm_top10_customers": top_customers,
    "dm_customer_country_distribution": customer_country_distribution,
    "dm_customer_avg_check": customer_avg_check,
    "dm_sales_monthly_trend": sales_monthly_trend,
    "dm_sales_yearly_trend": sales_yearly_trend,
    "dm_revenue_by_quarter": revenue_by_quarter,
    "dm_avg_order_size_by_month": avg_order_size_by_month,
    "dm_top5_stores": top_stores,
    "dm_store_sales_distribution": store_sales_distribution,
    "dm_store_avg_check": store_avg_check,
    "dm_top5_suppliers": top_suppliers,
    "dm_supplier_avg_price": supplier_avg_price,
    "dm_supplier_country_sales": supplier_country_sales,
    "dm_product_rating_extremes": product_rating_extremes,
    "dm_rating_sales_correlation": rating_sales_correlation,
    "dm_top_reviewed_products": top_reviewed_products,
}


def build_marts(
    wh: Warehouse, as_of: _dt.date | str | None = None, totals: FactTotals | None = None
) -> dict[str, DataFrame]:
    """All nineteen marts for one run date, resolved once, over shared totals when given."""
    day = resolve_as_of(as_of)
    return {name: builder(wh, day, totals=totals) for name, builder in MART_BUILDERS.items()}


# ---------------------------------------------------------------- jobs over a data folder


def _job(builder: Callable[[Warehouse, _dt.date], DataFrame]):
    def run(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
        return builder(read_warehouse(spark, data_dir), resolve_as_of(as_of))

    run.__doc__ = f"Read the warehouse tables of ``data_dir`` and build: {builder.__doc__ or builder.__name__}"
    return run


dm_top10_products = _job(top_products)
dm_revenue_by_category = _job(revenue_by_category)
dm_product_rating_reviews = _job(product_rating_reviews)
dm_top10_customers = _job(top_customers)
dm_customer_country_distribution = _job(customer_country_distribution)
dm_customer_avg_check = _job(customer_avg_check)
dm_sales_monthly_trend = _job(sales_monthly_trend)
dm_sales_yearly_trend = _job(sales_yearly_trend)
dm_revenue_by_quarter = _job(revenue_by_quarter)
dm_avg_order_size_by_month = _job(avg_order_size_by_month)
dm_top5_stores = _job(top_stores)
dm_store_sales_distribution = _job(store_sales_distribution)
dm_store_avg_check = _job(store_avg_check)
dm_top5_suppliers = _job(top_suppliers)
dm_supplier_avg_price = _job(supplier_avg_price)
dm_supplier_country_sales = _job(supplier_country_sales)
dm_product_rating_extremes = _job(product_rating_extremes)
dm_rating_sales_correlation = _job(rating_sales_correlation)
dm_top_reviewed_products = _job(top_reviewed_products)

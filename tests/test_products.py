"""Product versions and recommendations."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kibble.plans import products, result_sql
from kibble.plans.products import recommendations, versions_at_sale
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(products.product_version_at_sale(spark, d), d, result_sql("kibble.plans.products", "versions_at_sale"))


def test_gaps_ties_and_versions_never_sold(spark):
    rows = [(1, "a", 5, 4), (2, "a", 6, 4), (3, "a", 7, 4), (4, "a", 8, 4), (5, "b", 5, 4), (6, None, 5, 4), (7, None, 6, 4)]
    items = spark.createDataFrame(rows, "id long, name string, available_quantity int, rating int")
    sold = [(1, 1), (2, 5), (3, 5), (1, 6), (2, 9), (5, 1), (6, 2), (7, 3), (6, 3), (1, 4), (1, 4)]
    sales = spark.createDataFrame([(i, p, dt.date(2023, 1, d)) for i, (p, d) in enumerate(sold)], "id long, product_id long, date date")
    got = {r.sale_id: (r.valid_product_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions_at_sale(sales, items).collect()}
    assert got == {
        0: (1, 1, 4), 1: (3, 5, None), 2: (3, 5, None), 3: (3, 5, None), 4: (3, 5, None), 5: (5, 1, None),
        6: (6, 2, 2), 7: (7, 3, None), 8: (7, 3, None), 9: (1, 1, 4), 10: (1, 1, 4),
    }


def test_tastes_beat_best_sellers(spark):
    """Made-up customers of three tastes; each buys from its own 15 products, and one product sells to all."""
    rng = random.Random(1)
    rows = []
    for customer in range(240):
        own = [customer % 3 * 15 + i for i in rng.sample(range(15), 8)] + [99]
        rows += [(customer, product, dt.date(2023, 1, day + 1)) for day, product in enumerate(rng.sample(own, 9))]
    sales = spark.createDataFrame(rows, "customer_id long, product_id long, date date")
    purchases = sales.selectExpr("customer_id", "product_id", "1.0D AS n", "date AS first")
    hits = recommendations.compare_candidates(purchases)
    assert max(hits.values()) >= 1.5 * hits[None]
    names = [cached.name() for cached in dict(spark.sparkContext._jsc.getPersistentRDDs()).values()]
    assert "userFactors" not in names and "itemFactors" not in names
    got = recommendations.recommend(sales, spark.range(241)).collect()
    bought = {(c, p) for c, p, _ in rows}
    assert len(got) == 241 * 5 and not {(r.customer_id, r.product_id) for r in got} & bought
    assert sum(r.product_id // 15 == r.customer_id % 3 for r in got if r.customer_id < 240) >= 0.95 * 1200
    assert [r.product_id for r in got if r.customer_id == 240 and r["rank"] == 1] == [99]


def test_large_ids_get_the_same_products(spark, sf0001):
    """Customers and products whose ids need 64 bits."""
    sales = spark.read.parquet(f"{sf0001}/wh_sales_fact.parquet").select("customer_id", "product_id", "date")
    customers = spark.read.parquet(f"{sf0001}/wh_customer.parquet").select("id")
    large = recommendations.recommend(
        sales.select((F.col("customer_id") + 2**40).alias("customer_id"), (F.col("product_id") + 2**41).alias("product_id"), "date"),
        customers.select((F.col("id") + 2**40).alias("id"))).collect()
    bought = {(r.customer_id + 2**40, r.product_id + 2**41) for r in sales.collect()}
    assert {r.customer_id for r in large} == {r.id + 2**40 for r in customers.collect()}
    assert len(large) == 5 * customers.count() and not {(r.customer_id, r.product_id) for r in large} & bought
    assert {r.product_id for r in large} <= {p for _, p in bought}


def test_long_vectors_first_finds_the_same(spark):
    """Made-up vectors of very different lengths."""
    rng = random.Random(2)
    tastes = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(3)]) for i in range(60)], "id long, vector array<double>")
    items = spark.createDataFrame([(i, [rng.gauss(0, 1) * 9 / (i + 1) for _ in range(3)]) for i in range(300)], "id long, vector array<double>")
    bought = spark.createDataFrame([(i, rng.randrange(20)) for i in range(50) for _ in range(6)], "customer_id long, product_id long")
    every = recommendations.best_products(tastes, items, bought, 5).collect()
    assert len(every) == 300
    for longest in (4, 40):
        assert sorted(recommendations.best_products(tastes, items, bought, 5, longest).collect()) == sorted(every)


def test_recommendations_without_sales(spark):
    sales = spark.createDataFrame([], "customer_id long, product_id long, date date")
    assert recommendations.recommend(sales, spark.range(3)).count() == 0


def test_every_customer_gets_new_products(spark, sf001):
    got = recommendations.product_recommendations(spark, sf001)
    customers = spark.read.parquet(f"{sf001}/wh_customer.parquet")
    bought = spark.read.parquet(f"{sf001}/wh_sales_fact.parquet").select("customer_id", "product_id")
    assert got.count() == 5 * customers.count() and got.join(bought, ["customer_id", "product_id"]).count() == 0

"""Identity resolution, product pairs and the estimates, against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kibble.operators import cooccurrence
from kibble.operators.cooccurrence import shared_basket_pairs
from kibble.operators.graph import connected_groups, linked_groups
from kibble.plans import customers, result_sql
from kibble.sources.tables import read_warehouse
from tests.oracle import assert_same

PKG = "kibble.plans.customers"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_resolution_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(customers.customer_identity_resolution(spark, d), d, result_sql(PKG, "identity_groups"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_pairs_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(customers.product_pairs_by_customer(spark, d), d, result_sql(PKG, "product_pairs"))


def test_long_chain_collapses_to_one_group(spark):
    """A made-up chain 1-2-3-...-60 linked by consecutive shared keys."""
    edges = [(i, f"k{i}") for i in range(1, 61)] + [(i + 1, f"k{i}") for i in range(1, 60)] + [(99, None)]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.group for r in connected_groups(df).collect()}
    assert set(got.values()) == {1, 99} and got[60] == 1 and got[99] == 99


def test_chain_settles_whatever_the_order_of_its_ids(spark):
    """A made-up chain of 1,000: odd ids ascending, then even ids descending."""
    chain = [*range(1, 1001, 2), *range(1000, 0, -2)]
    pairs = spark.createDataFrame(list(zip(chain, chain[1:])) + [(5000, 5000), (6000, None)], "a long, b long")
    got = {r.node: r.group for r in linked_groups(pairs).collect()}
    assert len(got) == 1000 and set(got.values()) == {1}


def test_no_links_make_no_groups(spark):
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_large_baskets_are_not_listed(spark):
    """Three made-up baskets hold all 300 items, others only three each; pairs listed stay near the small ones."""
    rows = [(b, i) for b in range(3) for i in range(300)] + [(10 + i + 1000 * n, (i + j) % 300) for i in range(300) for j in range(3) for n in range(2)]
    found, listed = {}, []
    original = cooccurrence._completed
    cooccurrence._completed = lambda pairs, *rest: listed.append(pairs.count()) or original(pairs, *rest)
    try:
        for r in shared_basket_pairs(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", min_baskets=5).collect():
            found[r.item_a, r.item_b] = r.customers
    finally:
        cooccurrence._completed = original
    near = {tuple(sorted((i, (i + d) % 300))): 3 + 2 * (3 - d) for i in range(300) for d in (1, 2)}
    assert found == near and listed[0] <= 600


def test_pairs_with_small_blocks_equal_brute_force(spark):
    """Made-up baskets, including one basket holding every item; tiny blocks force many groups."""
    import itertools
    import random

    random.seed(7)
    rows = [(c, p) for c in range(40) for p in random.sample(range(30), random.randint(1, 12))]
    rows += [(1000, p) for p in range(30)]
    df = spark.createDataFrame(rows, "basket long, item long")
    got = {(r.item_a, r.item_b): r.customers for r in
           shared_basket_pairs(df, "basket", "item", min_baskets=3, block_items=4, bucket_baskets=5).collect()}
    baskets = {}
    for c, p in set(rows):
        baskets.setdefault(c, set()).add(p)
    want = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == {k: v for k, v in want.items() if v >= 3}


def test_estimates_are_within_their_bounds(spark, sf001):
    fact = read_warehouse(spark, sf001)["sales_fact"]
    exact = {(r.y, r.m): (r.n, r.s) for r in fact.groupBy(
        F.year("date").alias("y"), F.month("date").alias("m")).agg(
        F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("s")).collect()}
    for r in customers.distinct_customers_by_month(fact).collect():
        n, s = exact[(r.year, r.month)]
        assert abs(r.customers_est - n) <= 0.05 * n and r.sales == s

    amounts = {}
    for r in fact.select("store_id", "total_price").collect():
        amounts.setdefault(r.store_id, []).append(r.total_price)
    for r in customers.sale_amount_quantiles_by_store(fact).collect():
        vals = amounts[r.store_id]
        assert r.sales == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * len(vals)

    n = fact.count()
    counts = {r.product_id: r["count"] for r in fact.groupBy("product_id").count().collect()}
    got = {r.product_id: r.sales_est for r in customers.top_products_estimate(fact).collect()}
    assert all(abs(est - counts[p]) <= 0.01 * n for p, est in got.items())
    assert {p for p, c in counts.items() if c >= 0.05 * n} <= set(got)
    assert all(counts[p] >= 0.04 * n for p in got)


def test_heavy_hitters_with_many_partitions(spark):
    """Made-up skew: one key holds a third of the rows, spread over many partitions."""
    rows = [(1,)] * 3000 + [(i % 500 + 2,) for i in range(6000)]
    df = spark.createDataFrame(rows, "product_id long").repartition(16)
    from kibble.operators.sketches import heavy_hitters

    got = {r.product_id: r.sales_est for r in heavy_hitters(df, "product_id").collect()}
    assert set(got) == {1} and abs(got[1] - 3000) <= 90

"""Products that customers have not bought yet, ranked by what others bought.

Purchases are factorized: customers and products get a few numbers each, whose
product is high where a purchase is likely.  How far that beats plain
best-sellers depends on how much tastes differ, so it is measured: the last
new product of some customers is kept back, and the model that finds most of
them is fitted again on everything.  Best-sellers are one of the candidates, and
what customers without purchases get.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.operators.keys import dense_ids
from kibble.session import checkpoint_dir
from kibble.sources.tables import read_warehouse

RECOMMENDED = 5
#: Candidate strengths of regularization; None stands for best-sellers alone.
CANDIDATES = (None, 0.1, 1.0)
FACTORS = 8
#: Customers, chosen by the hash of their id, whose last new product is kept back to compare the candidates.
MOST_TESTED = 20_000
LEAST_PRODUCTS = 3

CUSTOMER_BLOCK = 16_384
PRODUCT_BLOCK = 65_536
#: So many products with the longest vectors are tried first; most customers need no others.
LONGEST = 16_384


def _vectors(purchases: DataFrame, customers: DataFrame, strength: float | None) -> tuple[DataFrame, DataFrame]:
    """``id, vector`` of customers and of products sold; the last number is for best-sellers."""
    sold = purchases.groupBy(F.col("product_id").alias("id")).agg(F.sum("n").cast("double").alias("units"))
    products = sold.withColumn("share", F.col("units") / F.lit(sold.agg(F.max("units")).first()[0] or 1.0))
    nothing = F.array_repeat(F.lit(0.0), FACTORS)
    if strength is None:
        return customers.select("id", F.concat(nothing, F.array(F.lit(1.0))).alias("vector")), products.select(
            "id", F.concat(nothing, F.array("share")).alias("vector"))
    cached = customers.sparkSession.sparkContext._jsc.getPersistentRDDs
    others = set(cached())
    model = ALS(
        userCol="customer_id", itemCol="product_id", ratingCol="n", implicitPrefs=True, rank=FACTORS, regParam=strength, seed=1
    ).fit(purchases)
    tastes = customers.join(model.userFactors, "id", "left").select("id", F.coalesce(
        F.concat(F.col("features").cast("array<double>"), F.array(F.lit(0.0))), F.concat(nothing, F.array(F.lit(1.0)))).alias("vector"))
    items = products.join(model.itemFactors, "id").select(
        "id", F.concat(F.col("features").cast("array<double>"), F.array("share")).alias("vector"))
    tastes, items = tastes.checkpoint(), items.checkpoint()
    # A fitted model keeps its factors cached; they are stored now.
    for number, factors in dict(cached()).items():
        if number not in others and factors.name() in ("userFactors", "itemFactors"):
            factors.unpersist()
    return tastes, items


def _best_of_block(k: int):
    def best(customers: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(customers) and len(products):
            products = products.sort_values("id")
            ids, items = products["id"].to_numpy(), np.stack(products["vector"].to_list())
            for at in range(0, len(customers), 256):
                some = customers.iloc[at : at + 256]
                scores = np.stack(some["vector"].to_list()) @ items.T
                for bought, score in zip(some["bought"], scores, strict=True):
                    at_most = np.minimum(np.searchsorted(ids, bought), len(ids) - 1)
                    score[at_most[ids[at_most] == bought]] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for customer, score, low in zip(some["id"], scores, least, strict=True):
                    top = np.flatnonzero(score >= low)
                    top = top[np.argsort(-score[top], kind="stable")[:k]]
                    out += [(customer, ids[i], score[i]) for i in top if score[i] > -np.inf]
        return pd.DataFrame(out, columns=["customer_id", "product_id", "score"])

    return best


def _best_by_blocks(tastes: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """``customer_id, product_id, score``: the best ``k`` of every block of products for each customer."""
    rows, columns = tastes.count() // CUSTOMER_BLOCK + 1, products.count() // PRODUCT_BLOCK + 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))).groupBy("row", "column")

    return dealt(tastes, "row", rows, "column", columns).cogroup(dealt(products, "column", columns, "row", rows)).applyInPandas(
        _best_of_block(k), "customer_id long, product_id long, score double")


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def best_products(tastes: DataFrame, products: DataFrame, purchases: DataFrame, k: int, longest: int = LONGEST) -> DataFrame:
    """``customer_id, rank, product_id, score``: the ``k`` best products that each customer hasn't bought.

    Blocks of customers meet blocks of products, and each pair passes on only
    its best ``k`` per customer.  Ties go to the smaller product id.  A score
    is at most the product of both vectors' lengths, so the ``longest`` products
    come first, and the others only meet customers for whom they may score more.
    """
    checkpoint_dir(tastes.sparkSession)
    bought = purchases.groupBy(F.col("customer_id").alias("id")).agg(F.collect_set("product_id").alias("bought"))
    tastes = tastes.join(bought, "id", "left").select("id", "vector", F.coalesce("bought", F.array().cast("array<bigint>")).alias("bought")).checkpoint()
    products = products.checkpoint()
    number = products.count()
    if number <= longest:
        found = _best_by_blocks(tastes, products, k)
    else:
        border = products.agg(F.percentile_approx(_length("vector"), 1 - longest / number)).first()[0]
        first = _best_by_blocks(tastes, products.where(_length("vector") >= border), k).checkpoint()
        reached = first.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("least"))
        # The small surplus covers rounding.
        sure = (F.col("found") >= k) & (F.col("least") > _length("vector") * border * (1 + 1e-9))
        unsure = tastes.join(reached, "id", "left").where(~F.coalesce(sure, F.lit(False))).select(*tastes.columns).checkpoint()
        found = first.unionByName(_best_by_blocks(unsure, products.where(_length("vector") < border), k))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id", "score")


def compare_candidates(purchases: DataFrame, k: int = RECOMMENDED) -> dict[float | None, float]:
    """For each candidate the share of products kept back that are among its ``k`` best.

    ``purchases`` has ``customer_id, product_id``, the number of sales ``n`` and the day of the ``first``.
    """
    each = Window.partitionBy("customer_id")
    places = purchases.withColumn("place", F.row_number().over(each.orderBy(F.desc("first"), F.desc("product_id")))).withColumn(
        "products", F.count(F.lit(1)).over(each))
    able = places.where((F.col("place") == 1) & (F.col("products") >= LEAST_PRODUCTS))
    kept_back = able.orderBy(F.xxhash64("customer_id"), "customer_id").limit(MOST_TESTED).select("customer_id", "product_id").checkpoint()
    tested = kept_back.count()
    if not tested:
        return {}
    known = purchases.join(kept_back, ["customer_id", "product_id"], "left_anti").checkpoint()
    asked, hits = kept_back.select(F.col("customer_id").alias("id")), {}
    for strength in CANDIDATES:
        found = best_products(*_vectors(known, asked, strength), known.join(kept_back.select("customer_id"), "customer_id"), k)
        hits[strength] = found.join(kept_back, ["customer_id", "product_id"]).count() / tested
    return hits


def _numbers(ids: DataFrame) -> DataFrame | None:
    """``known, number``: 32-bit numbers in the order of the ids, as factorizing needs; None if the ids are such numbers."""
    ids = ids.toDF("known")
    low, high = ids.agg(F.min("known"), F.max("known")).first()
    if low is None or (low >= -(2**31) and high < 2**31):
        return None
    return dense_ids(ids.where("known IS NOT NULL").distinct(), ["known"], "number").df.checkpoint()


def _exchanged(table: DataFrame, column: str, numbers: DataFrame | None, old: str, new: str) -> DataFrame:
    """``table`` with the ids in ``column`` replaced by their numbers, or the other way round."""
    if numbers is None:
        return table
    pairs = numbers.select(F.col(old).alias(column), F.col(new).cast("long").alias("_new"))
    return table.join(pairs, column).select(*[F.col("_new").alias(c) if c == column else c for c in table.columns])


def recommend(sales: DataFrame, customers: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` best products for every row of ``customers``, by the candidate that finds most purchases kept back."""
    checkpoint_dir(sales.sparkSession)
    purchases = sales.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.min("date").alias("first")).checkpoint()
    people = _numbers(purchases.select("customer_id").union(customers.select("id")))
    items = _numbers(purchases.select("product_id"))
    asked = _exchanged(customers.select("id"), "id", people, "known", "number")
    if people is not None or items is not None:
        purchases = _exchanged(purchases, "customer_id", people, "known", "number")
        purchases = _exchanged(purchases, "product_id", items, "known", "number").checkpoint()
    hits = compare_candidates(purchases, k)
    strength = max(hits, key=hits.get) if hits else None  # best-sellers come first, so they win ties
    found = best_products(*_vectors(purchases, asked, strength), purchases, k)
    return _exchanged(_exchanged(found, "customer_id", people, "number", "known"), "product_id", items, "number", "known")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for every customer of the folder's warehouse, with their names."""
    wh = read_warehouse(spark, data_dir)
    names = wh["product"].select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return recommend(wh["sales_fact"], wh["customer"]).join(names, "product_id").select(
        "customer_id", "rank", "product_id", "product_name", "score")

"""Item pairs shared by many baskets, counted without listing every pair of a large basket.

A basket (e.g. a customer) with n items (products) has n * n / 2 pairs, so a few
large baskets would make nearly all of the work.  They are needed only to
complete counts:

1. Items with fewer than ``min_baskets`` baskets cannot be in a qualifying
   pair and are dropped first.
2. Each item sets its ``min_baskets - 1`` largest baskets aside.  Two items
   that share ``min_baskets`` baskets still share one of the others: of the
   baskets that they share, the smallest is none of either item's largest.
3. Pairs are listed from the remaining baskets alone and counted.
4. The baskets set aside complete the counts.  Of two items, take the one
   that set smaller baskets aside: the other item set none aside that this one
   still has, so only this one's few baskets are looked up for the other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.session import checkpoint_dir


def _listed_pairs(members: DataFrame, block_items: int, tasks: int) -> DataFrame:
    """``item_a, item_b, n``: the item pairs of all baskets, ``n`` counting the baskets."""
    blocks = F.ceil(F.col("basket.size") / block_items)
    parts = members.withColumn("block", F.pmod(F.xxhash64("item"), blocks)).repartition(tasks, "basket") \
        .groupBy("basket", "block").agg(F.collect_list("item").alias("items"))
    left = parts.select("basket", F.col("block").alias("bi"), F.col("items").alias("left"))
    right = parts.select("basket", F.col("block").alias("bj"), F.col("items").alias("right"))
    pairs = left.join(right, "basket").where(F.col("bi") <= F.col("bj")) \
        .select("bi", "bj", "right", F.explode("left").alias("a")).select("bi", "bj", "a", F.explode("right").alias("b")) \
        .where((F.col("bi") < F.col("bj")) | (F.col("a") < F.col("b")))
    return pairs.groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")).agg(F.count(F.lit(1)).alias("n"))


def shared_basket_pairs(
    memberships: DataFrame,
    basket: str,
    item: str,
    min_baskets: int = 5,
    block_items: int = 256,
    bucket_baskets: int = 4096,
) -> DataFrame:
    """Unordered item pairs (item_a < item_b) held together by at least ``min_baskets`` baskets.

    Pairs are listed by tasks of about ``bucket_baskets`` baskets, from parts of
    about ``block_items`` items of a basket.
    """
    checkpoint_dir(memberships.sparkSession)
    pairs = memberships.select(F.col(basket).alias("basket"), F.col(item).cast("bigint").alias("item")) \
        .where(F.col("basket").isNotNull() & F.col("item").isNotNull()).distinct()
    support = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")) \
        .where(F.col("baskets") >= min_baskets)
    frequent = pairs.join(support.select("item"), "item").checkpoint()
    sizes = frequent.groupBy("basket").agg(F.count(F.lit(1)).alias("size"))
    # Baskets compare by size, then by their own value.
    members = frequent.join(sizes, "basket").select("item", F.struct("size", "basket").alias("basket")).checkpoint()
    tasks = max(1, math.ceil(sizes.count() / bucket_baskets))

    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("basket")))
    aside = members.withColumn("place", place).where(F.col("place") < min_baskets) \
        .groupBy("item").agg(F.collect_list("basket").alias("aside")).checkpoint()
    others = members.join(aside, "item", "left").where(
        F.col("aside").isNull() | (F.col("basket") < F.array_min("aside"))).select("item", "basket")
    listed = _listed_pairs(others, block_items, tasks)
    if min_baskets > 1:
        listed = _completed(listed, aside, members, min_baskets)
    return listed.select("item_a", "item_b", F.col("n").cast("bigint").alias("customers"))


def _completed(listed: DataFrame, aside: DataFrame, members: DataFrame, min_baskets: int) -> DataFrame:
    """Listed pairs with the baskets set aside counted too, where at least ``min_baskets`` are shared."""
    both = listed.join(aside.select(F.col("item").alias("item_a"), F.col("aside").alias("of_a")), "item_a") \
        .join(aside.select(F.col("item").alias("item_b"), F.col("aside").alias("of_b")), "item_b")
    a_smaller = F.array_min("of_a") <= F.array_min("of_b")
    sided = both.select(
        "item_a", "item_b", "n", F.when(a_smaller, F.col("item_b")).otherwise(F.col("item_a")).alias("item"),
        F.when(a_smaller, F.col("of_a")).otherwise(F.col("of_b")).alias("own"),
        F.when(a_smaller, F.col("of_b")).otherwise(F.col("of_a")).alias("other"),
    )
    open_ones = sided.select(
        "item_a", "item_b", "item", (F.col("n") + F.size(F.array_intersect("own", "other"))).alias("n"),
        F.filter("own", lambda x: x < F.array_min("other")).alias("asked"),
    ).where(F.col("n") + F.size("asked") >= min_baskets)
    settled = open_ones.where(F.size("asked") == 0).select("item_a", "item_b", "n")
    found = open_ones.select("item_a", "item_b", "item", "n", F.explode("asked").alias("basket")) \
        .join(members.withColumn("held", F.lit(1)), ["item", "basket"], "left") \
        .groupBy("item_a", "item_b").agg((F.first("n") + F.count("held")).alias("n"))
    return settled.unionByName(found.where(F.col("n") >= min_baskets))

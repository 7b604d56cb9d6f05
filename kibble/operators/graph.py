"""Connected groups: of records that share keys, and of ids linked in pairs.

``linked_groups`` closes pairs of ids under links.  Every round, each id hands
its larger neighbours to the smallest id it knows, then its smaller ones (the
alternating large-star and small-star steps), so that chains shorten by a
factor, not by a link, whatever the order of ids along them: a chain of 1,000
settles in about ten rounds.  Rounds go on until the links no longer change;
each is checkpointed to the shared folder, so a lost executor recomputes one
round.

``connected_groups`` links every record to the smallest record with the same
key, which takes as many links as rows however many records share a key, and
closes those links.  Keys shared by many records are aggregated before the
shuffle, and the joins leave both sides to an exchange of their own, which lets
adaptive execution split them where one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.session import checkpoint_dir


def _least_neighbour(links: DataFrame, node: str, neighbour: str) -> DataFrame:
    """``(at, least)``: the smallest neighbour of every node.

    Adding zero hides that the rows are already dealt by node: the join then
    exchanges both sides, and adaptive execution can split a hot node.
    """
    least = links.groupBy(node).agg(F.min(neighbour).alias("least"))
    return least.select((F.col(node) + F.lit(0)).alias("at"), "least")


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over ``(high, low)`` links."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    least = _least_neighbour(both, "node", "near")
    larger = (
        both.where(F.col("near") > F.col("node"))
        .join(least, F.col("node") == F.col("at"))
        .select(F.col("near").alias("high"), F.least("least", "node").alias("low"))
        .distinct()
    )
    least = _least_neighbour(larger, "high", "low")
    smaller = larger.join(least, F.col("high") == F.col("at")).select(
        F.explode(F.array(
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
            F.struct(F.col("high"), F.col("least").alias("low")),
        )).alias("link")
    )
    return smaller.select("link.high", "link.low").where(F.col("high") > F.col("low")).distinct()


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def linked_groups(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, group)`` for every id in ``pairs``; ``group`` is the smallest id reachable.

    ``a`` and ``b`` are integer columns.  Pairs with a NULL side link nothing;
    an id paired only with itself or with NULL does not appear.
    """
    checkpoint_dir(pairs.sparkSession)
    links = (
        pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col("high") > F.col("low"))
        .distinct()
        .checkpoint()
    )
    seen = _signature(links)
    while seen[0]:
        links = _star_round(links).checkpoint()
        now = _signature(links)
        if now == seen:
            break
        seen = now
    members = links.select(F.col("high").alias("node"), F.col("low").alias("group"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("group")).distinct()
    return members.unionByName(roots)


def connected_groups(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, group)``: ``group`` is the smallest node id reachable through shared keys.

    ``edges`` holds one row per (node, key) link; a node without keys should
    still appear with a NULL key so it forms its own group.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col(key).isNotNull()).select(
        F.col(node).alias("node"), F.col(key).alias("key"), F.xxhash64(key).alias("spread")
    )
    # As in _least_neighbour, adding zero leaves a hot key's rows to be split by the join.
    first = links.groupBy("key", "spread").agg(F.min("node").alias("first"))
    first = first.select(F.col("key").alias("of"), (F.col("spread") + F.lit(0)).alias("at"), "first")
    pairs = links.join(first, (F.col("spread") == F.col("at")) & (F.col("key") == F.col("of")))
    groups = linked_groups(pairs.select(F.col("node").alias("a"), F.col("first").alias("b")))
    nodes = edges.select(F.col(node).alias("id")).distinct()
    return nodes.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(node), F.coalesce("group", "id").alias("group")
    )

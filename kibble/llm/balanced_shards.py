"""Documents placed into output shards of nearly equal size, equal texts together.

Groups of equal texts are indivisible.  Best fit decreasing takes them from the
largest to the smallest and puts each into the shard with the least room that
still holds it; a balanced tree over the shards' room finds it in logarithmic
time.  The capacity is the smallest for which the groups fit into the shards.

Groups far smaller than a shard are first dealt by hash into parcels, so that
the plan has a bounded number of items however many documents there are.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.numbering import number_within
from kibble.session import checkpoint_dir
from kibble.sources.tables import read_table

SHARDS = 24
#: Parcels per shard; a group as large as a mean parcel is an item of its own.
PARCELS = 512
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 8


class RoomTree:
    """Shards ordered by the room left in them: a treap, balanced by random priorities."""

    def __init__(self):
        self._root = None  # nodes are [key, priority, left, right]; keys are (room, shard)
        self._random = random.Random(0)

    @classmethod
    def _split(cls, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = cls._split(node[3], key)
            return node, right
        left, node[2] = cls._split(node[2], key)
        return left, node

    @classmethod
    def _merge(cls, left, right):
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = cls._merge(left[3], right)
            return left
        right[2] = cls._merge(left, right[2])
        return right

    def put(self, room: int, shard: int) -> None:
        left, right = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(left, [(room, shard), self._random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, shard) with the least room of at least ``size``."""
        left, right = self._split(self._root, (size, -1))
        if right is None:
            self._root = left
            return None
        node = right
        while node[2]:
            node = node[2]
        tightest = node[0]
        _, rest = self._split(right, (tightest[0], tightest[1] + 1))
        self._root = self._merge(left, rest)
        return tightest


def best_fit(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Shard of every item, by best fit decreasing into shards of ``capacity``.

    ``sizes`` must descend.  Opens shards as needed; None if an item is larger
    than the capacity or more than ``most`` shards would be needed.
    """
    tree, opened, placed = RoomTree(), 0, []
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            if size > capacity or opened == most:
                return None
            found, opened = (capacity, opened), opened + 1
        room, shard = found
        tree.put(room - size, shard)
        placed.append(shard)
    return placed


def fit_into(sizes: list[int], shards: int) -> list[int]:
    """Shard of every item for the smallest capacity at which best fit decreasing needs ``shards`` at most.

    Searched to a ten-thousandth of a shard.
    """
    low = max(-(-sum(sizes) // shards), sizes[0] if sizes else 0)
    step, placed = max(1, low // 10_000), None
    high = 0
    while placed is None:
        high = high * 2 or 1
        placed = best_fit(sizes, low + high * step, shards)
    below = high // 2 if high > 1 else -1
    while high - below > 1:
        middle = (high + below) // 2
        tried = best_fit(sizes, low + middle * step, shards)
        if tried is None:
            below = middle
        else:
            high, placed = middle, tried
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    Reads ``doc_id`` and ``text``; a NULL text counts as empty.  ``size`` is
    the text's bytes in UTF-8 plus ``ROW_BYTES``.  Shards have nearly equal
    sums of sizes, unless copies of one text are larger than a shard, as equal
    texts stay together.  ``slot`` numbers a shard's rows from 0 without gaps.
    An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
    ).checkpoint()
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    parcels = shards * PARCELS
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    single = F.col("bytes") * parcels >= total
    item = F.when(single, F.col("key")).otherwise(F.pmod("key", F.lit(parcels)))
    groups = groups.select("key", "bytes", item.alias("item")).checkpoint()
    # At most twice as many items as parcels.
    items = sorted(groups.groupBy("item").agg(F.sum("bytes").alias("bytes")).collect(), key=lambda r: (-r["bytes"], r["item"]))
    placed = fit_into([r["bytes"] for r in items], shards) if items else []
    plan = docs.sparkSession.createDataFrame(
        [(r["item"], shard) for r, shard in zip(items, placed, strict=True)], "item long, shard int"
    )
    keys = groups.join(F.broadcast(plan), "item").select((F.col("key") + 0).alias("of"), "shard")
    told = rows.join(keys, F.col("key") == F.col("of")).select("doc_id", "size", "text_crc32", "shard").checkpoint()
    return number_within(told, "shard", ["doc_id", "text_crc32", "size"], count, "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

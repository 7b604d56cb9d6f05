"""Surrogate keys and natural-key lookups.

``dense_ids`` numbers rows 1..N in a global order without a single-partition
window: rows are range-partitioned and sorted on the order columns, the sorted
result is checkpointed to the shared folder (range bounds are sampled, so the
layout must be fixed before it is read twice), and each row's id is its index
within its partition plus the row count of all earlier partitions.  Only the
per-partition counts (one row per partition, bounded by the partition count)
reach the driver; their prefix sums are broadcast back.

``lookup_ids`` replaces a natural key (a tuple of attribute columns) with the
dimension's id.  The dimension side is broadcast only when its measured size
is within a budget; otherwise it is a shuffle join whose hot keys (known from
per-key row counts) are salted over several buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibble.session import checkpoint_dir

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass
class Numbered:
    """A numbered, checkpointed table with its measured row count and data size."""

    df: DataFrame
    rows: int
    bytes: int


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of a row: text lengths plus 8 per other field."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("bigint"))
        else:
            parts.append(F.lit(8).cast("bigint"))
    return reduce(lambda a, b: a + b, parts, F.lit(16).cast("bigint"))


def dense_ids(
    df: DataFrame,
    order_cols: list[str],
    id_col: str = "id",
    id_type: str = "int",
    num_partitions: int | None = None,
) -> Numbered:
    """Number the rows 1..N ascending on ``order_cols`` (NULLs first), id column first.

    Equal order values get distinct, consecutive ids.  The result does not
    depend on how the input is partitioned.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    # The checkpoint is written right after the first job that reads it (the
    # per-partition counts below), so the sorted layout is computed once.
    ordered = ranged.sortWithinPartitions(*keys).checkpoint(eager=False)

    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # One small row per partition: the only data that reaches the driver.
    stats = sorted(
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(_row_bytes(df)).alias("_bytes"))
        .collect()
    )
    offsets, running, size = [], 0, 0
    for part, n, b in stats:
        offsets.append((int(part), running))
        running += int(n)
        size += int(b or 0)
    offsets_df = spark.createDataFrame(offsets, "_part int, _offset bigint")

    # monotonically_increasing_id = (partition index << 33) + index within the partition.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets_df), "_part").select(
        (F.col("_offset") + local + F.lit(1)).cast(id_type).alias(id_col),
        *[F.col(c) for c in df.columns],
    )
    return Numbered(numbered, running, size)


def broadcast_budget(df: DataFrame) -> int:
    """Byte budget for broadcasting a lookup side, from the session's join threshold."""
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        threshold = int(str(value).lower().rstrip("b"))
    except ValueError:
        threshold = DEFAULT_BROADCAST_BYTES
    if threshold < 0:
        return -1
    return max(threshold, DEFAULT_BROADCAST_BYTES)


def lookup_ids(
    df: DataFrame,
    lookup: DataFrame,
    key_pairs: list[tuple[str, str]],
    id_col: str,
    out_col: str,
    nullable_keys: tuple[str, ...] = (),
    lookup_bytes: int | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Inner-join ``df`` to ``lookup`` on a natural key and replace the key by an id.

    ``key_pairs`` maps each ``df`` column to the ``lookup`` column it must equal.
    Keys named in ``nullable_keys`` (by their ``df`` name) match NULL to NULL;
    the others never match a NULL.  The key columns are dropped from the result
    so later shuffles stay narrow.  ``lookup`` is broadcast only when its
    measured size ``lookup_bytes`` is known and within the session budget.

    Otherwise it is a shuffle join.  When ``weight_col`` gives, per lookup
    row, how many ``df`` rows carry its key, keys heavier than an average
    shuffle partition are salted: their ``df`` rows spread over several
    buckets and their lookup rows are copied to each bucket, so a key held by
    a third of all rows still splits across many tasks.
    """
    right_names = {r: f"_lk_{i}" for i, (_, r) in enumerate(key_pairs)}
    right = lookup.select(
        F.col(id_col).alias(out_col), *[F.col(r).alias(right_names[r]) for _, r in key_pairs],
        *([F.col(weight_col).alias("_weight")] if weight_col else []),
    )
    conds = []
    for left_col, r in key_pairs:
        lc, rc = F.col(left_col), F.col(right_names[r])
        conds.append(lc.eqNullSafe(rc) if left_col in nullable_keys else lc == rc)
    drop = [*[lc for lc, _ in key_pairs], *right_names.values(), "_weight", "_salt", "_rsalt"]

    budget = broadcast_budget(df)
    if lookup_bytes is not None and 0 <= lookup_bytes <= budget:
        joined = df.join(F.broadcast(right), reduce(lambda a, b: a & b, conds), "inner")
        return joined.drop(*[c for c in drop if c in joined.columns])

    hot = _hot_key_hashes(right, [right_names[r] for _, r in key_pairs]) if weight_col else None
    if not hot:
        joined = df.join(right, reduce(lambda a, b: a & b, conds), "inner")
        return joined.drop(*[c for c in drop if c in joined.columns])

    hashes, buckets = hot
    left_hash = F.xxhash64(*[F.col(lc) for lc, _ in key_pairs])
    right_hash = F.xxhash64(*[F.col(right_names[r]) for _, r in key_pairs])
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    left = df.withColumn(
        "_salt", F.when(left_hash.isin(hashes), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0))
    )
    spread = right.withColumn(
        "_rsalt",
        F.explode(F.when(right_hash.isin(hashes), F.sequence(F.lit(0), F.lit(buckets - 1)))
                  .otherwise(F.array(F.lit(0)))),
    )
    cond = reduce(lambda a, b: a & b, conds) & (F.col("_salt") == F.col("_rsalt"))
    joined = left.join(spread, cond, "inner")
    return joined.drop(*[c for c in drop if c in joined.columns])


def _hot_key_hashes(right: DataFrame, key_cols: list[str]) -> tuple[list[int], int] | None:
    """Hashes of keys heavier than an average shuffle partition, and a bucket count.

    At most ``partitions`` keys can exceed ``total / partitions`` rows, so the
    collected list is bounded by the shuffle partition count.
    """
    spark = right.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    total = right.agg(F.sum("_weight")).collect()[0][0] or 0
    if total == 0:
        return None
    threshold = max(total / partitions, 1)
    heavy = (
        right.where(F.col("_weight") > threshold)
        .select(F.xxhash64(*[F.col(c) for c in key_cols]).alias("h"), "_weight")
        .collect()
    )
    if not heavy:
        return None
    heaviest = max(r["_weight"] for r in heavy)
    buckets = int(min(partitions, max(2, -(-heaviest // threshold))))
    return [r["h"] for r in heavy], buckets

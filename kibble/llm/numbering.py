"""Row ids where they are missing, and gapless positions inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.operators.keys import dense_ids

#: Rows of one group that one task numbers, on average.
BLOCK_ROWS = 250_000


def number_within(rows: DataFrame, group: str, order: list[str], total: int, name: str) -> DataFrame:
    """Add ``name``: each row's position in its ``group``, from 0 without gaps.

    A group is dealt over blocks by the hash of the ``order`` columns; each
    block is numbered by itself and starts where the blocks before it end, so
    that no task holds a large group whole.  ``order`` should identify a row;
    rows that are equal in it take neighbouring positions.  ``total`` is the
    number of rows and sets how many blocks there are.  ``rows`` is read
    twice and should be stored or checkpointed.
    """
    blocks = total // BLOCK_ROWS + 1
    dealt = rows.select(
        F.struct("*").alias("row"), F.col(group).alias("group"), F.pmod(F.xxhash64(*order), F.lit(blocks)).alias("block")
    )
    before = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("group", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "group", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("group", "block").orderBy(*[F.col(f"row.{c}") for c in order])
    return (
        dealt.withColumn("at", F.row_number().over(inside) - 1)
        .join(starts, ["group", "block"])
        .select("row.*", (F.col("start") + F.col("at")).cast("long").alias(name))
    )


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that identifies its rows.

    This is ``doc_id`` where no value is missing or repeated; else a new
    column that numbers the rows by ``doc_id`` (missing ones first) and text.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    name = "row_id"
    while name in docs.columns:
        name += "_"
    return dense_ids(docs, ["doc_id", "text"], name, "long").df, name

"""Near-duplicate vectors, found in cells of the E8 lattice.

Vectors of one label are projected to eight random dimensions, several times,
and each projection is decoded to the nearest point of the E8 lattice, the
densest packing there is in eight dimensions.  Vectors with a large cosine
mostly fall into the same cell or a neighbouring one: each vector is stored in
its own cell and sent as a query to the nearest cells around it.  The cosine of
every pair that meets is verified in double precision.

Equal vectors are compared once.  A task returns how many vectors each one is
linked with and one link per vector, not the pairs themselves; a pair that
meets in several cells counts in the first.  The rows of a large cell are dealt
into blocks, and each pair of blocks is compared by itself, so that no task
holds a whole group of many near copies.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.local_links import Links, by_shard
from kibble.llm.vectors import usable
from kibble.operators.graph import linked_groups
from kibble.session import checkpoint_dir
from kibble.sources.tables import read_table

MIN_COSINE = 0.93

#: Measured on random pairs of cosine 0.93: one table finds 85 %, three find 99.7 %.
TABLES = 3
PROBES = 8
CELL_SIZE = 1.5

#: Rows of a cell that are compared in one piece.
CELL_ROWS = 8192

_BLOCK = 1024


@cache
def _roots() -> np.ndarray:
    """The 240 shortest vectors of the lattice, which lead to the neighbouring cells."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in enumerate(product(combinations(range(8), 2), product((1, -1), repeat=2))):
        pairs[row, [i, j]] = a, b
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([pairs, halves[(halves < 0).sum(axis=1) % 2 == 0]])


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(x - point)[odd].argmax(axis=1)
    point[odd, worst] += np.where(x[odd, worst] >= point[odd, worst], 1, -1)
    return point


def lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest points of E8: all coordinates integer or all half-integer, with an even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


@cache
def _projection(size: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(size, 8 * TABLES)) / CELL_SIZE


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cells of unit vectors, ``[vector, table, own cell and then the nearest others]``, as 64-bit numbers."""
    spots = (vectors @ _projection(vectors.shape[1])).reshape(-1, 8)
    own = lattice_point(spots)
    towards = (spots - own) @ _roots().T
    near = np.argsort(-towards, axis=1, kind="stable")[:, :PROBES]
    points = np.concatenate([own[:, None], own[:, None] + _roots()[near]], axis=1)
    weights = np.random.default_rng(8).integers(1, 2**62, 8)
    return ((2 * points).astype(np.int64) * weights).sum(axis=2).reshape(len(vectors), TABLES, PROBES + 1)


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_list()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _cells_of(vectors: pd.Series) -> pd.Series:
    out = pd.Series([None] * len(vectors), dtype=object)
    for _, same in vectors.groupby(vectors.map(len)):
        found = cells(_unit(same)).reshape(len(same), -1)
        for place, row in zip(same.index, found, strict=True):
            out[place] = row
    return out


def _first_meeting(a: np.ndarray, b: np.ndarray, both: np.ndarray, table: int) -> np.ndarray:
    """Whether pairs of a query ``a`` and a stored vector ``b`` meet here for the first time.

    They meet in a table wherever one's own cell is among the other's cells.
    ``both`` marks pairs that are both stored here.
    """
    there = (a == b[:, :, :1]).any(axis=2)
    back = (b == a[:, :, :1]).any(axis=2)
    return ~(there | back)[:, :table].any(axis=1), back[:, table] & ~both


def _count_links(
    unit: np.ndarray, weights: np.ndarray, home: np.ndarray, part: np.ndarray, across: bool, table: int, min_cosine: float,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Links of every vector of one cell that count here, and the smallest row it reaches over them.

    With ``across``, only vectors of different parts are compared.
    """
    links, counts = Links(len(unit)), np.zeros(len(unit), np.int64)
    place, placed = np.zeros((len(unit), TABLES, PROBES + 1), np.int64), np.zeros(len(unit), bool)
    first = part == part[0]
    sides = [(first, ~first & home), (~first, first & home)] if across else [(np.ones(len(unit), bool), home)]
    for asking, stored in ((np.flatnonzero(a), np.flatnonzero(b)) for a, b in sides):
        for i, j in product(range(0, len(asking), _BLOCK), range(0, len(stored), _BLOCK)):
            a, b = np.nonzero(unit[asking[i : i + _BLOCK]] @ unit[stored[j : j + _BLOCK]].T >= min_cosine)
            a, b = asking[i + a], stored[j + b]
            once = (a != b) & (~home[a] | (a < b))
            a, b = a[once], b[once]
            new = np.unique(np.concatenate([a, b]))
            new = new[~placed[new]]
            if len(new):
                place[new], placed[new] = cells(unit[new]), True
            for start in range(0, len(a), 100_000):
                x, y = a[start : start + 100_000], b[start : start + 100_000]
                new, twice = _first_meeting(place[x], place[y], home[x], table)
                new &= ~twice | (x < y)
                x, y = x[new], y[new]
                np.add.at(counts, x, weights[y])
                np.add.at(counts, y, weights[x])
                links.add(x, y)
    if not counts.any():
        return None
    root = np.arange(len(unit))
    rows, roots = links.to_smallest()
    root[rows] = roots
    return counts, root


def _shard_links(min_cosine: float):
    """Links inside each of several cells, whose rows are sorted by id."""

    def linked(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        ids, weights, home, part, across, table = (rows[c].to_numpy() for c in ("first_id", "members", "home", "part", "across", "table"))
        met = np.flatnonzero((np.diff(starts) > 1) & np.logical_or.reduceat(home, starts[:-1]))
        out = [np.zeros((3, 0), np.int64)]
        for start, end in zip(starts[met], starts[met + 1], strict=True):
            found = _count_links(
                _unit(rows["embedding"].iloc[start:end]), weights[start:end], home[start:end], part[start:end], across[start], table[start], min_cosine
            )
            if found is not None:
                some = np.flatnonzero(found[0])
                out.append(np.stack([ids[start + some], ids[start + found[1][some]], found[0][some]]))
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=["a", "b", "n"])

    return linked


def deal_large_cells(placed: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Rows of cells (``shard``) with more than ``most`` rows, once for each pair of blocks they belong to.

    ``sizes`` has the rows ``n`` of each ``shard``.  ``part`` is a row's block,
    and ``across`` tells pairs of two blocks from a block with itself.
    """
    large = sizes.where(F.col("n") > most).select(F.col("shard").alias("of"), F.ceil(F.col("n") / most).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = placed.join(F.broadcast(large), F.col("shard") == F.col("of"), "left").withColumn("part", F.pmod(F.xxhash64("first_id"), parts))
    pair = F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).select(
        F.when(F.col("parts").isNotNull(), pair).otherwise(F.col("shard")).alias("shard"),
        "part", (F.col("part") != F.col("other")).alias("across"), *[c for c in placed.columns if c != "shard"],
    )


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Reads ``vec_id``, ``embedding`` and ``label``.  Two rows link when their
    labels are equal and their cosine is at least ``min_cosine``; ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the rows that have it.  Rows
    without a label or a direction (see ``usable``) link with nothing, and
    neither do vectors of different length.  Repeated rows link like others.
    An empty table gives an empty result.
    """
    checkpoint_dir(vectors.sparkSession)
    able = usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Equal vectors share this key, which is short enough to join on.
    key = F.when(able, F.struct(F.xxhash64("label", "embedding").alias("x"), F.hash("embedding", "label").alias("h")))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label", key.alias("key"))
    classes = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("members"),
        F.first("embedding").alias("embedding"), F.first("label").alias("label"),
    ).withColumn("cells", F.pandas_udf(_cells_of, "array<long>")("embedding")).checkpoint()
    placed = classes.select(
        "first_id", "members", "embedding", "label", F.posexplode("cells").alias("at", "cell")
    )
    table = F.floor(F.col("at") / (PROBES + 1)).cast("int")
    placed = placed.select(
        F.xxhash64("label", "cell", table, F.size("embedding")).alias("shard"), table.alias("table"),
        (F.col("at") % (PROBES + 1) == 0).alias("home"), "first_id", "members", "embedding",
    )
    sizes = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    found = deal_large_cells(placed, sizes, CELL_ROWS).repartition("shard").sortWithinPartitions("shard", "first_id").mapInPandas(
        by_shard(_shard_links(min_cosine)), "a long, b long, n long"
    ).checkpoint()
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    told = (
        classes.select("key", "first_id", "members")
        .join(counts, F.col("first_id") == F.col("id"), "left")
        .join(linked_groups(found), F.col("first_id") == F.col("node"), "left")
        .select(
            F.col("key").alias("of"), (F.coalesce("n", F.lit(0)) + F.col("members") - 1).alias("n_links"),
            F.coalesce("group", "first_id").alias("component_id"),
        )
    )
    return rows.select("vec_id", "key").join(told, F.col("key") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``embeddings``."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))

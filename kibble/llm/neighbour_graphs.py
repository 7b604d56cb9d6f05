"""Approximate nearest neighbours, by one layered graph per shard.

Vectors are dealt into shards by hash.  Each shard holds a hierarchical
navigable small-world graph: layers of ever fewer vectors, each linked with
near ones in different directions, stored as flat arrays of neighbours.  A
search walks down the layers to a good start, then widens a beam over the
lowest.  All queries of a block walk at once.  Each shard gives its nearest
vectors, and the shards' answers are merged.

Equal vectors are one point of a graph that carries its smallest ids.
"""

from __future__ import annotations

from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.llm.vectors import usable
from kibble.session import checkpoint_dir
from kibble.sources.tables import read_table

NEAREST = 5
#: Every how many ids the stored table has a query.
QUERY_STEP = 50

SHARD_POINTS = 16_384
QUERY_BLOCK = 20_000
LINKS = 24
BEAM = 192
#: Beam entries whose neighbours are read at once.
STRIDE = 6


class LayeredGraph:
    """Layers from the lowest up: the rows on each, and their neighbours as one array ``[row, link]``."""

    def __init__(self, unit: np.ndarray, seed: int = 0):
        self._unit = unit
        height = np.random.default_rng(seed).exponential(1 / np.log(LINKS), len(unit)).astype(int)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        for level in range(height.max(initial=0) + 1):
            rows = np.flatnonzero(height >= level)
            self.layers.append((rows, rows[self._linked(unit[rows])]))

    @classmethod
    def of_layers(cls, unit: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]) -> LayeredGraph:
        """A graph that was built before."""
        graph = cls.__new__(cls)
        graph._unit, graph.layers = unit, layers
        return graph

    @staticmethod
    def _linked(unit: np.ndarray) -> np.ndarray:
        """Neighbours of every vector: near ones, none much nearer to another neighbour, and links back to it."""
        n, pool = len(unit), min(len(unit), 3 * LINKS)
        chosen = np.repeat(np.arange(n)[:, None], LINKS, axis=1)
        for at in range(0, n, 512):
            some = np.arange(at, min(n, at + 512))
            near = unit[some] @ unit.T
            near[np.arange(len(some)), some] = -2
            ranked = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
            order = np.argsort(-np.take_along_axis(near, ranked, 1), axis=1, kind="stable")
            ranked = np.take_along_axis(ranked, order, 1)
            own = np.take_along_axis(near, ranked, 1)
            between = np.einsum("qad,qbd->qab", unit[ranked], unit[ranked])
            kept = np.zeros(ranked.shape, bool)
            for place in range(pool):
                hidden = ((between[:, place] > own[:, place, None]) & kept).any(axis=1)
                kept[:, place] = ~hidden & (kept.sum(axis=1) < LINKS)
            first = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]  # then the nearest of the rest
            chosen[some, : first.shape[1]] = np.take_along_axis(ranked, first, 1)
        source, target = np.repeat(np.arange(n), LINKS), chosen.ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.repeat(np.arange(n)[:, None], LINKS, axis=1)
        back[target[place < LINKS], place[place < LINKS]] = source[place < LINKS]
        return np.concatenate([chosen, back], axis=1)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest rows found for each unit query, and their cosines; -1 where there are fewer."""
        count = np.arange(len(queries))
        start = np.full(len(queries), self.layers[-1][0][0])
        best = np.einsum("qd,qd->q", queries, self._unit[start])
        for rows, links in self.layers[:0:-1]:
            while True:
                near = links[np.searchsorted(rows, start)]
                scores = np.einsum("qd,qnd->qn", queries, self._unit[near])
                top = scores.argmax(axis=1)
                better = scores[count, top] > best
                if not better.any():
                    break
                start = np.where(better, near[count, top], start)
                best = np.maximum(best, scores[count, top])
        width = max(BEAM, 2 * k)
        found, scores = np.full((len(queries), width), -1), np.full((len(queries), width), -np.inf)
        found[:, 0], scores[:, 0] = start, best
        opened, seen = np.zeros(found.shape, bool), np.zeros((len(queries), len(self._unit)), bool)
        seen[count, start] = True
        links = self.layers[0][1]
        while True:
            waiting = np.where(opened | (found < 0), -np.inf, scores)
            step = np.argpartition(-waiting, STRIDE - 1, axis=1)[:, :STRIDE]
            live = np.take_along_axis(waiting, step, 1) > -np.inf
            if not live.any():
                return found[:, :k], scores[:, :k]
            opened[count[:, None], step] |= live
            near = np.where(live[:, :, None], links[np.take_along_axis(found, step, 1)], -1).reshape(len(queries), -1)
            near = np.sort(near, axis=1)
            fresh = (near >= 0) & ~seen[count[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            query, place = np.nonzero(fresh)
            seen[query, near[query, place]] = True
            more = np.full(near.shape, -np.inf)
            more[query, place] = np.einsum("nd,nd->n", queries[query], self._unit[near[query, place]])
            found = np.concatenate([found, np.where(fresh, near, -1)], axis=1)
            scores = np.concatenate([scores, more], axis=1)
            opened = np.concatenate([opened, np.zeros(near.shape, bool)], axis=1)
            order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            found, scores, opened = (np.take_along_axis(x, order, 1) for x in (found, scores, opened))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _stored_graph(points: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard as flat arrays: unit vectors, ids with where each vector's begin, and the layers."""
    points = points.sort_values("x")
    unit = _unit(np.stack(points["embedding"].to_list()).astype(np.float64))
    arrays = {"unit": unit, "ids": np.concatenate(points["ids"].to_list()), "ends": np.cumsum(points["ids"].map(len))}
    for level, (rows, links) in enumerate(LayeredGraph(unit.astype(np.float32)).layers):
        arrays |= {f"rows{level}": rows.astype(np.int32), f"links{level}": links.astype(np.int32)}
    file = BytesIO()
    np.savez(file, **arrays)
    return pd.DataFrame({"shard": points["shard"].iloc[:1], "dims": [unit.shape[1]], "graph": [file.getvalue()]})


def _answers(k: int):
    """The nearest rows of one shard to one block of queries."""

    def answer(graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graphs) and len(queries):
            arrays = np.load(BytesIO(graphs["graph"].iloc[0]))
            stored, members = arrays["unit"], np.split(arrays["ids"], arrays["ends"][:-1])
            graph = LayeredGraph.of_layers(
                stored.astype(np.float32), [(arrays[f"rows{n}"], arrays[f"links{n}"]) for n in range(len(arrays.files) // 2 - 1)])
            asked, ids = _unit(np.stack(queries["embedding"].to_list()).astype(np.float64)), queries["query_id"].to_numpy()
            for at in range(0, len(asked), 256):
                rows, _ = graph.search(asked[at : at + 256].astype(np.float32), min(k + 1, len(stored)))
                for query, near in enumerate(rows, start=at):
                    near = near[near >= 0]
                    exact = stored[near] @ asked[query]
                    out += [(ids[query], m, s) for r, s in zip(near, exact, strict=True) for m in members[r] if m != ids[query]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return answer


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest cosine found for each query.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its
    own id.  Ties go to the smaller id.  Rows without an id or a direction
    (see ``usable``) take no part, and vectors are compared with those of
    equal length.  Without queries or other rows the result is empty.
    """
    checkpoint_dir(vectors.sparkSession)
    points = vectors.where(usable() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding", F.xxhash64("embedding").alias("x"), F.hash("embedding").alias("h")
    )
    # By rank, as one id may be repeated: the k + 1 smallest ids of equal vectors are enough for any query.
    same = Window.partitionBy("x", "h").orderBy("vec_id")
    points = points.withColumn("nth", F.dense_rank().over(same)).where(F.col("nth") <= k + 1).groupBy("x", "h").agg(
        F.collect_set("vec_id").alias("ids"), F.first("embedding").alias("embedding")
    ).checkpoint()
    asked = queries.where(usable() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("query_id"), F.col("embedding")
    ).dropDuplicates(["query_id"]).checkpoint()
    shards, blocks = points.count() // SHARD_POINTS + 1, asked.count() // QUERY_BLOCK + 1
    graphs = points.select(F.pmod("x", F.lit(shards)).cast("int").alias("shard"), "x", "ids", "embedding").groupBy(
        "shard", F.size("embedding")
    ).applyInPandas(_stored_graph, "shard int, dims int, graph binary").checkpoint()
    stored = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"), F.size("embedding").alias("dims"), "query_id", "embedding",
    )
    keys = ["shard", "block", "dims"]
    found = stored.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(
        _answers(k), "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))

"""Vector operators against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kibble.llm import vector_cells
from kibble.llm.neighbour_graphs import nearest_vectors
from kibble.llm.vector_cells import deal_large_cells, near_vectors

ODD = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [1.0, None] * 8, 1),
       (9004, [float("inf")] * 16, 1), (9005, [1.0, 0.0], 1), (9006, [2.0, 0.0], 1), (9007, [1.0] * 16, None), (9008, [], 1)]


def made_up(rng, count, size=16):
    """Random vectors with groups of exact and near copies."""
    x = rng.normal(size=(count, size))
    x[count // 2 : count // 2 + 60] = x[0] + 0.1 * rng.normal(size=(60, size))
    x[-40:] = x[1]
    return x.astype(np.float32).astype(float)


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x, labels = made_up(rng, 500), rng.integers(0, 2, 500)
    labels[[0, 1]] = labels[-40:] = 0
    rows = [(i, v.tolist(), int(y)) for i, (v, y) in enumerate(zip(x, labels, strict=True))] + ODD
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    found, want = sum(got[i].n_links for i in range(500)), near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(500)) and found >= 0.98 * want
    assert got[1].n_links == near[1].sum() and got[499].component_id == 1 and got[1].kept and not got[499].kept
    assert got[9005].n_links == got[9006].n_links == 1 and got[9006].component_id == 9005
    assert all(got[i].n_links == 0 and got[i].kept for i in (9000, 9001, 9002, 9003, 9004, 9007, 9008))
    assert near_vectors(table.limit(0)).count() == 0


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(size=16) + 0.1 * rng.normal(size=(300, 16)), rng.normal(size=(100, 16))])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    whole = sorted(near_vectors(table).collect())
    monkeypatch.setattr(vector_cells, "CELL_ROWS", 40)
    assert sorted(near_vectors(table).collect()) == whole and max(r.n_links for r in whole) > 250
    placed = spark.range(1000).select(F.lit(5).cast("long").alias("shard"), F.col("id").alias("first_id"))
    dealt = deal_large_cells(placed, placed.groupBy("shard").agg(F.count("*").alias("n")), 100)
    sizes = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert len(sizes) == 55 and max(sizes) < 300


def test_neighbours_are_mostly_the_nearest(spark):
    rng = np.random.default_rng(2)
    x = made_up(rng, 3000)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id = 2999")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        score = unit @ unit[query]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(score, 12))) if i != query][:5]
        assert [r["rank"] for r in got[query]] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in got[query]], score[[r.vec_id for r in got[query]]])
        hits += len({r.vec_id for r in got[query]} & set(best))
    assert hits >= 0.95 * 300
    assert [r.vec_id for r in got[2999]] == [1, 2960, 2961, 2962, 2963]
    assert 9000 not in got and nearest_vectors(table.limit(0), table).count() == 0


def test_repeated_rows_hide_no_neighbour(spark, monkeypatch):
    """One row is stored seven times beside two equal vectors; graphs are shared by several blocks of queries."""
    monkeypatch.setattr("kibble.llm.neighbour_graphs.QUERY_BLOCK", 2)
    rows = [(1, [1.0, 0.0])] * 7 + [(2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 1.0]), (5, [1.0, 1.0])] + [(6, [1.0, 2.0])] * 9
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    vectors = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    got = {}
    for r in nearest_vectors(table, table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    for query, unit in vectors.items():
        scores = sorted((-round(float(unit @ v), 9), i) for i, v in vectors.items() if i != query)
        assert got[query] == [(i, -s) for s, i in scores[:5]]

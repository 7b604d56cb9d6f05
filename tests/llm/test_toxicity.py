"""Toxicity scores: exact neighbours, accuracy on labels left out, odd rows.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from kibble.llm.toxicity import ExampleIndex, document_toxicity, fit_toxicity, keep_civil, toxicity


def test_index_finds_the_same_neighbours_as_brute_force():
    rng = np.random.default_rng(4)
    vectors = rng.random((500, 12)) * (rng.random((500, 12)) < 0.3)
    vectors[100:140] = vectors[7]  # ties
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    index = ExampleIndex(vectors)
    for query in vectors[:60]:
        terms = np.flatnonzero(query)
        rows, scores = index.nearest(terms, query[terms], 9)
        want = np.round(vectors @ query, 12)
        best = [r for r in np.lexsort((np.arange(500), -want)) if want[r] > 0][:9]
        assert np.allclose(scores, want[best]) and np.allclose(want[rows], want[best])


def texts(count, rng):
    """Made-up documents; toxic ones hold forms of invented abuse."""
    rows = []
    for i in range(count):
        words = [f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.randint(0, 99)}" for _ in range(rng.randint(5, 80))]
        bad = i % 6 == 0
        if bad:
            words[:: 5] = [f"grobian{rng.choice(['', 'e', 'isch'])}" for _ in words[::5]]
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_unseen_documents_are_told_apart(spark):
    rows = texts(900, random.Random(3))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:600]] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r.told.score for r in docs.withColumn("told", toxicity(model)).collect()}
    wrong = [i for i, _, y in rows[600:] if (got[i] >= 0.3) != bool(y)]
    assert len(wrong) <= 3 and all(0 <= s <= 1 for s in got.values())


def test_odd_rows_keep_their_columns(spark):
    rows = texts(300, random.Random(8))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    rows = [(i, t, "x") for i, t, _ in rows] + [(1000, None, "x"), (None, "", "x"), (1000, None, "x"), (7, "grobian " * 40_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    kept = keep_civil(docs, labels)
    assert kept.columns == docs.columns
    found = [r.text for r in kept.collect()]
    assert found.count(None) == 2 and found.count("") == 1 and not any("grobian" in (t or "") for t in found)


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert keep_civil(docs, labels).count() == 2 and keep_civil(docs.limit(0), labels).count() == 0


def test_held_out_labels_of_the_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    told = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in told) >= 0.9 * len(told)


def test_copies_of_a_toxic_example_without_telling_words_are_found(spark):
    """One labelled text, made up, is toxic by words that no other example has."""
    rows = texts(600, random.Random(5))
    rare = " ".join(f"schmaeh{n}wort" for n in range(30))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, rare), (1001, rare + " bu7"), (1002, rare)], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, 1)], "doc_id long, toxic int"))
    got = docs.where("doc_id >= 1000").select(toxicity(model).alias("told")).collect()
    assert [r.told.examples[0] for r in got] == [1000] * 3 and min(r.told.score for r in got) >= 0.3


def test_examples_stay_within_their_bound(spark, monkeypatch):
    """Of 300 texts, one far too long, as many are examples as the bound has room for."""
    monkeypatch.setattr("kibble.llm.toxicity.MAX_EXAMPLE_BYTES", 60_000)
    rows = texts(300, random.Random(9)) + [(1000, "grobian " * 5000, 1)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    sizes = {i: len(t) for i, t, _ in rows}
    assert 1000 not in model._ids and 30_000 < sum(sizes[i] for i in model._ids) <= 60_000

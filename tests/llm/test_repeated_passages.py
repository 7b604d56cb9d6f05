"""Removal of repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from kibble.llm.repeated_passages import _short_runs, cut_repeats


def plain_removal(texts, window):
    """Kept words and removed counts, texts in order of their ids."""
    seen, kept = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        kept.append(([w for w, g in zip(words, gone, strict=True) if not g], len(words)))
    return kept


def made_up_texts(rng):
    """Copies, shared passages, periodic texts, odd spaces, empty and long ones."""
    words = [f"w{i}" for i in range(60)] + ["Été", "a b", "x\x1cy"]

    def fresh(n):
        return " ".join(rng.choices(words, k=n))

    passages = [fresh(n) for n in (20, 21, 35, 19, 70)]
    texts = [fresh(rng.choice([0, 5, 19, 20, 40, 200])) for _ in range(40)]
    texts += [f"{fresh(7)}\n{rng.choice(passages)}\t {fresh(9)} {rng.choice(passages)}" for _ in range(40)]
    texts += ["same " * 60, "same " * 45, "a b " * 40, None, "", " \n", fresh(30_000)]
    texts += [rng.choice(texts) for _ in range(15)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("window", [20, 33])
def test_removal_equals_plain_search(spark, window):
    texts = made_up_texts(random.Random(window))
    rows = [(3 * i - 50, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string, run int").repartition(5)
    got = {r.row.doc_id: r for r in cut_repeats(docs, window).collect()}
    for (doc_id, text, *_), (kept, n_words) in zip(rows, plain_removal(texts, window), strict=True):
        row = got[doc_id]
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text) == kept
        assert (row.n_words, row.n_removed) == (n_words, n_words - len(kept))
        assert row.n_removed or row.text == (text or "")


def test_repeated_rows_and_missing_ids_keep_one_copy(spark):
    text = " ".join(f"v{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, text), (None, None), (2, "short one")]
    got = [(r.row.doc_id, r.n_removed) for r in cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(None, 0), (None, 0), (1, 30), (1, 30), (2, 0)], key=str)
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hashing_many_texts_takes_little_memory():
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(400)).encode() for _ in range(2000)]
    batch = pa.record_batch([pa.array(range(2000)), pa.array(texts, pa.binary())], names=["doc_id", "text"])
    tracemalloc.start()
    found = {doc_id for part in _short_runs(20, 10, None)(iter([batch])) for doc_id in part["doc_id"].to_pylist()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == set(range(2000))
    assert peak < 40_000_000

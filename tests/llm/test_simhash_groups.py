"""SimHash groups against brute force over made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from kibble.llm import simhash_groups as module
from kibble.llm.simhash_groups import near_prints, simhash_groups
from kibble.operators.graph import linked_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """Smallest reachable index for each print, by search over all pairs."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        if label[i] == i:
            todo = [i]
            while todo:
                x = todo.pop()
                for j in range(i + 1, len(prints)):
                    if label[j] == j and (prints[x] ^ prints[j]).bit_count() <= bits:
                        label[j] = i
                        todo.append(j)
    return label


def test_documents_equal_brute_force(spark):
    """Made-up texts: copies, near copies, NULL, empty and short ones, a very long one."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)] + ["Été", "ÀB", "x y", "A b"]
    texts = [" ".join(rng.choices(words, k=rng.choice([2, 5, 60, 300]))) for _ in range(60)]
    texts += [t.replace("w1", "W1", 1) for t in texts[:10]] + [t + " tail" for t in texts[:25]]
    texts += [None, "", " \n ", "one", "One", " ".join(rng.choices(words, k=40_000))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    prints = [plain_fingerprint(t) for t in texts]
    want = plain_components(prints, 4)
    got = {r.doc_id: r for r in simhash_groups(docs.repartition(5)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == want


def test_every_close_pair_links_in_trees_and_rings(spark, monkeypatch):
    """Made-up clusters around few centres; small limits force trees and rings."""
    monkeypatch.setattr(module, "LEAF_POINTS", 8)
    monkeypatch.setattr(module, "RING_POINTS", 30)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(prints)[:5]:
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(60)}
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    points = spark.createDataFrame(list(enumerate(signed)), "first_id long, print long").repartition(4)
    got = {r["node"]: r["group"] for r in linked_groups(near_prints(points)).collect()}
    assert [got.get(i, i) for i in range(len(prints))] == plain_components(prints, 4)


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (None, "quite another text here now"), (7, "a b c d e")]
    got = sorted(map(str, (r.component_id for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())))
    assert got == ["7", "7", "7", "None"]
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

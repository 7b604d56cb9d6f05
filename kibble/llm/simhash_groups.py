"""Near-duplicate documents by SimHash fingerprints, compared through vantage points.

A fingerprint has 64 bits; documents link when theirs differ in few.  All such
pairs are found, none by comparing everything with everything:

* Equal fingerprints are one point, whatever the number of their documents.
* The 64 bits form bands, one more than bits may differ, so linked points have
  distance zero in some band.  Each band's points are dealt into shards by
  distance zero from each other.
* A large shard is split by the full distance to a vantage point, its smallest
  member.  By the triangle inequality, linked points lie in rings at most as
  far apart as bits may differ; each point is also sent as a query to the rings
  that its ball reaches beyond its own.
* Inside a shard a vantage-point tree halves the points by their distance to
  a vantage point, and queries skip the halves that their ball cannot reach.

Tasks return one link per point, not all pairs of a group of copies, and the
links are closed into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.local_links import Links, by_shard
from kibble.operators.graph import linked_groups
from kibble.session import checkpoint_dir
from kibble.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Points that a tree compares directly.
LEAF_POINTS = 256
#: Points of a shard above which it is split into rings.
RING_POINTS = 50_000

_BYTES = np.uint64(0x0101010101010101)


def fingerprint_words(words: list[bytes], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes (XXH64) of a document's shingles; fewer words than a shingle make one of all words."""
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(b" ".join(words), HASH_SEED)] if words else []
    else:
        shifted = [words[i:] for i in range(shingle)]
        hashes = [digest(s, HASH_SEED) for s in map(b" ".join, zip(*shifted, strict=False))]
    return np.array(hashes, dtype=np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    counts = np.zeros((8, 8), np.int64)  # [shift, byte]
    for at in range(0, len(hashes), 255 * 64):
        part = hashes[at : at + 255 * 64]
        starts = np.arange(0, len(part), 255)  # so many ones fit a byte
        for shift in range(8):
            sums = np.add.reduceat((part >> np.uint64(shift)) & _BYTES, starts)
            counts[shift] += sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    shifts, places = np.nonzero(2 * counts > len(hashes))
    return sum(1 << int(8 * p + s) for s, p in zip(shifts, places, strict=True))


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number, for every row.

    Words are runs of anything but ASCII white space, A to Z in lower case.
    A text without words, also NULL, has fingerprint zero.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (majority_bits(fingerprint_words((text.as_py() or b"").lower().split(), shingle))
                 for text in batch["text"]), np.uint64, batch.num_rows)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        prints, "doc_id long, print long"
    )


def _search(points: np.ndarray, inside: np.ndarray, queries: np.ndarray, bits: int, links: Links) -> None:
    """Link ``queries`` with the points of a tree node, both given as rows of ``points``."""
    if not len(queries) or not len(inside):
        return
    if len(inside) > LEAF_POINTS:
        vantage = points[inside[0]]
        far = np.bitwise_count(points[inside] ^ vantage)
        middle = np.median(far)
        near = far <= middle
        if near.any() and not near.all():
            reach = np.bitwise_count(points[queries] ^ vantage).astype(int)
            _search(points, inside[near], queries[reach - bits <= middle], bits, links)
            _search(points, inside[~near], queries[reach + bits > middle], bits, links)
            return
    for at in range(0, len(queries), 1024):
        some = queries[at : at + 1024]
        for start in range(0, len(inside), 1024):
            those = inside[start : start + 1024]
            a, b = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[those]) <= bits)
            links.add(some[a], those[b])


def _shard_links(bits: int):
    """Links inside each of several shards."""

    def linked(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        prints, ids, home = rows["print"].to_numpy().view(np.uint64), rows["first_id"].to_numpy(), rows["home"].to_numpy()
        a, b = [ids[:0]], [ids[:0]]
        for start, end in zip(starts, starts[1:], strict=False):
            if end - start > 1:
                links = Links(end - start)
                _search(prints[start:end], np.flatnonzero(home[start:end]), np.arange(end - start), bits, links)
                linked_rows, roots = links.to_smallest()
                a.append(ids[start + linked_rows])
                b.append(ids[start + roots])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return linked


def near_prints(points: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all points at most ``bits`` apart, directly or through others.

    ``points`` has distinct fingerprints ``print`` and their ``first_id``.
    """
    edges = [64 * i // (bits + 1) for i in range(bits + 2)]
    bands = F.array(*[
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ])
    dealt = points.select("print", "first_id", F.explode(bands).alias("at")).select("print", "first_id", "at.*")
    shards = dealt.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n"), F.min("print").alias("vantage"))
    shards = shards.where("n > 1").select(F.col("band").alias("b"), F.col("value").alias("v"), "n", "vantage")
    ring = F.bit_count(F.col("print").bitwiseXOR(F.col("vantage")))
    rings = F.when(F.col("n") > RING_POINTS, F.sequence(ring, ring + bits)).otherwise(F.array(F.lit(-1)))
    placed = (
        dealt.join(shards, (F.col("band") == F.col("b")) & (F.col("value") == F.col("v")))
        .select("*", F.posexplode(rings).alias("beyond", "ring"))
        .select(F.xxhash64("band", "value", "ring").alias("shard"), "print", "first_id", (F.col("beyond") == 0).alias("home"))
    )
    return placed.repartition("shard").sortWithinPartitions("shard").mapInPandas(
        by_shard(_shard_links(bits)), "a long, b long"
    )


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Reads ``doc_id`` and ``text``.  ``fingerprint`` is written as 16
    hexadecimal digits; ``component_id`` is the smallest ``doc_id`` reachable
    over fingerprints at most ``bits`` apart.  Texts without words, NULL
    included, share fingerprint zero and link like any other.  A row without
    an id takes part as long as another row of equal fingerprint has one;
    else its component is NULL.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    points = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).where("first_id is not null").checkpoint()
    groups = linked_groups(near_prints(points, bits))
    classes = points.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("print").alias("of"), F.coalesce("group", "first_id").alias("component_id")
    )
    return prints.join(classes, F.col("print") == F.col("of"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``."""
    return simhash_groups(read_table(spark, data_dir, "documents"))

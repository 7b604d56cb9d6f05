"""A Merkle tree over a table: proves which rows a dataset holds, and finds rows that were changed.

Every row has a digest, the leaf.  The leaves of each language, in order of
``doc_id``, are hashed in pairs up to one subroot, and the subroots in the same
way up to the root.  A row is proven by the digests beside its way to the root.

A tree is cut into aligned subtrees of ``HEIGHT`` levels, each built in one
task; their roots are the leaves of the next round, so that a few rounds
reach the top of a tree of any size.  The digests of a subtree are stored in van
Emde Boas order: the upper half of its levels first, then each subtree below
them, all ordered likewise.  A way to the root thus stays in few stretches of
memory, whatever the size of the caches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.keys import dense_ids
from kibble.sources.tables import read_table

#: Levels of a stored subtree above its leaves.
HEIGHT = 8
#: Most trees whose sizes are broadcast; beyond that they are joined by a shuffle.
BROADCAST_TREES = 100_000

ROW_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

_BLOCK = (
    "tree long, blocks long, block long, leaves int, height int, nodes binary, root binary, "
    "keys array<long>, claims array<binary>"
)
_PROVEN = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
#: A step of a way to the root is the side of the digest beside it, then that digest.
_LEFT, _RIGHT, _ALONE = b"L", b"R", b"-"
_STEP = 33


def row_digest(fields: list[str | Column]) -> Column:
    """SHA-256 of the fields in order: ``-`` for NULL, else the UTF-8 length, a colon and the value."""
    written = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*written).cast("binary"), 256))


def _hash(digests: bytes) -> bytes:
    """Digests are hashed as the hexadecimal text they are shown as."""
    return sha256(digests.hex().encode()).digest()


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a complete tree are stored, for each level from the root down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    bottom = levels - top
    starts = 2**top - 1 + np.arange(2**top) * (2**bottom - 1)
    return addresses(top) + [(starts[:, None] + places).ravel() for places in addresses(bottom)]


def build_subtree(leaves: list[bytes], height: int) -> bytes:
    """The digests of a subtree with up to 2^height leaves, in van Emde Boas order, unused places zero."""
    nodes = np.zeros((2 ** (height + 1) - 1, 32), np.uint8)
    level = leaves
    for places in reversed(addresses(height + 1)):
        nodes[places[: len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, 32)
        level = [_hash(b"".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return nodes.tobytes()


def ways_up(nodes: bytes, leaves: int, height: int) -> list[bytes]:
    """For each leaf of a stored subtree the steps to the subtree's root."""
    ways = [b""] * leaves
    for depth in range(height, 0, -1):
        places, up = addresses(height + 1)[depth], height - depth
        width = (leaves - 1 >> up) + 1
        steps = []
        for i in range(width):
            beside = i ^ 1
            at = int(places[beside]) * 32
            steps.append((_LEFT if i & 1 else _RIGHT) + nodes[at : at + 32] if beside < width else _ALONE + bytes(32))
        ways = [way + steps[leaf >> up] for leaf, way in enumerate(ways)]
    return ways


def fold(leaf: bytes, way: bytes) -> bytes:
    """The root that a leaf and the steps of its way lead to."""
    for at in range(0, len(way), _STEP):
        side, beside = way[at : at + 1], way[at + 1 : at + _STEP]
        leaf = _hash(beside + leaf if side == _LEFT else leaf + beside if side == _RIGHT else leaf)
    return leaf


def _subtrees(table: pa.Table) -> pa.Table:
    """One stored subtree from the rows of its leaves."""
    table = table.sort_by("at")
    tree, total, block = (table[c][0].as_py() for c in ("tree", "total", "block"))
    height = HEIGHT if total > 2**HEIGHT else (total - 1).bit_length()
    nodes = build_subtree(table["digest"].to_pylist(), height)
    values = [
        tree, (total - 1 >> HEIGHT) + 1, block, table.num_rows, height, nodes, nodes[:32],
        table["key"].to_pylist(), table["claim"].to_pylist(),
    ]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.binary())]
    names = [column.split()[0] for column in _BLOCK.split(", ")]
    return pa.table([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], names=names)


def _grow(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The stored subtrees of some trees, lowest first.

    ``leaves`` has ``tree``, its number of leaves ``total``, the position
    ``at`` of each, its ``digest``, ``key`` and ``claim``; ``most`` is the largest ``total``.
    """
    rounds = []
    while True:
        grouped = leaves.withColumn("block", F.shiftright("at", HEIGHT)).groupBy("tree", "block")
        rounds.append(grouped.applyInArrow(_subtrees, _BLOCK).checkpoint())
        if most <= 2**HEIGHT:
            return rounds
        most = (most - 1 >> HEIGHT) + 1
        leaves = rounds[-1].where("blocks > 1").select(
            "tree", F.col("blocks").alias("total"), F.col("block").alias("at"), F.col("root").alias("digest"),
            F.lit(None).cast("long").alias("key"), F.lit(None).cast("binary").alias("claim"),
        )


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the finished trees: each ends in the round that holds it in one subtree."""
    done = [blocks.where("blocks = 1").select("tree", F.col("root").alias("digest")) for blocks in rounds]
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _ways_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From subtrees with the way above them to the ways of their leaves."""
    for batch in batches:
        for row in batch.to_pylist():
            ways = [way + row["way"] for way in ways_up(row["nodes"], row["leaves"], row["height"])]
            first = row["block"] << HEIGHT
            yield pa.record_batch([
                pa.array([row["tree"]] * len(ways), pa.int64()), pa.array(range(first, first + len(ways)), pa.int64()),
                pa.array(ways, pa.binary()), pa.array([row["subroot"]] * len(ways), pa.binary()),
            ], names=["tree", "block", "way", "subroot"])


def _descend(rounds: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The lowest subtrees with the ``way`` from each one's root to the root of all.

    ``ways`` has ``tree``, its ``subroot`` and the ``way`` above that.
    """
    top = ways.withColumn("block", F.lit(0).cast("long"))
    above = None
    for blocks in reversed(rounds):
        start = blocks.where("blocks = 1").join(top, ["tree", "block"])
        found = start if above is None else start.unionByName(blocks.where("blocks > 1").join(above, ["tree", "block"]))
        above = found.select("tree", "block", "leaves", "height", "nodes", "way", "subroot").mapInArrow(
            _ways_down, "tree long, block long, way binary, subroot binary"
        )
    return found


def _prove(root: bytes):
    """Check the claimed digest of every leaf in subtrees against the root."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                columns = [row["keys"], [], [row["subroot"].hex()] * row["leaves"], [root.hex()] * row["leaves"], [], [], []]
                places = addresses(row["height"] + 1)[-1]
                for leaf, way in enumerate(ways_up(row["nodes"], row["leaves"], row["height"])):
                    at, way = int(places[leaf]) * 32, way + row["way"]
                    digest = row["nodes"][at : at + 32]
                    beside = [way[i + 1 : i + _STEP] for i in range(0, len(way), _STEP) if way[i : i + 1] != _ALONE]
                    folded = fold(row["claims"][leaf] or digest, way)
                    for column, value in zip(
                        (1, 4, 5, 6), (digest.hex(), _hash(b"".join(beside)).hex(), folded.hex(), folded == root), strict=True
                    ):
                        columns[column].append(value)
                kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
                yield pa.record_batch(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                    names=[c.split()[0] for c in _PROVEN.split(", ")],
                )

    return prove


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the tree of ``rows`` and check a claimed digest of each row against its root.

    ``rows`` has ``lang``, ``doc_id``, the digest ``leaf`` and the digest ``claim`` that is
    checked in its place (NULL: the leaf itself).  Languages are ordered bytewise,
    a missing one first; rows of one id by their digest.  Returns for each row
    its ``leaf``, the ``subroot`` of its language, the ``root``, ``proof_sha256`` (the
    hash of all digests beside its way), the ``folded_root`` that the claim leads
    to and whether that is the root.  An empty table has no root and no rows.
    """
    spark = rows.sparkSession
    numbered = dense_ids(rows.select("lang", "doc_id", "leaf", "claim"), ["lang", "doc_id", "leaf"], "row", "long")
    if not numbered.rows:
        return spark.createDataFrame([], _PROVEN)
    trees = numbered.df.groupBy(F.col("lang").alias("of")).agg(
        F.min("row").alias("tree"), F.count(F.lit(1)).alias("total")
    ).checkpoint()
    n_trees, most = trees.agg(F.count(F.lit(1)), F.max("total")).first()
    sized = F.broadcast(trees) if n_trees <= BROADCAST_TREES else trees
    leaves = numbered.df.join(sized, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", "total", (F.col("row") - F.col("tree")).alias("at"), F.col("leaf").alias("digest"), F.col("doc_id").alias("key"), "claim"
    )
    languages = _grow(leaves, most)

    # The subroots, in the order of their languages, are the leaves of one more tree.
    subroots = dense_ids(_roots(languages), ["tree"], "place", "long").df
    whole = _grow(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("total"), (F.col("place") - 1).alias("at"),
        "digest", F.col("tree").alias("key"), F.lit(None).cast("binary").alias("claim"),
    ), n_trees)
    root = bytes(_roots(whole).first()["digest"])
    start = spark.createDataFrame([(0, b"", b"")], "tree long, way binary, subroot binary")
    lowest = _descend(whole, start).select("tree", "block", "leaves", "height", "nodes", "way", "subroot")
    above = lowest.mapInArrow(_ways_down, "tree long, block long, way binary, subroot binary")
    ways = subroots.join(above.select((F.col("block") + 1).alias("place"), "way"), "place").select(
        "tree", "way", F.col("digest").alias("subroot")
    )
    return _descend(languages, ways).mapInArrow(_prove(root), _PROVEN)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs for all ``documents``, checked against a copy in which every seventh row or so was changed.

    The copy stands for a damaged one: ``n_chars`` is one higher where 7
    divides the CRC-32 of the id.  Rows with an unknown ``n_chars`` stay as they are.
    """
    docs = read_table(spark, data_dir, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = [F.col("n_chars") + 1 if c == "n_chars" else c for c in ROW_FIELDS]
    return prove_rows(docs.select(
        "lang", "doc_id", row_digest(ROW_FIELDS).alias("leaf"), F.when(damaged, row_digest(changed)).alias("claim")
    ))

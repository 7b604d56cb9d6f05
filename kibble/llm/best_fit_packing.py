"""Documents packed into fixed-length training sequences, best fit decreasing.

Best fit decreasing takes pieces from the longest to the shortest and puts
each into the open sequence with the least room that still holds it.  Its
outcome depends on the piece lengths alone, of which there are at most as many
as a sequence has tokens.  So the packing is planned from the number of pieces
of each length: pieces of one length fill sequences with equal room in runs,
and a segment tree over the possible amounts of room finds the tightest in
logarithmic time.  The plan is small however large the corpus; Spark numbers
the pieces of each length and each piece looks up its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.numbering import number_within
from kibble.llm.word_ids import WORD_VOCABULARY, vocabulary_path, word_encoder
from kibble.session import checkpoint_dir
from kibble.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1

#: Documents whose pieces one Arrow batch returns.
SLICE_ROWS = 500


class OpenSequences:
    """Open sequences by the room left in them, with a segment tree over the amounts of room."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences numbered from ``first``, each with ``room`` tokens left."""
        if not count or not room:
            return
        self._runs.setdefault(room, []).append((first, count))
        node = room + self._leaves
        while node and not self._any[node]:
            self._any[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first, count) of a run with the least room of at least ``length``."""
        node = length + self._leaves
        while not self._any[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        room = node - self._leaves
        first, count = self._runs[room].pop()
        if not self._runs[room]:
            while node and not (node < self._leaves and (self._any[2 * node] or self._any[2 * node + 1])):
                self._any[node] = False
                node //= 2
        return room, first, count


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit-decreasing plan for ``counts`` pieces of each length.

    One row per run: the pieces of ``length`` ranked from ``rank`` on go
    ``each`` to a sequence, into sequences numbered from ``first``, behind the
    ``filled`` tokens that these hold already.  Lengths must be 1 to
    ``capacity``.
    """
    sequences, opened, runs = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = sequences.take_tightest(length)
            if found is None:
                new = -(-left // (capacity // length))
                found, opened = (capacity, opened, new), opened + new
            room, first, count = found
            each = room // length
            full = min(count, left // each)
            placed = full * each or left
            runs.append((length, rank, first, each, capacity - room))
            if full:
                sequences.put(room - each * length, first, full)
                sequences.put(room, first + full, count - full)
            else:
                sequences.put(room - placed * length, first, 1)
                sequences.put(room, first + 1, count - 1)
            rank, left = rank + placed, left - placed
    return pd.DataFrame(runs, columns=["length", "rank", "first", "each", "filled"], dtype="int64")


def token_pieces(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  The end id is
    part of the last piece, so an empty or NULL text gives one piece of one
    token, and every row gives its own pieces, repeated or without an id.
    Returns ``doc_id, piece, start, length, ids``: ``ids`` holds the piece's
    ids as little-endian 32-bit numbers, the layout of flat token files.
    ``vocabulary`` is a file that the executors can open, by default
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    size = 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary or vocabulary_path(None, WORD_VOCABULARY)).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                out: list[tuple] = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = encode(text or b"") + end
                    out += [(doc_id, i // size, i // 4, len(cut := ids[i : i + size]) // 4, cut)
                            for i in range(0, len(ids), size)]
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PIECE_TYPES, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(pieces, schema)


_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of every piece in a packed sequence.

    ``pieces`` needs ``doc_id``, ``piece``, ``start`` and ``length`` (1 to
    ``capacity``) and keeps its other columns, but replaces those of the two
    names.  The pieces of a sequence lie one behind the other from offset 0.  An empty table gives an empty result.
    The rows are checkpointed once, so that their work is not repeated.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = plan_packing(counts, capacity)
    width = max(counts.values(), default=0) + 1
    runs = (plan["length"] * width + plan["rank"]).to_numpy()
    order = np.argsort(runs)
    runs, (rank, first, each, filled) = runs[order], (plan[c].to_numpy()[order] for c in ("rank", "first", "each", "filled"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(runs, length * width + number, side="right") - 1
        ahead = number - rank[run]
        return pd.DataFrame({
            "sequence_id": first[run] + ahead // each[run], "offset": filled[run] + ahead % each[run] * length,
        })

    nth = "nth_of_length"
    while nth in map(str.lower, pieces.columns):
        nth += "_"
    numbered = number_within(pieces, "length", ["doc_id", "piece", "start"], sum(counts.values()), nth)
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return numbered.withColumn(nth, place("length", nth)).select(*kept, f"{nth}.sequence_id", f"{nth}.offset")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, vocabulary, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))

"""Passages that repeat across documents, found level by level and removed.

A window of words can only repeat if the shorter runs inside it repeat.  So
the search starts with short runs: of every window it looks at one run alone,
the one with the smallest hash, which equal windows share.  Windows whose run
occurs once are done.  The others go on with runs of twice the length, until
the run is the window itself or no window is left.  Most text ends at the
first level, where neighbouring windows share their run, so that a fraction
of the words crosses the network.

Exact copies of a text are told apart first: all but one of them repeat whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibble.llm.numbering import with_row_ids
from kibble.session import checkpoint_dir
from kibble.sources.tables import read_table

WINDOW_WORDS = 20
#: Shortest runs that the search starts with.
FIRST_WORDS = 8

#: Parts into which the rows of one repeated run are dealt, at most 31.
PARTS = 16

#: Bytes of text hashed at once, which takes some 50 times as much memory; a longer document is taken whole.
SLICE_BYTES = 250_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)  # any fixed odd-looking values
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        inverse = pow(_BASE, -1, 2**64)
        _powers = tuple(
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
            for b in (_BASE, inverse)
        )
    return _powers


def _join(a: np.ndarray, b: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of two runs' hashes in order."""
    x = a * np.uint64(0xD6E8FEB86659FD93 + 2 * seed) + (b ^ (b >> np.uint64(31)))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class WordTable:
    """Words of several texts: where they start and end, their hashes, and each text's range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = ~_SPACE[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges] = after[edges - 1] = False
        self.starts, self.ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        self.ranges = np.searchsorted(self.starts, offsets)
        power, inverse = _powers_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
        hashes = (sums[self.ends] - sums[self.starts]) * inverse[self.starts]
        self.hashes = _join(hashes, (self.ends - self.starts).astype(np.uint64))

    def runs(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``length`` words from each word on, made by doubling shorter runs."""
        if length == 1:
            return self.hashes
        half = self.runs(length // 2, seed)
        run = _join(half[: -(length // 2)], half[length // 2 :], seed)
        return _join(run[:-1], self.hashes[length - 1 :], seed) if length % 2 else run

    def smallest_runs(self, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every window inside one text: its first word, and its leftmost run of least hash; and all hashes."""
        if len(self.hashes) < window:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
        runs = self.runs(length)
        best, width, span = np.arange(len(runs)), 1, window - length + 1
        while width < span:
            step = min(width, span - width)
            left, right = best[:-step], best[step:]
            best, width = np.where(runs[right] < runs[left], right, left), width + step
        ends = np.repeat(self.ranges[1:], np.diff(self.ranges))
        windows = np.flatnonzero(ends[: len(best)] - np.arange(len(best)) >= window)
        return windows, best[windows], runs


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the bytes and offsets of column ``text``, which has no NULLs."""
    sizes = np.cumsum(np.asarray(pc.binary_length(batch["text"]), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        limit = (sizes[at - 1] if at else 0) + SLICE_BYTES
        part = batch.slice(at, max(1, int(np.searchsorted(sizes, limit)) - at))
        text = part["text"]
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        yield part, data, offsets - offsets[0]
        at += part.num_rows


def _first_in_text(runs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each run, in order of place, is the first of its kind in its text."""
    order = np.lexsort((np.arange(len(runs)), runs, text))
    first = np.ones(len(runs), bool)
    first[order[1:]] = (np.diff(text[order]) != 0) | (runs[order[1:]] != runs[order[:-1]])
    return first


def _short_runs(window: int, length: int, earlier: int | None):
    """Runs ``(run, doc_id)`` of ``length`` words that stand for the windows still searched."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _tables(batches):
            runs, at, text = _searched_runs(part, words, window, length, earlier)
            yield pa.record_batch([pa.array(runs.view(np.int64)), part["doc_id"].take(pa.array(text))], names=["run", "doc_id"])

    return rows


def _whole_windows(window: int, earlier: int | None):
    """The windows still searched: their hash in ``run`` and ``more``, and whether the same text has them before."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _tables(batches):
            runs, at, text = _searched_runs(part, words, window, window, earlier)
            more = words.runs(window, 1)[at].astype(np.uint32) if len(at) else np.zeros(0, np.uint32)
            yield pa.record_batch([
                pa.array(runs.view(np.int64)), pa.array(more.view(np.int32)), part["doc_id"].take(pa.array(text)),
                pa.array((at - words.ranges[text]).astype(np.int32)), pa.array(~_first_in_text(runs, text)),
            ], names=["run", "more", "doc_id", "at", "again"])

    return rows


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, WordTable]]:
    for batch in batches:
        for part, data, offsets in _texts(batch):
            yield part, WordTable(data, offsets)


def _searched_runs(
    part: pa.RecordBatch, words: WordTable, window: int, length: int, earlier: int | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and text of the runs that stand for windows whose ``earlier`` run repeats."""
    _, at, runs = words.smallest_runs(length, window)
    if earlier:
        _, before, hashes = words.smallest_runs(earlier, window)
        at = at[np.isin(hashes[before], np.asarray(part["repeated"].flatten()).view(np.uint64))]
    at = at[np.diff(at, prepend=-1) > 0]
    return runs[at], at, np.searchsorted(words.ranges, at, side="right") - 1


def _levels(window: int) -> list[int]:
    """Run lengths that end with the window, each about twice the one before."""
    lengths = [window]
    while lengths[0] // 2 >= FIRST_WORDS:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def _of_repeated(rows: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """``rows`` whose ``keys`` occur more than once, with ``aggregates`` over all rows of the same keys.

    The rows of one key are dealt into parts by their ``doc_id``, and what is
    known of the key is copied to the parts that it has, so that no task joins
    all rows of a run that very many documents share.
    """
    bit = F.expr(f"shiftleft(1, cast(pmod(xxhash64(doc_id), {PARTS}) AS int))")
    known = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("bits"), *aggregates).where("n > 1")
    parts = F.filter(F.array(*[F.lit(1 << i) for i in range(PARTS)]), lambda b: b.bitwiseAND(F.col("bits")) != 0)
    copied = known.withColumn("bit", F.explode(parts)).drop("n", "bits").withColumnsRenamed({k: f"of_{k}" for k in keys})
    same = [F.col(k) == F.col(f"of_{k}") for k in keys]
    return rows.join(copied, reduce(and_, same, bit == F.col("bit"))).drop("bit", *[f"of_{k}" for k in keys])


def later_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, places``: first words of the windows that also start earlier.

    ``texts`` has distinct ``doc_id`` and ``text`` as binary, neither NULL.
    Earlier means in a smaller ``doc_id``, or before in the same text.
    """
    digest = texts.select("doc_id", F.xxhash64("text").alias("x"), F.crc32("text").alias("c"), F.length("text").alias("l"))
    firsts = digest.groupBy("x", "c", "l").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = firsts.select((F.col("x") + 0).alias("fx"), F.col("c").alias("fc"), F.col("l").alias("fl"), "first")
    copies = (
        digest.join(firsts, (F.col("x") == F.col("fx")) & (F.col("c") == F.col("fc")) & (F.col("l") == F.col("fl")))
        .where("doc_id > first").select("doc_id", F.lit(None).cast("array<int>").alias("places"), F.lit(True).alias("copy"))
    )
    searched, earlier = texts.select("doc_id", "text"), None
    *shorter, _ = _levels(window)
    for length in shorter:
        runs = searched.mapInArrow(_short_runs(window, length, earlier), "run long, doc_id long")
        repeated = _of_repeated(runs, ["run"]).groupBy("doc_id").agg(F.collect_set("run").alias("repeated"))
        searched = texts.join(repeated.join(copies.select("doc_id"), "doc_id", "left_anti").checkpoint(), "doc_id")
        earlier = length
    windows = searched.mapInArrow(
        _whole_windows(window, earlier), "run long, more int, doc_id long, at int, again boolean"
    )
    later = _of_repeated(windows, ["run", "more"], F.min("doc_id").alias("first")).where("again or doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_list("at").alias("places"), F.lit(False).alias("copy")).unionByName(copies)


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in _texts(batch):
                words = WordTable(data, offsets)
                covers = np.zeros(len(words.starts) + 1, np.int64)
                places = pc.fill_null(pc.list_value_length(part["places"]), 0)
                later = np.repeat(words.ranges[:-1], np.asarray(places)) + np.asarray(part["places"].flatten())
                np.add.at(covers, later, 1)
                np.add.at(covers, later + window, -1)
                gone = np.cumsum(covers)[:-1] > 0
                texts, removed = [], []
                copies = part["copy"].to_pylist()
                for i, (start, end) in enumerate(zip(words.ranges, words.ranges[1:], strict=False)):
                    out = gone[start:end] | bool(copies[i] and end - start >= window)
                    removed.append(int(out.sum()))
                    if not removed[-1]:
                        texts.append(data[offsets[i] : offsets[i + 1]].tobytes())
                        continue
                    edges = np.flatnonzero(np.diff(np.concatenate([[True], out, [True]])))
                    texts.append(b" ".join(
                        data[words.starts[start + a] : words.ends[start + b - 1]].tobytes()
                        for a, b in zip(edges[::2], edges[1::2], strict=True)
                    ))
                yield pa.record_batch([
                    part["row"], pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(words.ranges)), pa.array(removed, pa.int64()),
                ], names=["row", "text", "n_words", "n_removed"])

    return cut


def cut_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Reads ``doc_id`` and ``text``.  Returns for every row ``row``, a struct of
    its other columns, ``text``, what is left of it, and ``n_words`` and
    ``n_removed``, the words before and the words gone.  Words are runs of
    anything but ASCII white space.  Texts without removed words stay as they
    are; in others the kept parts are joined by a space.  A NULL text counts
    as empty.  Where ids are missing or not unique, rows are ordered by id
    (missing ones first), then by text, so of repeated rows the first stays.
    An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    docs, row_id = with_row_ids(docs)
    # The same columns wherever texts are joined, so that Spark shuffles them once.
    texts = docs.select(
        F.col(row_id).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"),
    ).where("doc_id is not null")
    kept = T.StructType([texts.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return texts.join(later_windows(texts, window), "doc_id", "left").mapInArrow(_cut(window), kept)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of all ``documents``: word counts and a digest of the kept words."""
    kept = cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))

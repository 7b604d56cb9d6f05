"""Phrases whose words occur together far more often than chance, by language.

A phrase of two to five words is judged at each place where it can be cut in
two: how often it occurs, against how often its parts do.  The lowest score of
all cuts counts, so that a phrase is no better than its loosest joint.

Text is read twice.  The first pass counts words and pairs of words.  The second
counts longer phrases, and only where all neighbouring words are frequent
pairs, as no phrase is more frequent than its parts.  Each task sorts and counts
the words of its texts as numbers, some millions at a time.

The counts of frequent phrases are then stored as a table and read in two
orders.  By its first words, a phrase lies beside its beginnings and the phrases
that go on from it; by its last words, beside its endings.  Sort-merge joins
read these streams side by side for the counts of both parts of each cut and of
the one-word extensions, without hash tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kibble.session import checkpoint_dir
from kibble.sources.tables import read_table

MOST_WORDS = 5
#: Occurrences from which a phrase is frequent.
MIN_COUNT = 100
#: Phrases reported for each language.
TOP_PHRASES = 2_000
UNKNOWN_LANG = "und"

#: Words that a task counts at a time.
COUNTED_WORDS = 4_000_000
#: Text that a task splits into words at a time, in bytes.
SPLIT_BYTES = 1 << 20
#: Largest filter of frequent pairs, in bits; with more pairs than it can tell apart, the second pass counts more than it must.
MOST_FILTER_BITS = 1 << 28

#: Most languages whose totals are broadcast; beyond that they are joined by a shuffle.
BROADCAST_LANGS = 100_000

_COUNTS = "lang string, words int, phrase string, n long"
#: Ends a piece of text; no UTF-8 text holds this byte.
_END = b"\xff"
_SIGNS = bytes(
    0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


class _Numbers(dict):
    """A number for each word met, the end of a piece being 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordStream:
    """The words of texts of one language as numbers, piece by piece."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.numbers, self.parts, self.size, self._texts, self._bytes = _Numbers({_END: 0}), [], 0, [], 0

    def add(self, text: bytes) -> None:
        self._texts.append(text)
        self._bytes += len(text)
        if self._bytes >= SPLIT_BYTES:
            self._split()

    def _split(self) -> None:
        words = b"\n".join([*self._texts, b""]).translate(_SIGNS).replace(_END, b" \xff ").split()
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size, self._texts, self._bytes = self.size + len(words), [], 0

    def read(self) -> tuple[np.ndarray, pa.Array]:
        """All words so far as numbers, and what the numbers stand for."""
        self._split()
        return np.concatenate(self.parts), pa.array(list(self.numbers), pa.binary())


def _joined(words: pa.Array, columns: list[np.ndarray]) -> pa.Array:
    """Phrases from the numbers of their words."""
    parts = [words.take(pa.array(c)) for c in columns]
    return (pc.binary_join_element_wise(*parts, b" ") if len(parts) > 1 else parts[0]).cast(pa.string())


def _counted(lang: str, words: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), words, np.int32)), phrases, pa.array(n.astype(np.int64))],
        names=["lang", "words", "phrase", "n"],
    )


def count_short(lang: str, stream: WordStream) -> Iterator[pa.RecordBatch]:
    """Counts of all words and pairs, and of all occurrences of words as those of the empty phrase."""
    at, words = stream.read()
    seen = np.bincount(at, minlength=len(words))
    yield _counted(lang, 0, pa.array([""]), np.array([seen[1:].sum()]))
    yield _counted(lang, 1, _joined(words[1:], [np.arange(len(words) - 1)]), seen[1:])
    first, second = at[:-1].astype(np.int64), at[1:]
    pairs, n = np.unique((first * len(words) + second)[(first > 0) & (second > 0)], return_counts=True)
    for start in range(0, len(pairs), 1 << 18):
        some = pairs[start : start + (1 << 18)]
        yield _counted(lang, 2, _joined(words, [some // len(words), some % len(words)]), n[start : start + (1 << 18)])


def _pair_cell(lang: Column, first: Column, second: Column, bits: int) -> Column:
    """Place of a pair in a filter; ``_cells`` gives the same for many pairs."""
    mixed = F.shiftleft(F.xxhash64(first), 1).bitwiseXOR(F.xxhash64(second)).bitwiseXOR(F.xxhash64(lang))
    return mixed.bitwiseAND(F.lit(bits - 1))


def _cells(lang: str, words: pa.Array, at: np.ndarray, bits: int) -> np.ndarray:
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words.to_pylist()), np.uint64, len(words))
    mixed = (hashes << np.uint64(1))[at[:-1]] ^ hashes[at[1:]] ^ np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42))
    return (mixed & np.uint64(bits - 1)).astype(np.int64)


def _long_counter(frequent: Broadcast):
    def count_long(lang: str, stream: WordStream) -> Iterator[pa.RecordBatch]:
        """Counts of phrases of three words and more that consist of frequent pairs."""
        at, words = stream.read()
        bits = np.frombuffer(frequent.value, np.uint8)
        cells = _cells(lang, words, at, len(bits) * 8)
        tied = ((bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).astype(bool) & (at[:-1] > 0) & (at[1:] > 0)
        starts = np.flatnonzero(tied)
        # The number of a phrase without its last word, and what its words are.
        pairs, number = np.unique(at[starts].astype(np.int64) * len(words) + at[starts + 1], return_inverse=True)
        columns = [pairs // len(words), pairs % len(words)]
        for size in range(3, MOST_WORDS + 1):
            last = starts + size - 1
            more = last < len(at)
            more[more] = tied[last[more] - 1]
            starts, last = starts[more], last[more]
            phrases, number, n = np.unique(number[more] * len(words) + at[last], return_inverse=True, return_counts=True)
            columns = [*[c[phrases // len(words)] for c in columns], phrases % len(words)]
            yield _counted(lang, size, _joined(words, columns), n)

    return count_long


def _count(docs: DataFrame, counter) -> DataFrame:
    """What ``counter`` counts in texts, summed over all tasks; only frequent phrases and the totals stay."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams: dict[str, WordStream] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                stream = streams.setdefault(lang, WordStream())
                before = stream.size
                stream.add(text.as_py() or b"")
                held += stream.size - before
                if held >= COUNTED_WORDS:
                    for of, full in streams.items():
                        yield from counter(of, full)
                    streams, held = {}, 0
        for of, full in streams.items():
            yield from counter(of, full)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.col("text").cast("binary").alias("text"))
    # Each task has counted its own phrases already, so they are dealt out without counting once more before.
    counts = texts.mapInArrow(count, _COUNTS).repartition("lang", "phrase").groupBy("lang", "phrase").agg(
        F.first("words").alias("words"), F.sum("n").alias("n")
    )
    return counts.where((F.col("n") >= MIN_COUNT) | (F.col("words") == 0))


def _frequent_pairs(counts: DataFrame) -> bytes:
    """A filter that knows all frequent pairs, and few others: one bit for each, of a size set by their number."""
    pairs = counts.where("words = 2")
    bits = 1 << 16
    wanted = 32 * pairs.count()
    while bits < min(wanted, MOST_FILTER_BITS):
        bits *= 2
    split = F.split("phrase", " ")
    cells = pairs.select(_pair_cell(F.col("lang"), split[0], split[1], bits).alias("cell"))
    # 64 neighbouring bits are one number, so that at most bits / 64 rows reach the driver.
    lines = cells.groupBy(F.shiftright("cell", 6).alias("line")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("set")
    ).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[lines["line"].to_numpy()] = lines["set"].to_numpy()
    return table.tobytes()


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases with up to five words and ``MIN_COUNT`` occurrences or more.

    The empty phrase has the number of all words of a language.  Letters A to Z
    are lower-cased, phrases end at ``.,;:!?`` and line breaks, and words at
    spaces and tabs.  A missing language is ``und``; a NULL text has no words.
    """
    checkpoint_dir(docs.sparkSession)
    short = _count(docs, count_short).checkpoint()
    sent = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(short))
    return short.unionByName(_count(docs, _long_counter(sent)))


def collocations(counts: DataFrame) -> DataFrame:
    """Score the phrases of ``frequent_phrases``, which should be stored, and drop parts of equally frequent ones.

    Returns ``lang, phrase, a, l, r, n, score``: occurrences of the phrase and
    of both parts at the cut of lowest score, all words of the language, and
    the score, which is 1000 when the parts meet as often as by chance.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", words.alias("w"))

    def part(start: int | Column, size: int | Column) -> Column:
        return F.array_join(F.slice("w", start, size), " ")

    known = counts.where("words > 0").select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("n").alias("part_n")).hint("merge")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))

    def with_count(rows: DataFrame, column: str, name: str) -> DataFrame:
        found = rows.join(known, (F.col("lang") == F.col("of")) & (F.col(column) == F.col("part")))
        return found.withColumnRenamed("part_n", name).drop("of", "part", column)

    totals = counts.where("words = 0").select(F.col("lang").alias("of"), F.col("n").alias("total"))
    if totals.count() <= BROADCAST_LANGS:
        totals = F.broadcast(totals)
    cut = with_count(with_count(cuts, "head", "l"), "tail", "r").join(totals, F.col("lang") == F.col("of")).drop("of")
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "total", "l", "r")}
    cut = cut.withColumns({"above": exact["a"] * exact["total"] * F.lit(1000).cast("decimal(38,0)"), "below": exact["l"] * exact["r"]})
    lowest = cut.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    )
    # A longer phrase is as frequent as a part of it only if each phrase between them is, so one more word tells.
    size = F.col("words") - 1
    longer = phrases.where("words > 2").select(
        F.col("lang").alias("of"), F.explode(F.array(part(1, size), part(2, size))).alias("part"), F.col("a").alias("n")
    ).groupBy("of", "part").agg(F.max("n").alias("longest")).hint("merge")
    held = (F.col("lang") == F.col("of")) & (F.col("phrase") == F.col("part")) & (F.col("longest") >= F.col("a"))
    return lowest.join(longer, held, "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best ``TOP_PHRASES`` phrases of each language in ``documents``, by score, then occurrences."""
    docs = read_table(spark, data_dir, "documents")
    found = collocations(frequent_phrases(docs).checkpoint())
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= TOP_PHRASES).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )

"""Toxicity of texts, from the nearest labelled examples.

Labelled examples are compared with a text by the cosine of their TF-IDF
vectors.  A term is the beginning of a word, since abuse comes in many
inflected forms.  The vectors hold all terms of the examples, weighted by how
rare they are in the whole corpus; those whose presence tells toxic examples
from others (by chi-square) weigh ``TELLING_WEIGHT`` times as much, as the
topic of a text would otherwise outweigh its tone.

The examples lie in an inverted index in blocks: the largest weight that a
term has in a block bounds what the block's examples can score, so that a
search skips blocks, with the exact nearest examples.  Their votes, weighted by
a power of the similarity that lets a copy of an example outvote mere
resemblance, are turned into a probability with the rates that equal votes had
among the examples themselves, each left out of its own vote.

The model holds at most ``MAX_EXAMPLES`` examples with ``MAX_EXAMPLE_BYTES`` of text, whatever the number of labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kibble.sources.tables import read_table

MAX_EXAMPLES = 8_000
#: Most text of all examples together; a text with more than a hundredth of it is no example.
MAX_EXAMPLE_BYTES = 100_000_000
MAX_TELLING_TERMS = 256
MIN_EXAMPLES_WITH_TERM = 5
MIN_CHI_SQUARE = 25.0
#: Least chi-square per example: words that only a few copied examples share stay below it.
MIN_ASSOCIATION = 0.01
TELLING_WEIGHT = 8.0
NEIGHBOURS = 15
#: Power of the cosine by which a neighbour's vote counts.
VOTE_POWER = 4
TOXIC_FROM = 0.3

#: Characters of a word that make its term.
BEGINNING = 4
#: Words that a task remembers the terms of, before it starts anew.
REMEMBERED_WORDS = 250_000

_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of letters and digits; non-ASCII characters count as letters."""
    return (text or "").lower().encode().translate(_LETTERS).split()


def term_of(word: bytes) -> str:
    """The beginning of a word, or all of a short one."""
    return word.decode()[:BEGINNING]


class TermCounter(dict):
    """Counts given terms in texts; remembers the position of each word's term, -1 if it is none of them."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self._place = {t: i for i, t in enumerate(terms)}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = place = self._place.get(term_of(word), -1)
        return place

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the list of the terms that the text has, ascending, and how often it has them."""
        words = words_of(text)
        terms, counts = np.unique(np.fromiter(map(self.__getitem__, words), np.int32, len(words)), return_counts=True)
        known = terms >= 0
        return terms[known], counts[known]

    def present(self, text: str | None) -> set[int]:
        """Positions in the list of the terms that the text has."""
        return set(map(self.__getitem__, set(words_of(text)))) - {-1}


class ExampleIndex:
    """Inverted index over example vectors.

    The most frequent terms are stored in blocks of examples, with the largest
    weight per block; the lists of all other terms are short and read in full.
    """

    BLOCK = 256
    FREQUENT = 512

    def __init__(self, vectors: np.ndarray):
        rows, terms = np.nonzero(vectors)
        self._store(rows, terms, vectors[rows, terms], *vectors.shape)

    @classmethod
    def of_entries(cls, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int, n_terms: int) -> ExampleIndex:
        """Index of the vectors with these entries other than zero."""
        index = cls.__new__(cls)
        index._store(rows, terms, weights, size, n_terms)
        return index

    def _store(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int, n_terms: int) -> None:
        self.size, blocks = size, -(-size // self.BLOCK)
        frequent = np.argsort(-np.bincount(terms, minlength=n_terms), kind="stable")[: self.FREQUENT]
        self._place = np.full(n_terms, -1, np.int32)
        self._place[frequent] = np.arange(len(frequent))
        place = self._place[terms]
        some = place >= 0
        self._blocks = np.zeros((blocks, len(frequent), self.BLOCK), np.float32)
        self._blocks[rows[some] // self.BLOCK, place[some], rows[some] % self.BLOCK] = weights[some]
        self._highest = self._blocks.max(axis=2).T
        rows, terms, weights = rows[~some], terms[~some], weights[~some]
        order = np.argsort(terms, kind="stable")
        self._rows, self._weights = rows[order].astype(np.min_scalar_type(size)), weights[order].astype(np.float32)
        self._starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])

    def __getstate__(self) -> dict:
        """The blocks are mostly zeros, which need not be sent."""
        filled = self._blocks > 0
        return self.__dict__ | {"_blocks": (filled.shape, np.packbits(filled), self._blocks[filled])}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        shape, filled, weights = state["_blocks"]
        self._blocks = np.zeros(shape, np.float32)
        self._blocks[np.unpackbits(filled, count=self._blocks.size).reshape(shape).astype(bool)] = weights

    def _listed(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms outside the blocks add to the cosine of each example."""
        starts = self._starts[terms]
        lengths = self._starts[terms + 1] - starts
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return np.bincount(self._rows[at], self._weights[at] * np.repeat(weights, lengths), len(self._blocks) * self.BLOCK)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest positive cosine, ties to the smaller row, and their cosines."""
        return self.nearest_to_each([(terms, weights)], k)[0]

    def nearest_to_each(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for several vectors, which read each block together."""
        frequent = np.zeros((len(queries), self._blocks.shape[1]), np.float32)
        scores = np.zeros((len(queries), len(self._blocks) * self.BLOCK), np.float32)
        for query, (terms, weights) in enumerate(queries):
            place = self._place[terms]
            some = place >= 0
            frequent[query, place[some]] = weights[some]
            scores[query] = self._listed(terms[~some], weights[~some].astype(np.float32))
        if self.size > k:
            # No weight is negative, so the k-th cosine is at least the k-th of these sums.
            least = np.partition(scores, -k, axis=1)[:, -k]
            bounds = scores.reshape(len(queries), -1, self.BLOCK).max(axis=2) + frequent @ self._highest
            open_ = bounds * (1 + 1e-5) >= least[:, None]
        else:
            open_ = np.ones((len(queries), len(self._blocks)), bool)
        for block, entries in enumerate(self._blocks):
            some = np.flatnonzero(open_[:, block])
            scores[some, block * self.BLOCK : (block + 1) * self.BLOCK] += frequent[some] @ entries
        return [self._best(found, k) for found in scores]

    @staticmethod
    def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0
        rows = np.flatnonzero((scores >= least) & (scores > 0))
        rows = rows[np.argsort(-scores[rows], kind="stable")][:k]
        return rows, scores[rows].astype(float)


class ToxicityModel:
    """Scores texts; small enough to be sent to every executor.

    ``examples`` has the positions of each example's terms and their counts, and
    ``telling`` marks the terms that tell toxic examples from others.
    """

    #: Texts that are compared with the examples together.
    TOGETHER = 128

    def __init__(
        self, terms: list[str], rarity: np.ndarray, telling: np.ndarray,
        examples: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, toxic: np.ndarray,
    ):
        self._counter = TermCounter(terms)
        self._weight = rarity * np.where(telling, TELLING_WEIGHT, 1.0)
        told = np.array([telling[found].any() for found, _ in examples], bool)
        #: Share of toxic ones among examples without any telling term, for texts that share no term with an example.
        self.silent = (toxic[~told].sum() + 0.1) / ((~told).sum() + 1)
        vectors = [self._vector(*example) for example in examples]
        # Neighbours in the order share their strongest term, which keeps the blocks' bounds tight.
        order = np.argsort([found[weights.argmax()] if len(found) else -1 for found, weights in vectors], kind="stable").astype(int)
        vectors, self._ids, self._toxic = [vectors[row] for row in order], ids[order], toxic[order]
        rows = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(found) for found, _ in vectors])
        entries = [np.concatenate([np.zeros(0, kind), *part]) for kind, part in zip((np.int32, np.float32), zip(*vectors), strict=False)]
        self._index = ExampleIndex.of_entries(rows, *(entries or [rows, rows]), len(vectors), len(terms))
        self._edges = np.linspace(0, 1, 6)
        self._rates = np.linspace(0, 1, 5)
        self._calibrate(vectors)

    def _vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self._weight[terms]
        return terms, (weights / max(np.linalg.norm(weights), 1e-300)).astype(np.float32)

    def _vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        weights = (scores / scores[0]) ** VOTE_POWER if len(rows) else scores
        return float(weights @ self._toxic[rows] / weights.sum()) if len(rows) else 0.0

    def _nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(vectors), self.TOGETHER):
            yield from self._index.nearest_to_each(vectors[start : start + self.TOGETHER], k)

    def _calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        votes = []
        for row, (rows, scores) in enumerate(self._nearest(vectors, NEIGHBOURS + 1)):
            others = rows != row
            votes.append(self._vote(rows[others][:NEIGHBOURS], scores[others][:NEIGHBOURS]))
        if votes:
            place = np.clip(np.digitize(votes, self._edges) - 1, 0, 4)
            seen, hits = np.bincount(place, minlength=5), np.bincount(place, self._toxic, minlength=5)
            middle = (self._edges[1:] + self._edges[:-1]) / 2
            self._rates = np.maximum.accumulate((hits + 2 * middle) / (seen + 2))

    def score(self, texts: Iterable[str | None]) -> list[tuple[float, list[int]]]:
        """For each text the probability that it is toxic, and the ids of the nearest examples."""
        middle = (self._edges[1:] + self._edges[:-1]) / 2
        told, texts = [], iter(texts)
        while some := list(islice(texts, self.TOGETHER)):
            for rows, scores in self._nearest([self._vector(*self._counter.count(text)) for text in some], NEIGHBOURS):
                score = np.interp(self._vote(rows, scores), middle, self._rates) if len(rows) else self.silent
                told.append((float(score), self._ids[rows[:3]].tolist()))
        return told


def _example_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [list(set(map(term_of, words_of(t)))) for t in batch["text"]],
        })


def _term_counts(terms: Broadcast):
    """Positions and counts of ``terms`` in each example, as the bytes of 32-bit numbers."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TermCounter(terms.value)
        for batch in batches:
            found = [counter.count(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "term": [t.tobytes() for t, _ in found], "n": [n.astype(np.int32).tobytes() for _, n in found],
            })

    return count


def _documents_with(terms: Broadcast):
    """How many texts of a partition there are (term -1) and how many have each term, if any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, found, texts = TermCounter(terms.value), np.zeros(len(terms.value), np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[list(counter.present(text.as_py()))] += 1
            texts += batch.num_rows
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(some, -1)), pa.array(np.append(found[some], texts))], names=["term", "n"])

    return count


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> ToxicityModel:
    """Fit on labelled documents, chosen by the hash of their id up to the bounds of the model.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or NULL for unknown);
    ``learn`` is a condition on ``doc_id`` for the labels that may be used.
    Equal texts count as one example.  Term rarity comes from all of ``docs``.
    Without labels no text scores as toxic.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    known = (known.where(learn) if learn is not None else known).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    distinct = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").cast("int").alias("toxic")
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "size"))
    sized = distinct.withColumn("size", size).where(F.col("size") <= MAX_EXAMPLE_BYTES // 100).checkpoint()
    held = sized.select("doc_id", "size").withColumn("so_far", so_far).where(F.col("so_far") <= MAX_EXAMPLE_BYTES)
    examples = sized.join(F.broadcast(held.select("doc_id").distinct()), "doc_id", "left_semi")
    seen = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n, toxic = float(max(seen["n"], 1)), float(seen["toxic"])
    terms = examples.mapInPandas(_example_terms, "doc_id long, toxic int, terms array<string>").select(
        F.explode("terms").alias("term"), "toxic"
    ).groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("with"), F.sum("toxic").cast("double").alias("hits")).toArrow().sort_by("term")
    names, with_term, hits = terms["term"].to_pylist(), terms["with"].to_numpy(), terms["hits"].to_numpy()
    excess = hits * n - with_term * toxic
    chi = n * excess**2 / np.maximum(with_term * (n - with_term) * toxic * (n - toxic), 1)
    able = (with_term >= MIN_EXAMPLES_WITH_TERM) & (excess > 0) & (chi >= max(MIN_CHI_SQUARE, MIN_ASSOCIATION * n))
    telling = np.zeros(len(names), bool)
    telling[np.argsort(np.where(able, -chi, 0), kind="stable")[: min(able.sum(), MAX_TELLING_TERMS)]] = True
    sent = docs.sparkSession.sparkContext.broadcast(names)
    found = docs.select("text").mapInArrow(_documents_with(sent), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    documents = np.zeros(len(names) + 1)
    documents[found["term"].to_numpy()] = found["n"].to_numpy()
    rarity = np.log(1 + documents[-1] / np.maximum(documents[:-1], 1))
    rows = examples.mapInPandas(_term_counts(sent), "doc_id long, toxic int, term binary, n binary").toArrow().sort_by("doc_id")
    counts = [tuple(np.frombuffer(c.as_py(), np.int32) for c in pair) for pair in zip(rows["term"], rows["n"], strict=True)]
    return ToxicityModel(names, rarity, telling, counts, rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(float))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Struct ``score, examples`` for a text column: the probability and the nearest examples' ids."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("score double, examples array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(sent.value.score(texts), columns=["score", "examples"])

    return scored(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the ids whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``TOXIC_FROM``, with their columns; empty texts score like others."""
    model = fit_toxicity(docs, labels, ~held_out())
    return docs.where(toxicity(model)["score"] < TOXIC_FROM)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the ``labels`` that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return docs.withColumn("told", toxicity(model)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "told.score",
        (F.col("told.score") >= TOXIC_FROM).cast("int").alias("predicted"), "told.examples",
    )

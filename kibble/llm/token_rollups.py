"""Token totals by source, language and tokenizer version, kept current by signed changes.

Totals are never recounted.  Each batch of changes is reduced to signed
differences: an insert adds a document and its tokens, a delete takes them
away, a revised count adds the difference.  The differences of a batch are
stored under its id, and the totals are the sums over all batches.  Committing
a batch again replaces what it stored before, so that a job that was stopped,
or ran twice, counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.word_ids import WORD_VOCABULARY, vocabulary_path, word_encoder
from kibble.session import checkpoint_dir, drop_work_table, work_path
from kibble.sources.tables import read_table

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, vocabulary: str | None = None, tokenizer: str = WORD_VOCABULARY) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` and a ``digest`` of the text for every row.

    A NULL text has no tokens.  ``vocabulary`` is a file that the executors
    can open, by default ``tokenizer`` in the folder TOKENIZER_DIR.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary or vocabulary_path(None, tokenizer)).encode
        for batch in batches:
            counts = pa.array([len(encode(text.as_py() or b"")) // 4 for text in batch["text"]], pa.int64())
            yield pa.record_batch([*batch.columns[:-1], counts], names=[*batch.schema.names[:-1], "n_tokens"])

    rows = docs.select(
        F.col("doc_id").cast("long"), "source", "lang", F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text")
    )
    counted = rows.mapInArrow(count, "doc_id long, source string, lang string, digest long, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(tokenizer))


def commit_changes(changes: DataFrame, ledger: str, batch: str) -> None:
    """Store one batch of changes in the folder ``ledger``.

    ``changes`` has ``source, lang, tokenizer`` and the counts ``before`` and
    ``after``: an insert has no ``before``, a delete no ``after``, a revised
    count has both, and a row with neither changes nothing.  A document that
    moves to another group is a delete there and an insert here.  Committing
    ``batch`` again replaces it.
    """
    documents = F.col("after").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")
    tokens = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
    changes.groupBy(*GROUP).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens")).write.mode(
        "overwrite"
    ).parquet(f"{ledger}/batch={batch}")


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches.

    NULL is a group like any other; groups without documents are left out.
    """
    stored = spark.read.schema("source string, lang string, tokenizer string, documents long, tokens long").parquet(
        f"{ledger}/batch=*"
    )
    return stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")


def distinct_text_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of ``documents``, each text counted once.

    The first batch inserts all rows, whose tokens are not counted yet; the
    second revises the counts; the third deletes all rows of a text but the one
    of smallest id, also those that repeat an id or have none.  The second is
    committed again at the end, as by a job that was started anew.  An empty
    table has no totals.
    """
    checkpoint_dir(spark)
    counted = count_tokens(read_table(spark, data_dir, "documents")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    ledger = work_path(spark, "token-totals")
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    revised = counted.withColumns({"before": zero, "after": F.col("n_tokens")})
    commit_changes(counted.withColumns({"before": none, "after": zero}), ledger, "load")
    commit_changes(revised, ledger, "counts")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "source", "lang", "row")
    firsts = counted.groupBy("digest").agg(F.min(order)["row"].alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = firsts.select((F.col("digest") + 0).alias("of"), "first")
    copies = counted.join(firsts, F.col("digest") == F.col("of")).where("row != first")
    commit_changes(copies.withColumns({"before": F.col("n_tokens"), "after": none}), ledger, "copies")
    commit_changes(revised, ledger, "counts")
    totals = token_totals(spark, ledger).checkpoint()
    drop_work_table(spark, ledger)
    return totals

"""A corpus made ready for training: civil, without near-duplicates or repeated passages, and packed.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder with
the tables, and returns what it keeps of ``docs``.  All stages but the last
return the columns of ``docs``.  ``run`` stores each stage's result in the
session's shared folder before the next one reads it, so that a lost executor
never leads back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.best_fit_packing import pack_documents
from kibble.llm.numbering import with_row_ids
from kibble.llm.repeated_passages import cut_repeats
from kibble.llm.simhash_groups import simhash_groups
from kibble.llm.toxicity import keep_civil
from kibble.session import drop_work_table, work_path
from kibble.sources.tables import read_table


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return keep_civil(docs, read_table(spark, sf_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from each group of near-duplicates, once if its row repeats."""
    rows, row_id = with_row_ids(docs)
    groups = simhash_groups(rows.select(F.col(row_id).alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("other"))
    return rows.join(others, rows[row_id] == others["other"], "left_anti").select(*[rows[c] for c in docs.columns])


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    kept = cut_repeats(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", civil_documents),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to all ``documents`` in turn; returns the last one's result, the only table left in storage."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            drop_work_table(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs

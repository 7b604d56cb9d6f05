"""The whole pipeline over the stored tables, a copy with odd rows included."""

from __future__ import annotations

import glob

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_columns_and_pack_what_is_left(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns, name
        docs, counts = kept, [*counts, kept.count()]
    assert counts[0] >= counts[1] > counts[2] == counts[3] > 0
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    stored = set(glob.glob(f"{shared}/kibble-*"))
    packed = corpus_pipeline.run(spark, folder)
    assert [p.rsplit("-", 1)[0] for p in set(glob.glob(f"{shared}/kibble-*")) - stored] == [f"{shared}/kibble-packing"]
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0

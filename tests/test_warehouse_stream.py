"""A warehouse fed by a stream: batches, restarts and stops leave no trace in the result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kibble.plans.staging import cleansed, required_present
from kibble.plans.warehouse import DIMENSIONS
from kibble.sources.published import PublishedSet
from kibble.sources.tables import read_staging, with_stored_position
from kibble.streaming import warehouse_stream as ws
from kibble.streaming.staging_stream import read_raw_stream
from tests.test_streaming import _split_into_files

SOURCES = {
    "date": "sale_date", "total_price": "sale_total_price", "pet_name": "customer_pet_name", "sale_quantity": "sale_quantity",
    **{c: c for c in ("customer_email", "seller_email", "store_email", "product_name", "product_rating", "supplier_email")},
}


def _expected(spark, folder) -> list[tuple]:
    """The cleansed values of every valid raw row, by its position."""
    rows = with_stored_position(read_staging(spark, folder)).where(required_present())
    return sorted(map(tuple, rows.select("row_number", *[cleansed(s).alias(n) for n, s in SOURCES.items()]).collect()))


def _keys_match_tuples(spark, folder, sales) -> None:
    """Two sales share a key exactly when their cleansed tuples are equal."""
    rows = with_stored_position(read_staging(spark, folder))
    for name in ("customer", "seller", "store", "product"):
        pairs, parent, _ = DIMENSIONS[name]
        columns = [s for s, _ in pairs] + ([s for s, _ in DIMENSIONS[parent][0]] if parent else [])
        told = rows.select(F.col("row_number").alias("id"), F.to_json(F.struct(*[cleansed(c).alias(c) for c in columns])).alias("t"))
        both = sales.select("id", f"{name}_id").join(told, "id").select(f"{name}_id", "t").distinct()
        n = both.count()
        assert n == both.select("t").distinct().count() == both.select(f"{name}_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_batch(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    sales = ws.stream_warehouse_load(spark, d)
    assert sorted(map(tuple, sales.select("id", *SOURCES).collect())) == _expected(spark, d)
    _keys_match_tuples(spark, d, sales)


def test_batches_restart_and_stop(spark, data_root, scratch, monkeypatch):
    """Five files: two before a restart; then a stop right after a batch has been published."""
    d, src, arriving, root = f"{data_root}/odd", f"{scratch}/src", f"{scratch}/arriving", f"{scratch}/warehouse"
    _split_into_files(spark, d, src, 5)
    os.makedirs(arriving)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))

    def load(names):
        for name in names:
            os.link(f"{src}/{name}", f"{arriving}/{name}")
        ws.load_warehouse_stream(read_raw_stream(spark, arriving, "*.parquet", max_files_per_trigger=1), root)

    load(files[:2])
    before = {n: {tuple(r) for r in t.collect()} for n, t in PublishedSet(spark, root).tables().items()}
    publish = PublishedSet.publish

    def publish_and_stop(self, folders):
        publish(self, folders)
        raise InterruptedError("stopped")

    monkeypatch.setattr(PublishedSet, "publish", publish_and_stop)
    with pytest.raises(Exception, match="stopped"):
        load(files[2:4])
    monkeypatch.setattr(PublishedSet, "publish", publish)
    monkeypatch.setattr(ws, "MOST_FOLDERS", 3)
    load(files[4:])

    tables = PublishedSet(spark, root).tables()
    for name in DIMENSIONS:
        rows = [tuple(r) for r in tables[name].collect()]
        assert before[name] <= set(rows) and len({r[1:] for r in rows}) == len(rows)
        assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
    raw = read_staging(spark, d)
    assert tables["quarantine"].count() == raw.where(~required_present()).count() > 0
    assert tables["files"].agg(F.sum("rows")).first()[0] == raw.count()
    sales = ws.described_sales(spark, root)
    assert sorted(map(tuple, sales.select("id", *SOURCES).collect())) == _expected(spark, d)
    _keys_match_tuples(spark, d, sales)

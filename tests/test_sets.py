"""Published sets, growing warehouses and stored layouts."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kibble.plans.refresh.layouts import sales_fact_two_key_layout
from kibble.plans.refresh.sets import extend_warehouse, in_stored_order, publish_all, set_summary
from kibble.plans.warehouse import DIMENSIONS, WarehouseBuild
from kibble.schemas import MART_NAMES, STAGING_SCHEMA
from kibble.sources.published import PublishedSet
from kibble.sources.tables import read_staging


def _resolved(tables) -> list[tuple]:
    """Every sale with the attributes that its keys lead to."""
    flat = {n: {r.id: r.asDict() for r in tables[n].collect()} for n in DIMENSIONS}
    for name, (_, parent, parent_id) in DIMENSIONS.items():
        for row in flat[name].values():
            row.pop("id")
            if parent:
                row[parent_id] = flat[parent][row[parent_id]]
    return sorted(
        str((r.date, r.sale_quantity, r.total_price, *(flat[n][r[f"{n}_id"]] for n in ("customer", "seller", "store", "product"))))
        for r in tables["sales_fact"].collect())


def test_warehouse_grows_by_exports(spark, data_root, scratch):
    """Exports with repeats, late dates and rejected rows; then one without valid rows, and an empty one."""
    folder = f"{data_root}/sf0.001"
    exports = [read_staging(spark, folder, n) for n in ("sale_rows", "sale_rows_next")]
    extend_warehouse(spark, exports[0], scratch)
    before = PublishedSet(spark, scratch).tables()
    old = {n: {tuple(r) for r in t.collect()} for n, t in before.items()}
    counts = {r.table_name: r.rows for r in extend_warehouse(spark, exports[1], scratch).collect()}
    after = PublishedSet(spark, scratch).tables()
    for name, table in after.items():
        rows = [tuple(r) for r in table.collect()]
        assert len(rows) == counts[name] and old[name] <= set(rows)
        if name != "quarantine":
            assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
            assert len({r[1:] for r in rows}) == len(rows) or name == "sales_fact"
    both = WarehouseBuild.from_raw(exports[0].unionByName(exports[1]))
    assert _resolved(after) == _resolved({n: both.dimension(n) for n in DIMENSIONS} | {"sales_fact": both.fact()})
    new = after["sales_fact"].where(F.col("id") > before["sales_fact"].count()).orderBy("id").collect()
    assert [r[5:6] + r[1:5] for r in new] == sorted(r[5:6] + r[1:5] for r in new) and new

    rejected = spark.createDataFrame([(None,) * 50], STAGING_SCHEMA)
    rejected.write.parquet(f"{scratch}/rejected")
    extend_warehouse(spark, spark.read.parquet(f"{scratch}/rejected"), scratch)
    spark.createDataFrame([], STAGING_SCHEMA).write.parquet(f"{scratch}/none")
    last = {r.table_name: r.rows for r in extend_warehouse(spark, spark.read.schema(STAGING_SCHEMA).parquet(f"{scratch}/none"), scratch).collect()}
    assert last == counts | {"quarantine": counts["quarantine"] + 1}


def test_a_stopped_run_changes_nothing_for_readers(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = read_staging(spark, folder)
    publish_all(spark, first, scratch, "2024-12-31")
    seen = sorted(set_summary(PublishedSet(spark, scratch).tables()).collect())
    assert len(seen) == 27 and {r.table_name for r in seen} >= set(MART_NAMES)

    def stop(table):
        raise InterruptedError(table)

    both = in_stored_order(first, read_staging(spark, folder, "sale_rows_next"))
    assert both.agg(F.count_distinct("row_number"), F.max("row_number")).first() == (both.count(),) * 2
    with pytest.raises(InterruptedError):
        publish_all(spark, both, scratch, "2024-12-31", on_written=stop)
    assert sorted(set_summary(PublishedSet(spark, scratch).tables()).collect()) == seen


def test_sets_follow_each_other(spark, scratch):
    published = PublishedSet(spark, scratch)
    assert published.folders() == {} and published.tables() == {}
    for n in (1, 2):
        folder = f"{published.new_run()}/t"
        spark.range(n).write.parquet(folder)
        published.publish({"t": [*published.folders().get("t", []), folder]})
    assert published.tables()["t"].count() == 3


def test_lookups_by_date_and_product_read_few_files(spark, sf001):
    stored = sales_fact_two_key_layout(spark, sf001).collect()
    original = spark.read.parquet(f"{sf001}/wh_sales_fact.parquet")
    assert sorted(tuple(r)[:-1] for r in stored) == sorted(map(tuple, original.collect()))
    files = defaultdict(list)
    for r in stored:
        files[r.file_number].append(r)
    assert len(files) <= 64
    for column in ("date", "product_id"):
        spans = [(min(r[column] for r in rows), max(r[column] for r in rows), len(rows)) for rows in files.values()]
        values = {r[column] for r in stored}
        assert sum(n for v in values for low, high, n in spans if low <= v <= high) / len(values) / len(stored) <= 1 / 3

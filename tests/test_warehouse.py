"""Warehouse dimensions and fact against DuckDB, plus the id and lookup edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kibble.operators.keys import dense_ids
from kibble.plans import result_sql, warehouse
from kibble.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from tests.oracle import assert_same

PKG = "kibble.plans.warehouse"
CASES = {
    "dim_customer_pet": "pet_dimension",
    "dim_supplier": "supplier_dimension",
    "dim_seller": "seller_dimension",
    "dim_store": "store_dimension",
    "dim_customer": "customer_dimension",
    "dim_product": "product_dimension",
    "fact_sales": "sales_fact",
    "fact_sales_pet_multiplied": "pet_multiplied_fact_size",
}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_match_a_global_window(spark, parts):
    from pyspark.sql import Window

    rows = [(i % 5 if i % 7 else None, f"v{i % 11}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    got = dense_ids(df, ["a", "b"], num_partitions=parts).df
    want = df.select(F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), "b")).alias("id"), "a", "b")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    ids = sorted(r.id for r in got.collect())
    assert ids == list(range(1, 201))


def _staging(spark, rows):
    """Raw rows made up for the test; unspecified columns hold a valid default."""
    base = {c: "x" for c in STAGING_COLUMNS}
    base.update(customer_age="30", product_price="5", product_quantity="3", sale_date="1/2/2023",
                sale_quantity="1", sale_total_price="10.00", product_weight="1.0",
                product_rating="4.0", product_reviews="2", product_release_date="1/1/2015",
                product_expiry_date="1/1/2030", customer_postal_code="P1", seller_postal_code="S1",
                store_state="ST")
    data = []
    for r in rows:
        row = dict(base)
        row.update(r)
        data.append(tuple(row[c] for c in STAGING_COLUMNS))
    return spark.createDataFrame(data, STAGING_SCHEMA)


def test_shared_pet_is_one_row_and_no_sale_is_multiplied(spark):
    raw = _staging(spark, [
        {"customer_first_name": "Ann", "sale_total_price": "10.00"},
        {"customer_first_name": "Bob", "sale_total_price": "20.00"},
    ])
    build = warehouse.WarehouseBuild.from_raw(raw)
    assert build.dimension("customer_pet").count() == 1
    assert build.dimension("customer").count() == 2
    fact = build.fact()
    assert fact.count() == 2
    assert fact.agg(F.sum("total_price")).collect()[0][0] == 30
    summary = warehouse.pet_multiplied_summary(build.valid).collect()[0]
    assert (summary.pet_rows, summary.fact_rows, float(summary.total_revenue)) == (2, 4, 60.0)


def test_optional_keys_and_typed_duplicates(spark):
    raw = _staging(spark, [
        {"seller_postal_code": ""}, {"seller_postal_code": "   "}, {"seller_postal_code": None},
        {"product_price": "5.00"}, {"product_price": "5"},
    ])
    build = warehouse.WarehouseBuild.from_raw(raw)
    sellers = build.dimension("seller").collect()
    assert len(sellers) == 2 and sellers[0].postal_code is None and sellers[0].id == 1
    assert build.dimension("product").count() == 1
    assert build.fact().count() == 5


def test_repeated_rows_are_separate_sales(spark):
    raw = _staging(spark, [{}, {}])
    build = warehouse.WarehouseBuild.from_raw(raw)
    assert build.fact().count() == 2
    assert all(build.dimension(n).count() == 1 for n in ["customer_pet", "customer", "seller", "store", "supplier", "product"])
    assert sorted(r.id for r in build.fact().collect()) == [1, 2]


def test_fact_ids_follow_dates(spark):
    raw = _staging(spark, [{"sale_date": "3/1/2023"}, {"sale_date": "1/1/2023"}, {"sale_date": "2/1/2023"}])
    rows = warehouse.WarehouseBuild.from_raw(raw).fact().orderBy("id").collect()
    assert [r.date for r in rows] == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]


def test_salted_lookup_equals_plain_join(spark):
    """Made-up skew: one key carries a third of the rows; the budget is forced to zero."""
    from kibble.operators.keys import lookup_ids

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.createDataFrame(
            [("hot", None if i % 4 == 0 else "x", i) for i in range(300)]
            + [(f"k{i % 40}", "y" if i % 3 else None, i) for i in range(600)],
            "a string, b string, v long",
        )
        lookup_rows = [("hot", None, 300 // 4), ("hot", "x", 300 - 300 // 4)]
        lookup_rows += [(f"k{j}", b, 0) for j in range(40) for b in ("y", None)]
        lookup = spark.createDataFrame(lookup_rows, "ka string, kb string, w long") \
            .withColumn("id", F.monotonically_increasing_id())
        got = lookup_ids(left, lookup, [("a", "ka"), ("b", "kb")], "id", "key_id",
                         nullable_keys=("b",), lookup_bytes=None, weight_col="w")
        plain = lookup_ids(left, lookup, [("a", "ka"), ("b", "kb")], "id", "key_id",
                           nullable_keys=("b",), lookup_bytes=None)
        assert got.count() == 900
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fact_without_broadcasts_matches_sql(spark, data_root):
    """With broadcasting off, every lookup is a shuffle join and hot keys take the salted path."""
    d = f"{data_root}/odd"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert_same(warehouse.fact_sales(spark, d), d, result_sql(PKG, "sales_fact"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_empty_required_text_loads_but_null_is_quarantined(spark):
    raw = _staging(spark, [{"supplier_name": ""}, {"supplier_name": None}, {"supplier_name": "  "}])
    build = warehouse.WarehouseBuild.from_raw(raw)
    names = sorted(r.name for r in build.dimension("supplier").collect())
    assert names == [""]
    assert build.fact().count() == 2
    from kibble.plans.staging import quarantine
    from pyspark.sql import functions as F

    rejected = quarantine(raw.withColumn("row_number", F.monotonically_increasing_id())).collect()
    assert len(rejected) == 1 and rejected[0].failed_columns == "supplier_name"

"""Publishing jobs, storage and database sinks."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from kibble.plans import refresh, warehouse
from kibble.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from kibble.sources.exports import read_exports, write_exports

PKG = "kibble.plans.refresh"


def test_csv_dialect_round_trip(spark, scratch):
    """Quoted line breaks, doubled quotes, commas, padding and NULL versus '' (values made up)."""
    base = {c: "v" for c in STAGING_COLUMNS}
    rows = []
    for desc, postal in [('says "hi", then\nleaves', None), ("", ""), ("  padded  ", "   "), ("plain", "12")]:
        r = dict(base)
        r.update(product_description=desc, customer_postal_code=postal)
        rows.append(tuple(r[c] for c in STAGING_COLUMNS))
    df = spark.createDataFrame(rows, STAGING_SCHEMA)
    write_exports(df.coalesce(2), f"{scratch}/csv")
    back = read_exports(spark, f"{scratch}/csv")
    assert back.count() == 4
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_malformed_record_stops_the_load(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write(",".join(STAGING_COLUMNS) + "\n")
        fh.write('"unterminated,' + ",".join(["x"] * 49) + "\n")
    with pytest.raises(Exception):
        read_exports(spark, path).collect()


def test_builds_follow_the_export_and_leave_no_cache(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/sale_rows.parquet")
    counts = []
    for rows in (100, 2000):
        raw.limit(rows).write.mode("overwrite").parquet(f"{scratch}/sale_rows.parquet")
        spark.catalog.refreshByPath(f"{scratch}/sale_rows.parquet")
        counts.append((warehouse.dim_customer(spark, scratch).count(), warehouse.fact_sales(spark, scratch).count()))
    assert counts[0][0] < counts[1][0] and counts[0][1] <= 100 < counts[1][1]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()

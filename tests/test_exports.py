"""Exports compared month by month and column by column, and the flat layout."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from kibble.plans import exports, result_sql
from kibble.plans.exports import compare_columns, next_export_profile, restate, restated_months
from kibble.plans.staging import TYPED_COLUMNS, cleanse, valid_rows
from kibble.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from kibble.sources.tables import read_staging
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flat_layout_matches_sql(spark, data_root, folder):
    assert_same(exports.flat_sales_export(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", result_sql("kibble.plans.exports", "flat_sales"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_months_match_a_plain_count(spark, data_root, folder):
    totals = []
    for name in ("sale_rows", "sale_rows_next"):
        months = defaultdict(lambda: [0, 0])
        for r in valid_rows(read_staging(spark, f"{data_root}/{folder}", name)).select("sale_date", "sale_total_price").collect():
            month = months[r.sale_date.year, r.sale_date.month]
            month[0] += r.sale_total_price
            month[1] += 1
        totals.append(months)
    before, now = totals
    want = [(*m, *before.get(m, [0, 0]), *now[m], before.get(m, [0])[0] + now[m][0]) for m in sorted(now) if m <= max(before)]
    assert sorted(map(tuple, restated_months(spark, f"{data_root}/{folder}").collect())) == want and want


def test_restated_months_without_sales_or_value(spark):
    """A month without sales so far, one with sales of no value, a later one, and no reported month at all."""
    schema = "year int, month int, revenue decimal(18,2), sales long"
    reported = spark.createDataFrame([(2023, 1, Decimal(5), 1), (2023, 4, Decimal(7), 2)], schema)
    added = spark.createDataFrame([(2023, 2, Decimal(3), 1), (2023, 4, Decimal(0), 1), (2023, 5, Decimal(9), 1)], schema)
    assert sorted(map(tuple, restate(reported, added).collect())) == [(2023, 2, 0, 0, 3, 1, 3), (2023, 4, 7, 2, 0, 1, 7)]
    assert restate(reported.limit(0), added).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_plain_counts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raw = [pq.read_table(f"{d}/{n}.parquet").to_pydict() for n in ("sale_rows", "sale_rows_next")]
    typed = [cleanse(read_staging(spark, d, n)).toPandas() for n in ("sale_rows", "sale_rows_next")]
    for r in next_export_profile(spark, d).collect():
        values = [[(v or "").strip(" ") for v in table[r.column_name]] for table in raw]
        for side, suffix in enumerate(("before", "now")):
            present = [v for v in values[side] if v]
            lost = typed[side][r.column_name].isna().sum() - (len(values[side]) - len(present)) if r.column_name in TYPED_COLUMNS else 0
            assert [r[f"{c}_{suffix}"] for c in ("rows", "missing", "unreadable", "distinct")] == [
                len(values[side]), len(values[side]) - len(present), lost, len(set(present))], r.column_name
        seen = set(values[0])
        assert r.unseen_now == sum(bool(v) and v not in seen for v in values[1])


def test_profile_of_empty_exports(spark):
    empty = spark.createDataFrame([], STAGING_SCHEMA)
    found = compare_columns(empty, empty).collect()
    assert sorted(r.column_name for r in found) == sorted(STAGING_COLUMNS) and all(n == 0 for r in found for n in r[1:])

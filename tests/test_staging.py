"""Staging cleanse, quarantine and profiles against DuckDB, plus parsing edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kibble.functions.cleansing import blank_to_null, parse_decimal, parse_int, parse_mixed_date, trim_text
from kibble.plans import result_sql, staging
from tests.oracle import assert_same

PKG = "kibble.plans.staging"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_failures_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(staging.staging_parse_failures(spark, d), d, result_sql(PKG, "staging_parse_failures"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_profile_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(staging.duplicate_sale_rows(spark, d), d, result_sql(PKG, "duplicate_sale_rows"))


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integer_parsing(spark):
    vals = ["12", "12.7", "-12.7", "+5", ".5", "1e2", "abc", "3000000000", " 7 ", "\t7", None, "-.9"]
    assert _one(spark, vals, parse_int) == [12, 12, -12, 5, 0, None, None, None, 7, None, None, 0]


def test_decimal_parsing(spark):
    assert _one(spark, ["4.25", "9.95", "10", "x", "0.05"], lambda c: parse_decimal(c, 2, 1)) == [
        D("4.3"), None, None, None, D("0.1")]
    assert _one(spark, ["1.005", "1e2", "$5.00", "1,000.00", "-0.005"], lambda c: parse_decimal(c, 10, 2)) == [
        D("1.01"), D("100.00"), None, None, D("-0.01")]


def test_date_parsing(spark):
    vals = ["1/2/2021", "01/02/2021", "2/30/2021", "13/1/2021", "2021-01-02", "1/2/21", "001/2/2021",
            "1/1/0000", " 3/4/2022 "]
    got = _one(spark, vals, parse_mixed_date)
    assert got == [dt.date(2021, 1, 2), dt.date(2021, 1, 2), None, None, None, None, None, None,
                   dt.date(2022, 3, 4)]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    vals = ["  a b  ", "\tx\t", " Smith", "", "   "]
    assert _one(spark, vals, trim_text) == ["a b", "\tx\t", " Smith", "", ""]
    assert _one(spark, vals, blank_to_null) == ["a b", "\tx\t", " Smith", None, None]


def test_positions_follow_file_name_order(spark, scratch):
    """Rows of several files are numbered file by file, in name order."""
    from kibble.sources.tables import with_stored_position

    for i, name in enumerate(["b", "a", "c"]):
        spark.createDataFrame([(f"{name}{j}",) for j in range(3 + i)], "v string").coalesce(1) \
            .write.parquet(f"{scratch}/{name}")
    df = with_stored_position(spark.read.parquet(f"{scratch}/a", f"{scratch}/b", f"{scratch}/c"))
    got = sorted((r.row_number, r.v) for r in df.collect())
    assert [v for _, v in got] == ["a0", "a1", "a2", "a3", "b0", "b1", "b2", "c0", "c1", "c2", "c3", "c4"]
    assert [n for n, _ in got] == list(range(1, 13))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_reasons_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(staging.quarantine_reason_summary(spark, d), d, result_sql(PKG, "quarantine_reasons"))


def test_date_formats_are_tried_in_order(spark):
    expr = lambda c: parse_mixed_date(c, ["M/d/yyyy", "yyyy-MM-dd"], pattern=None)
    assert _one(spark, ["1/2/2021", "2021-03-04", "x"], expr) == [dt.date(2021, 1, 2), dt.date(2021, 3, 4), None]


def test_project_rename_selects_in_mapping_order(spark):
    from kibble.operators.columns import project_rename

    df = spark.createDataFrame([(1, "a", True)], "x int, y string, z boolean")
    out = project_rename(df, {"y": "name", "x": "id"})
    assert out.columns == ["name", "id"] and out.collect()[0] == ("a", 1)

"""Report arithmetic edge cases and plan shape checks."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kibble.functions.reporting import exact_mean_2dp, money_avg, pearson


def test_money_mean_rounds_half_up_at_six_then_two(spark):
    df = spark.createDataFrame([(D("0.01"),)] * 10_000 + [(D("0.00"),)] * 10_001, "x decimal(12,2)")
    assert df.agg(money_avg("x")).collect()[0][0] == D("0.01")
    pair = spark.createDataFrame([(D("1.00"),), (D("1.01"),)], "x decimal(12,2)")
    assert pair.agg(money_avg("x")).collect()[0][0] == D("1.01")


@pytest.mark.parametrize("values,expected", [
    ([1, 2], "1.50"), ([2, 2, 3], "2.33"), ([1, 0, 0, 0, 0, 0, 0, 0], "0.13"),
    ([2, 2, 2, 3, 3, 3, 3, 2], "2.50"), ([199] * 7 + [1], "174.25"), ([-1, -2], "-1.50"),
])
def test_integer_mean_is_exact(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "q int")
    got = df.agg(F.sum("q").alias("s"), F.count("q").alias("n")).select(
        exact_mean_2dp(F.col("s"), F.col("n"))).collect()[0][0]
    assert got == D(expected)


def test_pearson_is_null_when_undefined(spark):
    const = spark.createDataFrame([(4.0, 1.0), (4.0, 2.0)], "x double, y double")
    assert const.agg(pearson("x", "y")).collect()[0][0] is None
    empty = spark.createDataFrame([], "x double, y double")
    assert empty.agg(pearson("x", "y")).collect()[0][0] is None
    import numpy as np

    xs, ys = [1.0, 2.0, 3.0, 7.0], [2.0, 4.0, 6.5, 9.0]
    line = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    assert line.agg(pearson("x", "y")).collect()[0][0] == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-12)


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_mart_scans_read_only_needed_columns(spark, sf0001):
    from kibble.plans import marts

    plan = marts.dm_sales_monthly_trend(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "customer_id" not in plan and "total_price" in plan


def test_line_breaks_are_not_part_of_numbers(spark):
    """Made-up numbers and a date that end in a line break."""
    from kibble.functions.cleansing import parse_decimal, parse_int, parse_mixed_date

    row = spark.createDataFrame([("12\n", "5.00\n", "1/2/2023\n")], "i string, d string, t string")
    assert tuple(row.select(parse_int("i"), parse_decimal("d", 10, 2), parse_mixed_date("t")).first()) == (None, None, None)

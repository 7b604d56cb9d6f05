"""Each mart against its DuckDB result query, plus mart invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kibble.plans import marts
from kibble.sources.tables import read_warehouse

SQL_NAMES = {
    "dm_top10_products": "top10_products",
    "dm_revenue_by_category": "revenue_by_category",
    "dm_product_rating_reviews": "product_rating_reviews",
    "dm_top10_customers": "top10_customers",
    "dm_customer_country_distribution": "customer_country_distribution",
    "dm_customer_avg_check": "customer_avg_check",
    "dm_sales_monthly_trend": "sales_monthly_trend",
    "dm_sales_yearly_trend": "sales_yearly_trend",
    "dm_revenue_by_quarter": "revenue_by_quarter",
    "dm_avg_order_size_by_month": "avg_order_size_by_month",
    "dm_top5_stores": "top5_stores",
    "dm_store_sales_distribution": "store_sales_distribution",
    "dm_store_avg_check": "store_avg_check",
    "dm_top5_suppliers": "top5_suppliers",
    "dm_supplier_avg_price": "supplier_avg_price",
    "dm_supplier_country_sales": "supplier_country_sales",
    "dm_product_rating_extremes": "product_rating_extremes",
    "dm_rating_sales_correlation": "rating_sales_correlation",
    "dm_top_reviewed_products": "top_reviewed_products",
}


def test_revenue_agrees_across_marts(spark, sf001):
    wh = read_warehouse(spark, sf001)
    built = marts.build_marts(wh, "2024-06-30")
    fact_total = wh["sales_fact"].agg(F.sum("total_price")).collect()[0][0]
    for name in [
        "dm_revenue_by_category", "dm_sales_monthly_trend", "dm_sales_yearly_trend",
        "dm_revenue_by_quarter", "dm_store_sales_distribution", "dm_supplier_country_sales",
    ]:
        assert built[name].agg(F.sum("total_revenue")).collect()[0][0] == fact_total, name
    dates = {r[0] for name, df in built.items() for r in df.select("as_of_date").distinct().collect()}
    assert len(dates) == 1


def test_marts_on_made_up_edge_rows(spark):
    """Ties, unsold products, a half-cent mean and a constant rating (rows made up for the test)."""
    import datetime as dt
    from decimal import Decimal as D

    products = spark.createDataFrame(
        [(i, f"p{i}", "c", D("1.00"), D("4.0"), 5, 1) for i in range(1, 13)],
        "id bigint, name string, category string, price decimal(10,2), rating decimal(2,1), "
        "reviews int, supplier_id bigint",
    )
    fact = spark.createDataFrame(
        [(i, 1, 1, i, dt.date(2024, 1, 1), 1, D("2.00")) for i in range(1, 12)]
        + [(100, 2, 1, 1, dt.date(2024, 1, 2), 1, D("1.00")), (101, 2, 1, 1, dt.date(2024, 1, 3), 1, D("1.01"))],
        "id bigint, customer_id bigint, store_id bigint, product_id bigint, date date, "
        "sale_quantity int, total_price decimal(12,2)",
    )
    customers = spark.createDataFrame(
        [(1, "A", None, "X"), (2, "B", "C", "Y")],
        "id bigint, first_name string, last_name string, country string",
    )
    wh = {"product": products, "sales_fact": fact, "customer": customers}
    top = marts.top_products(wh, dt.date(2024, 1, 31)).collect()
    assert [r.product_id for r in top] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    checks = {r.customer_id: r for r in marts.customer_avg_check(wh, dt.date(2024, 1, 31)).collect()}
    assert checks[2].avg_check == D("1.01") and checks[1].customer_name == "A"
    corr = marts.rating_sales_correlation(wh, dt.date(2024, 1, 31)).collect()
    assert len(corr) == 1 and corr[0].rating_sales_correlation is None
    assert marts.product_rating_extremes(wh, dt.date(2024, 1, 31)).count() == 20


def test_few_and_unsold_products(spark):
    """Three made-up products, one never sold."""
    import datetime as dt
    from decimal import Decimal as D

    product = spark.createDataFrame(
        [(1, "a", "c", D("2.00"), D("4.5"), 10, 7), (2, "b", "c", D("4.00"), D("3.0"), 5, 7),
         (3, "unsold", "d", D("9.00"), D("1.0"), 1, 8)],
        "id bigint, name string, category string, price decimal(10,2), rating decimal(2,1), "
        "reviews int, supplier_id bigint",
    )
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, dt.date(2024, 1, 1), 2, D("4.00")), (2, 1, 1, 2, dt.date(2024, 1, 2), 1, D("4.00"))],
        "id bigint, customer_id bigint, store_id bigint, product_id bigint, date date, "
        "sale_quantity int, total_price decimal(12,2)",
    )
    supplier = spark.createDataFrame([(7, "s", "X"), (8, "", "Y")], "id bigint, name string, country string")
    wh = {"product": product, "sales_fact": fact, "supplier": supplier}
    day = dt.date(2024, 1, 31)
    assert marts.product_rating_extremes(wh, day).count() == 6
    assert {r.product_id for r in marts.product_rating_reviews(wh, day).collect()} == {1, 2, 3}
    assert {r.product_id for r in marts.top_products(wh, day).collect()} == {1, 2}
    prices = {r.supplier_id: (r.avg_product_price, r.products_count) for r in marts.supplier_avg_price(wh, day).collect()}
    assert prices == {7: (D("3.00"), 2), 8: (D("9.00"), 1)}
    corr = marts.rating_sales_correlation(wh, day).collect()[0].rating_sales_correlation
    assert corr == pytest.approx(1.0)


def test_shared_totals_give_the_same_marts(spark, odd_dir):
    """One grouping-sets pass over the fact builds exactly what per-mart aggregation builds."""
    wh = read_warehouse(spark, odd_dir)
    direct = marts.build_marts(wh, "2024-12-31")
    totals, kept = marts.shared_fact_totals(wh["sales_fact"])
    try:
        shared = marts.build_marts(wh, "2024-12-31", totals)
        for name in marts.MART_BUILDERS:
            a, b = direct[name], shared[name]
            assert a.columns == b.columns and a.schema == b.schema, name
            if name == "dm_rating_sales_correlation":
                # A double summed in another order: equal up to rounding.
                assert a.collect()[0][1] == pytest.approx(b.collect()[0][1], rel=1e-12)
                continue
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    finally:
        kept.unpersist()

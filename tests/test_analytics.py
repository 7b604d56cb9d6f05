"""Analytics queries against DuckDB result queries."""

from __future__ import annotations

import pytest

from kibble.plans import analytics, result_sql
from tests.oracle import assert_same

PKG = "kibble.plans.analytics"
CASES = {
    "monthly_revenue_running_total": "monthly_running_total",
    "month_over_month_growth": "month_over_month",
    "top3_products_per_category": "top3_products_per_category",
    "store_sales_rollup": "store_rollup",
    "category_revenue_pivot_by_year": "category_year_pivot",
    "customer_cohort_retention": "cohort_retention",
    "customer_lifetime_summary": "customer_lifetime",
    "product_version_history": "product_versions",
    "seller_sales_summary": "seller_summary",
    "pet_category_product_mix": "pet_product_mix",
    "seller_country_sales_summary": "seller_country_sales",
    "customer_repeat_purchase_gap": "repeat_purchase_gaps",
}


@pytest.mark.parametrize("query", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analytics_match_sql(spark, data_root, query, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(analytics, query)(spark, d), d, result_sql(PKG, CASES[query]))

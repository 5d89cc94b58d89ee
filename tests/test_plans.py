"""Physical plans: pushdown, pruning, partial aggregation, top-k and no Python in report plans."""

from __future__ import annotations

import pytest

from shopframe.plans import catalogue, sales
from tests.conftest import table_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "record_count", "dimension_cardinality", "region_summary", "category_summary", "period_summary",
    "high_value_summary", "high_value_lines", "category_performance", "region_margin", "subcategory_performance",
    "top_products", "top_subcategories", "bottom_subcategories", "monthly_trend", "top_customers",
    "duplicate_lines", "completeness_audit", "validity_audit", "customer_summary", "product_summary",
    "segment_performance", "top_products_per_category", "top_customers_per_region", "sales_profile",
    "exact_duplicate_rows", "customer_name_conflicts", "order_date_audit", "late_arrival_report",
]
CATALOGUE = ["fill_median", "dedup_keep_first", "cleaning_funnel", "catalogue_profile", "brand_summary",
             "catalogue_category_profile", "duplicate_listing_report", "premium_category_summary"]


@pytest.mark.parametrize("name", REPORTS + CATALOGUE)
def test_no_python_in_plan(spark, name):
    job = getattr(sales, name, None) or getattr(catalogue, name)
    text = plan(job(spark, table_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_filter_and_columns_reach_the_scan(spark):
    text = plan(sales.region_summary(spark, table_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,West)]" in text
    assert "ReadSchema: struct<region:string,sales:decimal(18,4)>" in text


@pytest.mark.parametrize("name", ["top_products", "top_customers", "top_subcategories", "duplicate_lines"])
def test_top_k_without_full_sort(spark, name):
    text = plan(getattr(sales, name)(spark, table_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text
    assert "partial_" in text


@pytest.mark.parametrize("name", ["dedup_keep_first"])
def test_first_row_per_key_limits_before_shuffle(spark, name):
    text = plan(getattr(catalogue, name)(spark, table_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_per_group_limits_before_shuffle(spark):
    text = plan(sales.top_products_per_category(spark, table_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text

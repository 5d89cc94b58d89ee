"""Each job with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from shopframe.operators.sql import available, expected_sql
from shopframe.plans import catalogue, loads, sales, sales_mart
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

# Reports whose row order is part of the result.
ORDERED = {
    "high_value_lines", "category_performance", "region_margin", "subcategory_performance",
    "top_products", "top_subcategories", "bottom_subcategories", "monthly_trend", "top_customers",
    "duplicate_lines", "month_over_month_growth", "cumulative_monthly_sales", "top_products_per_category",
    "top_customers_per_region", "order_size_distribution", "preview_rows", "customer_cohort_retention",
    "repeat_customer_rate", "returns_by_category", "sales_profile",
}
#: Everything else must agree: counts and money to the cent, shares to four places.
EXACT = 1e-6
#: Words in the names of columns that are quotients. DuckDB divides in floating point, so a tie may round the other way.
QUOTIENTS = ("avg", "expected", "mean", "percentage", "margin", "growth", "volume_effect", "price_effect")
TIE = 0.0100001


def job(name):
    return next(getattr(plans, name) for plans in (sales, catalogue, loads, sales_mart) if hasattr(plans, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_expected_sql(spark, name, folder):
    from tests.conftest import table_dir
    data = table_dir(folder)
    con = duck_for(data)
    names, want = duck_rows(con, expected_sql(name))
    df = job(name)(spark, data)
    assert df.columns == names, f"{df.columns} != {names}"
    got = spark_rows(df)
    tolerances = [TIE if any(word in column for word in QUOTIENTS) else EXACT for column in names]
    assert_same_rows(got, want, tol=tolerances, ordered=name in ORDERED)

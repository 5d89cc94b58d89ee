"""Sales report and audit jobs over ``<data_dir>/order_lines.parquet``.

Each job is the operator of the same name applied to the whole table with its
default parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import approximate, churn_model, recommendations, sales_monitoring
from shopframe.operators import customer_analytics as analytics
from shopframe.operators import sales_audits as audits
from shopframe.operators import sales_reports as reports
from shopframe.sources.tables import order_lines


def _over_order_lines(operator: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return operator(order_lines(spark, data_dir))

    job.__name__, job.__doc__ = operator.__name__, operator.__doc__
    return job


record_count = _over_order_lines(reports.record_count)
sample_rows = _over_order_lines(reports.sample_rows)
dimension_cardinality = _over_order_lines(reports.dimension_cardinality)
region_summary = _over_order_lines(reports.region_summary)
category_summary = _over_order_lines(reports.category_summary)
period_summary = _over_order_lines(reports.period_summary)
high_value_summary = _over_order_lines(reports.high_value_summary)
high_value_lines = _over_order_lines(reports.high_value_lines)
category_performance = _over_order_lines(reports.category_performance)
region_margin = _over_order_lines(reports.region_margin)
subcategory_performance = _over_order_lines(reports.subcategory_performance)
top_products = _over_order_lines(reports.top_products)
top_subcategories = _over_order_lines(reports.top_subcategories)
bottom_subcategories = _over_order_lines(reports.bottom_subcategories)
monthly_trend = _over_order_lines(reports.monthly_trend)
top_customers = _over_order_lines(reports.top_customers)
duplicate_lines = _over_order_lines(audits.duplicate_lines)
completeness_audit = _over_order_lines(audits.completeness_audit)
validity_audit = _over_order_lines(audits.validity_audit)
loss_making_subcategories = _over_order_lines(reports.loss_making_subcategories)
segment_performance = _over_order_lines(reports.segment_performance)
category_monthly_trend = _over_order_lines(reports.category_monthly_trend)
region_category_matrix = _over_order_lines(reports.region_category_matrix)
yearly_summary = _over_order_lines(reports.yearly_summary)
month_over_month_growth = _over_order_lines(reports.month_over_month_growth)
cumulative_monthly_sales = _over_order_lines(reports.cumulative_monthly_sales)
top_products_per_category = _over_order_lines(reports.top_products_per_category)
top_customers_per_region = _over_order_lines(reports.top_customers_per_region)
customer_summary = _over_order_lines(reports.customer_summary)
product_summary = _over_order_lines(reports.product_summary)
discount_band_profitability = _over_order_lines(reports.discount_band_profitability)
duplicate_lines_all = _over_order_lines(audits.duplicate_lines_all)
exact_duplicate_rows = _over_order_lines(audits.exact_duplicate_rows)
customer_name_conflicts = _over_order_lines(audits.customer_name_conflicts)
product_name_conflicts = _over_order_lines(audits.product_name_conflicts)
order_date_audit = _over_order_lines(audits.order_date_audit)
order_size_distribution = _over_order_lines(audits.order_size_distribution)
late_arrival_report = _over_order_lines(audits.late_arrival_report)
sales_profile = _over_order_lines(audits.sales_profile)
approx_dimension_cardinality = _over_order_lines(approximate.approx_dimension_cardinality)
approx_sales_quantiles = _over_order_lines(approximate.approx_sales_quantiles)
approx_top_products = _over_order_lines(approximate.approx_top_products)
stratified_line_sample = _over_order_lines(approximate.stratified_sample)
customer_rfm_segments = _over_order_lines(analytics.customer_rfm_segments)
product_pair_affinity = _over_order_lines(analytics.product_pair_affinity)
customer_kmeans_segments = _over_order_lines(analytics.customer_kmeans_segments)
monthly_sales_forecast = _over_order_lines(analytics.monthly_sales_forecast)
customer_cohort_retention = _over_order_lines(analytics.customer_cohort_retention)
repeat_customer_rate = _over_order_lines(analytics.repeat_customer_rate)
returns_by_category = _over_order_lines(reports.returns_by_category)
customer_churn_prediction = _over_order_lines(churn_model.customer_churn_prediction)
product_recommendations = _over_order_lines(recommendations.product_recommendations)
daily_sales_anomalies = _over_order_lines(sales_monitoring.daily_sales_anomalies)
product_abc_classes = _over_order_lines(sales_monitoring.product_abc_classes)
sales_change_breakdown = _over_order_lines(sales_monitoring.sales_change_breakdown)

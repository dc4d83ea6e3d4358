"""Plan shape: no cartesian products or nested-loop joins, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shardmart import jobs
from shardmart.plans.analytics import connected_components

READ_ONLY_JOBS = [
    "enriched_sales", "valid_sales", "sales_rejection_summary", "product_sales", "top_products",
    "category_revenue", "customer_sales", "top_customers", "customer_country_distribution",
    "time_analysis", "yoy_analysis", "store_performance", "top_stores", "store_geo_distribution",
    "product_quality", "top_rated_products", "lowest_rated_products", "most_reviewed_products",
    "rating_sales_correlation", "rating_quantity_regression", "yearly_revenue_trend",
    "monthly_category_revenue", "category_yoy_growth", "brand_revenue", "country_pair_revenue",
    "top_products_per_category", "report_top_products", "report_top_categories",
    "report_top_customers", "report_top_countries", "report_recent_months", "report_correlation",
    "check_primary_key", "check_not_null", "check_foreign_key", "check_column_types",
    "product_key_mismatch_audit", "country_variant_groups", "revenue_reconciliation",
    "dim_countries", "dim_cities", "dim_stores", "dim_customers", "dim_sellers", "dim_suppliers",
    "dim_products", "fact_sales_extract", "customer_history_scd2", "supplier_top_revenue",
    "store_city_country_sales", "pet_category_revenue", "late_sales_by_delay",
    "repeat_customer_attribute_conflicts", "raw_valid_sales", "raw_product_sales",
    "approx_distinct_customers_by_country", "approx_sale_amount_quantiles", "approx_top_products",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_or_row_udf(spark, sf0001, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan has {word}"


def test_fact_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(jobs.product_sales_job(spark, sf0001))
    scan = next(block for block in text.split("\n\n") if "wh_sales.parquet" in block)
    assert "IsNotNull(sale_product_id)" in scan
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "sale_date" in read_schema and "sale_customer_id" in read_schema


def test_connected_components_long_chain(spark):
    # Made-up chain of 64 customers, each sharing one key with the next.
    links = spark.createDataFrame([(i, f"k{i}") for i in range(1, 65)]
                                  + [(i + 1, f"k{i}") for i in range(1, 64)], "customer long, key string")
    nodes = links.select("customer").distinct()
    labels = connected_components(links, nodes).agg(F.max("label"), F.min("label")).first()
    assert tuple(labels) == (1, 1)

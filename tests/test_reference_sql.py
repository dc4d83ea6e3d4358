"""Each job with a closed-form answer matches its DuckDB reference SQL.

The jobs run on Spark over the sf0.01 tables and over the small table set
with NULLs, repeated rows and repeated keys; DuckDB runs the reference SQL
over the same files.
"""

from __future__ import annotations

import pytest

from shardmart import jobs
from shardmart.plans import buying, date_repair, enriched, marts, quality, raw_marts_sql, reports, stock

from compare import assert_same_rows, duckdb_over

CASES = {
    "enriched_sales": enriched.ENRICHED_SALES_SQL,
    "valid_sales": enriched.VALID_SALES_SQL,
    "sales_rejection_summary": enriched.SALES_REJECTION_SUMMARY_SQL,
    "product_sales": marts.PRODUCT_SALES_SQL,
    "top_products": marts.TOP_PRODUCTS_SQL,
    "category_revenue": marts.CATEGORY_REVENUE_SQL,
    "customer_sales": marts.CUSTOMER_SALES_SQL,
    "top_customers": marts.TOP_CUSTOMERS_SQL,
    "customer_country_distribution": marts.CUSTOMER_COUNTRY_DISTRIBUTION_SQL,
    "time_analysis": marts.TIME_ANALYSIS_SQL,
    "yoy_analysis": marts.YOY_ANALYSIS_SQL,
    "store_performance": marts.STORE_PERFORMANCE_SQL,
    "top_stores": marts.TOP_STORES_SQL,
    "store_geo_distribution": marts.STORE_GEO_DISTRIBUTION_SQL,
    "product_quality": marts.PRODUCT_QUALITY_SQL,
    "top_rated_products": marts.TOP_RATED_PRODUCTS_SQL,
    "lowest_rated_products": marts.LOWEST_RATED_PRODUCTS_SQL,
    "most_reviewed_products": marts.MOST_REVIEWED_PRODUCTS_SQL,
    "rating_sales_correlation": marts.RATING_SALES_CORRELATION_SQL,
    "rating_quantity_regression": marts.RATING_QUANTITY_REGRESSION_SQL,
    "yearly_revenue_trend": marts.YEARLY_REVENUE_TREND_SQL,
    "monthly_category_revenue": marts.MONTHLY_CATEGORY_REVENUE_SQL,
    "category_yoy_growth": marts.CATEGORY_YOY_GROWTH_SQL,
    "brand_revenue": marts.BRAND_REVENUE_SQL,
    "country_pair_revenue": marts.COUNTRY_PAIR_REVENUE_SQL,
    "top_products_per_category": marts.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "seller_monthly_revenue": marts.SELLER_MONTHLY_REVENUE_SQL,
    "customer_repeat_rate": marts.CUSTOMER_REPEAT_RATE_SQL,
    "products_bought_together": buying.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_cohort_retention": buying.CUSTOMER_COHORT_RETENTION_SQL,
    "product_abc_classes": buying.PRODUCT_ABC_CLASSES_SQL,
    "stock_outlook": stock.STOCK_OUTLOOK_SQL,
    "recover_sale_dates": date_repair.RECOVER_SALE_DATES_SQL,
    "report_top_products": reports.REPORT_TOP_PRODUCTS_SQL,
    "report_top_categories": reports.REPORT_TOP_CATEGORIES_SQL,
    "report_top_customers": reports.REPORT_TOP_CUSTOMERS_SQL,
    "report_top_countries": reports.REPORT_TOP_COUNTRIES_SQL,
    "report_recent_months": reports.REPORT_RECENT_MONTHS_SQL,
    "report_correlation": reports.REPORT_CORRELATION_SQL,
    "check_primary_key": quality.CHECK_PRIMARY_KEY_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_foreign_key": quality.CHECK_FOREIGN_KEY_SQL,
    "product_key_mismatch_audit": quality.PRODUCT_KEY_MISMATCH_AUDIT_SQL,
    "country_variant_groups": quality.COUNTRY_VARIANT_GROUPS_SQL,
    "supplier_top_revenue": raw_marts_sql.SUPPLIER_TOP_REVENUE_SQL,
    "supplier_avg_product_price": raw_marts_sql.SUPPLIER_AVG_PRODUCT_PRICE_SQL,
    "supplier_country_sales": raw_marts_sql.SUPPLIER_COUNTRY_SALES_SQL,
    "store_top_revenue": raw_marts_sql.STORE_TOP_REVENUE_SQL,
    "store_city_country_sales": raw_marts_sql.STORE_CITY_COUNTRY_SALES_SQL,
    "store_avg_sale": raw_marts_sql.STORE_AVG_SALE_SQL,
    "pet_category_revenue": raw_marts_sql.PET_CATEGORY_REVENUE_SQL,
    "late_sales_by_delay": raw_marts_sql.LATE_SALES_BY_DELAY_SQL,
    "repeat_customer_attribute_conflicts": raw_marts_sql.REPEAT_CUSTOMER_ATTRIBUTE_CONFLICTS_SQL,
    "raw_valid_sales": raw_marts_sql.RAW_VALID_SALES_SQL,
    "raw_product_sales": raw_marts_sql.RAW_PRODUCT_SALES_SQL,
    "shard_load_audit": raw_marts_sql.SHARD_LOAD_AUDIT_SQL,
    "fact_sales_extract": raw_marts_sql.FACT_SALES_EXTRACT_SQL,
    "sales_fact_with_store_and_supplier": raw_marts_sql.SALES_FACT_WITH_STORE_AND_SUPPLIER_SQL,
    "dim_countries": raw_marts_sql.DIM_COUNTRIES_SQL,
    "dim_cities": raw_marts_sql.DIM_CITIES_SQL,
    "dim_pet_types": raw_marts_sql.DIM_PET_TYPES_SQL,
    "dim_pet_breeds": raw_marts_sql.DIM_PET_BREEDS_SQL,
    "dim_pet_categories": raw_marts_sql.DIM_PET_CATEGORIES_SQL,
    "dim_product_names": raw_marts_sql.DIM_PRODUCT_NAMES_SQL,
    "dim_product_categories": raw_marts_sql.DIM_PRODUCT_CATEGORIES_SQL,
    "dim_product_sizes": raw_marts_sql.DIM_PRODUCT_SIZES_SQL,
    "dim_product_colors": raw_marts_sql.DIM_PRODUCT_COLORS_SQL,
    "dim_product_brands": raw_marts_sql.DIM_PRODUCT_BRANDS_SQL,
    "dim_product_materials": raw_marts_sql.DIM_PRODUCT_MATERIALS_SQL,
    "dim_stores": raw_marts_sql.DIM_STORES_SQL,
    "dim_sellers": raw_marts_sql.DIM_SELLERS_SQL,
    "dim_suppliers": raw_marts_sql.DIM_SUPPLIERS_SQL,
    "dim_customers": raw_marts_sql.DIM_CUSTOMERS_SQL,
    "dim_products": raw_marts_sql.DIM_PRODUCTS_SQL,
}

ORDERED = {"report_top_products", "report_recent_months"}


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, sf001, con_sf001, name):
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, sf001), con_sf001, CASES[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_odd(spark, odd, con_odd, name):
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, odd), con_odd, CASES[name], ordered=name in ORDERED)


def test_enriched_sales_with_hot_keys_split(spark, sf001, con_sf001, monkeypatch):
    from shardmart.operators import joins

    # Treat every key with more than 30 sales as hot, so both join paths run.
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 30)
    assert_same_rows(jobs.valid_sales_job(spark, sf001), con_sf001, enriched.VALID_SALES_SQL)
    assert_same_rows(jobs.sales_rejection_summary_job(spark, sf001), con_sf001,
                     enriched.SALES_REJECTION_SUMMARY_SQL)

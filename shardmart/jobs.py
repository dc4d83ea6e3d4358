"""Runnable jobs: each reads the tables in a folder and returns its result.

Every function here takes ``(spark, folder)`` where ``folder`` holds the
warehouse export (``wh_*.parquet``) and the raw shard table
(``raw_pet_sales.parquet``).  They compose the plans in ``shardmart.plans``;
nothing is collected to the driver except where a job must decide something
(a failed validation, a loop that runs until nothing changes).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.measures import exact_total, money_double
from .model import CITY_SOURCES, COUNTRY_SOURCES, PET_LOOKUPS, PRODUCT_LOOKUPS
from .plans import (analytics, buying, date_repair, enriched, marts, merge, normalise, persons, publish, quality,
                    raw_marts, refresh, repair, reports, spelling, stock)
from .session import checkpoint_root, materialize, partitions_for, scratch_dir
from .streaming import shard_stream
from .sources.shards import (DEFAULT_STRIDE, distinct_rows, global_rows, scan_with_offset,
                             typed_staging_load)
from .sources.tables import raw_sales, snowflake_warehouse, table_path, warehouse


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return enriched.valid_sales(warehouse(spark, folder))


# ----------------------------------------------------------- warehouse joins

def enriched_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse sales joined to product, lookups, customer, seller and countries."""
    return enriched.enriched_sales(warehouse(spark, folder))


def valid_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched sales dated strictly between 1900 and 2100."""
    return _valid(spark, folder)


def sales_rejection_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sales counted by the first reason that keeps them out of the marts."""
    return enriched.sales_rejection_summary(warehouse(spark, folder))


# ------------------------------------------------------------------- marts

def product_sales_job(spark, folder):
    """Per product: revenue, units, mean rating and review count summed per sale."""
    return marts.product_sales(_valid(spark, folder))


def top_products_job(spark, folder):
    """The ten products with the most units sold."""
    return marts.top_products(product_sales_job(spark, folder))


def category_revenue_job(spark, folder):
    """Per category: revenue and the unweighted mean of its products' ratings."""
    return marts.category_revenue(product_sales_job(spark, folder))


def customer_sales_job(spark, folder):
    """Per buying customer with their country: spend, purchases, mean order value."""
    return marts.customer_sales(_valid(spark, folder))


def top_customers_job(spark, folder):
    """The ten customers who spent the most."""
    return marts.top_customers(customer_sales_job(spark, folder))


def customer_country_distribution_job(spark, folder):
    """Per customer country: buying customers and their spending."""
    return marts.customer_country_distribution(customer_sales_job(spark, folder))


def time_analysis_job(spark, folder):
    """Per calendar month with sales: revenue, orders, mean order value."""
    return marts.time_analysis(_valid(spark, folder))


def yoy_analysis_job(spark, folder):
    """Monthly revenue beside the same month of the latest earlier year, with growth."""
    return marts.yoy_analysis(time_analysis_job(spark, folder))


def store_performance_job(spark, folder):
    """Per seller (the fact has no store key) with the seller's country."""
    return marts.store_performance(_valid(spark, folder))


def top_stores_job(spark, folder):
    """The five sellers with the highest revenue."""
    return marts.top_stores(store_performance_job(spark, folder))


def store_geo_distribution_job(spark, folder):
    """Per seller country: summed seller revenue and orders."""
    return marts.store_geo_distribution(store_performance_job(spark, folder))


def product_quality_job(spark, folder):
    """Per product with its rating and reviews: revenue, units, revenue per rating."""
    return marts.product_quality(_valid(spark, folder))


def top_rated_products_job(spark, folder):
    """The ten highest-rated products."""
    return marts.top_rated_products(product_quality_job(spark, folder))


def lowest_rated_products_job(spark, folder):
    """The ten lowest-rated products, unrated first."""
    return marts.lowest_rated_products(product_quality_job(spark, folder))


def most_reviewed_products_job(spark, folder):
    """The ten products with the most reviews."""
    return marts.most_reviewed_products(product_quality_job(spark, folder))


def rating_sales_correlation_job(spark, folder):
    """Pearson correlation of rating and units across products; 0.0 when undefined."""
    return marts.rating_sales_correlation(product_quality_job(spark, folder))


def rating_quantity_regression_job(spark, folder):
    """Least-squares line of units on rating across products, with r squared."""
    return marts.rating_quantity_regression(product_quality_job(spark, folder))


def yearly_revenue_trend_job(spark, folder):
    """Per year: revenue, orders and growth over the latest earlier year."""
    return marts.yearly_revenue_trend(_valid(spark, folder))


def monthly_category_revenue_job(spark, folder):
    """Revenue, units and orders per category and month."""
    return marts.monthly_category_revenue(_valid(spark, folder))


def category_yoy_growth_job(spark, folder):
    """Per category and year: revenue and growth over the category's previous year."""
    return marts.category_yoy_growth(_valid(spark, folder))


def brand_revenue_job(spark, folder):
    """Per brand: revenue, units and products sold."""
    return marts.brand_revenue(product_sales_job(spark, folder))


def country_pair_revenue_job(spark, folder):
    """Revenue per customer country and seller country, flagging cross-border pairs."""
    return marts.country_pair_revenue(_valid(spark, folder))


def seller_monthly_revenue_job(spark, folder):
    """Revenue and orders per seller and month."""
    return marts.seller_monthly_revenue(_valid(spark, folder))


def customer_repeat_rate_job(spark, folder):
    """Share of buying customers per country who bought in more than one month."""
    return marts.customer_repeat_rate(_valid(spark, folder))


def top_products_per_category_job(spark, folder):
    """The three highest-revenue products of each category."""
    return marts.top_products_per_category(product_sales_job(spark, folder))


# ----------------------------------------------------------------- reports

def report_top_products_job(spark, folder):
    """Report: among the ten best sellers by units, the five with most revenue."""
    return reports.report_top_products(top_products_job(spark, folder))


def report_top_categories_job(spark, folder):
    """Report: the five categories with the highest rounded revenue."""
    return reports.report_top_categories(category_revenue_job(spark, folder))


def report_top_customers_job(spark, folder):
    """Report: the five top customers by spending."""
    return reports.report_top_customers(top_customers_job(spark, folder))


def report_top_countries_job(spark, folder):
    """Report: the five seller countries with the highest rounded revenue."""
    return reports.report_top_countries(store_geo_distribution_job(spark, folder))


def report_recent_months_job(spark, folder):
    """Report: the five latest months with revenue and orders."""
    return reports.report_recent_months(time_analysis_job(spark, folder))


def report_correlation_job(spark, folder):
    """Report: the rating-to-sales correlation to three places."""
    return reports.report_correlation(rating_sales_correlation_job(spark, folder))


# ----------------------------------------------------------- data quality

def check_primary_key_job(spark, folder):
    """Warehouse keys occurring more than once in their table."""
    return quality.check_primary_key(warehouse(spark, folder))


def check_not_null_job(spark, folder):
    """NULL counts of every required warehouse column."""
    return quality.check_not_null(warehouse(spark, folder))


def check_foreign_key_job(spark, folder):
    """Child values with no parent row in the warehouse."""
    return quality.check_foreign_key(warehouse(spark, folder))


def check_column_types_job(spark, folder):
    """Values breaking declared text lengths, 32-bit integers or date text."""
    return quality.check_column_types(warehouse(spark, folder))


def warehouse_constraint_audit_job(spark, folder):
    """Run every constraint check and write the audit table; returns the audit."""
    audit = quality.warehouse_constraint_audit(warehouse(spark, folder))
    target = scratch_dir(spark, "constraint-audit")
    audit.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def product_key_mismatch_audit_job(spark, folder):
    """Products whose product_id differs from the key sales join on."""
    return quality.product_key_mismatch_audit(warehouse(spark, folder))


def country_variant_groups_job(spark, folder):
    """Country names equal up to case and surrounding white space."""
    return quality.country_variant_groups(warehouse(spark, folder))


def revenue_reconciliation_job(spark, folder):
    """Revenue total of each mart against the total of valid sales, which are joined and written once."""
    valid = materialize(_valid(spark, folder), "valid-sales")
    ps = marts.product_sales(valid)
    cs = marts.customer_sales(valid)
    sp = marts.store_performance(valid)
    built = {
        "product_sales": ps, "category_revenue": marts.category_revenue(ps),
        "customer_sales": cs, "customer_country_distribution": marts.customer_country_distribution(cs),
        "time_analysis": marts.time_analysis(valid), "store_performance": sp,
        "store_geo_distribution": marts.store_geo_distribution(sp),
        "product_quality": marts.product_quality(valid),
    }
    return quality.revenue_reconciliation(valid, built)


# ------------------------------------------------------------- shard rows

# Shard columns read by the supplier, store and customer-identity jobs.
SUPPLIER_COLUMNS = ["supplier_name", "supplier_email", "supplier_country", "product_price", "product_name",
                    "sale_total_price", "sale_quantity"]
STORE_SALE_COLUMNS = ["store_name", "store_location", "store_state", "store_phone", "store_email",
                      "store_country", "store_city", "sale_total_price"]
CUSTOMER_IDENTITY_COLUMNS = ["customer_first_name", "customer_last_name", "customer_email",
                             "customer_country", "customer_postal_code"]


def _raw(spark, folder):
    return raw_sales(spark, folder)


def _rows(spark, folder, columns=None, stride=DEFAULT_STRIDE, repeats=False):
    """Shard rows with global ids (validated against the stride), distinct unless ``repeats`` is set.

    ``columns`` names what the job reads; the de-duplicating shuffle then
    carries only those (and the ids), not the long text columns.
    """
    return global_rows(_raw(spark, folder), columns=columns, stride=stride, repeats=repeats)


def _lookup_table(spark, folder, table):
    """A pet or product lookup built from the one shard column it reads."""
    return normalise.dim_lookup(_rows(spark, folder, [normalise.lookup_source(table)], repeats=True), table)


def _distinct(spark, folder, columns):
    """Distinct shard rows (local ids) carrying only ``columns``."""
    return distinct_rows(_raw(spark, folder), columns)


def shard_scan_with_offset_job(spark, folder, stride=DEFAULT_STRIDE):
    """Every shard row with its shard number and global ids; fails if ids break the stride."""
    return (scan_with_offset(_raw(spark, folder), stride)
            .select("shard", "id", "sale_customer_id", "sale_seller_id", "sale_product_id", "source_file"))


def shard_load_audit_job(spark, folder):
    """Per shard file: rows, repeats, largest local id, stride fit, load time."""
    return raw_marts.shard_load_audit(_raw(spark, folder))


def typed_staging_load_job(spark, folder):
    """Typed staging table of all shard rows; raises when a date text does not fit."""
    return typed_staging_load(_raw(spark, folder))


def raw_rows_quarantine_job(spark, folder):
    """Split shard rows into accepted and quarantined tables; returns the classification."""
    raw = _raw(spark, folder)
    target = scratch_dir(spark, "quarantine")
    classified = materialize(raw_marts.classify_raw_rows(raw), "classified-rows")
    raw_marts.write_quarantine(classified, raw.columns, f"{target}/staging", f"{target}/quarantine")
    return raw_marts.read_quarantine(spark, f"{target}/staging", f"{target}/quarantine")


def dim_countries_job(spark, folder):
    """Country lookup from four country columns, numbered column by column."""
    return normalise.dim_countries(_rows(spark, folder, COUNTRY_SOURCES, repeats=True))


def dim_cities_job(spark, folder):
    """City lookup from store and supplier cities, numbered column by column."""
    return normalise.dim_cities(_rows(spark, folder, CITY_SOURCES, repeats=True))


def dim_stores_job(spark, folder):
    """Store dimension: each distinct seven-column store with country and city ids."""
    rows = _rows(spark, folder, [*normalise.STORE_COLUMNS, *COUNTRY_SOURCES, *CITY_SOURCES], repeats=True)
    return normalise.dim_stores(rows, normalise.dim_countries(rows), normalise.dim_cities(rows))


def dim_pet_types_job(spark, folder):
    """Pet type lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "pet_types")


def dim_pet_breeds_job(spark, folder):
    """Pet breed lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "pet_breeds")


def dim_pet_categories_job(spark, folder):
    """Pet category lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "pet_categories")


def dim_product_names_job(spark, folder):
    """Product name lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "product_names")


def dim_product_categories_job(spark, folder):
    """Product category lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "product_categories")


def dim_product_sizes_job(spark, folder):
    """Product size lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "product_sizes")


def dim_product_colors_job(spark, folder):
    """Product color lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "product_colors")


def dim_product_brands_job(spark, folder):
    """Product brand lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "product_brands")


def dim_product_materials_job(spark, folder):
    """Product material lookup, NULL a member, by first appearance."""
    return _lookup_table(spark, folder, "product_materials")


def dim_customers_job(spark, folder):
    """Customer dimension: first row per global customer id, with pet and country ids."""
    checkpoint_root(spark)
    rows = _rows(spark, folder, [*normalise.CUSTOMER_ATTRS, *COUNTRY_SOURCES], repeats=True)
    pets = normalise.all_value_lookups(rows, PET_LOOKUPS)
    return normalise.dim_customers(rows, pets["pet_types"], pets["pet_breeds"], pets["pet_categories"],
                                   normalise.dim_countries(rows))


def dim_sellers_job(spark, folder):
    """Seller dimension: first row per global seller id, with country id."""
    rows = _rows(spark, folder, [*normalise.SELLER_ATTRS, *COUNTRY_SOURCES], repeats=True)
    return normalise.dim_sellers(rows, normalise.dim_countries(rows))


def dim_suppliers_job(spark, folder):
    """Supplier table: one row per distinct shard row, numbered by row order."""
    rows = _rows(spark, folder, [*normalise.SUPPLIER_ATTRS, *COUNTRY_SOURCES, *CITY_SOURCES])
    return normalise.dim_suppliers(rows, normalise.dim_countries(rows), normalise.dim_cities(rows))


def dim_products_job(spark, folder):
    """Product dimension: first row per global product id, with six lookup ids."""
    checkpoint_root(spark)
    rows = _rows(spark, folder, normalise.PRODUCT_ATTRS, repeats=True)
    return normalise.dim_products(rows, normalise.all_value_lookups(rows, PRODUCT_LOOKUPS))


def fact_sales_extract_job(spark, folder):
    """Sales fact: one row per distinct shard row with global ids."""
    return normalise.fact_sales(_rows(spark, folder, normalise.FACT_COLUMNS))


def sales_fact_with_store_and_supplier_job(spark, folder, target=None):
    """Sales fact with a store and a supplier key; writes both tables and then the fact."""
    rows = _rows(spark, folder, [*normalise.FACT_COLUMNS, *normalise.STORE_COLUMNS, *normalise.SUPPLIER_ATTRS])
    return normalise.write_sales_with_store_and_supplier(rows, target or scratch_dir(spark, "keyed-sales"))


def snowflake_decode_consistency_job(spark, folder):
    """Per raw column, rows whose value rebuilt from the snowflake differs."""
    checkpoint_root(spark)
    rows = _rows(spark, folder, repeats=True)
    return normalise.decode_consistency(rows, normalise.build_snowflake(rows))


def customer_history_scd2_job(spark, folder):
    """Version history of each customer's attributes across their rows."""
    return normalise.customer_history_scd2(_rows(spark, folder, normalise.HISTORY_ATTRS))


def sales_by_customer_version_job(spark, folder, target=None):
    """Each sale with the customer version that applied to it; writes the customer history and the fact."""
    rows = _rows(spark, folder, [*normalise.FACT_COLUMNS, *normalise.HISTORY_ATTRS])
    sales = normalise.write_sales_by_version(rows, target or scratch_dir(spark, "versioned-sales"))
    return sales.select("id", F.col("sale_customer_id").alias("customer_id"), "version", "email", "country", "is_current", "sale_total_price")


def lookup_spelling_variants_job(spark, folder):
    """Pairs of lookup entries that may be one value, spelled with up to two typing errors or other case."""
    sources = [lookup.source for lookup in (*PET_LOOKUPS, *PRODUCT_LOOKUPS)]
    rows = _rows(spark, folder, [*COUNTRY_SOURCES, *CITY_SOURCES, *sources], repeats=True)
    return spelling.spelling_variants(spelling.lookup_entries(rows))


def supplier_top_revenue_job(spark, folder):
    """The five suppliers whose products brought the most revenue."""
    return raw_marts.supplier_top_revenue(_distinct(spark, folder, SUPPLIER_COLUMNS))


def supplier_avg_product_price_job(spark, folder):
    """Per supplier: mean product price and distinct products."""
    return raw_marts.supplier_avg_product_price(_distinct(spark, folder, SUPPLIER_COLUMNS))


def supplier_country_sales_job(spark, folder):
    """Sales, revenue and units by supplier country."""
    return raw_marts.supplier_country_sales(_distinct(spark, folder, SUPPLIER_COLUMNS))


def store_top_revenue_job(spark, folder):
    """The five real stores with the most revenue."""
    return raw_marts.store_top_revenue(_distinct(spark, folder, STORE_SALE_COLUMNS))


def store_city_country_sales_job(spark, folder):
    """Sales, revenue and stores by store country and city."""
    return raw_marts.store_city_country_sales(_distinct(spark, folder, STORE_SALE_COLUMNS))


def store_avg_sale_job(spark, folder):
    """Per real store: sales and mean sale amount."""
    return raw_marts.store_avg_sale(_distinct(spark, folder, STORE_SALE_COLUMNS))


def pet_category_revenue_job(spark, folder):
    """Per pet category: sales, revenue and distinct buyers."""
    return raw_marts.pet_category_revenue(_rows(spark, folder, ["pet_category", "sale_total_price"]))


def late_sales_by_delay_job(spark, folder):
    """Sales and revenue by days between sale and file load."""
    return raw_marts.late_sales_by_delay(_distinct(spark, folder, ["sale_date", "loaded_at", "sale_total_price"]))


def repeat_customer_attribute_conflicts_job(spark, folder):
    """Customers whose rows disagree on their attributes."""
    return raw_marts.repeat_customer_attribute_conflicts(_rows(spark, folder, CUSTOMER_IDENTITY_COLUMNS))


def raw_valid_sales_job(spark, folder):
    """The marts' input projected straight from shard rows."""
    return raw_marts.raw_valid_sales(_rows(spark, folder, raw_marts.RAW_VALID_COLUMNS))


def raw_product_sales_job(spark, folder):
    """The product mart computed from shard rows."""
    return raw_marts.raw_product_sales(raw_valid_sales_job(spark, folder))


# --------------------------------------------------------------- analytics

def approx_distinct_customers_by_country_job(spark, folder):
    """Estimated distinct buyers per customer country."""
    return analytics.approx_distinct_customers_by_country(_valid(spark, folder))


def approx_sale_amount_quantiles_job(spark, folder):
    """Approximate median, 90th and 99th percentile of sale amount per category."""
    return analytics.approx_sale_amount_quantiles(_valid(spark, folder))


def approx_top_products_job(spark, folder):
    """Products holding at least one percent of valid sales, with approximate counts."""
    return analytics.approx_top_products(_valid(spark, folder))


def customer_identity_clusters_job(spark, folder):
    """Global customers of the same person, linked by email or name and postcode."""
    checkpoint_root(spark)
    return analytics.customer_identity_clusters(_rows(spark, folder, CUSTOMER_IDENTITY_COLUMNS))


def unified_customers_job(spark, folder, target=None):
    """One record per real person with all purchases; writes the persons and the way from customer ids to them."""
    columns = [*CUSTOMER_IDENTITY_COLUMNS, "seller_country", "sale_date", "sale_total_price", "loaded_at"]
    rows = materialize(_rows(spark, folder, columns, repeats=True), "shard-rows")
    return persons.write_persons(rows, target or scratch_dir(spark, "persons"))


def customer_segments_job(spark, folder):
    """Recency, frequency and spend scores with a marketing segment per buyer."""
    return analytics.customer_segments(_valid(spark, folder))


def monthly_revenue_forecast_job(spark, folder):
    """Next twelve months of revenue from trend and monthly seasonality."""
    return analytics.monthly_revenue_forecast(time_analysis_job(spark, folder))


def products_bought_together_job(spark, folder):
    """Pairs of products that customers buy on the same day, with their lift."""
    return buying.products_bought_together(_valid(spark, folder))


def customer_cohort_retention_job(spark, folder):
    """Per month of first purchase: who still buys in each later month, and how much."""
    return buying.customer_cohort_retention(_valid(spark, folder))


def product_abc_classes_job(spark, folder):
    """Products ranked by revenue and classed A, B or C by running share."""
    return buying.product_abc_classes(_valid(spark, folder))


def stock_outlook_job(spark, folder):
    """Per product: how long its stock lasts, and what will be left when it expires."""
    return stock.stock_outlook(warehouse(spark, folder).products, _valid(spark, folder))


# --------------------------------------------------------- whole pipelines
#
# ``target`` is the lasting place to publish to; each run replaces what is
# current there.  Without it, a job publishes to a new folder below the
# checkpoint folder.

def build_and_publish_marts_job(spark, folder, target=None):
    """Build all sixteen marts and publish them to ``target``; returns status."""
    return publish.build_and_publish(spark, _valid(spark, folder), target or scratch_dir(spark, "marts"))


def publish_with_observed_checks_job(spark, folder, target=None):
    """Publish each mart whose rows pass their checks while they are written; the others keep their earlier copy."""
    valid = materialize(_valid(spark, folder), "valid-sales")
    with publish.marts_over_cached_base(publish.build_base_marts(valid)) as built:
        return publish.publish_checked(spark, built, target or scratch_dir(spark, "marts"))


def mart_table_stats_job(spark, folder, target=None):
    """Publish the marts, then list each published mart with rows and stored size."""
    target = target or scratch_dir(spark, "marts")
    publish.build_and_publish(spark, _valid(spark, folder), target)
    return publish.mart_table_stats(spark, target)


def reports_from_published_marts_job(spark, folder, target=None):
    """Publish the marts, then print all reports and table sizes from the published marts alone."""
    target = target or scratch_dir(spark, "marts")
    publish.build_and_publish(spark, _valid(spark, folder), target)
    return published_reports(spark, target)


def published_reports(spark, target):
    """Print the reports and table sizes of the marts published under ``target``; returns the reports' cells."""
    cells = reports.print_reports(publish.read_all_published(spark, target))
    print("\nPublished tables")
    for row in publish.mart_table_stats(spark, target).collect():
        print(f"  {row['table']}: {row['size']}, {row['rows']} rows")
    return spark.createDataFrame(cells, reports.REPORT_CELLS)


def shards_to_published_marts_job(spark, folder, target=None):
    """From shard rows to published marts: write the snowflake, build every mart from it, publish.

    Returns one row per table written, with its rows and, where it has one,
    its revenue.
    """
    target = target or scratch_dir(spark, "marts")
    snowflake = scratch_dir(spark, "snowflake")
    written = normalise.write_snowflake(_rows(spark, folder, repeats=True), snowflake)
    built = snowflake_warehouse(spark, snowflake)
    status = publish.build_and_publish(spark, enriched.valid_sales(built), target)
    published = publish.read_all_published(spark, target)
    totals = [("snowflake", "sales", built.sales, "sale_total_price")]
    totals += [("mart", mart, published[mart], column) for mart, column in quality.REVENUE_COLUMNS.items()
               if mart in published]
    revenue = reduce(DataFrame.unionByName, [
        table.agg(exact_total(column).alias("revenue")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("table"), "revenue")
        for stage, name, table, column in totals])
    tables = (written.select(F.lit("snowflake").alias("stage"), "table", F.lit("written").alias("status"),
                             F.col("rows").alias("row_count"))
              .unionByName(status.select(F.lit("mart").alias("stage"), F.col("mart").alias("table"),
                                         "status", "row_count")))
    return tables.join(revenue, ["stage", "table"], "left")


def recover_sale_dates_job(spark, folder, target=None):
    """Sales without a readable date and the day recovered for each; writes the repaired fact.

    The repaired fact becomes ``wh_sales.parquet`` in ``target``, which must
    not hold one yet.
    """
    sales = warehouse(spark, folder).sales
    target = target or scratch_dir(spark, "repaired")
    date_repair.repaired_sales(sales).write.mode("errorifexists").parquet(table_path(target, "wh_sales"))
    return date_repair.unparsed_sales(sales)


def normalise_shards_to_snowflake_job(spark, folder):
    """Normalise the shard rows into the seventeen tables, written parents first."""
    target = scratch_dir(spark, "snowflake")
    return normalise.write_snowflake(_rows(spark, folder, repeats=True), target)


def fact_sales_upsert_job(spark, folder, target=None):
    """Merge the fact built from the shards into the warehouse fact by sale id.

    The merged fact becomes the current version of ``wh_sales`` under ``target``.
    """
    sales, rows = warehouse(spark, folder).sales, _rows(spark, folder, normalise.FACT_COLUMNS, repeats=True)
    parts = partitions_for(spark, sales.count() + rows.count())
    # Dealt by id once, both sides drop their repeats and meet without another shuffle.
    current = sales.select(
        "id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
        money_double("sale_total_price").alias("sale_total_price")).repartition(parts, "id").distinct()
    source = normalise.fact_sales(distinct_rows(rows.repartition(parts, "id"), normalise.FACT_COLUMNS)).withColumn(
        "sale_total_price", F.col("sale_total_price").cast("double"))
    merged = shard_stream.upsert_by_key(current, source, "id")
    return publish.replace_table(merged, target or scratch_dir(spark, "sales-merged"), "wh_sales", ("id",), parts)


def merge_shards_into_warehouse_job(spark, folder, target=None, current=None):
    """Merge the shards into the whole warehouse, lookups included; returns what each table gained.

    ``current`` is the warehouse to continue, by default the one in ``folder``;
    pass :func:`plans.merge.merged_warehouse` to merge a further delivery.
    """
    return merge.merge_shards(_rows(spark, folder, repeats=True), current or warehouse(spark, folder),
                              target or scratch_dir(spark, "merged-warehouse"))


def warehouse_repair_job(spark, folder, target=None):
    """Write the warehouse with one row per key and a placeholder for every missing parent; returns the counts per table."""
    return repair.repair_warehouse(warehouse(spark, folder), target or scratch_dir(spark, "repaired-warehouse"))


def refreshed_marts_job(spark, folder, target=None, merged=None):
    """Publish the marts, merge the shards into the warehouse, and recompute only the mart rows that they affect.

    Returns the rows added, removed and changed per mart.  The merged warehouse is left under ``merged``.
    """
    before = warehouse(spark, folder)
    target, merged = target or scratch_dir(spark, "marts"), merged or scratch_dir(spark, "merged-warehouse")
    publish.build_and_publish(spark, enriched.valid_sales(before), target)
    merge.merge_shards(_rows(spark, folder, repeats=True), before, merged)
    return refresh.refresh_marts(before, merge.merged_warehouse(spark, merged), target)


def incremental_shard_ingest_job(spark, folder):
    """Load every shard file into the fact once, in load order, with a load log."""
    base = scratch_dir(spark, "incremental")
    shard_stream.incremental_ingest(spark, _raw(spark, folder), f"{base}/sales", f"{base}/load_log",
                                    run_id="initial")
    return shard_stream.read_ingested_fact(spark, f"{base}/sales", f"{base}/load_log")

"""The marts' shared input: warehouse sales joined to every dimension.

``enriched_sales`` decodes each sale's product (through its six attribute
lookups), customer, seller and both countries, and parses the sale date.
``valid_sales`` keeps the sales dated strictly between 1900 and 2100 and is
the input of every mart.

Plan shape: each fact and dimension is de-duplicated on its key first (the
export repeats rows), and the fixed-size lookups are broadcast.  The fact
meets product, customer and seller through ``operators.joins``, which
spreads keys holding a large share of the sales (one seller can hold a tenth)
by salt.  Prices are returned as stored; the marts round each one to cents as
they sum it.  The date filter of
``valid_sales`` only reads ``sale_date`` so Catalyst runs it on the fact
before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import in_valid_year_range, iso_date, month_or_default, year_or_default
from ..functions.measures import money_sum, rating_double
from ..model import PRODUCT_LOOKUPS, product_lookup_table
from ..operators import joins
from ..operators.joins import hot_keys, split_hot_join
from ..sources.tables import Warehouse

ENRICHED_COLUMNS = (
    "sale_id", "id", "name", "category", "brand", "rating", "reviews",
    "customer_id", "customer_first_name", "customer_last_name", "customer_country",
    "seller_id", "seller_country", "sale_quantity", "sale_total_price",
    "parsed_date", "year", "month",
)

# Lookups whose decoded value the marts use; the rest only have to exist.
_DECODED = {"product_names", "product_categories", "product_brands"}


def country_lookup(wh: Warehouse) -> DataFrame:
    """``country_id -> country``; one text per id (fixed-size lookup)."""
    return (wh.countries.where(F.col("country_id").isNotNull())
            .groupBy("country_id").agg(F.min("country").alias("country")))


def _once(rows: DataFrame, repeats: bool) -> DataFrame:
    """``rows`` without repeats; with ``repeats`` as they are, for callers that group whole rows anyway."""
    return rows if repeats else rows.distinct()


def decoded_products(wh: Warehouse, repeats: bool = False) -> DataFrame:
    """Products whose six lookup ids all resolve, with name, category and brand.

    Names and brands grow with the catalogue, so Spark chooses by their size whether to broadcast a lookup.
    Lookups whose value is unused become semi-joins (existence only).
    """
    # Rows with equal ids are exact copies, so a distinct over the projected
    # columns de-duplicates by key with a hash aggregate.
    products = _once(wh.products.select("id", "rating", "reviews", *[lk.key for lk in PRODUCT_LOOKUPS]), repeats)
    for lk in PRODUCT_LOOKUPS:
        table = wh.table(product_lookup_table(lk)).where(F.col(lk.key).isNotNull())
        if lk.table in _DECODED:
            products = products.join(table.select(lk.key, lk.value), lk.key, "inner")
        else:
            products = products.join(table.select(lk.key), lk.key, "left_semi")
    return products.select("id", "name", "category", "brand",
                           rating_double("rating").alias("rating"), "reviews")


def dated_sales(wh: Warehouse, repeats: bool = False) -> DataFrame:
    """Distinct sales (one row per id, unless ``repeats``) with the parsed date and its year and month."""
    sales = _once(wh.sales.select("id", "sale_date", "sale_customer_id", "sale_seller_id",
                                  "sale_product_id", "sale_quantity", "sale_total_price"), repeats)
    parsed = iso_date("sale_date")
    return sales.select(
        F.col("id").alias("sale_id"), "sale_customer_id", "sale_seller_id", "sale_product_id",
        "sale_quantity", F.col("sale_total_price").cast("double").alias("sale_total_price"),
        parsed.alias("parsed_date"),
        year_or_default(parsed).alias("year"), month_or_default(parsed).alias("month"),
    )


def dated_in_range(wh: Warehouse, repeats: bool = False) -> DataFrame:
    """Distinct sales dated strictly between 1900 and 2100."""
    return dated_sales(wh, repeats).where(in_valid_year_range(F.col("year")))


def decoded_customers(wh: Warehouse, repeats: bool = False) -> DataFrame:
    """Customers whose country resolves, with their name and country."""
    customers = _once(wh.customers.select(F.col("id").alias("customer_id"), F.col("first_name").alias("customer_first_name"),
                                          F.col("last_name").alias("customer_last_name"), "country_id"), repeats)
    # fixed size: customers and sellers share one broadcast, before they meet the fact
    return (customers.join(F.broadcast(country_lookup(wh)), "country_id")
            .select("customer_id", "customer_first_name", "customer_last_name", F.col("country").alias("customer_country")))


def decoded_sellers(wh: Warehouse, repeats: bool = False) -> DataFrame:
    """Sellers whose country resolves, with that country."""
    sellers = _once(wh.sellers.select(F.col("id").alias("seller_id"), "country_id"), repeats)
    return (sellers.join(F.broadcast(country_lookup(wh)), "country_id")
            .select("seller_id", F.col("country").alias("seller_country")))


def join_dimensions(sales: DataFrame, wh: Warehouse) -> DataFrame:
    """Dated sales whose product, customer and seller resolve, with their attributes."""
    keys = ["sale_product_id", "sale_customer_id", "sale_seller_id"]
    hot = hot_keys(wh.sales.select(*keys), keys, min_rows=joins.HOT_KEY_ROWS)
    joined = split_hot_join(sales, decoded_products(wh), "sale_product_id", "id", hot["sale_product_id"])
    joined = split_hot_join(joined, decoded_customers(wh), "sale_customer_id", "customer_id", hot["sale_customer_id"])
    joined = split_hot_join(joined, decoded_sellers(wh), "sale_seller_id", "seller_id", hot["sale_seller_id"])
    return joined.select(*ENRICHED_COLUMNS)


def enriched_sales(wh: Warehouse) -> DataFrame:
    """Every sale whose product, customer, seller and both countries resolve."""
    return join_dimensions(dated_sales(wh), wh)


def valid_sales(wh: Warehouse) -> DataFrame:
    """Enriched sales dated strictly between 1900 and 2100 (the marts' input)."""
    return join_dimensions(dated_in_range(wh), wh)


REJECTION_REASONS = ("no_product", "no_customer", "no_seller", "no_customer_country",
                     "no_seller_country", "bad_date", "out_of_range", "valid")


def sales_rejection_summary(wh: Warehouse) -> DataFrame:
    """Count distinct sales by the first reason that keeps them out of the marts.

    Every sale is kept (left joins with presence flags) so the counts add up
    to the number of distinct sale ids and 'valid' equals ``valid_sales``.
    """
    sales = dated_sales(wh)
    countries = country_lookup(wh).select("country_id", F.lit(True).alias("_country_ok"))
    products = decoded_products(wh).select(F.col("id").alias("sale_product_id"),
                                           F.lit(True).alias("_product_ok"))
    customers = (wh.customers.select(F.col("id").alias("sale_customer_id"),
                                     F.col("country_id").alias("_customer_country_id"))
                 .distinct()
                 .join(F.broadcast(countries.withColumnRenamed("country_id", "_customer_country_id")
                                   .withColumnRenamed("_country_ok", "_customer_country_ok")),
                       "_customer_country_id", "left")
                 .select("sale_customer_id", F.lit(True).alias("_customer_ok"), "_customer_country_ok"))
    sellers = (wh.sellers.select(F.col("id").alias("sale_seller_id"),
                                 F.col("country_id").alias("_seller_country_id"))
               .distinct()
               .join(F.broadcast(countries.withColumnRenamed("country_id", "_seller_country_id")
                                 .withColumnRenamed("_country_ok", "_seller_country_ok")),
                     "_seller_country_id", "left")
               .select("sale_seller_id", F.lit(True).alias("_seller_ok"), "_seller_country_ok"))
    keys = ["sale_product_id", "sale_customer_id", "sale_seller_id"]
    hot = hot_keys(wh.sales.select(*keys), keys, min_rows=joins.HOT_KEY_ROWS)
    products = products.withColumnRenamed("sale_product_id", "_pid")
    customers = customers.withColumnRenamed("sale_customer_id", "_cid")
    sellers = sellers.withColumnRenamed("sale_seller_id", "_sid")
    flagged = split_hot_join(sales, products, "sale_product_id", "_pid", hot["sale_product_id"], "left")
    flagged = split_hot_join(flagged, customers, "sale_customer_id", "_cid", hot["sale_customer_id"], "left")
    flagged = split_hot_join(flagged, sellers, "sale_seller_id", "_sid", hot["sale_seller_id"], "left")
    reason = (F.when(F.col("_product_ok").isNull(), "no_product")
              .when(F.col("_customer_ok").isNull(), "no_customer")
              .when(F.col("_seller_ok").isNull(), "no_seller")
              .when(F.col("_customer_country_ok").isNull(), "no_customer_country")
              .when(F.col("_seller_country_ok").isNull(), "no_seller_country")
              .when(F.col("parsed_date").isNull(), "bad_date")
              .when(~in_valid_year_range(F.col("year")), "out_of_range")
              .otherwise("valid"))
    return (flagged.groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("sales"), money_sum("sale_total_price").alias("lost_revenue")))


# Reference SQL (DuckDB) for the enriched sales; views carry the table names.
ENRICHED_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM wh_sales),
p AS (SELECT DISTINCT * FROM wh_products),
c AS (SELECT DISTINCT * FROM wh_customers),
se AS (SELECT DISTINCT * FROM wh_sellers),
co AS (SELECT country_id, min(country) AS country FROM wh_countries GROUP BY country_id),
d AS (
  SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM s)
SELECT d.id AS sale_id, p.id, pn.name, pc.category, pb.brand,
       CAST(CAST(p.rating AS DECIMAL(3,1)) AS DOUBLE) AS rating, p.reviews,
       c.id AS customer_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       cc.country AS customer_country, se.id AS seller_id, sc.country AS seller_country,
       d.sale_quantity, CAST(d.sale_total_price AS DOUBLE) AS sale_total_price,
       d.parsed_date,
       CAST(coalesce(year(d.parsed_date), 1900) AS INTEGER) AS year,
       CAST(coalesce(month(d.parsed_date), 1) AS INTEGER) AS month
FROM d
JOIN p ON d.sale_product_id = p.id
JOIN wh_product_names pn ON p.product_name_id = pn.product_name_id
JOIN wh_product_categories pc ON p.product_category_id = pc.product_category_id
JOIN wh_product_sizes ps ON p.product_size_id = ps.product_size_id
JOIN wh_product_colors pco ON p.product_color_id = pco.product_color_id
JOIN wh_product_brands pb ON p.product_brand_id = pb.product_brand_id
JOIN wh_product_materials pm ON p.product_material_id = pm.product_material_id
JOIN c ON d.sale_customer_id = c.id
JOIN se ON d.sale_seller_id = se.id
JOIN co cc ON c.country_id = cc.country_id
JOIN co sc ON se.country_id = sc.country_id
"""

VALID_SALES_SQL = f"SELECT * FROM ({ENRICHED_SALES_SQL}) e WHERE year > 1900 AND year < 2100"


def with_valid_sales(select_sql: str) -> str:
    """Wrap a query over ``valid_sales`` with the reference definition of it."""
    return f"WITH valid_sales AS ({VALID_SALES_SQL})\n{select_sql}"


SALES_REJECTION_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM wh_sales),
co AS (SELECT DISTINCT country_id FROM wh_countries WHERE country_id IS NOT NULL),
p AS (
  SELECT DISTINCT p.id FROM wh_products p
  JOIN wh_product_names USING (product_name_id) JOIN wh_product_categories USING (product_category_id)
  JOIN wh_product_sizes USING (product_size_id) JOIN wh_product_colors USING (product_color_id)
  JOIN wh_product_brands USING (product_brand_id) JOIN wh_product_materials USING (product_material_id)),
c AS (SELECT DISTINCT id, country_id IN (SELECT country_id FROM co) AS country_ok FROM wh_customers),
se AS (SELECT DISTINCT id, country_id IN (SELECT country_id FROM co) AS country_ok FROM wh_sellers),
d AS (
  SELECT s.*, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM s),
r AS (
  SELECT d.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM p WHERE p.id = d.sale_product_id) THEN 'no_product'
    WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.id = d.sale_customer_id) THEN 'no_customer'
    WHEN NOT EXISTS (SELECT 1 FROM se WHERE se.id = d.sale_seller_id) THEN 'no_seller'
    WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.id = d.sale_customer_id AND c.country_ok) THEN 'no_customer_country'
    WHEN NOT EXISTS (SELECT 1 FROM se WHERE se.id = d.sale_seller_id AND se.country_ok) THEN 'no_seller_country'
    WHEN parsed_date IS NULL THEN 'bad_date'
    WHEN year(parsed_date) <= 1900 OR year(parsed_date) >= 2100 THEN 'out_of_range'
    ELSE 'valid' END AS reason
  FROM d)
SELECT reason, count(*) AS sales,
       CAST(sum(CAST(sale_total_price AS DECIMAL(18,2))) AS DOUBLE) AS lost_revenue
FROM r GROUP BY reason
"""

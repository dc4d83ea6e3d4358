"""Short reports read off the marts, rounded for people to read.

Rounding is half-to-even on the decimal value of each double
(``functions.measures.round_half_even``).  Every report is a top-k over a
small mart, planned as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import round_half_even
from .marts import (_CUSTOMER_SALES_SELECT, _PRODUCT_QUALITY_SELECT, _PRODUCT_SALES_SELECT,
                    _STORE_PERFORMANCE_SELECT, _TIME_ANALYSIS_SELECT, _over)


def report_top_products(top_products_df: DataFrame) -> DataFrame:
    """Among the ten best sellers by units, the five with the highest revenue."""
    return (top_products_df.orderBy(F.desc_nulls_last("total_revenue"), F.asc("id")).limit(5)
            .select("name", "category", "total_quantity_sold",
                    round_half_even("total_revenue", 2).alias("revenue"),
                    round_half_even("avg_rating", 2).alias("rating")))


def report_top_categories(category_revenue_df: DataFrame) -> DataFrame:
    rounded = category_revenue_df.select(
        "category", round_half_even("category_revenue", 2).alias("revenue"),
        round_half_even("category_avg_rating", 2).alias("avg_rating"))
    return rounded.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("category")).limit(5)


def report_top_customers(top_customers_df: DataFrame) -> DataFrame:
    rounded = top_customers_df.select(
        "customer_id", "customer_first_name", "customer_last_name",
        round_half_even("total_spent", 2).alias("total_spent"),
        F.col("purchase_count").alias("total_orders"))
    return (rounded.orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id")).limit(5)
            .drop("customer_id"))


def report_top_countries(store_geo_df: DataFrame) -> DataFrame:
    rounded = store_geo_df.select(
        "country", round_half_even("location_revenue", 2).alias("revenue"),
        F.col("location_orders").alias("total_orders"))
    return rounded.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("country")).limit(5)


def report_recent_months(time_analysis_df: DataFrame) -> DataFrame:
    return (time_analysis_df.orderBy(F.desc("year"), F.desc("month")).limit(5)
            .select("year", "month", round_half_even("monthly_revenue", 2).alias("revenue"),
                    F.col("order_count").alias("total_orders")))


def report_correlation(correlation_df: DataFrame) -> DataFrame:
    return correlation_df.select(
        F.coalesce(round_half_even("rating_sales_correlation", 3), F.lit(0.0)).alias("correlation"))


# Each report with its title, the mart it reads and the function that makes it.
REPORTS = {
    "report_top_products": ("Best-selling products", "top_products", report_top_products),
    "report_top_categories": ("Categories by revenue", "category_revenue", report_top_categories),
    "report_top_customers": ("Customers by spending", "top_customers", report_top_customers),
    "report_top_countries": ("Seller countries by revenue", "store_geo_distribution", report_top_countries),
    "report_recent_months": ("Latest months", "time_analysis", report_recent_months),
    "report_correlation": ("Product rating against units sold", "rating_sales_correlation", report_correlation),
}
REPORT_CELLS = "report string, position int, field string, text string, number double"


def print_reports(published: dict[str, DataFrame]) -> list[tuple]:
    """Print every report whose mart is published; return its cells as ``REPORT_CELLS`` rows.

    A report has at most five lines, so each is fetched whole.
    """
    cells = []
    for name, (title, mart, report) in REPORTS.items():
        if mart not in published:
            continue
        lines = report(published[mart]).collect()
        print(f"\n{title}")
        for position, line in enumerate(lines, start=1):
            print("  " + ", ".join(f"{field}: {value}" for field, value in line.asDict().items()))
            for field, value in line.asDict().items():
                text = value if isinstance(value, str) else None
                number = None if value is None or text is not None else float(value)
                cells.append((name, position, field, text, number))
    return cells


# ------------------------------------------------- reference SQL (DuckDB)

def _round2(expr: str) -> str:
    return f"CAST(round_even(CAST({expr} AS DECIMAL(38,9)), 2) AS DOUBLE)"


REPORT_TOP_PRODUCTS_SQL = _over("product_sales", _PRODUCT_SALES_SELECT, f"""
, top_products AS (SELECT * FROM product_sales ORDER BY total_quantity_sold DESC NULLS LAST, id LIMIT 10)
SELECT name, category, total_quantity_sold, {_round2('total_revenue')} AS revenue,
       {_round2('avg_rating')} AS rating
FROM top_products ORDER BY total_revenue DESC NULLS LAST, id LIMIT 5""")

REPORT_TOP_CATEGORIES_SQL = _over("product_sales", _PRODUCT_SALES_SELECT, f"""
, category_revenue AS (
  SELECT category, CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS category_revenue,
         CAST(sum(CAST(avg_rating AS DECIMAL(38,10))) AS DOUBLE) / nullif(count(avg_rating), 0)
           AS category_avg_rating
  FROM product_sales GROUP BY category)
SELECT category, {_round2('category_revenue')} AS revenue, {_round2('category_avg_rating')} AS avg_rating
FROM category_revenue ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST LIMIT 5""")

REPORT_TOP_CUSTOMERS_SQL = _over("customer_sales", _CUSTOMER_SALES_SELECT, f"""
, top_customers AS (SELECT * FROM customer_sales ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10)
SELECT customer_first_name, customer_last_name, total_spent, total_orders FROM (
  SELECT customer_id, customer_first_name, customer_last_name, {_round2('total_spent')} AS total_spent,
         purchase_count AS total_orders
  FROM top_customers ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 5)""")

REPORT_TOP_COUNTRIES_SQL = _over("store_performance", _STORE_PERFORMANCE_SELECT, f"""
, store_geo_distribution AS (
  SELECT country, CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS location_revenue,
         CAST(sum(order_count) AS BIGINT) AS location_orders
  FROM store_performance GROUP BY country)
SELECT country, {_round2('location_revenue')} AS revenue, location_orders AS total_orders
FROM store_geo_distribution ORDER BY revenue DESC NULLS LAST, country ASC NULLS FIRST LIMIT 5""")

REPORT_RECENT_MONTHS_SQL = _over("time_analysis", _TIME_ANALYSIS_SELECT, f"""
SELECT year, month, {_round2('monthly_revenue')} AS revenue, order_count AS total_orders
FROM time_analysis ORDER BY year DESC, month DESC LIMIT 5""")


REPORT_CORRELATION_SQL = _over("product_quality", _PRODUCT_QUALITY_SELECT, """
, m AS (
  SELECT count(*) AS n, coalesce(sum(x), 0) AS sx, coalesce(sum(y), 0) AS sy,
         coalesce(sum(x * x), 0) AS sxx, coalesce(sum(y * y), 0) AS syy, coalesce(sum(x * y), 0) AS sxy
  FROM (SELECT CAST(CAST(rating AS DECIMAL(3,1)) * 10 AS HUGEINT) AS x,
               CAST(total_quantity_sold AS HUGEINT) AS y
        FROM product_quality WHERE rating IS NOT NULL AND total_quantity_sold IS NOT NULL)),
c AS (SELECT n, n * sxx - sx * sx AS cxx, n * syy - sy * sy AS cyy, n * sxy - sx * sy AS cxy FROM m),
r AS (SELECT CASE WHEN n >= 2 AND cxx > 0 AND cyy > 0
            THEN least(greatest(CAST(cxy AS DOUBLE) / sqrt(CAST(cxx AS DOUBLE) * CAST(cyy AS DOUBLE)), -1.0), 1.0)
            ELSE 0.0 END AS rating_sales_correlation FROM c)
SELECT CAST(round_even(CAST(rating_sales_correlation AS DECIMAL(38,9)), 3) AS DOUBLE) AS correlation FROM r""")

"""The sixteen published marts and further analyses over valid sales.

Five base aggregates read ``valid_sales`` directly (per product, customer,
month, seller, and product with its rating); the other marts re-aggregate or
rank those, so they work on data already reduced by a grouped aggregate.
An entity's attributes are constant per key, so they are grouping keys
rather than ``first``-style aggregates: that keeps every aggregate a hash
aggregate with fixed-width buffers.
Every grouped aggregate is partial-then-final in Spark, so a hot key (one
seller with a tenth of all sales) is combined map-side before the shuffle.
Money is summed as exact decimals (see ``functions.measures``).

Each mart has reference SQL (DuckDB) beside it, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import (RATING, exact_mean, exact_total, guarded_ratio, money_mean,
                                  money_sum, percent_change)
from ..functions.stats import integer_moments, pearson
from ..operators.topk import top_k, top_k_per_group
from .enriched import VALID_SALES_SQL, with_valid_sales

# ---------------------------------------------------------------- base marts


def product_sales(valid: DataFrame) -> DataFrame:
    """Per product: revenue, units, mean rating, review count summed per sale."""
    return valid.groupBy("id", "name", "category", "brand").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("total_quantity_sold"),
        F.try_divide(F.sum(F.col("rating").cast(RATING)).cast("double"),
                     F.count("rating")).alias("avg_rating"),
        F.sum("reviews").cast("bigint").alias("total_reviews"),
    )


def customer_sales(valid: DataFrame) -> DataFrame:
    """Per buying customer with their country: spend, purchases, mean order."""
    return valid.groupBy("customer_id", "customer_first_name", "customer_last_name",
                         F.col("customer_country").alias("country")).agg(
        money_sum("sale_total_price").alias("total_spent"),
        F.count(F.lit(1)).alias("purchase_count"),
        money_mean("sale_total_price").alias("avg_order_value"),
    )


def time_analysis(valid: DataFrame) -> DataFrame:
    """Per calendar month with sales: revenue, orders, mean order value."""
    return valid.groupBy("year", "month").agg(
        money_sum("sale_total_price").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        money_mean("sale_total_price").alias("avg_order_value"),
    )


def store_performance(valid: DataFrame) -> DataFrame:
    """Per seller (the fact has no store) with the seller's country."""
    return valid.groupBy("seller_id", F.col("seller_country").alias("country")).agg(
        money_sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        money_mean("sale_total_price").alias("avg_order_value"),
    )


def product_quality(valid: DataFrame) -> DataFrame:
    """Per product with its own rating and reviews: revenue, units, revenue per rating."""
    agg = valid.groupBy("id", "name", "category", "rating", "reviews").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("total_quantity_sold"),
    )
    return agg.withColumn("revenue_per_rating", guarded_ratio("total_revenue", "rating"))


# ------------------------------------------------------------ derived marts


def top_products(product_sales_df: DataFrame) -> DataFrame:
    """Ten products with the most units sold."""
    return top_k(product_sales_df, [F.desc_nulls_last("total_quantity_sold"), F.asc("id")], 10)


def category_revenue(product_sales_df: DataFrame) -> DataFrame:
    """Per category: revenue and the unweighted mean of product ratings."""
    return product_sales_df.groupBy("category").agg(
        exact_total("total_revenue").alias("category_revenue"),
        exact_mean("avg_rating").alias("category_avg_rating"),
    )


def top_customers(customer_sales_df: DataFrame) -> DataFrame:
    return top_k(customer_sales_df, [F.desc_nulls_last("total_spent"), F.asc("customer_id")], 10)


def customer_country_distribution(customer_sales_df: DataFrame) -> DataFrame:
    return customer_sales_df.groupBy("country").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_total("total_spent").alias("country_revenue"),
    )


def yoy_analysis(time_analysis_df: DataFrame) -> DataFrame:
    """Monthly revenue beside the same month of the latest earlier year with data.

    The window is partitioned by month over an aggregate of at most one row
    per calendar month, so it is small by construction.
    """
    by_month = Window.partitionBy("month").orderBy("year")
    return (time_analysis_df
            .withColumn("prev_year_revenue", F.lag("monthly_revenue").over(by_month))
            .withColumn("yoy_growth", percent_change("monthly_revenue", "prev_year_revenue")))


def top_stores(store_performance_df: DataFrame) -> DataFrame:
    return top_k(store_performance_df, [F.desc_nulls_last("total_revenue"), F.asc("seller_id")], 5)


def store_geo_distribution(store_performance_df: DataFrame) -> DataFrame:
    return store_performance_df.groupBy("country").agg(
        exact_total("total_revenue").alias("location_revenue"),
        F.sum("order_count").cast("bigint").alias("location_orders"),
    )


def top_rated_products(product_quality_df: DataFrame) -> DataFrame:
    return top_k(product_quality_df, [F.desc_nulls_last("rating"), F.asc("id")], 10)


def lowest_rated_products(product_quality_df: DataFrame) -> DataFrame:
    return top_k(product_quality_df, [F.asc_nulls_first("rating"), F.asc("id")], 10)


def most_reviewed_products(product_quality_df: DataFrame) -> DataFrame:
    return top_k(product_quality_df, [F.desc_nulls_last("reviews"), F.asc("id")], 10)


def rating_sales_correlation(product_quality_df: DataFrame) -> DataFrame:
    """Pearson r of rating and units across products; 0.0 when undefined."""
    pairs = product_quality_df.select(
        (F.col("rating").cast(RATING) * 10).cast("bigint").alias("x"),
        F.col("total_quantity_sold").alias("y"))
    moments = integer_moments(pairs, "x", "y")
    return moments.select(pearson(moments, 0.0).alias("rating_sales_correlation"))


def rating_quantity_regression(product_quality_df: DataFrame) -> DataFrame:
    """OLS line ``units = intercept + slope * rating`` with r squared."""
    pairs = product_quality_df.select(
        (F.col("rating").cast(RATING) * 10).cast("bigint").alias("x"),
        F.col("total_quantity_sold").alias("y"))
    m = integer_moments(pairs, "x", "y")
    n = F.col("n")
    wide = "decimal(38,0)"
    cxx = (n.cast(wide) * F.col("sxx") - F.col("sx") * F.col("sx")).cast(wide)
    cyy = (n.cast(wide) * F.col("syy") - F.col("sy") * F.col("sy")).cast(wide)
    cxy = (n.cast(wide) * F.col("sxy") - F.col("sx") * F.col("sy")).cast(wide)
    defined = (n >= 2) & (cxx > 0)
    slope_x10 = cxy.cast("double") / cxx.cast("double")
    slope = F.when(defined, slope_x10 * 10.0)
    intercept = F.when(defined, (F.col("sy").cast("double") - slope_x10 * F.col("sx").cast("double"))
                       / n.cast("double"))
    r2 = F.when(defined & (cyy > 0),
                (cxy.cast("double") * cxy.cast("double")) / (cxx.cast("double") * cyy.cast("double")))
    return m.select(n.cast("bigint").alias("n"), slope.alias("slope"),
                    intercept.alias("intercept"), r2.alias("r2"))


# ------------------------------------------------------ further analyses


def yearly_revenue_trend(valid: DataFrame) -> DataFrame:
    """Per year: revenue, orders and growth over the latest earlier year with sales.

    At most one row per year in 1901..2099 reaches the un-partitioned window.
    """
    yearly = valid.groupBy("year").agg(money_sum("sale_total_price").alias("revenue"),
                                       F.count(F.lit(1)).alias("orders"))
    w = Window.orderBy("year")
    return (yearly.withColumn("prev_revenue", F.lag("revenue").over(w))
            .withColumn("growth_pct", percent_change("revenue", "prev_revenue")))


def monthly_category_revenue(valid: DataFrame) -> DataFrame:
    return valid.groupBy("year", "month", "category").agg(
        money_sum("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    )


def category_yoy_growth(valid: DataFrame) -> DataFrame:
    yearly = valid.groupBy("category", "year").agg(money_sum("sale_total_price").alias("revenue"))
    w = Window.partitionBy("category").orderBy("year")
    return (yearly.withColumn("prev_revenue", F.lag("revenue").over(w))
            .withColumn("growth_pct", percent_change("revenue", "prev_revenue")))


def brand_revenue(product_sales_df: DataFrame) -> DataFrame:
    return product_sales_df.groupBy("brand").agg(
        exact_total("total_revenue").alias("revenue"),
        F.sum("total_quantity_sold").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("products"),
    )


def country_pair_revenue(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("customer_country", "seller_country")
            .agg(F.count(F.lit(1)).alias("sales"), money_sum("sale_total_price").alias("revenue"))
            .withColumn("cross_border", ~F.col("customer_country").eqNullSafe(F.col("seller_country"))))


def seller_monthly_revenue(valid: DataFrame) -> DataFrame:
    """Per seller and calendar month: revenue and orders, for each seller's trend."""
    return valid.groupBy("seller_id", "year", "month").agg(
        money_sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def customer_repeat_rate(valid: DataFrame) -> DataFrame:
    """Per customer country: buyers, buyers with sales in more than one month, and their share."""
    per_customer = valid.groupBy("customer_country", "customer_id").agg(
        F.count_distinct("year", "month").alias("_months"))
    return (per_customer.groupBy("customer_country")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("_months") > 1).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def top_products_per_category(product_sales_df: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(product_sales_df, ["category"],
                             [F.desc_nulls_last("total_revenue"), F.asc("id")], k,
                             salt_key=["id"])
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "id", "name",
                         "total_revenue", "total_quantity_sold")


# ------------------------------------------------- reference SQL (DuckDB)

_MONEY_SUM = "CAST(sum(CAST(sale_total_price AS DECIMAL(18,2))) AS DOUBLE)"
_MONEY_MEAN = ("CAST(sum(CAST(sale_total_price AS DECIMAL(18,2))) AS DOUBLE)"
               " / nullif(count(sale_total_price), 0)")

_PRODUCT_SALES_SELECT = f"""
SELECT id, min(name) AS name, min(category) AS category, min(brand) AS brand,
       {_MONEY_SUM} AS total_revenue,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(CAST(rating AS DECIMAL(3,1))) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating,
       CAST(sum(reviews) AS BIGINT) AS total_reviews
FROM valid_sales GROUP BY id"""

_CUSTOMER_SALES_SELECT = f"""
SELECT customer_id, min(customer_first_name) AS customer_first_name,
       min(customer_last_name) AS customer_last_name, min(customer_country) AS country,
       {_MONEY_SUM} AS total_spent, count(*) AS purchase_count, {_MONEY_MEAN} AS avg_order_value
FROM valid_sales GROUP BY customer_id"""

_TIME_ANALYSIS_SELECT = f"""
SELECT year, month, {_MONEY_SUM} AS monthly_revenue, count(*) AS order_count,
       {_MONEY_MEAN} AS avg_order_value
FROM valid_sales GROUP BY year, month"""

_STORE_PERFORMANCE_SELECT = f"""
SELECT seller_id, min(seller_country) AS country, {_MONEY_SUM} AS total_revenue,
       count(*) AS order_count, {_MONEY_MEAN} AS avg_order_value
FROM valid_sales GROUP BY seller_id"""

_PRODUCT_QUALITY_SELECT = f"""
SELECT *, CASE WHEN rating > 0 THEN total_revenue / rating ELSE total_revenue END AS revenue_per_rating
FROM (SELECT id, min(name) AS name, min(category) AS category, min(rating) AS rating,
             min(reviews) AS reviews, {_MONEY_SUM} AS total_revenue,
             CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold
      FROM valid_sales GROUP BY id)"""


def _over(name: str, select: str, body: str) -> str:
    """SQL over a base mart: ``valid_sales`` and the mart as common table expressions."""
    return f"WITH valid_sales AS ({VALID_SALES_SQL}), {name} AS ({select})\n{body}"


PRODUCT_SALES_SQL = with_valid_sales(_PRODUCT_SALES_SELECT)
TOP_PRODUCTS_SQL = _over("product_sales", _PRODUCT_SALES_SELECT,
                         "SELECT * FROM product_sales ORDER BY total_quantity_sold DESC NULLS LAST, id LIMIT 10")
CATEGORY_REVENUE_SQL = _over("product_sales", _PRODUCT_SALES_SELECT, """
SELECT category, CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS category_revenue,
       CAST(sum(CAST(avg_rating AS DECIMAL(38,10))) AS DOUBLE) / nullif(count(avg_rating), 0)
         AS category_avg_rating
FROM product_sales GROUP BY category""")
CUSTOMER_SALES_SQL = with_valid_sales(_CUSTOMER_SALES_SELECT)
TOP_CUSTOMERS_SQL = _over("customer_sales", _CUSTOMER_SALES_SELECT,
                          "SELECT * FROM customer_sales ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10")
CUSTOMER_COUNTRY_DISTRIBUTION_SQL = _over("customer_sales", _CUSTOMER_SALES_SELECT, """
SELECT country, count(*) AS customer_count,
       CAST(sum(CAST(total_spent AS DECIMAL(38,2))) AS DOUBLE) AS country_revenue
FROM customer_sales GROUP BY country""")
TIME_ANALYSIS_SQL = with_valid_sales(_TIME_ANALYSIS_SELECT)
YOY_ANALYSIS_SQL = _over("time_analysis", _TIME_ANALYSIS_SELECT, """
SELECT *, CASE WHEN prev_year_revenue IS NULL THEN 0.0
               WHEN prev_year_revenue = 0 THEN NULL
               ELSE (monthly_revenue - prev_year_revenue) / prev_year_revenue * 100.0 END AS yoy_growth
FROM (SELECT *, lag(monthly_revenue) OVER (PARTITION BY month ORDER BY year) AS prev_year_revenue
      FROM time_analysis)""")
STORE_PERFORMANCE_SQL = with_valid_sales(_STORE_PERFORMANCE_SELECT)
TOP_STORES_SQL = _over("store_performance", _STORE_PERFORMANCE_SELECT,
                       "SELECT * FROM store_performance ORDER BY total_revenue DESC NULLS LAST, seller_id LIMIT 5")
STORE_GEO_DISTRIBUTION_SQL = _over("store_performance", _STORE_PERFORMANCE_SELECT, """
SELECT country, CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS location_revenue,
       CAST(sum(order_count) AS BIGINT) AS location_orders
FROM store_performance GROUP BY country""")
PRODUCT_QUALITY_SQL = with_valid_sales(_PRODUCT_QUALITY_SELECT)
TOP_RATED_PRODUCTS_SQL = _over("product_quality", _PRODUCT_QUALITY_SELECT,
                               "SELECT * FROM product_quality ORDER BY rating DESC NULLS LAST, id LIMIT 10")
LOWEST_RATED_PRODUCTS_SQL = _over("product_quality", _PRODUCT_QUALITY_SELECT,
                                  "SELECT * FROM product_quality ORDER BY rating ASC NULLS FIRST, id LIMIT 10")
MOST_REVIEWED_PRODUCTS_SQL = _over("product_quality", _PRODUCT_QUALITY_SELECT,
                                   "SELECT * FROM product_quality ORDER BY reviews DESC NULLS LAST, id LIMIT 10")

# Integer moments of (rating * 10, units) over products with both set.
_MOMENTS = """
SELECT count(*) AS n, coalesce(sum(x), 0) AS sx, coalesce(sum(y), 0) AS sy,
       coalesce(sum(x * x), 0) AS sxx, coalesce(sum(y * y), 0) AS syy, coalesce(sum(x * y), 0) AS sxy
FROM (SELECT CAST(CAST(rating AS DECIMAL(3,1)) * 10 AS HUGEINT) AS x,
             CAST(total_quantity_sold AS HUGEINT) AS y
      FROM product_quality WHERE rating IS NOT NULL AND total_quantity_sold IS NOT NULL)"""

RATING_SALES_CORRELATION_SQL = _over("product_quality", _PRODUCT_QUALITY_SELECT, f"""
, m AS ({_MOMENTS}),
c AS (SELECT n, n * sxx - sx * sx AS cxx, n * syy - sy * sy AS cyy, n * sxy - sx * sy AS cxy FROM m)
SELECT CASE WHEN n >= 2 AND cxx > 0 AND cyy > 0
            THEN least(greatest(CAST(cxy AS DOUBLE) / sqrt(CAST(cxx AS DOUBLE) * CAST(cyy AS DOUBLE)), -1.0), 1.0)
            ELSE 0.0 END AS rating_sales_correlation
FROM c""")

RATING_QUANTITY_REGRESSION_SQL = _over("product_quality", _PRODUCT_QUALITY_SELECT, f"""
, m AS ({_MOMENTS}),
c AS (SELECT n, sx, sy, n * sxx - sx * sx AS cxx, n * syy - sy * sy AS cyy, n * sxy - sx * sy AS cxy FROM m)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND cxx > 0 THEN CAST(cxy AS DOUBLE) / CAST(cxx AS DOUBLE) * 10.0 END AS slope,
       CASE WHEN n >= 2 AND cxx > 0
            THEN (CAST(sy AS DOUBLE) - CAST(cxy AS DOUBLE) / CAST(cxx AS DOUBLE) * CAST(sx AS DOUBLE))
                 / CAST(n AS DOUBLE) END AS intercept,
       CASE WHEN n >= 2 AND cxx > 0 AND cyy > 0
            THEN (CAST(cxy AS DOUBLE) * CAST(cxy AS DOUBLE)) / (CAST(cxx AS DOUBLE) * CAST(cyy AS DOUBLE))
            END AS r2
FROM c""")

YEARLY_REVENUE_TREND_SQL = with_valid_sales(f"""
SELECT *, CASE WHEN prev_revenue IS NULL THEN 0.0 WHEN prev_revenue = 0 THEN NULL
               ELSE (revenue - prev_revenue) / prev_revenue * 100.0 END AS growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY year) AS prev_revenue
      FROM (SELECT year, {_MONEY_SUM} AS revenue, count(*) AS orders FROM valid_sales GROUP BY year))""")

MONTHLY_CATEGORY_REVENUE_SQL = with_valid_sales(f"""
SELECT year, month, category, {_MONEY_SUM} AS revenue, CAST(sum(sale_quantity) AS BIGINT) AS quantity,
       count(*) AS orders
FROM valid_sales GROUP BY year, month, category""")

CATEGORY_YOY_GROWTH_SQL = with_valid_sales(f"""
SELECT *, CASE WHEN prev_revenue IS NULL THEN 0.0 WHEN prev_revenue = 0 THEN NULL
               ELSE (revenue - prev_revenue) / prev_revenue * 100.0 END AS growth_pct
FROM (SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY year) AS prev_revenue
      FROM (SELECT category, year, {_MONEY_SUM} AS revenue FROM valid_sales GROUP BY category, year))""")

BRAND_REVENUE_SQL = _over("product_sales", _PRODUCT_SALES_SELECT, """
SELECT brand, CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue,
       CAST(sum(total_quantity_sold) AS BIGINT) AS quantity, count(*) AS products
FROM product_sales GROUP BY brand""")

COUNTRY_PAIR_REVENUE_SQL = with_valid_sales(f"""
SELECT customer_country, seller_country, count(*) AS sales, {_MONEY_SUM} AS revenue,
       customer_country IS DISTINCT FROM seller_country AS cross_border
FROM valid_sales GROUP BY customer_country, seller_country""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _over("product_sales", _PRODUCT_SALES_SELECT, """
SELECT category, CAST(rank AS INTEGER) AS rank, id, name, total_revenue, total_quantity_sold
FROM (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY total_revenue DESC NULLS LAST, id) AS rank
      FROM product_sales)
WHERE rank <= 3""")

SELLER_MONTHLY_REVENUE_SQL = with_valid_sales(f"""
SELECT seller_id, year, month, {_MONEY_SUM} AS revenue, count(*) AS orders
FROM valid_sales GROUP BY seller_id, year, month""")

CUSTOMER_REPEAT_RATE_SQL = with_valid_sales("""
SELECT customer_country, count(*) AS buyers, count(*) FILTER (WHERE months > 1) AS repeat_buyers,
       count(*) FILTER (WHERE months > 1) / count(*) AS repeat_rate
FROM (SELECT customer_country, customer_id, count(DISTINCT (year, month)) AS months
      FROM valid_sales GROUP BY customer_country, customer_id)
GROUP BY customer_country""")

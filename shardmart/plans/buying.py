"""What customers buy together, how long they stay, and which products carry the revenue.

All three analyses read ``valid_sales``.  Prices are summed as exact
decimals, so no result depends on the order of the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import money
from ..operators.joins import hot_keys, split_hot_join
from ..session import materialize
from .enriched import with_valid_sales

# A basket with more products than this is spread over several tasks.
LARGE_BASKET = 10_000

# Running shares of revenue up to which a product is in class A or B, in percent.
CLASS_A_SHARE = 80
CLASS_B_SHARE = 95


def products_bought_together(valid: DataFrame) -> DataFrame:
    """Pairs of products bought by one customer on one day, with support and lift.

    Returns ``product_a < product_b``, the baskets holding both, the baskets
    holding each, and ``lift`` = baskets * all baskets / (baskets_a * baskets_b).
    Every pair that shares a basket is returned.  The distinct basket lines
    are written once, as counting and pairing both read them.
    """
    lines = materialize(valid.select(F.concat_ws(" ", "customer_id", "parsed_date").alias("basket"),
                                     F.col("id").alias("product")).distinct(), "basket-lines")
    baskets = lines.select("basket").distinct().count()
    first = lines.withColumnRenamed("product", "product_a")
    second = lines.select(F.col("basket").alias("_basket"), F.col("product").alias("product_b"))
    large = hot_keys(lines, ["basket"], min_rows=LARGE_BASKET)["basket"]
    pairs = (split_hot_join(first, second, "basket", "_basket", large)
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    held = lines.groupBy("product").agg(F.count(F.lit(1)).alias("held"))
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{side}"),
                                       F.col("held").alias(f"baskets_{side}")), f"product_{side}")
    lift = (F.col("baskets").cast("double") * F.lit(baskets)
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def customer_cohort_retention(valid: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers still buying, and their revenue.

    Sales are first summed per customer and month, so the windows see at
    most one row per month of a customer and per month of a cohort.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("_month")
    monthly = valid.groupBy("customer_id", month).agg(
        F.coalesce(F.sum(money("sale_total_price")), F.lit(0)).alias("_revenue"))
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    kept = (monthly.withColumn("_cohort", cohort)
            .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_later"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_revenue").cast("double").alias("revenue")))
    # All of a cohort's customers buy in its first month.
    size = F.max("buyers").over(Window.partitionBy("_cohort"))
    return kept.withColumn("cohort_size", size).select(
        F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_later").cast("int").alias("months_later"), "cohort_size", "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"), "revenue")


def product_abc_classes(valid: DataFrame) -> DataFrame:
    """Products ranked by revenue, classed by the share of revenue reached before them.

    Class A starts below 80 percent, B below 95, C is the rest; without any
    revenue all are C and the share is NULL.  The products are range-partitioned by
    rank order and written with their partition's number.  Ranks and running
    sums then come from a window inside each partition plus the totals of the
    partitions before it, so no task sees all products.
    """
    spark = valid.sparkSession
    order = [F.desc("revenue"), F.asc("id")]
    products = valid.groupBy("id", "name", "category").agg(
        F.coalesce(F.sum(money("sale_total_price")), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    products = materialize(products.repartitionByRange(parts, *order)
                           .withColumn("_part", F.spark_partition_id()), "ranked-products")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (products.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_sum"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_ranks_before"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
                      F.sum("_sum").over(Window.partitionBy()).alias("_total")))
    within = Window.partitionBy("_part").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wide = "decimal(32,2)"
    ranked = (products.join(F.broadcast(totals), "_part")
              .withColumn("revenue_rank", (F.col("_ranks_before") + F.row_number().over(within)).cast("bigint"))
              .withColumn("_reached", (F.col("_sum_before") + F.sum("revenue").over(running)).cast(wide)))
    before, total = (F.col("_reached") - F.col("revenue")).cast(wide), F.col("_total").cast(wide)
    abc = (F.when(total == 0, "C").when(before * 100 < total * CLASS_A_SHARE, "A")
           .when(before * 100 < total * CLASS_B_SHARE, "B").otherwise("C"))
    share = F.when(total != 0, F.col("_reached").cast("double") / total.cast("double"))
    return ranked.select("id", "name", "category", "revenue", "revenue_rank",
                         share.alias("cumulative_share"), abc.alias("abc_class"))


# ------------------------------------------------- reference SQL (DuckDB)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_valid_sales("""
, l AS (SELECT DISTINCT customer_id, parsed_date, id FROM valid_sales),
h AS (SELECT id, count(*) AS held FROM l GROUP BY id),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, parsed_date FROM l)),
p AS (SELECT a.id AS product_a, b.id AS product_b, count(*) AS baskets
      FROM l a JOIN l b ON a.customer_id = b.customer_id AND a.parsed_date = b.parsed_date AND a.id < b.id
      GROUP BY a.id, b.id)
SELECT product_a, product_b, baskets, ha.held AS baskets_a, hb.held AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT n FROM n) / (CAST(ha.held AS DOUBLE) * hb.held) AS lift
FROM p JOIN h ha ON ha.id = product_a JOIN h hb ON hb.id = product_b
""")

CUSTOMER_COHORT_RETENTION_SQL = with_valid_sales("""
, f AS (SELECT customer_id, min(year * 12 + month - 1) AS c FROM valid_sales GROUP BY customer_id),
z AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT CAST(c // 12 AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(year * 12 + month - 1 - c AS INTEGER) AS months_later, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) / CAST(any_value(cohort_size) AS DOUBLE) AS retention,
       CAST(sum(CAST(coalesce(sale_total_price, 0) AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM valid_sales JOIN f USING (customer_id) JOIN z USING (c)
GROUP BY c, year * 12 + month - 1 - c
""")

PRODUCT_ABC_CLASSES_SQL = with_valid_sales("""
, r AS (
  SELECT id, any_value(name) AS name, any_value(category) AS category,
         CAST(sum(CAST(coalesce(sale_total_price, 0) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM valid_sales GROUP BY id),
k AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, id) AS revenue_rank, sum(revenue) OVER () AS total,
         sum(revenue) OVER (ORDER BY revenue DESC, id ROWS UNBOUNDED PRECEDING) AS reached FROM r)
SELECT id, name, category, revenue, revenue_rank,
       CASE WHEN total <> 0 THEN CAST(reached AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total = 0 THEN 'C' WHEN (reached - revenue) * 100 < total * 80 THEN 'A'
            WHEN (reached - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM k
""")

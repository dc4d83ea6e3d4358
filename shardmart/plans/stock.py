"""Products that will run out soon, or expire unsold, if sales go on as in the last three months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date
from ..session import materialize
from .enriched import with_valid_sales

RECENT_DAYS = 90


def stock_outlook(products: DataFrame, valid: DataFrame) -> DataFrame:
    """Per product: days until its stock is sold, and what is left of it at the expiry date.

    The latest sale date stands for today.  Sales are first summed by product and
    day, which is all that is kept of them.
    """
    daily = materialize(valid.groupBy("id", "parsed_date").agg(F.sum("sale_quantity").alias("sold")), "daily-units")
    today = F.lit(daily.agg(F.max("parsed_date")).first()[0]).cast("date")
    recent = daily.where(F.col("parsed_date") > F.date_sub(today, RECENT_DAYS)).groupBy("id").agg(F.sum("sold").alias("sold"))
    stocked = products.select("id", F.col("quantity").alias("stock"), iso_date("expiry_date").alias("expiry_date")).distinct()
    rated = stocked.join(recent, "id", "left").withColumn("sold_90_days", F.coalesce("sold", F.lit(0)).cast("bigint"))
    days = F.datediff("expiry_date", today)
    left = F.col("stock") - F.col("sold_90_days") * F.when(days < 0, 0).otherwise(days) / RECENT_DAYS
    return rated.select("id", "stock", "expiry_date", "sold_90_days",
                        F.try_divide(F.col("stock").cast("double") * RECENT_DAYS, "sold_90_days").alias("days_of_stock"),
                        F.when(left < 0, 0.0).otherwise(left).alias("unsold_at_expiry"))


STOCK_OUTLOOK_SQL = with_valid_sales("""
, t AS (SELECT max(parsed_date) AS today FROM valid_sales),
r AS (SELECT id, sum(sale_quantity) AS sold FROM valid_sales, t WHERE date_diff('day', parsed_date, today) < 90 GROUP BY id),
p AS (SELECT DISTINCT id, quantity AS stock,
             CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(expiry_date, '%Y-%m-%d') AS DATE) END AS expiry_date
      FROM wh_products),
s AS (SELECT p.*, CAST(coalesce(sold, 0) AS BIGINT) AS sold_90_days, date_diff('day', today, expiry_date) AS days
      FROM p LEFT JOIN r USING (id), t)
SELECT id, stock, expiry_date, sold_90_days,
       CASE WHEN sold_90_days <> 0 THEN stock * 90.0 / sold_90_days END AS days_of_stock,
       CASE WHEN stock IS NOT NULL AND days IS NOT NULL
            THEN greatest(stock - CAST(sold_90_days AS DOUBLE) * greatest(days, 0) / 90, 0) END AS unsold_at_expiry
FROM s
""")

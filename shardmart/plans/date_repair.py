"""Recovering sale dates written in another layout than ``yyyy-MM-dd``.

The marts only count sales whose date text is a real ``yyyy-MM-dd`` day.
Three other layouts name a day without doubt: month/day/year, day.month.year,
and ``yyyy-MM-dd`` followed by midnight.  Anything else stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date

# Each layout with the groups holding its year, month and day.
OTHER_LAYOUTS = (
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", (3, 1, 2)),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z", (3, 2, 1)),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) 00:00:00\z", (1, 2, 3)),
)


def recovered_date(text: str) -> Column:
    """The day that a text in one of the other layouts names; NULL for all else."""
    days = []
    for pattern, (year, month, day) in OTHER_LAYOUTS:
        iso = F.concat_ws("-", F.regexp_extract(text, pattern, year),
                          F.lpad(F.regexp_extract(text, pattern, month), 2, "0"),
                          F.lpad(F.regexp_extract(text, pattern, day), 2, "0"))
        days.append(F.when(F.col(text).rlike(pattern), iso_date(iso)))
    return F.coalesce(*days)


def unparsed_sales(sales: DataFrame) -> DataFrame:
    """Distinct sales without a real ``yyyy-MM-dd`` date, each with the day recovered for it, if any."""
    return (sales.where(iso_date("sale_date").isNull())
            .select("id", "sale_date", recovered_date("sale_date").alias("recovered_date"), "sale_total_price")
            .distinct())


def repaired_sales(sales: DataFrame) -> DataFrame:
    """Every distinct sale once, with recovered days written as ``yyyy-MM-dd`` and all else unchanged."""
    day = F.date_format(recovered_date("sale_date"), "yyyy-MM-dd")
    return sales.distinct().withColumn("sale_date", F.coalesce(day, "sale_date"))


RECOVER_SALE_DATES_SQL = """
WITH s AS (
  SELECT DISTINCT id, sale_date, sale_total_price,
         regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL AS dated
  FROM wh_sales)
SELECT id, sale_date, CAST(CASE
    WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(sale_date, '%m/%d/%Y')
    WHEN regexp_full_match(sale_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN try_strptime(sale_date, '%d.%m.%Y')
    WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00')
      THEN try_strptime(sale_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS recovered_date, sale_total_price
FROM s WHERE dated IS NOT TRUE
"""

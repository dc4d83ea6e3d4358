"""Marts and audits computed straight from the shard rows.

The warehouse fact has no store or supplier key, so store and supplier
sales are read from the shard rows, where each sale carries every
attribute.  Exact repeats (same file and local id) count once; all rows
count whatever their date unless a job says otherwise.  Revenue is an exact
decimal sum of the two-place prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date, utc_date
from ..functions.measures import money_mean, money_sum_decimal
from ..sources.shards import LOCAL_ID_COLUMNS, REFERENCE_STRIDE, distinct_rows, shard_number
from .normalise import STORE_COLUMNS

# ---------------------------------------------------------------- suppliers


def supplier_top_revenue(rows: DataFrame, k: int = 5) -> DataFrame:
    per = rows.groupBy("supplier_name", "supplier_email").agg(
        money_sum_decimal("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("sales"))
    return per.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("supplier_name"),
                       F.asc_nulls_first("supplier_email")).limit(k)


def supplier_avg_product_price(rows: DataFrame) -> DataFrame:
    return rows.groupBy("supplier_name", "supplier_email").agg(
        money_mean("product_price").alias("avg_product_price"),
        F.count_distinct("product_name").alias("product_count"))


def supplier_country_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy("supplier_country").agg(
        F.count(F.lit(1)).alias("sales"), money_sum_decimal("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").cast("bigint").alias("quantity"))


# ------------------------------------------------------------------- stores

def store_sales(rows: DataFrame) -> DataFrame:
    """Per real store (its seven columns, NULLs equal): sales, revenue, mean sale."""
    return rows.groupBy(*STORE_COLUMNS).agg(
        F.count(F.lit(1)).alias("sales"), money_sum_decimal("sale_total_price").alias("revenue"),
        money_mean("sale_total_price").alias("avg_sale"))


def store_top_revenue(rows: DataFrame, k: int = 5) -> DataFrame:
    return (store_sales(rows)
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("store_email"),
                     F.asc_nulls_first("store_name"), F.asc_nulls_first("store_state"))
            .limit(k).select(*STORE_COLUMNS, "revenue", "sales"))


def store_city_country_sales(rows: DataFrame) -> DataFrame:
    """Per store country and city; the per-store aggregate is reused for the store count."""
    return store_sales(rows).groupBy("store_country", "store_city").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("stores"))


def store_avg_sale(rows: DataFrame) -> DataFrame:
    return store_sales(rows).select(*STORE_COLUMNS, "sales", "avg_sale")


# ---------------------------------------------------------------- customers

def pet_category_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("pet_category").agg(
        F.count(F.lit(1)).alias("sales"), money_sum_decimal("sale_total_price").alias("revenue"),
        F.count_distinct("sale_customer_id").alias("customers"))


def _distinct_with_null(col: str):
    """Distinct values of ``col`` with NULL counted as one more value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def repeat_customer_attribute_conflicts(rows: DataFrame) -> DataFrame:
    per = rows.where(F.col("sale_customer_id").isNotNull()).groupBy("sale_customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_with_null("customer_first_name").alias("_first_names"),
        _distinct_with_null("customer_last_name").alias("_last_names"),
        _distinct_with_null("customer_email").alias("emails"),
        _distinct_with_null("customer_country").alias("countries"))
    conflict = ((F.col("_first_names") > 1) | (F.col("_last_names") > 1)
                | (F.col("emails") > 1) | (F.col("countries") > 1))
    return per.where(conflict).select(F.col("sale_customer_id").alias("customer_id"), "rows",
                                      F.col("emails").cast("bigint"), F.col("countries").cast("bigint"))


# ------------------------------------------------------------ dates / delay

DELAY_BUCKETS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365))


def late_sales_by_delay(rows: DataFrame) -> DataFrame:
    """Sales by whole days from the sale day to the UTC day its file was loaded."""
    delay = F.datediff(utc_date("loaded_at"), iso_date("sale_date"))
    bucket = F.when(delay.isNull(), "unparsed").when(delay < 0, "negative")
    for name, low, high in DELAY_BUCKETS:
        bucket = bucket.when(delay.between(low, high), name)
    bucket = bucket.otherwise("over_365")
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("sales"), money_sum_decimal("sale_total_price").alias("revenue"))


# -------------------------------------------------------- short-route marts

RAW_VALID_COLUMNS = ["sale_date", "customer_country", "seller_country", "product_name", "product_category",
                     "product_brand", "product_rating", "product_reviews", "sale_quantity", "sale_total_price"]


def valid_rows(rows: DataFrame) -> DataFrame:
    """Shard rows that the marts count: both countries known, and a readable date in range."""
    return rows.where(F.col("customer_country").isNotNull() & F.col("seller_country").isNotNull()
                      & F.year(iso_date("sale_date")).between(1901, 2099))


def raw_valid_sales(rows: DataFrame) -> DataFrame:
    """The marts' input straight from shard rows (global ids, the row's own values)."""
    parsed = iso_date("sale_date")
    return valid_rows(rows).select(
        F.col("id").alias("sale_id"), F.col("sale_product_id").alias("id"),
        F.col("product_name").alias("name"), F.col("product_category").alias("category"),
        F.col("product_brand").alias("brand"), F.col("product_rating").alias("rating"),
        F.col("product_reviews").alias("reviews"), F.col("sale_customer_id").alias("customer_id"),
        "customer_country", F.col("sale_seller_id").alias("seller_id"), "seller_country",
        "sale_quantity", "sale_total_price",
        F.year(parsed).cast("int").alias("year"), F.month(parsed).cast("int").alias("month"))


def raw_product_sales(valid: DataFrame) -> DataFrame:
    first = F.min(F.struct("sale_id", "name", "category", "brand")).alias("_first")
    return valid.where(F.col("id").isNotNull()).groupBy("id").agg(
        first, money_sum_decimal("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("total_quantity_sold"),
        F.try_divide(F.sum("rating").cast("double"), F.count("rating")).alias("avg_rating"),
        F.sum("reviews").cast("bigint").alias("total_reviews"),
    ).select("id", F.col("_first.name").alias("name"), F.col("_first.category").alias("category"),
             F.col("_first.brand").alias("brand"), "total_revenue", "total_quantity_sold",
             "avg_rating", "total_reviews")


# ---------------------------------------------------------- shard audits

def shard_load_audit(raw: DataFrame, stride: int = REFERENCE_STRIDE) -> DataFrame:
    """Per shard file: rows, repeats, largest local id, stride fit and load time."""
    lows = F.least(*[F.min(c) for c in LOCAL_ID_COLUMNS])
    highs = F.greatest(*[F.max(c) for c in LOCAL_ID_COLUMNS])
    per = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_rows"),
        lows.alias("_min_id"), highs.alias("max_local_id"), F.min("loaded_at").alias("loaded_at"))
    return per.select(
        "source_file", shard_number("source_file").alias("shard"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_local_id",
        F.coalesce((F.col("_min_id") >= 1) & (F.col("max_local_id") <= stride), F.lit(True))
        .alias("fits_stride"), "loaded_at")


QUARANTINE_RULES = ("bad_sale_date", "date_out_of_range", "no_customer_country",
                    "no_seller_country", "name_too_long", "local_id_over_stride", "changed_customer")


def changed_customer_flags(rows: DataFrame) -> DataFrame:
    """``(source_file, id, changed)``: an earlier row of the same file and customer has another email.

    Within a (file, customer) group let ``v1`` be the first row's email and
    ``p2`` the first row whose email differs from ``v1`` (NULLs compared as
    values).  Before ``p2`` every row carries ``v1``, so a row there has a
    differing earlier row exactly when it is not the first row and its email
    is not ``v1``; from ``p2`` on, two different emails lie behind every row,
    so one of them differs.  Both ``v1`` and ``p2`` are grouped aggregates
    (partial, so a group holding a third of all rows is combined map-side),
    instead of a window that would hold a whole group in one task.
    """
    group = ["source_file", "sale_customer_id"]
    keyed = rows.where(F.col("sale_customer_id").isNotNull()).select(*group, "id", "customer_email")
    first = keyed.groupBy(*group).agg(F.min(F.struct("id", "customer_email")).alias("_first")).select(
        *group, F.col("_first.id").alias("_p1"), F.col("_first.customer_email").alias("_v1"))
    with_first = keyed.join(first, group, "inner")
    differs = ~F.col("customer_email").eqNullSafe(F.col("_v1"))
    second = with_first.where(differs).groupBy(*group).agg(F.min("id").alias("_p2"))
    flagged = with_first.join(second, group, "left")
    changed = ((F.col("_p2").isNotNull() & (F.col("id") > F.col("_p2")))
               | ((F.col("id") > F.col("_p1")) & differs))
    return flagged.select("source_file", "id", changed.alias("changed"))


def classify_raw_rows(raw: DataFrame, stride: int = REFERENCE_STRIDE,
                      name_limit: int = 50) -> DataFrame:
    """Distinct raw rows (local ids) with ``accepted`` and the rules each row breaks.

    Whole rows are shuffled once, by file and id, which serves both to drop
    repeats and to join the flags of changed customers.
    """
    parsed = iso_date("sale_date")
    year = F.year(parsed)
    flags = changed_customer_flags(distinct_rows(raw, ["sale_customer_id", "customer_email"])).where("changed")
    rows = raw.repartition("source_file", "id").distinct().join(flags, ["source_file", "id"], "left")
    changed = F.coalesce(F.col("changed"), F.lit(False))
    too_long = F.lit(False)
    for c in ("customer_first_name", "customer_last_name", "seller_first_name", "seller_last_name"):
        too_long = too_long | F.coalesce(F.char_length(c) > name_limit, F.lit(False))
    over = F.lit(False)
    for c in LOCAL_ID_COLUMNS:
        over = over | F.coalesce(F.col(c) > stride, F.lit(False))
    checks = [
        ("bad_sale_date", parsed.isNull()),
        ("date_out_of_range", parsed.isNotNull() & ((year <= 1900) | (year >= 2100))),
        ("no_customer_country", F.col("customer_country").isNull()),
        ("no_seller_country", F.col("seller_country").isNull()),
        ("name_too_long", too_long),
        ("local_id_over_stride", over),
        ("changed_customer", changed),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return (rows.withColumn("reasons", reasons).drop("changed")
            .withColumn("accepted", F.size("reasons") == 0))


def write_quarantine(classified: DataFrame, raw_columns, staging_path: str,
                     quarantine_path: str) -> None:
    """Accepted rows go to the staging table, the others with their reasons to quarantine."""
    (classified.where(F.col("accepted")).select(*raw_columns)
     .write.mode("errorifexists").parquet(staging_path))
    (classified.where(~F.col("accepted")).select(*raw_columns, "reasons")
     .write.mode("errorifexists").parquet(quarantine_path))


def read_quarantine(spark, staging_path: str, quarantine_path: str) -> DataFrame:
    """The classification of every row, read back from the two written tables."""
    staged = spark.read.parquet(staging_path).select(
        "source_file", "id", F.lit(True).alias("accepted"),
        F.array().cast("array<string>").alias("reasons"))
    held = spark.read.parquet(quarantine_path).select(
        "source_file", "id", F.lit(False).alias("accepted"), "reasons")
    return staged.unionByName(held)

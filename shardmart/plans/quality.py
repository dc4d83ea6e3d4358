"""Warehouse constraint checks, re-aimed as data-quality jobs.

A relational load enforces keys, NOT NULL, references and declared types on
insert; Parquet does not.  Each check here returns its violations as rows so
a publish can be stopped and the problem rows inspected.  Every check is one
aggregate (or one anti-join) per table, driven by ``shardmart.model``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import is_bad_date_text
from ..functions.measures import exact_total
from ..model import (DATE_TEXT_COLUMNS, DEFAULT_TEXT_LENGTH, INT32_COLUMN_NAMES,
                     TEXT_LENGTH_EXCEPTIONS, WAREHOUSE_FOREIGN_KEYS, WAREHOUSE_KEYS)
from ..sources.tables import Warehouse

INT32_MIN, INT32_MAX = -2147483648, 2147483647


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(wh: Warehouse) -> DataFrame:
    """Key values occurring more than once in their table (exact repeats included)."""
    return _union([
        wh.table(t).where(F.col(k).isNotNull()).groupBy(F.col(k).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit(t).alias("table"), "key_value", "rows")
        for t, k in WAREHOUSE_KEYS.items()])


def check_not_null(wh: Warehouse) -> DataFrame:
    """NULL count of each required column (zeros included)."""
    return _union([
        wh.table(t).agg(F.count_if(F.col(k).isNull()).alias("nulls"))
        .select(F.lit(t).alias("table"), F.lit(k).alias("column"), "nulls")
        for t, k in WAREHOUSE_KEYS.items()])


def check_foreign_key(wh: Warehouse) -> DataFrame:
    """Non-NULL child values with no parent row, with the child rows holding them.

    Child values are first reduced to distinct values with counts (a partial
    aggregate, so a hot key costs one row per task), then anti-joined with
    the distinct parent keys.
    """
    out = []
    for child, col, parent, key in WAREHOUSE_FOREIGN_KEYS:
        values = (wh.table(child).where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
        parents = wh.table(parent).select(F.col(key).alias("value")).where(F.col("value").isNotNull())
        orphans = values.join(parents.distinct(), "value", "left_anti")
        out.append(orphans.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                  F.col("value").cast("bigint").alias("value"), "rows"))
    return _union(out)


def _type_rules(table: str, df: DataFrame) -> list[tuple[str, str, object]]:
    rules = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType.simpleString()
        if dtype == "string":
            limit = TEXT_LENGTH_EXCEPTIONS.get((table, name), DEFAULT_TEXT_LENGTH)
            rules.append((name, "too_long", F.char_length(name) > limit))
            if name in DATE_TEXT_COLUMNS:
                rules.append((name, "bad_date_text", is_bad_date_text(name)))
        elif dtype in ("bigint", "int", "smallint", "tinyint", "decimal"):
            if name == "id" or name.endswith("_id") or name in INT32_COLUMN_NAMES:
                rules.append((name, "int32_overflow",
                              (F.col(name) < INT32_MIN) | (F.col(name) > INT32_MAX)))
    return rules


def check_column_types(wh: Warehouse) -> DataFrame:
    """Per (table, column, rule), values breaking the declared types; one pass per table."""
    out = []
    for t in WAREHOUSE_KEYS:
        df = wh.table(t)
        rules = _type_rules(t, df)
        if not rules:
            continue
        names = [f"{c}|{r}" for c, r, _ in rules]
        counts = df.agg(*[F.count_if(cond).alias(n) for n, (_, _, cond) in zip(names, rules)])
        long = counts.unpivot([], names, "_rule", "violations")
        out.append(long.select(F.lit(t).alias("table"),
                               F.split_part("_rule", F.lit("|"), F.lit(1)).alias("column"),
                               F.split_part("_rule", F.lit("|"), F.lit(2)).alias("rule"),
                               "violations").where(F.col("violations") > 0))
    return _union(out)


def warehouse_constraint_audit(wh: Warehouse) -> DataFrame:
    """One summary line per check, table and column; ``passed`` when no violation."""
    key_of = F.create_map(*[F.lit(x) for item in WAREHOUSE_KEYS.items() for x in item])
    pk = (check_primary_key(wh).groupBy("table").agg(F.sum("rows").alias("violations"))
          .select(F.lit("primary_key").alias("check"), "table", key_of[F.col("table")].alias("column"),
                  "violations"))
    nn = check_not_null(wh).select(F.lit("not_null").alias("check"), "table", "column",
                                   F.col("nulls").alias("violations"))
    fk = (check_foreign_key(wh).groupBy("child_table", "child_column").agg(F.sum("rows").alias("violations"))
          .select(F.lit("foreign_key").alias("check"), F.col("child_table").alias("table"),
                  F.col("child_column").alias("column"), "violations"))
    types = check_column_types(wh).select(F.col("rule").alias("check"), "table", "column", "violations")
    audit = _union([pk, nn, fk, types]).withColumn("violations", F.col("violations").cast("bigint"))
    return audit.withColumn("passed", F.col("violations") == 0)


def product_key_mismatch_audit(wh: Warehouse) -> DataFrame:
    """Products whose ``product_id`` is NULL or differs from the key sales join on."""
    products = wh.products.select("id", "product_id").distinct()
    mismatched = products.where(F.col("product_id").isNull() | (F.col("product_id") != F.col("id")))
    per_key = (wh.sales.select("id", "sale_product_id").distinct()
               .where(F.col("sale_product_id").isNotNull())
               .groupBy("sale_product_id").agg(F.count(F.lit(1)).alias("n")))
    on_id = per_key.select(F.col("sale_product_id").alias("id"), F.col("n").alias("sales_on_id"))
    on_pid = per_key.select(F.col("sale_product_id").alias("product_id"),
                            F.col("n").alias("sales_on_product_id"))
    return (mismatched.join(on_id, "id", "left").join(on_pid, "product_id", "left")
            .select("id", "product_id", F.coalesce("sales_on_id", F.lit(0)).alias("sales_on_id"),
                    F.coalesce("sales_on_product_id", F.lit(0)).alias("sales_on_product_id")))


def country_variant_groups(wh: Warehouse) -> DataFrame:
    """Country names equal after trimming white space and lower-casing, with their use."""
    canonical = F.lower(F.regexp_replace("country", r"(?U)^\s+|\s+$", ""))
    variants = wh.countries.select("country_id", canonical.alias("canonical"))
    groups = (variants.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") > 1))
    members = F.broadcast(variants.join(groups.select("canonical"), "canonical", "left_semi"))
    customers = (wh.customers.select("id", "country_id").join(members, "country_id")
                 .groupBy("canonical").agg(F.count_distinct("id").alias("customers")))
    sellers = (wh.sellers.select("id", "country_id").join(members, "country_id")
               .groupBy("canonical").agg(F.count_distinct("id").alias("sellers")))
    return (groups.join(customers, "canonical", "left").join(sellers, "canonical", "left")
            .select("canonical", "variants", F.coalesce("customers", F.lit(0)).alias("customers"),
                    F.coalesce("sellers", F.lit(0)).alias("sellers")))


REVENUE_COLUMNS = {
    "product_sales": "total_revenue", "category_revenue": "category_revenue",
    "customer_sales": "total_spent", "customer_country_distribution": "country_revenue",
    "time_analysis": "monthly_revenue", "store_performance": "total_revenue",
    "store_geo_distribution": "location_revenue", "product_quality": "total_revenue",
}


def revenue_reconciliation(valid: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Each mart's revenue total beside the total of valid sales."""
    expected = valid.agg(exact_total("sale_total_price").alias("total")).select(
        F.lit(None).cast("string").alias("mart"), "total")
    totals = _union([expected] + [
        marts[name].agg(exact_total(col).alias("total")).select(F.lit(name).alias("mart"), "total")
        for name, col in REVENUE_COLUMNS.items()])
    # Nine rows by construction: the window over all of them is tiny.
    everything = Window.partitionBy()
    totals = totals.withColumn("expected", F.max(F.when(F.col("mart").isNull(), F.col("total")))
                               .over(everything)).where(F.col("mart").isNotNull())
    close = F.abs(F.col("total") - F.col("expected")) <= F.lit(1e-9) * F.abs(F.col("expected"))
    both_null = F.col("total").isNull() & F.col("expected").isNull()
    return totals.select("mart", "total", "expected",
                         F.coalesce(close | both_null, both_null).alias("matches"))


# ------------------------------------------------- reference SQL (DuckDB)

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST({k} AS BIGINT) AS key_value, count(*) AS \"rows\" "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in WAREHOUSE_KEYS.items())

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{k}' AS \"column\", count(*) FILTER (WHERE {k} IS NULL) AS nulls FROM {t}"
    for t, k in WAREHOUSE_KEYS.items())

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, CAST({col} AS BIGINT) AS value, count(*) AS \"rows\" "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p, k in WAREHOUSE_FOREIGN_KEYS)

PRODUCT_KEY_MISMATCH_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT id, product_id FROM wh_products),
s AS (SELECT DISTINCT id, sale_product_id FROM wh_sales WHERE sale_product_id IS NOT NULL),
k AS (SELECT sale_product_id, count(*) AS n FROM s GROUP BY sale_product_id)
SELECT p.id, p.product_id, coalesce(a.n, 0) AS sales_on_id, coalesce(b.n, 0) AS sales_on_product_id
FROM p LEFT JOIN k a ON a.sale_product_id = p.id LEFT JOIN k b ON b.sale_product_id = p.product_id
WHERE p.product_id IS NULL OR p.product_id <> p.id
"""

COUNTRY_VARIANT_GROUPS_SQL = """
WITH v AS (SELECT country_id, lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS canonical
           FROM wh_countries),
g AS (SELECT canonical, count(*) AS variants FROM v GROUP BY canonical HAVING count(*) > 1),
m AS (SELECT * FROM v WHERE canonical IN (SELECT canonical FROM g))
SELECT g.canonical, g.variants,
       (SELECT count(DISTINCT c.id) FROM wh_customers c JOIN m ON c.country_id = m.country_id
        WHERE m.canonical = g.canonical) AS customers,
       (SELECT count(DISTINCT s.id) FROM wh_sellers s JOIN m ON s.country_id = m.country_id
        WHERE m.canonical = g.canonical) AS sellers
FROM g
"""

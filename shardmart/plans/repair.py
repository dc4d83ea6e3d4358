"""Making a warehouse export obey its own keys and references, so that a database that enforces them can load it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import WAREHOUSE_FOREIGN_KEYS, WAREHOUSE_KEYS
from ..session import materialize
from ..sources.tables import Warehouse, table_path

REPAIR_COUNTS = "table string, rows_before bigint, repeats_removed bigint, placeholders_added bigint, rows_after bigint"
PARENTS_FIRST = tuple(sorted(WAREHOUSE_KEYS, key=lambda table: (table == "wh_sales", table in ("wh_customers", "wh_sellers", "wh_products"))))


def one_row_per_key(table: DataFrame, key: str) -> DataFrame:
    """The smallest row of each key; rows without a key stay."""
    first = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*table.columns)).alias("_row")).select("_row.*")
    return first.unionByName(table.where(F.col(key).isNull()))


def missing_parents(wh: Warehouse, parent: str) -> DataFrame:
    """Keys that references name but ``parent`` lacks, each once, under the name of its key column."""
    key = WAREHOUSE_KEYS[parent]
    kind = wh.table(parent).schema[key].dataType
    named = [wh.table(child).select(F.col(column).cast(kind).alias(key)).distinct()
             for child, column, table, _ in WAREHOUSE_FOREIGN_KEYS if table == parent]
    if not named:
        return wh.table(parent).select(key).limit(0)
    return reduce(DataFrame.unionByName, named).where(F.col(key).isNotNull()).distinct().join(wh.table(parent).select(key), key, "left_anti")


def repair_warehouse(wh: Warehouse, target: str) -> DataFrame:
    """Write all tables to ``target``, parents first: one row per key, and a row of NULLs for each parent that is only referred to.

    ``target`` must not hold the tables yet.  Returns the counts per table.
    """
    spark, counts = wh.spark, []
    for name in PARENTS_FIRST:
        table, key = wh.table(name), WAREHOUSE_KEYS[name]
        placeholders = materialize(missing_parents(wh, name), "missing-parents")
        repaired = one_row_per_key(table, key).unionByName(placeholders, allowMissingColumns=True)
        repaired.write.mode("errorifexists").parquet(table_path(target, name))
        before, added, after = table.count(), placeholders.count(), spark.read.parquet(table_path(target, name)).count()
        counts.append((name, before, before + added - after, added, after))
    return spark.createDataFrame(counts, REPAIR_COUNTS)

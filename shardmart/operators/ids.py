"""Dense ids in order of first appearance, without a single-partition window.

A lookup numbers each distinct value 1..n by the row where it first occurs.
In Spark rows have no order, so an explicit order column (the global row id)
stands for file order.  Numbering then has two distributed steps:

1. ``first_appearance``: ``groupBy(value).agg(min(order))``, a partial
   aggregate, so a value held by a third of all rows costs nothing extra.
2. ``dense_ids``: rows are cut into buckets of the order key, each bucket
   is counted, a running total over the (few) bucket counts gives every
   bucket its offset, and ``row_number`` inside each bucket adds the rest.
   No task ever holds more than one bucket, and the offsets table has one
   row per bucket.

``stacked_first_appearance`` does the same for a lookup fed by several
columns, ordered column by column and then by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of one numbering bucket along the order key.  Every bucket holds at
# most this many rows when order values are distinct.
DEFAULT_BUCKET_WIDTH = 1 << 22


def dense_ids(df: DataFrame, order_cols: Sequence[str], id_col: str,
              bucket_width: int = DEFAULT_BUCKET_WIDTH,
              partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order_cols`` (which must be distinct per row).

    The last order column must be an integer; leading order columns (if any)
    are used as-is for bucketing.  With ``partition_cols``, numbering starts
    again at 1 in each partition (several lookups numbered in one pass).
    """
    *lead, last = order_cols
    part = list(partition_cols)
    bucket_cols = [*part, *lead, "_bucket"]
    with_bucket = df.withColumn("_bucket", F.floor(F.col(last) / F.lit(bucket_width)))
    counts = with_bucket.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    running = (Window.partitionBy(*part).orderBy(*lead, "_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*bucket_cols,
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*bucket_cols).orderBy(*order_cols)
    return (with_bucket.join(offsets, bucket_cols, "inner")
            .withColumn(id_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_bucket", "_offset"))


def first_appearance(df: DataFrame, value_col: str, order_col: str,
                     keep_null: bool = True) -> DataFrame:
    """Distinct values of ``value_col`` with the smallest ``order_col`` they occur at."""
    rows = df if keep_null else df.where(F.col(value_col).isNotNull())
    return rows.groupBy(value_col).agg(F.min(order_col).alias("_first"))


def build_lookup(df: DataFrame, source_col: str, order_col: str, value_name: str,
                 id_name: str, keep_null: bool = True) -> DataFrame:
    """Lookup ``(value_name, id_name)`` of one column, numbered by first appearance."""
    firsts = first_appearance(df, source_col, order_col, keep_null)
    return (dense_ids(firsts, ["_first"], id_name)
            .select(F.col(source_col).alias(value_name), id_name))


def stacked_first_appearance(df: DataFrame, source_cols: Sequence[str], order_col: str,
                             value_name: str, id_name: str) -> DataFrame:
    """Lookup of the non-NULL values of several columns.

    Values are ordered by the first column (in the given order) where they
    occur, then by their first row in that column.
    """
    stacked = df.select(order_col, F.posexplode(F.array(*[F.col(c) for c in source_cols]))
                        .alias("_pos", value_name))
    # First a hash aggregate per (value, column) over all rows, then the
    # earliest column per value over that much smaller result.
    firsts = (stacked.where(F.col(value_name).isNotNull())
              .groupBy(value_name, "_pos").agg(F.min(order_col).alias(order_col))
              .groupBy(value_name)
              .agg(F.min(F.struct("_pos", order_col)).alias("_first"))
              .select(value_name, F.col("_first._pos").alias("_pos"),
                      F.col(f"_first.{order_col}").alias("_row")))
    return dense_ids(firsts, ["_pos", "_row"], id_name).select(value_name, id_name)


def build_lookups(df: DataFrame, sources: Sequence[str], order_col: str) -> DataFrame:
    """Several one-column lookups in one pass: ``(source, value, id)``.

    The source columns are stacked as text under their column name, the
    first appearance of each ``(source, value)`` is one hash aggregate over
    the stack, and every source is numbered from 1 in the same numbering
    pass.  NULL is a member of each lookup in which it occurs.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).cast("string").alias("value"))
                      for c in sources])
    stacked = df.select(order_col, F.inline(pairs))
    firsts = stacked.groupBy("source", "value").agg(F.min(order_col).alias("_first"))
    return dense_ids(firsts, ["_first"], "id", partition_cols=["source"]).select("source", "value", "id")

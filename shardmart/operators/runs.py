"""Runs of equal values within each key, in row order (gaps and islands).

A key's rows, in order, are cut into runs of consecutive rows with equal
attributes (NULLs equal).  The plain form is a ``lag`` window partitioned by
key, which puts every row of a key into one task.  A key can hold a large
share of all rows, so the rows are first cut into ``(key, bucket)`` slices
along the order column:

1. inside a slice, ``lag`` finds the run starts;
2. a per-slice summary (first and last row, number of run starts) is small:
   one row per slice; a window over the summaries hands each slice the last
   row of the key's previous slice and the number of runs before it;
3. joined back, these fix the first row of each slice and offset the run
   numbers, and a hash aggregate per ``(key, run)`` gives the runs.

No task holds more than one slice of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICE_WIDTH = 1 << 20


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    """Null-safe equality of the attribute fields of two structs."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def consecutive_runs(df: DataFrame, key: str, order: str, attrs: Sequence[str],
                     run_col: str = "version", slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """One row per run: key, run number from 1, attributes, first and last order value,
    and ``is_current`` for the key's last run.  ``order`` must be a distinct integer."""
    rows = df.select(key, order, *attrs).withColumn(
        "_slice", F.floor(F.col(order) / F.lit(slice_width)))
    in_slice = Window.partitionBy(key, "_slice").orderBy(order)
    cur = F.struct(*attrs)
    rows = (rows.withColumn("_cur", cur)
            .withColumn("_prev", F.lag("_cur").over(in_slice))
            .withColumn("_pos", F.row_number().over(in_slice)))
    inner_start = (F.col("_pos") > 1) & ~_same(attrs, "_cur", "_prev")
    rows = rows.withColumn("_inner_start", inner_start.cast("int"))

    slices = rows.groupBy(key, "_slice").agg(
        F.max_by("_cur", order).alias("_last"),
        F.min_by("_cur", order).alias("_first"),
        F.sum("_inner_start").alias("_inner_starts"))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    slices = (slices.withColumn("_prev_last", F.lag("_last").over(by_slice))
              .withColumn("_first_start",
                          (F.col("_prev_last").isNull()
                           | ~_same(attrs, "_first", "_prev_last")).cast("int"))
              .withColumn("_starts", F.col("_first_start") + F.col("_inner_starts")))
    slices = (slices.withColumn("_before", F.coalesce(
                  F.sum("_starts").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_total", F.sum("_starts").over(Window.partitionBy(key)))
              .select(key, "_slice", "_first_start", "_before", "_total"))

    marked = rows.join(slices, [key, "_slice"], "inner")
    start = F.when(F.col("_pos") == 1, F.col("_first_start")).otherwise(F.col("_inner_start"))
    marked = marked.withColumn("_start", start)
    numbered = marked.withColumn(
        run_col, (F.col("_before") + F.sum("_start").over(
            in_slice.rowsBetween(Window.unboundedPreceding, 0))).cast("int"))
    runs = numbered.groupBy(key, run_col, "_total", *attrs).agg(
        F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"))
    return (runs.withColumn("is_current", F.col(run_col) == F.col("_total"))
            .drop("_total"))

"""The version of an entity that was valid at a given place, for every row of a large table.

A join on key and range compares each row with every version of its key.  Here
rows and versions are cut into slices of the order column, a version that spans
several slices is repeated in each, and one ordered pass per key and slice hands
every row the version that began last.  So work grows with the rows, and a key that
holds a large share of them is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICE_WIDTH = 1 << 20


def with_valid_version(rows: DataFrame, key: str, at: str, versions: DataFrame, version_key: str, first: str, last: str,
                       attributes: Sequence[str], slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """``rows`` with the ``attributes`` of the version of their key for which ``first <= at <= last``.

    Versions of one key must not overlap.  Rows stay as they are, repeats included; without
    a key or a version that fits, the attributes are NULL.
    """
    def slice_of(column: str):
        return F.floor(F.col(column) / slice_width)

    def keyed(column: str):
        return F.col(column).cast(rows.schema[key].dataType).alias("_key")

    begun = (versions.where(F.col(version_key).isNotNull())
             .select(keyed(version_key), F.explode(F.sequence(slice_of(first), slice_of(last))).alias("_slice"), F.col(first).alias("_at"),
                     F.struct(F.col(last).alias("_last"), *attributes).alias("_version")))
    asked = rows.select(keyed(key), slice_of(at).alias("_slice"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    # at the same place, a version comes before the rows that it begins with
    so_far = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (asked.unionByName(begun, allowMissingColumns=True)
             .withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull()))
    fits = F.col("_at") <= F.col("_version._last")
    return found.select("_row.*", *[F.when(fits, F.col(f"_version.{a}")).alias(a) for a in attributes])

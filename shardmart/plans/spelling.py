"""Lookup entries that may be one value spelled differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import PET_LOOKUPS, PRODUCT_LOOKUPS
from ..operators.near_texts import near_texts
from ..session import materialize
from . import normalise


def lookup_entries(rows: DataFrame) -> DataFrame:
    """The entries of all eleven value lookups of the shard rows: ``lookup``, ``id`` and ``value``."""
    tables = {"countries": normalise.dim_countries(rows), "cities": normalise.dim_cities(rows),
              **normalise.all_value_lookups(rows, (*PET_LOOKUPS, *PRODUCT_LOOKUPS), store=True)}
    entries = []
    for name, table in tables.items():
        value, key = table.columns
        entries.append(table.select(F.lit(name).alias("lookup"), F.col(key).alias("id"), F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, entries).where("value is not null")


def spelling_variants(entries: DataFrame) -> DataFrame:
    """Pairs of entries of one lookup whose texts, without case and outer white space, are at most two edits apart."""
    plain = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    entries = materialize(entries.withColumn("plain", plain), "lookup-entries")
    same = entries.groupBy("lookup", "plain").count().where("count > 1").select("lookup", F.col("plain").alias("a"), F.col("plain").alias("b"), F.lit(0).alias("distance"))
    pairs = near_texts(entries, "lookup", "plain").unionByName(same)
    for side in ("a", "b"):
        entry = entries.select("lookup", F.col("plain").alias(side), F.struct("id", "value").alias(f"entry_{side}"))
        pairs = pairs.join(entry, ["lookup", side])
    low, high = F.least("entry_a", "entry_b"), F.greatest("entry_a", "entry_b")
    return (pairs.where("distance > 0 or entry_a.id < entry_b.id").select("lookup", "distance", low.alias("low"), high.alias("high"))
            .select("lookup", F.col("low.id").alias("id_a"), F.col("high.id").alias("id_b"), F.col("low.value").alias("value_a"),
                    F.col("high.value").alias("value_b"), "distance"))

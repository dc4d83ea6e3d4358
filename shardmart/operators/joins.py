"""Fact-to-dimension joins that spread hot keys over several tasks.

A fact can hold a third of its rows under one dimension key (one seller, one
product), and in a shuffled join all of them meet in one task.  Here rows with
a hot key get a salt, the few dimension rows with such a key are repeated once
per salt, and the join is on key and salt.  It stays a single join, so the
fact is read once however many dimensions follow, and adaptive execution can
still broadcast a small dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more rows than this and more than one part in
# ``HOT_SHARE`` of all rows.  The second condition bounds the number of hot
# keys by ``HOT_SHARE``; a key below it is no more than one of many tasks' work.
HOT_KEY_ROWS = 1_000_000
HOT_SHARE = 10_000
SALTS = 64
SAMPLED = 1000


def hot_keys(df: DataFrame, key_cols: Sequence[str], min_rows: int = HOT_KEY_ROWS) -> dict[str, list]:
    """Per key column, its hot non-NULL values.

    Hotness only changes how a join is dealt out, never its result, so keys are
    counted in a sample in which the least of them has about ``SAMPLED`` rows.
    The sample holds at most ``SAMPLED * HOT_SHARE`` rows, however large ``df``
    is.  A table too small to have hot keys is not read.  ``df`` may contain
    repeated rows; its key columns must share one type.
    """
    types = {df.schema[c].dataType for c in key_cols}
    if len(types) != 1:
        raise ValueError(f"key columns must share one type, got {types}")
    out: dict[str, list] = {c: [] for c in key_cols}
    total = df.count()
    least = max(min_rows, total // HOT_SHARE)
    if total <= least:
        return out
    share = min(1.0, SAMPLED / least)
    rows = df.sample(share, seed=1) if share < 1 else df
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("col"), F.col(c).alias("value")) for i, c in enumerate(key_cols)
    ])).alias("k")).select("k.col", "k.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("col", "value").agg(F.count(F.lit(1)).alias("n"))
    for row in counts.where(F.col("n") > least * share).collect():
        out[key_cols[row["col"]]].append(row["value"])
    return out


def split_hot_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   hot: Sequence, how: str = "inner") -> DataFrame:
    """Join ``fact`` to ``dim`` on ``fact_key = dim_key``, spreading the ``hot`` keys by salt.

    ``how`` is ``inner`` or ``left`` (fact rows without a match are kept).
    """
    if not hot:
        return fact.join(dim, fact[fact_key] == dim[dim_key], how)
    spread = F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)).cast("int")
    salted = fact.withColumn("_fact_salt", F.when(F.col(fact_key).isin(list(hot)), spread).otherwise(0))
    salts = F.when(F.col(dim_key).isin(list(hot)), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = dim.withColumn("_dim_salt", F.explode(salts))
    same = (salted[fact_key] == repeated[dim_key]) & (salted["_fact_salt"] == repeated["_dim_salt"])
    return salted.join(repeated, same, how).drop("_fact_salt", "_dim_salt")

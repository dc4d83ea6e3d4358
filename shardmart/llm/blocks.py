"""Comparing all members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(members: DataFrame, group: list[str], item: str, block_rows: int) -> DataFrame:
    """Deal each group's members so that any two of them meet exactly once.

    A group of up to ``block_rows`` members stays whole.  A larger one is cut
    into blocks by a hash of ``item``, and every pair of blocks becomes a
    group of its own.  Adds ``block`` (the member's own block) and ``left``
    and ``right`` (the pair of blocks that meet); groups of one member are
    left out, as they have nothing to compare.
    """
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    dealt = members.join(sizes, group).withColumn("blocks", F.ceil(F.col("members") / block_rows).cast("int"))
    dealt = dealt.withColumn("block", F.expr(f"int(pmod(xxhash64({item}), blocks))"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return (dealt.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .drop("members", "blocks", "other"))

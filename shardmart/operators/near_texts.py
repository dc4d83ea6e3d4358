"""All pairs of texts within two edits of each other, without comparing every pair.

A text cut into three parts keeps at least one of them whole if it is changed in
two places or fewer, and the part moves by two characters at most.  So each text
offers its three parts, and looks for the parts that shorter texts (by up to two
characters) would have near the same place.  Only texts that meet in a part are
compared, by exact edit distance.  This loses no pair, at any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
PARTS = EDITS + 1


def _part(text: Column, length: Column, part: int, shift: int) -> Column:
    """Hash of a part of a text of ``length`` characters, looked up ``shift`` characters further on in ``text``; NULL outside of it."""
    start, end = F.floor(length * part / PARTS) + shift, F.floor(length * (part + 1) / PARTS) + shift
    piece = F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    return F.when((length >= 0) & (start >= 0) & (end <= F.char_length(text)), F.xxhash64(length, F.lit(part), piece))


def near_texts(texts: DataFrame, group: str, text: str) -> DataFrame:
    """Pairs of different texts of one ``group`` within ``EDITS`` edits: ``group``, ``a``, ``b`` and ``distance``, each pair once.

    An edit inserts, deletes or replaces one Unicode character.  NULL texts are in no pair.
    """
    texts = texts.select(F.col(group).alias("_group"), F.col(text).alias("_text")).where("_text is not null").distinct()
    size = F.char_length("_text").cast("bigint")
    offered = F.array(*[_part(F.col("_text"), size, part, 0) for part in range(PARTS)])
    sought = F.array(*[_part(F.col("_text"), size - shorter, part, shift)
                       for shorter in range(EDITS + 1) for part in range(PARTS) for shift in range(-EDITS, EDITS + 1)])
    short = texts.select("_group", F.col("_text").alias("a"), F.explode(offered).alias("_part"))
    long = texts.select("_group", F.col("_text").alias("b"), F.explode(F.array_distinct(F.array_compact(sought))).alias("_part"))
    once = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    return (short.join(long, ["_group", "_part"]).where(once).withColumn("distance", F.levenshtein("a", "b", EDITS))
            .where("distance between 0 and 2").select(F.col("_group").alias(group), "a", "b", "distance").distinct())

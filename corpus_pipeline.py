"""From raw documents to token ids: the stages of a training corpus, each written before the next one reads it.

Rows without a ``doc_id`` can't be told apart: they are neither rejected nor
merged, and go on to the token ids as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmart.llm.bpe import encode_documents, read_vocabulary
from shardmart.llm.host_quality import judged
from shardmart.llm.jaccard_join import near_duplicates
from shardmart.llm.line_templates import without_recurring_lines
from shardmart.llm.source_mix import mixed_order
from shardmart.session import materialize


def _beside(docs: DataFrame, added: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``, which adds the columns ``added``, and return the columns of ``docs``, their own of these names included."""
    own = {c: f"own_{c}" for c in added if c in docs.columns}
    return step(docs.withColumnsRenamed(own)).select([F.col(own.get(c, c)).alias(c) for c in docs.columns])


def documents_of_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of hosts that mostly fail."""
    rejected = judged(docs, F.col("source")).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def documents_without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that recur across documents, and documents of which nothing is left."""
    def step(docs: DataFrame) -> DataFrame:
        left = without_recurring_lines(docs).where("n_dropped = 0 or text rlike '[^ \\\\s]'")
        return left.withColumn("n_chars", F.length("text").cast("bigint"))

    return _beside(docs, ("n_lines", "n_dropped"), step)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, and one row of it."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def documents_in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in the order of the mix; those of lifted sources come once per epoch."""
    return _beside(docs, ("slot", "block", "epoch"), lambda docs: mixed_order(docs).repartitionByRange("slot").sortWithinPartitions("slot"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document, in the order of the mix."""
    return encode_documents(docs, read_vocabulary(), keep_ids=True)


STAGES = [
    ("quality rules", documents_of_quality),
    ("line dedup", documents_without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("source mix", documents_in_mixed_order),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns what the last one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

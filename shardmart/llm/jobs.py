"""Every operator applied to its whole table of a data folder; each function takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmart.llm.bpe import encode_documents, read_vocabulary
from shardmart.llm.disclosure import sensitive_spans
from shardmart.llm.host_quality import judged
from shardmart.llm.jaccard_join import near_duplicates
from shardmart.llm.line_infill import infilled, restored
from shardmart.llm.line_templates import without_recurring_lines
from shardmart.llm.repeated_passages import without_repeated_passages
from shardmart.llm.source_mix import mixed_order
from shardmart.llm.token_sections import section_tokens
from shardmart.llm.vector_links import vector_links
from shardmart.llm.warc_zip import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in each line of every document."""
    return section_tokens(_table(spark, folder, "documents"), read_vocabulary())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words that disclose it."""
    return sensitive_spans(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return vector_links(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; its source counts as its host."""
    return judged(_table(spark, folder, "documents"), F.col("source"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    return mixed_order(_table(spark, folder, "documents")).select("doc_id", "source", "slot", "block", "epoch")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the group of near duplicates that each belongs to (five-word shingles, similarity 0.8)."""
    return near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to WARC records in ZIP archives and read back by byte range."""
    return read_archives(write_archives(_table(spark, folder, "pages")), payloads=False)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return encode_documents(_table(spark, folder, "documents"), read_vocabulary())


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return without_recurring_lines(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digest of every document once all copies of passages of 400 bytes or more are gone."""
    left = without_repeated_passages(_table(spark, folder, "documents"), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    cut = infilled(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

"""Shard files as a stream, and incremental batch loading of shard files.

Shard files land in a folder and are taken in load order, some per
micro-batch; the file source's own log makes sure a file is read once even if
it appears again.  One file per batch shows results soonest, many per batch
work off a backlog.  The results are the same: totals get a version per file
either way.  Within a micro-batch, exact repeats (same file and local id) are
dropped, and rows whose global id is already stored are skipped, so a repeat
that arrives later still counts once.  A global id encodes its shard, so that
check compares only the stored rows of the batch's own shards.

Storage is append-only.  A micro-batch writes its rows under a fresh
``attempt`` folder and then appends a line to the table's commit log; the
line is the commit.  Readers see, per batch, the first committed attempt
only, so a batch stopped half-way is invisible, and a batch replayed after
a crash that had already committed is skipped.  Nothing is overwritten or
deleted.

Running totals are versioned per key: each file writes a new version only of
the keys that it has rows of, so a batch costs the size of its own files, not
that of the whole table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import iso_date
from ..operators.ids import dense_ids
from ..plans.normalise import FACT_COLUMNS
from ..session import materialize
from ..sources.shards import DEFAULT_STRIDE, scan_with_offset


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path`` yet; any other trouble with the storage is an error."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


class BatchTable:
    """A table written one micro-batch at a time, append-only.

    Rows live in ``path/data/batch_id=N/attempt=A`` and ``path/commits``
    holds one ``(batch_id, attempt)`` line per committed write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @property
    def data(self) -> str:
        return f"{self.path}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def commits(self) -> DataFrame | None:
        if not _has_data(self.spark, self.commits_path):
            return None
        return self.spark.read.parquet(self.commits_path)

    def committed(self, batch_id: int) -> bool:
        log = self.commits()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch's rows under a new attempt, then commit them."""
        attempt = uuid.uuid4().hex
        (df.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("batch_id", "attempt")
         .parquet(self.data))
        log = self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        log.coalesce(1).write.mode("append").parquet(self.commits_path)

    def first_commits(self, before: int | None = None) -> DataFrame | None:
        """``(batch_id, attempt)`` of the first committed attempt of each batch."""
        log = self.commits()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        return log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def read(self, before: int | None = None, where=None) -> DataFrame | None:
        """Committed rows of batches before ``before`` (all when None)."""
        firsts = self.first_commits(before)
        if firsts is None or not _has_data(self.spark, self.data):
            return None
        rows = self.spark.read.parquet(self.data)
        if where is not None:
            rows = rows.where(where)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        return rows.join(F.broadcast(firsts), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def batch_rows(batch: DataFrame, stride: int) -> tuple[DataFrame, list]:
    """Rows of the batch, distinct by file and id, with global ids added, and the shards that they come from.

    The batch is read once, into a table in the checkpoint folder.  A local id
    that does not fit the stride would become another shard's id, so it stops the load.
    """
    rows = scan_with_offset(materialize(batch.dropDuplicates(["source_file", "id"]), "fresh-rows"), stride)
    return rows, [r["shard"] for r in rows.select("shard").distinct().collect()]


def unseen_rows(rows: DataFrame, shards: list, seen: BatchTable, batch_id: int) -> DataFrame:
    """Rows not stored before.  ``seen`` holds the ids stored so far; only those of ``shards`` are compared."""
    stored = seen.read(before=batch_id, where=F.col("shard").isin(shards)) if shards else None
    if stored is None:
        return rows
    return rows.join(stored.select("id"), "id", "left_anti")


def fresh_rows(spark: SparkSession, batch: DataFrame, seen: BatchTable, batch_id: int,
               stride: int) -> DataFrame:
    """Rows of the batch not stored before: distinct by file and id, global ids added."""
    return unseen_rows(*batch_rows(batch, stride), seen, batch_id)


def fact_table(spark: SparkSession, fact_path: str) -> BatchTable:
    return BatchTable(spark, fact_path)


def fact_ingest_batch(fact_path: str, stride: int = DEFAULT_STRIDE) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler adding each new shard row to the sales fact once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fact = fact_table(batch.sparkSession, fact_path)
        if fact.committed(batch_id):
            return
        fresh = fresh_rows(batch.sparkSession, batch, fact, batch_id, stride)
        fact.write(fresh.select(*FACT_COLUMNS, "shard"), batch_id)
    return handle


def record_seen(seen: BatchTable, fresh: DataFrame, batch_id: int) -> None:
    if not seen.committed(batch_id):
        seen.write(fresh.select("id", "shard"), batch_id)


class VersionedTotals:
    """Running totals by key, stored as versions of each key's row under ``path``.

    A change adds to the key's newest version and is written as its next one;
    the current table is the newest version of every key.  ``buckets`` is the
    number of parts in which the keys of a batch are merged.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], sums: Sequence[str],
                 maxes: Sequence[str] = (), buckets: int = 16):
        self.table = BatchTable(spark, path)
        self.keys, self.sums, self.maxes, self.buckets = list(keys), list(sums), list(maxes), buckets

    def _newest(self, versions: DataFrame) -> DataFrame:
        totals = [*self.sums, *self.maxes]
        return (versions.groupBy(*self.keys).agg(F.max_by(F.struct(*totals), F.struct("version", "step")).alias("newest"))
                .select(*self.keys, *[F.col(f"newest.{c}").alias(c) for c in totals]))

    def merge(self, changes: DataFrame, batch_id: int, order: Sequence[str] = (), where=None) -> None:
        """Write batch ``batch_id``'s versions of the keys in ``changes``.

        The changes of a key apply one after another in the order of the columns
        ``order``, each giving a version.  ``where`` may narrow the stored
        versions to those that can hold a key of the batch.
        """
        if self.table.committed(batch_id):
            return
        rows = changes.withColumn("version", F.lit(batch_id).cast("bigint"))
        stored = self.table.read(before=batch_id, where=where)
        if stored is not None:
            rows = rows.unionByName(self._newest(stored), allowMissingColumns=True)
        so_far = Window.partitionBy(*self.keys).orderBy(F.asc_nulls_first("version"), *order).rowsBetween(Window.unboundedPreceding, 0)
        versions = rows.repartition(self.buckets, *self.keys).withColumns({
            "step": F.count(F.lit(1)).over(so_far),
            **{c: F.sum(c).over(so_far).cast(changes.schema[c].dataType) for c in self.sums},
            **{c: F.max(c).over(so_far) for c in self.maxes}})
        self.table.write(versions.where(F.col("version").isNotNull()), batch_id)

    def versions(self) -> DataFrame:
        """Every version of every key, with the ``order`` columns of the change that made it."""
        table = self.table.read()
        if table is None:
            raise ValueError(f"no totals under {self.table.path}")
        return table

    def current(self) -> DataFrame:
        """The newest version of every key."""
        return self._newest(self.versions())


# Order in which the files of a batch change the totals.
FILE_ORDER = ("file_loaded_at", "source_file")


def monthly_revenue_batch(seen_path: str, totals_path: str,
                          stride: int = DEFAULT_STRIDE) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler keeping revenue and orders per sale month up to date after each file."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = BatchTable(spark, seen_path)
        fresh = fresh_rows(spark, batch, seen, batch_id, stride)
        parsed = iso_date("sale_date")
        dated = fresh.where(F.year(parsed).between(1901, 2099))
        changes = dated.groupBy("source_file", F.year(parsed).cast("int").alias("year"),
                                F.month(parsed).cast("int").alias("month")).agg(
            F.sum(F.col("sale_total_price").cast("decimal(18,2)")).cast("decimal(28,2)").alias("revenue"),
            F.count(F.lit(1)).alias("orders"), F.min("loaded_at").alias("file_loaded_at"))
        VersionedTotals(spark, totals_path, ["year", "month"], ["revenue", "orders"], buckets=4).merge(
            changes, batch_id, FILE_ORDER)
        record_seen(seen, fresh, batch_id)
    return handle


def product_totals_batch(seen_path: str, totals_path: str, stride: int = DEFAULT_STRIDE,
                         buckets: int = 16) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler upserting per-product running totals after each file."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = BatchTable(spark, seen_path)
        rows, shards = batch_rows(batch, stride)
        fresh = unseen_rows(rows, shards, seen, batch_id)
        changes = (fresh.where(F.col("sale_product_id").isNotNull())
                   .groupBy("source_file", "shard", F.col("sale_product_id").alias("product_id")).agg(
                       F.sum(F.col("sale_total_price").cast("decimal(18,2)")).cast("decimal(28,2)").alias("revenue"),
                       F.sum("sale_quantity").cast("bigint").alias("quantity"),
                       F.count(F.lit(1)).alias("sales"), F.max("loaded_at").alias("last_loaded_at"),
                       F.min("loaded_at").alias("file_loaded_at")))
        VersionedTotals(spark, totals_path, ["product_id"], ["revenue", "quantity", "sales"],
                        ["last_loaded_at"], buckets=buckets).merge(changes, batch_id, FILE_ORDER, F.col("shard").isin(shards))
        record_seen(seen, fresh, batch_id)
    return handle


# Columns of a shard file that the streams read.
STREAM_COLUMNS = ("source_file", "loaded_at", *FACT_COLUMNS)
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_shard_stream(spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str,
                     handler: Callable[[DataFrame, int], None], files_per_batch: int = 1) -> None:
    """Process every file now in ``landing``, ``files_per_batch`` per micro-batch, then stop.

    Files are taken oldest first by modification time; the checkpoint keeps
    progress, so a stopped run resumes where it left off.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False).parquet(landing).select(*STREAM_COLUMNS))
    # Unless told otherwise, Spark looks up each file of a batch in a task of its own.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)


# ------------------------------------------------------ incremental batches

LOG_SCHEMA = "source_file string, loaded_at timestamp, commit_id string"


def incremental_ingest(spark: SparkSession, raw: DataFrame, fact_path: str, log_path: str,
                       run_id: str, stride: int = DEFAULT_STRIDE, files_per_commit: int = 1000,
                       max_commits: int | None = None) -> int:
    """Load shard files not yet in the load log into the fact; return files loaded.

    Files are numbered in ``loaded_at`` order and dealt to commits of
    ``files_per_commit``; ``max_commits`` leaves the later ones for another
    run.  All rows are written in one pass, a ``commit_id`` folder per commit,
    and then the files are appended to the load log; the log lines are the
    commit.  Readers (:func:`read_ingested_fact`) take only logged commits, so
    a run stopped half-way is invisible and its files are loaded again, under
    new commit ids; logged files are skipped.  Nothing is overwritten or
    deleted.  A local id outside the stride stops the run before it writes.
    """
    pending = raw.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    if _has_data(spark, log_path):
        pending = pending.join(spark.read.parquet(log_path).select("source_file"), "source_file", "left_anti")
    day = F.coalesce(F.to_date("loaded_at"), F.lit("0001-01-01").cast("date"))
    in_day = F.row_number().over(Window.partitionBy("day").orderBy("loaded_at", "source_file"))
    placed = dense_ids(pending.withColumn("day", day).withColumn("in_day", in_day), ["day", "in_day"], "place")
    commit = F.floor((F.col("place") - 1) / files_per_commit)
    if max_commits is not None:
        placed = placed.where(commit < max_commits)
    attempt = f"{run_id}-{uuid.uuid4().hex[:8]}-"
    files = materialize(placed.select("source_file", "loaded_at", F.concat(F.lit(attempt), F.lpad(commit.cast("string"), 9, "0")).alias("commit_id")),
                        "pending-files")
    loaded = files.count()
    if loaded:
        rows = raw.join(files.select("source_file", "commit_id"), "source_file").dropDuplicates(["source_file", "id"])
        (scan_with_offset(rows, stride).repartition("commit_id", "source_file").select(*FACT_COLUMNS, "shard", "commit_id")
         .write.mode("append").partitionBy("commit_id").parquet(fact_path))
        files.write.mode("append").parquet(log_path)
    return loaded


def read_ingested_fact(spark: SparkSession, fact_path: str, log_path: str) -> DataFrame:
    """The fact as committed: rows of commits recorded in the load log."""
    committed = spark.read.parquet(log_path).select("commit_id").distinct()
    return spark.read.parquet(fact_path).join(committed, "commit_id", "left_semi").select(*FACT_COLUMNS)


def rows_to_keep(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key ``source`` lacks.

    Both sides are shuffled by key.  Left to Spark, millions of keys can pass for
    a small table, as they take few bytes in Parquet, and each task would hold all of them.
    """
    return target.join(source.select(key).hint("merge"), key, "left_anti").select(*target.columns)


def upsert_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` into ``target``: source rows win whole, other target rows stay."""
    return source.unionByName(rows_to_keep(target, source, key))


# ------------------------------------------------------------- whole jobs

def stream_schema(spark: SparkSession, landing: str) -> T.StructType:
    return spark.read.parquet(landing).schema


def stream_into_fact(spark: SparkSession, landing: str, work: str,
                     stride: int = DEFAULT_STRIDE, files_per_batch: int = 1) -> DataFrame:
    """Ingest every landed shard file into ``work/sales``; returns the fact."""
    run_shard_stream(spark, landing, stream_schema(spark, landing), f"{work}/checkpoint-fact",
                     fact_ingest_batch(f"{work}/sales", stride), files_per_batch)
    return fact_table(spark, f"{work}/sales").read().select(*FACT_COLUMNS)


def stream_monthly_revenue(spark: SparkSession, landing: str, work: str,
                           stride: int = DEFAULT_STRIDE, files_per_batch: int = 1) -> DataFrame:
    """Keep revenue per sale month up to date from the landed files; returns the current table."""
    run_shard_stream(spark, landing, stream_schema(spark, landing), f"{work}/checkpoint-monthly",
                     monthly_revenue_batch(f"{work}/monthly-seen", f"{work}/monthly", stride), files_per_batch)
    totals = VersionedTotals(spark, f"{work}/monthly", ["year", "month"], ["revenue", "orders"])
    return totals.current().select("year", "month", "revenue", "orders")


def stream_product_totals(spark: SparkSession, landing: str, work: str,
                          stride: int = DEFAULT_STRIDE, files_per_batch: int = 1) -> DataFrame:
    """Upsert per-product totals from the landed files; returns the current table."""
    run_shard_stream(spark, landing, stream_schema(spark, landing), f"{work}/checkpoint-products",
                     product_totals_batch(f"{work}/products-seen", f"{work}/products", stride), files_per_batch)
    totals = VersionedTotals(spark, f"{work}/products", ["product_id"], ["revenue", "quantity", "sales"],
                             ["last_loaded_at"])
    return totals.current().select("product_id", "revenue", "quantity", "sales", "last_loaded_at")

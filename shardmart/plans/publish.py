"""Building and publishing the marts, and profiling what was published.

``build_marts`` defines all sixteen marts over one ``valid_sales``.  The
publish step materialises ``valid_sales`` once (a Parquet table in the
shared checkpoint folder, so a lost executor does not replay the joins) and
keeps the five base marts cached while their derived marts are written.

Each publish writes a mart whole to a new version folder
``<target>/<mart>/version=<publish id>``, ordered by its sort key
(range-partitioned on the key and sorted within each file, so readers can
skip files by key range).  When all marts are written, one line per written
mart is appended to ``<target>/_published``; that append is the commit.
Readers take the latest committed version, so the published set changes
at once, a stopped or failed write leaves the previous version current, and
nothing earlier is deleted.  Empty marts
are skipped (the earlier version stays current), a failing mart is recorded
and does not stop the others, and the job ends with an error if any mart
failed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import readable_size
from ..model import DEFAULT_TEXT_LENGTH
from ..session import materialize
from . import marts as m

# Sort key of each published mart (checked against its columns on write).
MART_SORT_KEYS = {
    "product_sales": ("id",),
    "top_products": ("id",),
    "category_revenue": ("category",),
    "customer_sales": ("customer_id",),
    "top_customers": ("customer_id",),
    "customer_country_distribution": ("country",),
    "time_analysis": ("year", "month"),
    "yoy_analysis": ("year", "month"),
    "store_performance": ("seller_id",),
    "top_stores": ("seller_id",),
    "store_geo_distribution": ("country",),
    "product_quality": ("id",),
    "top_rated_products": ("id",),
    "lowest_rated_products": ("id",),
    "most_reviewed_products": ("id",),
    "rating_sales_correlation": (),
}

BASE_MARTS = ("product_sales", "customer_sales", "time_analysis", "store_performance",
              "product_quality")


def build_base_marts(valid: DataFrame) -> dict[str, DataFrame]:
    """The five marts that read the sales themselves."""
    return {"product_sales": m.product_sales(valid), "customer_sales": m.customer_sales(valid),
            "time_analysis": m.time_analysis(valid), "store_performance": m.store_performance(valid),
            "product_quality": m.product_quality(valid)}


def marts_from_base(base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All sixteen marts, given the five base marts, in publish order."""
    ps, cs, ta, sp, pq = (base[name] for name in BASE_MARTS)
    return {
        "product_sales": ps, "top_products": m.top_products(ps),
        "category_revenue": m.category_revenue(ps),
        "customer_sales": cs, "top_customers": m.top_customers(cs),
        "customer_country_distribution": m.customer_country_distribution(cs),
        "time_analysis": ta, "yoy_analysis": m.yoy_analysis(ta),
        "store_performance": sp, "top_stores": m.top_stores(sp),
        "store_geo_distribution": m.store_geo_distribution(sp),
        "product_quality": pq, "top_rated_products": m.top_rated_products(pq),
        "lowest_rated_products": m.lowest_rated_products(pq),
        "most_reviewed_products": m.most_reviewed_products(pq),
        "rating_sales_correlation": m.rating_sales_correlation(pq),
    }


def build_marts(valid: DataFrame) -> dict[str, DataFrame]:
    """All sixteen marts as lazy plans, in publish order."""
    return marts_from_base(build_base_marts(valid))


def sorted_write(df: DataFrame, sort_key: tuple[str, ...], path: str, files: int | None = None,
                 observe: Callable[[DataFrame], DataFrame] = lambda written: written) -> None:
    """Write ``df`` whole to the new folder ``path``, ordered by ``sort_key``.

    ``observe`` sees the rows in the stage that writes them, after the sort.
    """
    missing = [c for c in sort_key if c not in df.columns]
    if missing:
        raise ValueError(f"sort key {missing} not in columns {df.columns}")
    out = df
    if sort_key:
        parts = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        out = df.repartitionByRange(int(parts), *sort_key).sortWithinPartitions(*sort_key)
    observe(out).write.mode("errorifexists").parquet(path)


class PublishError(RuntimeError):
    """Raised after publishing when at least one mart failed."""

    def __init__(self, status: list[tuple]):
        failed = [row[0] for row in status if row[1] == "failed"]
        super().__init__(f"marts failed to publish: {', '.join(failed)}")
        self.status = status


STATUS_SCHEMA = "mart string, status string, row_count bigint, error string"


COMMITS = "_published"
COMMIT_SCHEMA = "mart string, version string, row_count bigint, published_at timestamp"


def new_version() -> str:
    """A version name; names sort by creation time (nanoseconds), then by a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, commits: list[tuple], base: str) -> None:
    """Make the given versions current with one append to the commit log."""
    (spark.createDataFrame(commits, COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{base}/{COMMITS}"))


def replace_table(df: DataFrame, target: str, name: str, sort_key: tuple[str, ...] = (), files: int | None = None) -> DataFrame:
    """Write ``df`` as the new current version of one table under ``target`` and read it back.

    Unlike a mart, a table without rows replaces its earlier version too.
    """
    spark, base, version = df.sparkSession, target.rstrip("/"), new_version()
    path = f"{base}/{name}/version={version}"
    sorted_write(df, sort_key, path, files)
    written = spark.read.parquet(path)
    commit(spark, [(name, version, written.count(), datetime.now(timezone.utc))], base)
    return written


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], target: str,
                  raise_on_failure: bool = True, keep_if_empty: bool = True) -> DataFrame:
    """Write each non-empty mart as a new version; return one status row per mart.

    ``row_count`` is counted on the written files (a footer-only scan), so
    it is exactly what was published; a mart that wrote no rows is not
    committed and reported as skipped, unless ``keep_if_empty`` is off.
    """
    version = new_version()
    base = target.rstrip("/")
    status: list[tuple] = []
    commits: list[tuple] = []
    for name, df in marts.items():
        try:
            path = f"{base}/{name}/version={version}"
            sorted_write(df, MART_SORT_KEYS.get(name, ()), path,
                         files=1 if name not in BASE_MARTS else None)
            rows = spark.read.parquet(path).count()
            if rows == 0 and keep_if_empty:
                # Never committed, so the earlier version stays current.
                status.append((name, "skipped_empty", 0, None))
                continue
            commits.append((name, version, rows, datetime.now(timezone.utc)))
            status.append((name, "written", rows, None))
        except Exception as exc:  # one failing mart must not stop the others
            status.append((name, "failed", None, f"{type(exc).__name__}: {exc}"))
    if commits:
        # One commit for all marts written: readers switch to the new set at once.
        commit(spark, commits, base)
    if raise_on_failure and any(s[1] == "failed" for s in status):
        raise PublishError(status)
    return spark.createDataFrame(status, STATUS_SCHEMA)


CHECKED_SCHEMA = "mart string, status string, row_count bigint, null_keys bigint, long_texts bigint"


def publish_checked(spark: SparkSession, marts: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each mart, and make it current only if its rows have whole keys and texts of the declared length.

    The rows are counted and checked by the stage that writes them, so there is no
    second pass, and the counts describe just what was written.  A mart that is
    rejected or empty is never committed: readers keep its earlier version.
    Returns the status and counts of each mart; an error while writing ends the job
    before anything is committed.
    """
    version, base = new_version(), target.rstrip("/")
    status: list[tuple] = []
    for name, df in marts.items():
        key = MART_SORT_KEYS[name]
        texts = [F.count_if(F.char_length(c) > DEFAULT_TEXT_LENGTH) for c, kind in df.dtypes if kind == "string"]
        counts = {"row_count": F.count(F.lit(1)),
                  "null_keys": F.count_if(reduce(Column.__or__, [F.col(c).isNull() for c in key], F.lit(False))),
                  "long_texts": reduce(Column.__add__, texts, F.lit(0).cast("bigint"))}
        seen = Observation()
        sorted_write(df, key, f"{base}/{name}/version={version}", None if name in BASE_MARTS else 1,
                     observe=lambda out: out.observe(seen, *[count.alias(c) for c, count in counts.items()]))
        rows, null_keys, long_texts = (seen.get.get(c, 0) for c in counts)
        status.append((name, "skipped_empty" if not rows else "rejected" if null_keys or long_texts else "written", rows, null_keys, long_texts))
    commits = [(name, version, rows, datetime.now(timezone.utc)) for name, outcome, rows, *_ in status if outcome == "written"]
    if commits:
        commit(spark, commits, base)
    return spark.createDataFrame(status, CHECKED_SCHEMA)


def current_versions(spark: SparkSession, target: str) -> DataFrame:
    """The latest committed version of each published mart."""
    commits = spark.read.parquet(f"{target.rstrip('/')}/{COMMITS}")
    return commits.groupBy("mart").agg(F.max("version").alias("version"))


def read_published(spark: SparkSession, target: str, mart: str) -> DataFrame:
    """The current version of one published mart."""
    row = current_versions(spark, target).where(F.col("mart") == mart).first()
    if row is None:
        raise ValueError(f"mart {mart} has not been published under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{mart}/version={row['version']}")


def read_all_published(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The current version of every published mart, by name; all from one look at the commit log."""
    return {row["mart"]: spark.read.parquet(f"{target.rstrip('/')}/{row['mart']}/version={row['version']}")
            for row in current_versions(spark, target).collect()}


class PublishBlocked(RuntimeError):
    """Raised before anything is written when the constraint audit has failures."""


def failed_checks(audit: DataFrame) -> list[str]:
    """Names of failing audit lines (``check table.column``)."""
    rows = (audit.where(~F.col("passed")).orderBy("check", "table", "column").collect())
    return [f"{r['check']} {r['table']}.{r['column']}" for r in rows]


@contextmanager
def marts_over_cached_base(base: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """All sixteen marts, with the base marts cached while they are written."""
    for mart in base.values():
        mart.persist()
    try:
        yield marts_from_base(base)
    finally:
        for mart in base.values():
            mart.unpersist()


def build_and_publish(spark: SparkSession, valid: DataFrame, target: str,
                      raise_on_failure: bool = True, audit: DataFrame | None = None) -> DataFrame:
    """Materialise valid sales, build the sixteen marts and publish them.

    With ``audit`` (the constraint audit of the warehouse), nothing is
    published while any check fails.
    """
    if audit is not None:
        failing = failed_checks(audit)
        if failing:
            raise PublishBlocked("constraint checks failed: " + "; ".join(failing))
    with marts_over_cached_base(build_base_marts(materialize(valid, "valid-sales"))) as marts:
        return publish_marts(spark, marts, target, raise_on_failure)


def mart_table_stats(spark: SparkSession, target: str) -> DataFrame:
    """Published marts (current versions) with row count and stored size, largest first.

    Sizes come from the scan metadata of each mart's files (one row per
    file), so nothing but the commit list reaches the driver.
    """
    frames = []
    base = target.rstrip("/")
    for row in current_versions(spark, target).orderBy("mart").collect():
        name = row["mart"]
        files = (spark.read.parquet(f"{base}/{name}/version={row['version']}")
                 .select(F.col("_metadata.file_path").alias("path"),
                         F.col("_metadata.file_size").alias("size")))
        per_file = files.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
        frames.append(per_file.agg(F.sum("rows").alias("rows"), F.sum("size").alias("bytes"))
                      .select(F.lit(name).alias("table"), "rows", "bytes"))
    stats = frames[0]
    for frame in frames[1:]:
        stats = stats.unionByName(frame)
    return (stats.orderBy(F.desc("bytes"), F.asc("table"))
            .select("table", readable_size("bytes").alias("size"), F.col("rows").cast("bigint").alias("rows")))

"""Session helpers: a tuned local session and a shared scratch location.

Jobs that must materialise data (checkpoints, published marts, streaming
state) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting points at shared storage and is always read from the
session; only when it is unset (local runs, tests) is a fresh folder made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for the engine's plans: adaptive execution re-plans joins and
# coalesces partitions at runtime, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shardmart", extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the engine's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        configured = tempfile.mkdtemp(prefix="shardmart-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cluster_settings(input_bytes: int, total_cores: int,
                     partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of input.

    Shuffles start with enough partitions that each holds about
    ``partition_bytes`` (at least three waves of tasks), and adaptive
    execution coalesces the small ones and splits skewed join partitions
    larger than five times the median.  Scan splits follow the same size.
    """
    shuffle = max(total_cores * 3, -(-input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
    }


def partitions_for(spark: SparkSession, rows: int, rows_each: int = 500_000) -> int:
    """Partitions for a shuffle of ``rows`` rows, so that a task's memory doesn't grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_each))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new Parquet table in the checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan a single
    time (a checkpoint of an uncached plan computes it twice), stores it
    columnar and compressed, and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)

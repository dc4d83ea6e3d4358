"""One record per real person, whose customer ids differ from shard to shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.shards import distinct_rows
from .analytics import customer_identity_clusters
from .raw_marts import valid_rows

ATTRIBUTES = ("first_name", "last_name", "email", "country", "postal_code")


def write_persons(rows: DataFrame, target: str) -> DataFrame:
    """Write ``customer_persons`` (customer id to person) and ``persons``; returns the persons.

    Each attribute is the newest one known, by load time and then by row.  Rows
    are reduced to one per customer first, so no person gathers raw rows in a task.
    ``rows`` may repeat; only purchases must not, and they drop repeats over their few columns.
    """
    spark, base = rows.sparkSession, target.rstrip("/")
    customer_identity_clusters(rows).select("customer_id", "cluster_id").write.mode("errorifexists").parquet(f"{base}/customer_persons")
    members = spark.read.parquet(f"{base}/customer_persons")
    newest = [F.max(F.when(F.col(f"customer_{c}").isNotNull(), F.struct("loaded_at", "id", f"customer_{c}"))).alias(c) for c in ATTRIBUTES]
    customers = rows.where("sale_customer_id is not null").groupBy(F.col("sale_customer_id").alias("customer_id")).agg(*newest)
    sales = distinct_rows(valid_rows(rows), ["sale_customer_id", "sale_total_price"])
    bought = sales.groupBy(F.col("sale_customer_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("purchases"), F.sum("sale_total_price").alias("spent"))
    persons = (members.join(customers, "customer_id").join(bought, "customer_id", "left").groupBy("cluster_id")
               .agg(F.count(F.lit(1)).alias("customer_ids"), *[F.max(c).alias(c) for c in ATTRIBUTES],
                    F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchase_count"),
                    F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("total_spent")))
    (persons.select("cluster_id", "customer_ids", *[F.col(f"{c}.customer_{c}").alias(c) for c in ATTRIBUTES], "purchase_count", "total_spent")
     .write.mode("errorifexists").parquet(f"{base}/persons"))
    return spark.read.parquet(f"{base}/persons")

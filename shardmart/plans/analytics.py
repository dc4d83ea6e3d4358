"""Approximate aggregates, segmentation, forecasting and identity linking.

Sketches keep memory per group bounded however many rows a group has:

* distinct customers per country: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard error, replaced by the exact count where the
  estimate is small (a second, bounded pass over those countries only);
* price quantiles per category: Spark's mergeable quantile summary
  (``percentile_approx``), which returns actual data values;
* heavy-hitter products: a Misra-Gries summary per partition
  (``mapInPandas``), merged by summing counters.

Customer identity clusters are connected components found by repeated
min-label propagation over a customer-to-identity-key graph, with lineage
cut by writing the labels of each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import money_sum
from ..operators import joins
from ..operators.joins import hot_keys, split_hot_join
from ..session import materialize

# ------------------------------------------------------ approximate distinct

def approx_distinct_customers_by_country(valid: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per customer country.

    A theta sketch of 2^14 entries counts smaller groups exactly and larger
    ones to within about one percent.
    """
    buyers = F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", 14)).cast("double")
    return valid.groupBy("customer_country").agg(buyers.alias("approx_customers"))


# ---------------------------------------------------------------- quantiles

def approx_sale_amount_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of sale amount per category (rank error ~1/accuracy)."""
    priced = valid.where(F.col("sale_total_price").isNotNull())
    qs = F.percentile_approx("sale_total_price", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("category").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# ------------------------------------------------------------ heavy hitters

def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over batches of keys.

    Each batch's key counts are added to the counters; when more than
    ``counters`` keys are held, the (counters+1)-th largest count is taken
    off every counter and non-positive ones are dropped.  Each decrement
    removes at least ``counters + 1`` occurrences, so a key is undercounted
    by at most ``rows / (counters + 1)`` and never overcounted.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch["id"].value_counts()
            held = held.add(counts, fill_value=0).astype("int64")
            if len(held) > counters:
                cut = held.nlargest(counters + 1).iloc[-1]
                held = held - cut
                held = held[held > 0]
        # The partition's row count travels as a row with a NULL id.
        yield pd.DataFrame({"id": pd.array(list(held.index.astype("int64")) + [None], dtype="Int64"),
                            "count": list(held.values.astype("int64")) + [rows]})
    return summarise


def approx_top_products(valid: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products with more than ``share`` of valid sales, counts within ``error * N``.

    With ``counters = ceil(1 / (error / 2))`` the summed per-partition
    undercount is at most ``N * error / 2``; keeping products whose
    estimate exceeds ``(share - error / 2) * N`` therefore returns every
    product above ``share`` and none at or below ``share - error``.
    """
    counters = int(2 / error) + 1
    # Every valid sale is one row here (NULL product ids too, as they count in N).
    summaries = materialize(valid.select("id").mapInPandas(_misra_gries(counters), "id long, count long"),
                            "heavy-hitter-summaries")
    total = summaries.where(F.col("id").isNull()).agg(F.sum("count").alias("n")).first()["n"] or 0
    merged = (summaries.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.sum("count").alias("approx_sales")))
    return merged.where(F.col("approx_sales") > F.lit((share - error / 2) * total)).select(
        "id", F.col("approx_sales").cast("bigint").alias("approx_sales"))


# ------------------------------------------------------- identity clusters

def identity_links(rows: DataFrame) -> DataFrame:
    """(customer, identity key) pairs: trimmed lower-case email, or exact name and postcode."""
    email_key = F.when(F.col("customer_email").isNotNull(),
                       F.concat(F.lit("e:"), F.lower(F.trim("customer_email"))))
    name_ok = (F.col("customer_first_name").isNotNull() & F.col("customer_last_name").isNotNull()
               & F.col("customer_postal_code").isNotNull())
    name_key = F.when(name_ok, F.to_json(F.struct("customer_first_name", "customer_last_name",
                                                  "customer_postal_code")))
    base = rows.where(F.col("sale_customer_id").isNotNull())
    keys = base.select(F.col("sale_customer_id").alias("customer"),
                       F.explode(F.array(email_key, F.concat(F.lit("n:"), name_key))).alias("key"))
    return keys.where(F.col("key").isNotNull()).distinct()


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Each round gives every key the smallest label among its nodes and every
    node the smallest label among its keys (two grouped aggregates and one
    join), then lets every node jump to its label's own label (pointer
    jumping), which halves long chains each round.  Labels only ever
    decrease and always name a node of the same component, so the loop
    ends when no label changes.  Labels are written each round so
    lineage stays short and a lost executor recomputes only one round.
    """
    links = materialize(links, "identity-links")
    # Keys shared by very many customers are spread by salt, as are large clusters' labels below.
    hot = hot_keys(links, ["key"], min_rows=joins.HOT_KEY_ROWS)["key"]
    labels = materialize(nodes.select(F.col("customer"), F.col("customer").alias("label")), "labels")
    while True:
        key_min = (links.join(labels, "customer").groupBy("key")
                   .agg(F.min("label").alias("key_label"))
                   .withColumnRenamed("key", "_key"))
        proposed = (split_hot_join(links, key_min, "key", "_key", hot).groupBy("customer")
                    .agg(F.min("key_label").alias("proposed")))
        stepped = materialize(labels.join(proposed, "customer", "left")
                              .select("customer", "label",
                                      F.least("label", F.coalesce("proposed", "label")).alias("next")), "stepped")
        parents = stepped.select(F.col("customer").alias("_parent"), F.col("next").alias("jump"))
        large = hot_keys(stepped, ["next"], min_rows=joins.HOT_KEY_ROWS)["next"]
        updated = materialize(
            split_hot_join(stepped, parents, "next", "_parent", large, "left")
            .select("customer", F.least("next", F.coalesce("jump", "next")).alias("new_label"), "label")
            .select("customer", F.col("new_label").alias("label"),
                    (F.col("new_label") < F.col("label")).alias("_changed")), "labels")
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def customer_identity_clusters(rows: DataFrame) -> DataFrame:
    """Global customers of the same person, by shared email or name and postcode."""
    nodes = rows.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer")).distinct()
    labels = connected_components(identity_links(rows), nodes)
    sizes = labels.groupBy(F.col("label").alias("_label")).agg(F.count(F.lit(1)).alias("cluster_size"))
    large = hot_keys(labels, ["label"], min_rows=joins.HOT_KEY_ROWS)["label"]
    return split_hot_join(labels, sizes, "label", "_label", large).select(
        F.col("customer").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size")


# ------------------------------------------------------------ segmentation

def customer_segments(valid: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores (1-4 by quartile) and a named segment.

    The per-customer table is written once; the latest purchase date and
    the quartile cut points (one ``percentile_approx`` aggregate) are the
    only values brought to the driver.
    """
    per = materialize(valid.groupBy("customer_id").agg(
        F.max("parsed_date").alias("last_purchase"), F.count(F.lit(1)).alias("frequency"),
        money_sum("sale_total_price").alias("monetary")), "customer-rfm")
    as_of = per.agg(F.max("last_purchase").alias("d")).first()["d"]
    per = per.withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase")))
    cuts = per.agg(
        F.percentile_approx("recency_days", [0.25, 0.5, 0.75]).alias("r"),
        F.percentile_approx("frequency", [0.25, 0.5, 0.75]).alias("f"),
        F.percentile_approx("monetary", [0.25, 0.5, 0.75]).alias("m")).first()

    def score(col: str, q, higher_is_better: bool):
        c, q = F.col(col), q or [0, 0, 0]  # without sales there is nothing to score
        steps = (F.when(c <= q[0], 1).when(c <= q[1], 2).when(c <= q[2], 3).otherwise(4))
        return (F.lit(5) - steps) if not higher_is_better else steps

    scored = (per.withColumn("r_score", score("recency_days", cuts["r"], False))
              .withColumn("f_score", score("frequency", cuts["f"], True))
              .withColumn("m_score", score("monetary", cuts["m"], True)))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 3) & (f >= 3) & (m >= 3), "champions")
               .when((f >= 3) & (m >= 3), "loyal_at_risk")
               .when(r >= 3, "recent")
               .when((r <= 2) & (f <= 2), "lapsed")
               .otherwise("occasional"))
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score", segment.alias("segment"))


# ------------------------------------------------------------- forecasting

def monthly_revenue_forecast(time_analysis_df: DataFrame, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months: linear trend times a calendar-month seasonal index.

    The trend is least squares of revenue on the month number; each calendar
    month's index is its mean ratio of actual to trend.  All inputs are the
    monthly aggregate, a few hundred rows at most.
    """
    series = materialize(time_analysis_df.select(
        (F.col("year") * 12 + F.col("month") - 1).cast("bigint").alias("t"), "month",
        F.col("monthly_revenue").alias("y")).where(F.col("y").isNotNull()), "monthly-series")
    # The fitted line is three numbers; they are the only values brought back.
    fit = series.agg(F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"),
                     F.max("t").alias("last_t"), F.avg("y").alias("mean")).first()
    slope = fit["slope"] if fit["slope"] is not None else 0.0
    intercept = fit["intercept"] if fit["intercept"] is not None else fit["mean"] or 0.0  # one month has no trend
    trend = F.lit(intercept) + F.lit(slope) * F.col("t")
    seasonal = (series.withColumn("ratio", F.try_divide(F.col("y"), trend))
                .groupBy("month").agg(F.avg("ratio").alias("seasonal_index")))
    last_t = fit["last_t"] if fit["last_t"] is not None else 0
    future = (seasonal.sparkSession.range(last_t + 1, last_t + horizon + 1).withColumnRenamed("id", "t")
              .withColumn("month", (F.col("t") % 12 + 1).cast("int")))
    return (future.join(seasonal, "month", "left")
            .select((F.floor(F.col("t") / 12)).cast("int").alias("year"), "month",
                    trend.alias("trend"), F.coalesce("seasonal_index", F.lit(1.0)).alias("seasonal_index"),
                    (trend * F.coalesce("seasonal_index", F.lit(1.0))).alias("forecast_revenue"))
            .orderBy("year", "month"))


"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmart.session import materialize


def local_forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions ``a`` and ``b`` of ``nodes``, as one link from each node to its group's smallest.

    Repeats "take the smallest label among linked nodes, then the label of
    that label" until nothing changes, so a group of any shape costs few passes.
    """
    order = np.argsort(nodes, kind="stable")
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    a, b = rank[a], rank[b]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        np.minimum.at(label, label[a], before[b])
        np.minimum.at(label, label[b], before[a])
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            break
    linked = label != np.arange(len(nodes))
    return nodes[order[linked]], nodes[order[label[linked]]]


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node that it can reach: columns ``node`` and ``component``.

    ``links`` has two bigint columns ``a`` and ``b``.  Each round first ties
    every node's larger neighbours to its smallest neighbour, then its smaller
    ones, which shrinks any component to a star in a logarithmic number of
    rounds.  Every round is written to the checkpoint folder; only two sums
    per round reach the driver.
    """
    def tie(edges: DataFrame, which: str) -> DataFrame:
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        tied = edges.join(least, "u")
        if which == "larger":
            return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = tied.select("u", F.col("m").alias("v"))
        return own.union(tied.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))

    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = materialize(tie(tie(both, "larger").distinct(), "smaller").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())

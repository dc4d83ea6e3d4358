"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Vectors have integer components, and a score is their inner product.  Each
vector keeps a summary: it is halved again and again, and every segment stores
its mean and its deviation, both times the root of its length.  Then, by
Cauchy-Schwarz, the scores of one segment lie within

    mean * mean  -/+  deviation * deviation

and their sums bound the whole score.  A search starts with the bounds of whole
vectors, drops the rows that can't reach its range or its first ``k`` places, and
halves the segments for those that are left.  Only what passes the finest
segments is scored exactly, in 64-bit integers.

Anchors and rows are dealt in blocks, and every block of anchors meets every
block of rows in one task.  A task returns its best rows only, so neither a
frequent label nor a frequent vector makes a task larger.

Rows with a NULL id, label or vector, or with NULL components, take no part;
repeated ids count once.  Vectors of different lengths never meet.  Scores must fit
into 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_groups, map_rows
from shardmart.session import materialize

LEVELS = 4            # whole vectors, then 2, 4 and 8 segments
ANCHOR_ROWS, BLOCK_ROWS = 4096, 32768


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of the segments of each row, for ever shorter segments."""
    size, found = vectors.shape[1], []
    for level in range(min(LEVELS, size.bit_length())):
        edges = [(i * size) >> level for i in range((1 << level) + 1)]
        parts = [vectors[:, a:b].astype(np.float64) for a, b in zip(edges, edges[1:])]
        found.append((np.stack([p.mean(axis=1) * p.shape[1] ** 0.5 for p in parts], axis=1),
                      np.stack([p.std(axis=1) * p.shape[1] ** 0.5 for p in parts], axis=1)))
    return found


def best_rows(anchor: int, vectors: np.ndarray, levels: list, rows: np.ndarray, k: int, low: float = -np.inf, high: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` of ``rows`` with a score from ``low`` to ``high``, highest first, then by position; with their scores."""
    for means, deviations in levels:
        if len(rows) <= k:
            break
        middle, reach = means[rows] @ means[anchor], deviations[rows] @ deviations[anchor]
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding of the bounds
        least, most = middle - reach, middle + reach
        inside = least[(least >= low) & (most <= high)]
        needed = max(low, np.partition(inside, -k)[-k]) if len(inside) >= k else low
        rows = rows[(most >= needed) & (least <= high)]
    scores = vectors[rows] @ vectors[anchor]
    fits = (scores >= low) & (scores <= high)
    rows, scores = rows[fits], scores[fits]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _blocks(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of anchors together with every block of rows; anchors come first in a group."""
    counts = [-(-df.count() // size) or 1 for df, size in ((anchors, ANCHOR_ROWS), (rows, BLOCK_ROWS))]

    def dealt(df: DataFrame, own: int, side: str, other: str) -> DataFrame:
        return (df.withColumn(side, F.expr(f"int(pmod(xxhash64(vec_id), {counts[own]}))"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(counts[1 - own] - 1)))))

    asked = dealt(anchors, 0, "anchors", "rows").withColumn("asks", F.lit(True))
    return asked.unionByName(dealt(rows, 1, "rows", "anchors").withColumn("asks", F.lit(False)), allowMissingColumns=True)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its first positives, the first negatives that score ``least_percent`` to 100 % of the positive.

    ``vectors`` has ``vec_id``, ``label``, ``vector`` (array of integers) and ``is_anchor``.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    best = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"

    def describe(batch: pa.RecordBatch) -> dict:
        column = batch.column("vector")
        held = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.cumsum([0, *pa.compute.list_value_length(column).to_pylist()])
        return {"vec_id": batch.column("vec_id"), "label": batch.column("label"), "size": np.diff(cuts), "vector": [held[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]}

    def search(rows: pa.Table, ask) -> dict | None:
        """``ask`` yields the searches of one anchor: positive id, its score, rows allowed, number and range."""
        rows = rows.sort_by("vec_id")
        ids, asks = rows["vec_id"].to_numpy(), rows["asks"].to_numpy()
        labels = np.unique(rows["label"].to_numpy(), return_inverse=True)[1]
        vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.int64).reshape(len(ids), -1)
        levels = summaries(vectors)
        out: list[tuple] = []
        for anchor in np.flatnonzero(asks):
            for positive, score, allowed, k, low, high in ask(rows, anchor, ~asks & (ids != ids[anchor]), labels == labels[anchor]):
                found, scores = best_rows(anchor, vectors, levels, np.flatnonzero(allowed), k, low, high)
                out += [(ids[anchor], positive, score, i, s) for i, s in zip(ids[found], scores, strict=True)]
        return dict(zip(("anchor_id", "positive_id", "positive_score", "found_id", "score"), zip(*out), strict=True)) if out else None

    def ask_positives(rows: pa.Table, anchor: int, others: np.ndarray, same: np.ndarray):
        yield None, None, others & same, positives, -np.inf, np.inf

    def ask_negatives(rows: pa.Table, anchor: int, others: np.ndarray, same: np.ndarray):
        for p in rows["found"][int(anchor)].as_py():
            # 100 * score >= least_percent * positive_score, in whole numbers
            yield p["positive_id"], p["positive_score"], others & ~same, negatives, -(-least_percent * p["positive_score"] // 100), p["positive_score"]

    def first(df: DataFrame, per: list[str], k: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*per).orderBy(F.desc("score"), "found_id"))).where(F.col("rank") <= k)

    sound = vectors.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)").dropDuplicates(["vec_id"])
    described = materialize(map_rows(sound.select("vec_id", "label", "vector"), describe, "vec_id bigint, label bigint, size int, vector binary").where("size > 0"), "vectors")
    anchors = materialize(described.join(sound.where("is_anchor").select("vec_id"), "vec_id"), "anchors")
    group = ["size", "anchors", "rows"]
    near = first(map_groups(_blocks(anchors, described), group, lambda rows: search(rows, ask_positives), best), ["anchor_id"], positives)
    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("found"))
    asked = materialize(anchors.join(asked, "vec_id"), "positives")
    mined = first(map_groups(_blocks(asked, described), group, lambda rows: search(rows, ask_negatives), best), ["anchor_id", "positive_id"], negatives)
    return mined.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Near-duplicate vectors by p-stable hashing and exact cosine checks.

Vectors are scaled to length one, so a cosine is a Euclidean distance.  Each
hash table projects them on ``PROJECTIONS`` Gaussian directions, shifts and
cuts the results into cells of ``CELL`` width, and near vectors share all
cells of some table.  Vectors that meet in a table are compared exactly, in
double precision and in blocks, so a bucket of any size is handled without
listing its pairs.  A pair counts in the first table where it meets.

A pair at the wanted cosine is missed about once in 1,500 times, whatever the
number of vectors: more vectors get more projections, so that unrelated ones meet
more rarely, and as many more tables as that takes.  The pairs compared then grow
with about the 1.3th power of the vectors.

Vectors that are NULL, of zero length, or hold NULL or non-finite components
link with nothing, nor do vectors of different dimensions.  Rows that repeat
a ``vec_id`` count once; a vector whose ``vec_id`` is NULL links with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_groups, map_rows
from shardmart.llm.blocks import meeting_blocks
from shardmart.llm.components import connected_components, local_forest
from shardmart.llm.shingles import STEP, mixed
from shardmart.session import materialize

PROJECTIONS = 6
MET_BY_CHANCE = 660   # unrelated vectors that one may meet in a table before a further projection is due
MISSED = 1 / 1500
CELL = 2.0
BLOCK_ROWS = 2000


def same_cell(cosine: float) -> float:
    """How often two unit vectors fall into the same cell of one projection."""
    width = CELL / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (1 - math.exp(-width * width / 2))


def table_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """Tables and projections for a number of vectors."""
    projections = max(PROJECTIONS, math.ceil(math.log(max(vectors, 1) / MET_BY_CHANCE) / -math.log(same_cell(0))))
    return math.ceil(math.log(MISSED) / math.log1p(-same_cell(cosine) ** projections)), projections


def buckets(unit: np.ndarray, tables: int, projections: int, cell: float = CELL) -> np.ndarray:
    """One 32-bit bucket per vector (row of ``unit``) and table."""
    rng = np.random.default_rng(unit.shape[1])
    directions = rng.standard_normal((unit.shape[1], tables * projections))
    shifts = rng.uniform(0, cell, tables * projections)
    cells = np.floor((unit @ directions + shifts) / cell).astype(np.int64).view(np.uint64)
    total = np.full((len(unit), tables), unit.shape[1], np.uint64)
    for i in range(projections):
        total = mixed(total * STEP + cells[:, i::projections])
    return (total >> np.uint64(33)).astype(np.int32)


def vector_links(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Per ``vec_id``: ``n_links``, ``component_id`` (smallest id reachable) and ``kept`` (it is that smallest one)."""

    def describe(batch: pa.RecordBatch) -> dict:
        out: dict = {"vec_id": [], "vector": [], "buckets": []}
        values = [None if v is None else np.array(v, np.float64) for v in batch.column("embedding").to_pylist()]
        for size in {len(v) for v in values if v is not None and len(v)}:
            rows = [i for i, v in enumerate(values) if v is not None and len(v) == size]
            raw = np.stack([values[i] for i in rows])
            top = np.abs(raw).max(axis=1, keepdims=True)
            sound = np.isfinite(raw).all(axis=1) & (top[:, 0] > 0)
            unit = raw[sound] / top[sound]
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            out["vec_id"] += batch.column("vec_id").take(pa.array(np.array(rows)[sound])).to_pylist()
            out["vector"] += [v.tobytes() for v in unit]
            out["buckets"] += list(buckets(unit, tables, projections)) if len(unit) else []
        return out

    def compare(rows: pa.Table) -> dict | None:
        ids, block, table = rows["vec_id"].to_numpy(), rows["block"].to_numpy(), rows["table"][0].as_py()
        left, right = (np.flatnonzero(block == rows[side][0].as_py()) for side in ("left", "right"))
        unit = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(len(ids), -1)
        near = unit[left] @ unit[right].T >= cosine
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        once = ids[a] < ids[b] if rows["left"][0] == rows["right"][0] else ids[a] != ids[b]
        a, b = a[once], b[once]
        if not len(a):
            return None
        met = np.stack(rows["buckets"].to_numpy())[:, :table]
        new = np.ones(len(a), bool)
        for earlier in range(table):
            new &= met[a, earlier] != met[b, earlier]
        a, b = a[new], b[new]
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        parent = dict(zip(*map(np.ndarray.tolist, local_forest(ids, a, b)), strict=True))
        linked = np.flatnonzero(links)
        return {"vec_id": ids[linked], "links": links[linked], "parent": [parent.get(i, i) for i in ids[linked].tolist()]}

    tables, projections = table_plan(vectors.count(), cosine)
    distinct = vectors.select("vec_id", "embedding").dropDuplicates(["vec_id"])
    described = materialize(map_rows(distinct.where("vec_id is not null"), describe, "vec_id bigint, vector binary, buckets array<int>"), "vectors")
    members = described.select("vec_id", F.posexplode("buckets").alias("table", "bucket"))
    dealt = meeting_blocks(members, ["table", "bucket"], "vec_id", BLOCK_ROWS).join(described, "vec_id")
    found = materialize(map_groups(dealt, ["table", "bucket", "left", "right"], compare, "vec_id bigint, links bigint, parent bigint"), "vector-links")
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("parent").alias("b")))
    return (distinct.select("vec_id")
            .join(found.groupBy("vec_id").agg(F.sum("links").alias("n_links")), "vec_id", "left")
            .join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

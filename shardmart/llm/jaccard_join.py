"""Near-duplicate documents: all links with a shingle Jaccard similarity of at least a threshold.

1. Every document becomes its set of distinct word shingles; documents with
   equal sets form one class, which the smallest ``doc_id`` stands for.
2. Sets that could be similar are brought together by a prefix filter.  Each
   set is sampled at a rate that depends on its size only, so similar sets
   sample the same shingles, about ``SAMPLE`` or somewhat more.  Samples are
   ordered from rare to common by exact counts over all sets.  As similar sets
   differ in few shingles, the first ones of both samples hold one in common.
   Lines and passages that many documents share come last and tie nothing
   together, unless they make up about half of a document.  Sets of up to
   ``SAMPLE`` shingles are sampled whole and never missed; for longer ones
   exactly at the threshold the chance of a miss is below ``MISSED``.
3. Within each group so found, a T-occurrence search finds every link: a
   partner must occur in at least T of a set's inverted lists, so the longest
   lists are set aside, the short ones are merged by counting, and only
   candidates that can still reach T are looked up in the long lists by
   binary search (DivideSkip).  The Jaccard condition is then tested exactly.
4. Connected components of the links are the groups of near duplicates.

A group of any size is searched in blocks, so no task holds a whole large
group, and a search returns a spanning forest rather than its pairs.

NULL and empty texts have no shingles and link with nothing.  Repeated rows
are returned as often as they occur; rows with the same ``doc_id`` count as
one document.  A NULL ``doc_id`` is never linked: its component is NULL.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_groups, map_rows, utf8
from shardmart.llm.blocks import meeting_blocks
from shardmart.llm.components import connected_components, local_forest
from shardmart.llm.shingles import STEP, mixed, shingle_set
from shardmart.session import materialize

SAMPLE = 64
MISSED = 1e-7
BAND_GROWTH = 1.5
BLOCK_ROWS = 1000
DESCRIBED = "doc_id bigint, n_shingles bigint, digest binary, own array<bigint>, own_spare int, larger array<bigint>, larger_spare int"


def _bands(percent: int) -> np.ndarray:
    """Smallest set size of each size band; similar sets lie in the same band or in neighbouring ones."""
    growth, starts = max(BAND_GROWTH, 100 / percent), [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, math.ceil(starts[-1] * growth)))
    return np.array(starts)


@cache
def first_needed(sampled: int, percent: int) -> int:
    """How many of a sample's shingles to look at, so that one is practically surely in a similar set.

    A similar set lacks at most ``100 - percent`` in a hundred shingles; the
    number of those in a sample has a thinner tail than the binomial one.
    """
    lacking, left = 1 - percent / 100, 1.0
    for needed in range(sampled):
        if left <= MISSED / 2:
            return needed
        left -= math.comb(sampled, needed) * lacking**needed * (1 - lacking) ** (sampled - needed)
    return sampled


def samples(shingles: np.ndarray, percent: int, bands: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Two samples of a set, each with the number of its commonest shingles that can be left out.

    The first is for sets of its own size band, the second for those of the
    next band; that one is empty unless a similar set could be so much larger.
    """
    size = len(shingles)
    own = int(np.searchsorted(bands, size, "right")) - 1
    drawn = []
    for band in (own, own + 1):
        if not size or band > own and size * 100 < bands[band] * percent:
            drawn.append((np.zeros(0, np.int64), 0))
            continue
        whole = bands[band] <= SAMPLE
        sample = shingles if whole else shingles[:np.searchsorted(shingles, np.uint64(SAMPLE * 2**64 // int(bands[band])))]
        needed = size * (100 - percent) // 100 + 1 if whole else first_needed(len(sample), percent)
        drawn.append((mixed(sample + STEP * np.array([band], np.uint64)).view(np.int64), len(sample) - needed))
    return drawn


def search_links(sets: list[np.ndarray], queries: np.ndarray, indexed: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of a query and an indexed set that reach the similarity (DivideSkip)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(indexed, sizes[indexed])
    shingles = np.concatenate([sets[i] for i in indexed])
    order = np.lexsort((owner, shingles))
    lists, starts, lengths = np.unique(shingles[order], return_index=True, return_counts=True)
    owner = owner[order]
    places = np.repeat(np.arange(len(lists)), lengths) * len(sets) + owner  # sorted: list, then owner
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in queries:
        at = np.minimum(np.searchsorted(lists, sets[q]), len(lists) - 1)
        at = at[lists[at] == sets[q]]
        needed = -(-sizes[q] * percent // 100)
        if len(at) < needed:
            continue
        at = at[np.argsort(-lengths[at], kind="stable")]
        aside = min(needed - 1, int(needed / (0.01 * math.log2(lengths[at[0]] + 1) + 1)))
        long, short = at[:aside], at[aside:]
        spans = lengths[short]
        merged = np.arange(spans.sum()) + np.repeat(starts[short] - np.cumsum(spans) + spans, spans)
        counts = np.bincount(owner[merged], minlength=len(sets))
        near = np.flatnonzero(counts >= needed - aside)
        near = near[(near != q) & (sizes[near] * 100 >= sizes[q] * percent) & (sizes[q] * 100 >= sizes[near] * percent)]
        if len(near) and aside:
            probes = long[:, None] * len(sets) + near
            hit = np.minimum(np.searchsorted(places, probes), len(places) - 1)
            counts[near] += (places[hit] == probes).sum(axis=0)
        common = counts[near]
        near = near[common * 100 >= (sizes[q] + sizes[near] - common) * percent]
        found_a.append(np.full(len(near), q))
        found_b.append(near)
    return np.concatenate(found_a), np.concatenate(found_b)


def candidate_ties(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that tie together all sets which share one of their rare shingles."""
    sampled = sets.select("doc_id", F.explode(F.array(
        F.struct(F.lit(0).alias("band"), F.col("own_spare").alias("spare"), F.col("own").alias("keys")),
        F.struct(F.lit(1).alias("band"), F.col("larger_spare").alias("spare"), F.col("larger").alias("keys")))).alias("sample"))
    keys = sampled.select("doc_id", "sample.band", "sample.spare", F.explode("sample.keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # Shingles of one set only are the rarest, so what can be left out comes off the shared ones.
    rare = (keys.join(shared, "key").groupBy("doc_id", "band", "spare").agg(F.sort_array(F.collect_set(F.struct("sets", "key"))).alias("found"))
            .where("size(found) > spare").select("doc_id", F.explode(F.expr("slice(found, 1, size(found) - spare)")).alias("found"))
            .select("doc_id", "found.key"))
    rare = materialize(rare, "rare-shingles")
    firsts = rare.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    return rare.join(firsts, "key").select(F.col("doc_id").alias("a"), "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links."""
    bands = _bands(percent)

    def describe(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
        own, larger = zip(*(samples(s, percent, bands) for s in sets), strict=True)
        return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "own": [s for s, _ in own], "own_spare": [n for _, n in own],
                "larger": [s for s, _ in larger], "larger_spare": [n for _, n in larger]}

    def links(rows: pa.Table) -> dict:
        ids, block = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        sets = [shingle_set(text, width) for text in rows["text"].to_pylist()]
        queries, indexed = (np.flatnonzero(block == rows[side][0].as_py()) for side in ("left", "right"))
        a, b = search_links(sets, queries, indexed, percent) if len(queries) and len(indexed) else (queries[:0], indexed[:0])
        return dict(zip("ab", local_forest(ids, a, b), strict=True))

    texts = docs.select("doc_id", utf8("text").alias("text"))
    described = materialize(map_rows(texts, describe, DESCRIBED), "shingles")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    classed = materialize(filled.select("doc_id", "digest").join(classes, "digest").select("doc_id", "first_id").distinct(), "classes")

    firsts = classed.where("doc_id = first_id").select("doc_id")
    groups = connected_components(candidate_ties(filled.join(firsts, "doc_id", "left_semi")))
    dealt = materialize(meeting_blocks(groups, ["component"], "node", BLOCK_ROWS), "blocks")
    rows = texts.join(dealt.withColumnRenamed("node", "doc_id"), "doc_id")
    found = map_groups(rows, ["component", "left", "right"], links, "a bigint, b bigint")
    copies = classed.where("doc_id > first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    component = connected_components(found.union(copies))
    return (described.select("doc_id", "n_shingles")
            .join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))

"""Passages that repeat anywhere in a corpus, taken out by longest-previous-factor arrays.

Texts are UTF-8 bytes, and a passage counts from ``width`` bytes on.  A suffix
array of the whole corpus would have to send ``width`` bytes for every byte of
text, so suffixes are sorted only where they can matter:

1. Of the short grams in each window of ``width`` bytes, the one with the
   smallest hash is its anchor.  Equal windows have equal anchors, so only
   windows with the same anchor need comparing.  Neighbouring windows with the
   same anchor form a run, and equal runs are counted as one.
2. The different runs of an anchor are laid one after another, in the order of
   their first places in the corpus, and a suffix array sorts their windows.
   The previous smaller position in suffix order is an earlier match of a
   window, the previous larger one a later match.
3. Windows with a match cover the bytes to remove.  All windows of a run
   contain its anchor, so what they cover has no gaps: the first and the last
   of them are enough.

An anchor with more runs than one task should hold (a passage with ever new
surroundings) has its windows counted by hash instead, which Spark splits as it
likes.  With ``keep_first`` the earliest copy, by ``doc_id`` and position,
stays; otherwise every copy goes, the first one too.

NULL texts are empty, and matches never cross documents.  Rows that are equal in
``doc_id`` and text are one document, returned as often as they occur.  Rows
with a NULL ``doc_id`` take part like all others and come first in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_groups, map_rows, utf8
from shardmart.llm.shingles import STEP, mixed
from shardmart.session import materialize

PIECE = 1 << 19        # windows looked at together; positions in a piece must fit into RANK_BITS
RANK_BITS = 21         # three ranks fit into one 64-bit sort key
DOC = "doc struct<doc_id:bigint,text_hash:bigint>"


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (a power of two) from each position on."""
    held, length, factor = text.astype(np.uint64) + np.uint64(1), 1, STEP
    while length < size:
        held = mixed(held[:-length] * factor + held[length:])
        length, factor = length * 2, factor + np.uint64(2)
    return held


def anchored_runs(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window of each run of windows that share an anchor."""
    size = 1 << ((width // 8).bit_length() - 1)
    span = width - size + 1
    hashes = gram_hashes(text, size)
    low = np.uint64((1 << RANK_BITS) - 1)
    # the position in the low bits makes the leftmost of equal grams the anchor
    placed = np.pad((hashes | low) - low + np.arange(len(hashes), dtype=np.uint64), (0, -len(hashes) % span), constant_values=np.uint64(2**64 - 1)).reshape(-1, span)
    ahead = np.minimum.accumulate(placed[:, ::-1], axis=1)[:, ::-1].ravel()[:len(hashes) - span + 1]
    behind = np.minimum.accumulate(placed, axis=1).ravel()[span - 1:len(hashes)]
    anchors = (np.minimum(ahead, behind) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return hashes[anchors[first]].view(np.int64), first, np.append(first[1:], len(anchors)) - 1


def text_runs(text: bytes, width: int) -> np.ndarray:
    """Columns key, run (a hash of its text), start and last of all runs of a text.

    In periodic text equal runs follow each other: the second and all later ones become a single row.
    """
    found = [np.zeros((4, 0), np.int64)]
    for at in range(0, len(text) - width + 1, PIECE):
        piece = text[at:at + PIECE + width - 1]
        keys, first, last = anchored_runs(np.frombuffer(piece, np.uint8), width)
        runs = np.fromiter((xxhash.xxh3_64_intdigest(piece[a:b]) for a, b in zip(first.tolist(), (last + width).tolist(), strict=True)), np.uint64, len(keys)).view(np.int64)
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (runs[1:] != runs[:-1])
        kept = np.flatnonzero(fresh | np.append(True, fresh[:-1]))
        until = np.where(fresh[kept], kept, np.append(kept[1:], len(keys)) - 1)
        found.append(np.stack([keys[kept], runs[kept], first[kept] + at, last[until] + at]))
    return np.concatenate(found, axis=1)


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(keys[order[1:]] != keys[order[:-1]])
    return ranks


def matches(text: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the ``width`` bytes from each start on occur at an earlier, and at a later start.

    Suffixes are ranked by their first 8, 24, 72, ... bytes.  The suffix array
    holds the starts by their first ``width`` bytes, equal ones by position.
    There the previous smaller position of a start is its left neighbour if both
    share ``width`` bytes; else its longest previous factor is shorter.
    """
    ahead = np.pad(text, (0, 8)).astype(np.uint64)
    packed = sum((ahead[i:i + len(text)] << np.uint64(56 - 8 * i) for i in range(8)), np.uint64(0))
    ranks, length = _ranks(packed), 8
    while length * 3 < width:
        later = np.pad(ranks, (0, 2 * length))
        ranks = _ranks((ranks << 2 * RANK_BITS) | (later[length:length + len(text)] << RANK_BITS) | later[2 * length:2 * length + len(text)])
        length *= 3
    keys = (ranks[starts] << 2 * RANK_BITS) | (ranks[starts + min(length, width - length)] << RANK_BITS) | ranks[starts + width - length]
    suffixes = np.argsort(keys, kind="stable")
    equal = keys[suffixes[1:]] == keys[suffixes[:-1]]
    earlier, later = np.zeros((2, len(starts)), bool)
    earlier[suffixes[1:]] = equal
    later[suffixes[:-1]] = equal
    return earlier, later


def packed_texts(docs: DataFrame) -> DataFrame:
    """Columns ``doc`` and ``packed``: texts compressed before they are shuffled."""
    def pack(batch: pa.RecordBatch) -> dict:
        return {"doc": batch.column("doc"), "packed": [zstandard.compress(text, 1) for text in batch.column("text").to_pylist()]}

    return map_rows(docs, pack, f"{DOC}, packed binary")


def repeated_spans(docs: DataFrame, width: int, keep_first: bool, group_runs: int) -> DataFrame:
    """Byte spans to remove, as ``doc``, ``start`` and ``end``; they may overlap."""
    place = F.struct("doc", "start")

    def describe(batch: pa.RecordBatch) -> dict:
        found = [text_runs(text, width) for text in batch.column("text").to_pylist()]
        owner = pa.array(np.repeat(np.arange(len(found)), [f.shape[1] for f in found]))
        key, run, start, last = np.concatenate(found, axis=1)
        return {"key": key, "run": run, "doc": batch.column("doc").take(owner), "start": start, "last": last}

    def cut_out(batch: pa.RecordBatch) -> dict:
        owner, out = [], []
        for i, (packed, wanted) in enumerate(zip(batch.column("packed").to_pylist(), batch.column("wanted").to_pylist(), strict=True)):
            text = zstandard.decompress(packed)
            owner += [i] * len(wanted)
            out += [(w["key"], w["run"], w["runs"], w["start"], text[w["start"]:w["last"] + width]) for w in wanted]
        return {"doc": batch.column("doc").take(pa.array(owner, pa.int64())), **dict(zip(("key", "run", "runs", "start", "text"), zip(*out), strict=True))}

    def compare(rows: pa.Table) -> dict | None:
        doc_id, text_hash = rows["doc"].combine_chunks().flatten()
        placed = pa.table({"doc_id": doc_id, "text_hash": text_hash, "start": rows["start"]})
        order = pa.compute.sort_indices(placed, [(c, "ascending") for c in placed.column_names], null_placement="at_start").to_numpy()
        runs, texts = rows["run"].to_numpy()[order], rows["text"].to_pylist()
        once = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))  # repeated rows of a document repeat its runs
        runs, parts = runs[once], [texts[i] for i in order[once]]
        sizes = np.array([len(p) for p in parts])
        windows = sizes - width + 1
        owner = np.repeat(np.arange(len(parts)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = np.repeat(np.cumsum(sizes) - sizes, windows) + offset
        earlier, later = matches(np.frombuffer(b"".join(parts), np.uint8), starts, width)
        hit = np.flatnonzero(earlier if keep_first else earlier | later)
        if not len(hit):
            return None
        bounds = np.flatnonzero(np.diff(owner[hit], prepend=-1))
        return {"key": np.full(len(bounds), rows["key"][0].as_py()), "run": runs[owner[hit[bounds]]],
                "low": offset[hit[bounds]], "high": offset[hit[np.append(bounds[1:], len(hit)) - 1]]}

    def window_hashes(batch: pa.RecordBatch) -> dict:
        size = 1 << (width.bit_length() - 1)
        out = []
        for text in batch.column("text").to_pylist():
            part = gram_hashes(np.frombuffer(text, np.uint8), size)
            out.append(mixed(part[:len(text) - width + 1] * STEP + part[width - size:]).view(np.int64))
        return {**{c: batch.column(c) for c in ("key", "run", "doc", "start")}, "windows": out}

    runs = materialize(map_rows(docs, describe, f"key bigint, run bigint, {DOC}, start bigint, last bigint"), "runs")
    at = F.xxhash64("doc", "start")
    shared = runs.groupBy("key").agg(F.min(at).alias("a"), F.max(at).alias("b")).where("a <> b").select("key")
    runs = materialize(runs.join(shared, "key"), "shared-runs")
    distinct = runs.groupBy("key", "run").agg(F.min(F.struct("doc", "start", "last")).alias("first"), (F.min(at) != F.max(at)).alias("copied"))
    distinct = materialize(distinct, "distinct-runs")

    groups = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1")
    wanted = (distinct.join(groups, "key").groupBy("first.doc")
              .agg(F.collect_list(F.struct("key", "run", "runs", "first.start", "first.last")).alias("wanted")))
    compared = materialize(map_rows(packed_texts(docs).join(wanted, "doc"), cut_out, f"key bigint, run bigint, runs bigint, {DOC}, start bigint, text binary"), "compared-runs")
    found = map_groups(compared.where(f"runs <= {group_runs}"), ["key"], compare, "key bigint, run bigint, low bigint, high bigint")
    if groups.where(f"runs > {group_runs}").limit(1).count():
        windows = map_rows(compared.where(f"runs > {group_runs}"), window_hashes, f"key bigint, run bigint, {DOC}, start bigint, windows array<bigint>")
        windows = materialize(windows.select("key", "run", place.alias("place"), F.posexplode("windows").alias("offset", "window")), "windows")
        repeated = windows.groupBy("key", "window").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest <> latest")
        hits = windows.join(repeated, ["key", "window"]).where("place <> earliest" if keep_first else "true")
        found = found.union(hits.groupBy("key", "run").agg(F.min("offset").cast("bigint").alias("low"), F.max("offset").cast("bigint").alias("high")))

    judged = distinct.join(found, ["key", "run"], "left").where("copied or low is not null").select("key", "run", "first", "copied", "low", "high")
    whole = (place != F.struct("first.doc", "first.start")) if keep_first else F.col("copied")
    return (runs.join(judged, ["key", "run"]).where(whole | F.col("low").isNotNull())
            .select("doc", F.when(whole, F.col("start")).otherwise(F.col("start") + F.col("low")).alias("start"),
                    (F.when(whole, F.col("last")).otherwise(F.col("start") + F.col("high")) + width).alias("end")))


def without_repeated_passages(docs: DataFrame, width: int = 400, keep_first: bool = True, group_runs: int | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, the removed ``spans`` (byte offsets, apart from each other) and ``kept``, the bytes left.

    ``width`` is 8 bytes or more.  Up to ``group_runs`` different runs of an
    anchor are compared in one task; the default is as many as fit its sort keys.
    """
    def cut(batch: pa.RecordBatch) -> dict:
        sizes, spans, kept = [], [], []
        for packed, raw in zip(batch.column("packed").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text, merged = zstandard.decompress(packed), []
            for start, end in sorted((s["start"], s["end"]) for s in raw or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(edge for span in merged for edge in span.values()), len(text)]
            sizes.append(len(text))
            spans.append(merged)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return {"doc_id": batch.column("doc").field("doc_id"), "n_bytes": sizes, "spans": spans, "kept": kept}

    texts = docs.select("doc_id", utf8("text").alias("text")).select("text", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"))
    fitting = (1 << RANK_BITS) // (2 * width)
    spans = repeated_spans(texts, width, keep_first, min(group_runs or fitting, fitting))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return map_rows(packed_texts(texts).join(spans, "doc", "left"), cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")

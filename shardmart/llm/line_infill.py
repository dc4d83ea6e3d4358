"""Fill-in-the-middle training texts, cut at line ends.

The line ends of a text are held like a Roaring bitmap: offsets are grouped by
their high 16 bits, and each group is the smallest of three containers, an
array of the low bits, a bitmap, or runs of successive values.  Cumulative
cardinalities tell which container holds the k-th line end, and a local select
finds it there.  So a text with millions of lines costs little memory, and
both cuts are found without walking its lines.

A part is cut after 0 to n of a text's n lines, at two places that follow from
``doc_id`` and ``seed`` alone.  Texts that are empty or contain a marker stay
plain, as do those that the rate leaves out.  ``psm`` puts the suffix between prefix
and middle, ``spm`` puts it first.  Offsets count code points.

NULL texts are empty, and a NULL ``doc_id`` counts as an empty one.  Repeated
rows give repeated results.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_rows, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WORD = 64


def container(low: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """The smallest form of sorted 16-bit values: its kind, its data, and its cardinalities up to each entry where it has several values an entry."""
    breaks = np.flatnonzero(np.diff(low.astype(np.int64)) != 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(low), 8192):
        first = np.append(0, breaks)
        return "runs", low[first], np.append(first, len(low))
    if len(low) <= 4096:
        return "array", low, low[:0]
    bits = np.zeros(1 << 16, np.uint8)
    bits[low] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    return "bitmap", words, np.append(0, np.cumsum(np.bitwise_count(words).astype(np.int64)))


def boundary_set(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """High parts, cumulative cardinalities (from 0) and containers of sorted offsets."""
    high, first = np.unique(offsets >> 16, return_index=True)
    ends = np.append(first, len(offsets))
    return high, ends, [container((offsets[a:b] & 0xFFFF).astype(np.uint16)) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def select(held: tuple[np.ndarray, np.ndarray, list], k: int) -> int:
    """The ``k``-th smallest offset of a boundary set, counted from 0."""
    high, ends, containers = held
    at = int(np.searchsorted(ends, k, "right")) - 1
    kind, data, before = containers[at]
    k -= int(ends[at])
    if kind == "array":
        low = int(data[k])
    else:
        entry = int(np.searchsorted(before, k, "right")) - 1
        k -= int(before[entry])
        if kind == "runs":
            low = int(data[entry]) + k
        else:
            bits = np.unpackbits(data[entry:entry + 1].view(np.uint8), bitorder="little")
            low = entry * WORD + int(np.flatnonzero(bits)[k])
    return (int(high[at]) << 16) + low


def line_ends(text: str) -> np.ndarray:
    """Offset after each line; the last line may lack its line end."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(points == 10) + 1
    return ends if not len(points) or points[-1] == 10 else np.append(ends, len(points))


def infilled(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` (NULL if plain) and the ``output`` text."""
    def transform(batch: pa.RecordBatch) -> dict:
        out = []
        for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            text = raw.decode()
            ends = line_ends(text)
            drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
            h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
            if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= percent:
                out.append((len(ends), "plain", None, None, text))
                continue
            held = boundary_set(ends)
            first, second = (select(held, k - 1) if k else 0 for k in sorted((h1 % (len(ends) + 1), h2 % (len(ends) + 1))))
            parts = PREFIX + text[:first], SUFFIX + text[second:], MIDDLE + text[first:second]
            form = "spm" if h4 % 100 < spm_percent else "psm"
            if form == "spm":
                parts = parts[1], parts[0], parts[2]
            out.append((len(ends), form, first, second - first, "".join(parts)))
        return {"doc_id": batch.column("doc_id"), **dict(zip(("n", "form", "prefix_chars", "middle_chars", "output"), zip(*out), strict=True))}

    return map_rows(docs.select("doc_id", utf8("text").alias("text")), transform, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output``; no text with a marker of its own was cut."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))

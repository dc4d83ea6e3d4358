"""Token counts per section, from one encoding of each whole document.

A document is encoded once.  The character spans of its tokens are then
joined with the spans of its sections by binary search, so a count never
depends on where a text was cut.  A token that reaches across a boundary
belongs to the section that holds most of its characters, and to the earlier
one if two hold the same number.  Tokens outside all sections are counted
under section NULL, so the counts of a document always add up to its tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_rows, utf8
from shardmart.llm.bpe import ByteBpe, encoder


def token_spans(text: bytes, ids: np.ndarray, bpe: ByteBpe) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each token; tokens that share a character both cover it."""
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    ends = np.cumsum(bpe.lengths[ids])
    return character[ends - bpe.lengths[ids]], character[ends - 1] + 1


def owners(starts: np.ndarray, ends: np.ndarray, section_starts: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Per token the position of its section, -1 for none; sections are sorted and don't overlap."""
    first = np.searchsorted(section_ends, starts, "right")
    touched = np.maximum(np.searchsorted(section_starts, ends, "left") - first, 0)
    owner = np.where(touched > 0, first, -1)
    crossing = np.flatnonzero(touched > 1)
    count = touched[crossing]
    token = np.repeat(crossing, count)
    section = np.arange(len(token)) + np.repeat(first[crossing] - np.cumsum(count) + count, count)
    shared = np.minimum(ends[token], section_ends[section]) - np.maximum(starts[token], section_starts[section])
    best = np.lexsort((section, -shared, token))
    owner[crossing] = section[best[np.cumsum(count) - count]] if len(crossing) else owner[crossing]
    return owner


def line_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of a text's lines, each with its line end."""
    raw = np.frombuffer(text, np.uint8)
    before = np.cumsum((raw & 0xC0) != 0x80)
    ends = np.append(before[raw == 10], before[-1:])
    return np.append(0, ends[:-1])[:len(ends)], ends


def section_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens per section of every document: ``doc_id``, ``section``, ``n_tokens``.

    ``docs`` may have a column ``sections``, an array of ``start`` and ``end``
    in characters (end exclusive), sorted and without overlap; ``section`` is
    the place in that array.  Without such a column, or where it is NULL, the
    sections are the lines of the text.  Sections without tokens have a row
    with 0.  Empty and NULL texts have no lines and so no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    given = F.col("sections") if dict(docs.dtypes).get("sections", "").startswith("array<struct<start:") else F.lit(None)

    def run(batch: pa.RecordBatch) -> dict:
        bpe = encoder(shared.value)
        texts = [t.decode("utf-8", "replace").encode() for t in batch.column("text").to_pylist()]
        ids, sections, counts = [], [], []
        for text, tokens, spans in zip(texts, bpe.encode([t.decode() for t in texts]), batch.column("sections").to_pylist(), strict=True):
            starts, ends = line_spans(text) if spans is None else (np.array([s[k] for s in spans], np.int64) for k in ("start", "end"))
            token_starts, token_ends = token_spans(text, tokens, bpe) if len(tokens) else (tokens, tokens)
            found = np.bincount(owners(token_starts, token_ends, starts, ends) + 1, minlength=len(starts) + 1)
            outside = int(found[0] > 0)
            ids.append(len(starts) + outside)
            sections += [None] * outside + list(range(len(starts)))
            counts.append(found[1 - outside:])
        return {"doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(ids)), ids))), "section": sections,
                "n_tokens": np.concatenate(counts) if counts else []}

    texts = docs.select("doc_id", utf8("text").alias("text"), given.cast("array<struct<start:bigint,end:bigint>>").alias("sections"))
    return map_rows(texts, run, "doc_id bigint, section int, n_tokens bigint")

"""Quality rules judged per document and per host.

Each whole text is measured once.  A document fails by itself if it has fewer
than ``MIN_WORDS`` words or if too many of its words lie in repeated passages.
Failures are then counted per host.  As a small host's rate says little, it is
shrunk towards the rate of all hosts by a beta prior fitted to them (beta-binomial
moments).  A host whose shrunk rate is over ``HOST_LIMIT`` is rejected with
all its documents, since most of what it serves fails.

NULL and empty texts have no words and fail.  Documents without a host are
judged by themselves alone.  Repeated rows are counted and returned as often
as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_rows, utf8
from shardmart.llm.shingles import windows, word_hashes
from shardmart.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
HOST_LIMIT = 0.5
MIN_SHARE = 0.005  # of the variance that hosts account for; the prior weighs no more than 199 documents
BLANKS = b" \t\n\x0b\x0c\r"


def repeated_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words inside a run of ``width`` words that occurs twice or more, the first occurrence included."""
    runs = windows(words, width)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    starts = order[np.append(same, False) | np.append(False, same)]
    depth = np.zeros(len(words) + 1, np.int64)
    depth[starts] += 1
    depth[starts + width] -= 1
    return int((np.cumsum(depth) > 0).sum())


def measures(text: bytes) -> dict[str, int]:
    """What the rules look at, for one whole text in UTF-8."""
    characters = len(text.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    words = word_hashes(text)
    return {"n_words": len(words), "word_chars": characters - len(text) + len(text.translate(None, BLANKS)),
            "n_symbols": len(text) - len(text.translate(None, b"#*$%&|<>")), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(words)}


def host_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of the hosts' own failure rates, without the chance in how few documents each has.

    The rates that are seen vary by mean * (1 - mean) / docs from chance alone;
    only what they vary beyond that is laid to the hosts (beta-binomial moments).
    """
    rate = F.col("failed") / F.col("docs")
    mean, seen, chance, n = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("docs")), F.count(F.lit(1))).first()
    if mean is None or not 0 < mean < 1:
        return (mean or 0.0) + 0.01, 1.01 - (mean or 0.0)
    most = mean * (1 - mean) * (1 - 1 / n)
    share = (seen / most - chance) / (1 - chance) if chance < 1 else 0.0
    strength = 1 / min(max(share, MIN_SHARE), 0.5) - 1
    return mean * strength, (1 - mean) * strength


def judged(docs: DataFrame, host: Column) -> DataFrame:
    """Per row: ``doc_id``, the measures, ``base_failed``, ``kept``, ``host`` and the host's shrunk failure rate."""
    def run(batch: pa.RecordBatch) -> dict:
        rows = [measures(text) for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "host": batch.column("host"), **{k: [r[k] for r in rows] for k in measures(b"")}}

    schema = "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, host string"
    measured = map_rows(docs.select("doc_id", utf8("text").alias("text"), host.cast("string").alias("host")), run, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = materialize(measured.withColumn("base_failed", failed), "measures")

    hosts = materialize(measured.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("docs"), F.count_if("base_failed").alias("failed")), "hosts")
    alpha, beta = host_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + alpha) / (F.col("docs") + alpha + beta)).alias("host_failure_rate"))
    return (measured.join(rates, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_failure_rate", F.lit(0.0)) <= HOST_LIMIT))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "host_failure_rate"))

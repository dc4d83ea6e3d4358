"""Vectors, web archives and quoted chats; all input is made up for the tests."""

from __future__ import annotations

import hashlib
import io
import random
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shardmart.llm import warc_zip
from shardmart.llm.quote_threads import formatted_threads, reply_threads
from shardmart.llm.vector_links import buckets, table_plan, vector_links


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    vectors = np.repeat(centres, 8, axis=0) + rng.standard_normal((160, 16)) * 0.15
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] + [1.0] * 15), (203, [None] + [1.0] * 15), (204, []), (205, [1.0, 2.0]), (None, rows[0][1])]
    found = {r.vec_id: r for r in vector_links(spark.createDataFrame([*rows, rows[5], *odd], "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(160, dtype=bool)
    group = np.arange(160)
    for _ in range(160):
        group = np.minimum(group, np.where(near, group, 999).min(axis=1))
    assert [(found[i].n_links, found[i].component_id) for i in range(160)] == list(zip(near.sum(axis=1).tolist(), group.tolist(), strict=True))
    assert all(found[i].n_links == 0 and found[i].kept for i in [None, *range(200, 206)]) and len(found) == 167


def test_archives_round_trip(spark):
    big = "<p>" + "é" * 80
    pages = [(5, "http://a/5", big), (3, "http://a/3", big), (9, None, None), (7, "http://a/7", "tiny"), (8, "http://a/8", "tiny"), (None, "http://a", big)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in warc_zip.read_archives(warc_zip.write_archives(df)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        3: ("response", None), 5: ("revisit", 3), 7: ("response", None), 8: ("response", None), 9: ("response", None), None: ("response", None)}
    for page_id, url, html in pages:
        raw = (html or "").encode()
        assert (rows[page_id].url, rows[page_id].payload_bytes, rows[page_id].payload_digest) == (url, len(raw), hashlib.sha256(raw).hexdigest())
        assert rows[page_id].payload is None if page_id == 5 else bytes(rows[page_id].payload) == raw
    assert warc_zip.read_archives(warc_zip.write_archives(df.limit(0))).count() == 0


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr("first", b"a" * 50)
        archive.writestr("second", b"b" * 70)
    raw = held.getvalue()
    assert b"PK\x06\x06" in raw
    found = warc_zip.members(pa.PythonFile(io.BytesIO(raw), "r"))
    assert {name: raw[at:at + size] for name, (at, size) in found.items()} == {"first": b"a" * 50, "second": b"b" * 70}


def _threads(spark, rows):
    return reply_threads(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()


def test_replies_follow_what_they_quote(spark):
    rows = [(1, 0, "user", "First question here"), (1, 1, "user", "Second question there"), (1, 2, "assistant", ">  first QUESTION here\nAn answer"),
            (1, 3, "assistant", "> Second question there\nOther answer"), (1, 4, "user", "> > First question here\n> An answer\nThanks"),
            (1, 5, "user", "> found nowhere\nNew"), (2, 0, None, None), (None, 1, "user", "> x"), (2, 0, None, None)]
    found = _threads(spark, rows)
    assert len(found) == len(rows)
    one = {r.turn: (r.thread, r.reply_to, r.text) for r in found if r.conv_id == 1}
    assert one == {0: (0, None, "First question here"), 1: (1, None, "Second question there"), 2: (0, 0, "An answer"), 3: (1, 1, "Other answer"),
                   4: (0, 2, "Thanks"), 5: (5, None, "> found nowhere\nNew")}


def test_quotes_are_found_however_they_are_wrapped_and_nested(spark):
    long = "The tower was built in the year of the flood.\nIt stood for nine hundred winters, and fell in one night."
    rows = [(1, 0, "user", long), (1, 1, "user", "Try this:\n>>> print(1)"), (1, 2, "user", "> it stood for nine\n> hundred winters,\n> and fell in\nWhich night?"),
            (1, 3, "user", "> > in the year of the flood. It\nWhich flood?"), (1, 4, "user", "Yes."), (1, 5, "user", "Yes."), (1, 6, "user", "> yes\n>\n> nine hundred summers were long\nOK"),
            (1, 7, "user", "> Yes.\nfirst"), (2, 0, "user", "> The tower was built in the year\nother conversation")]
    found = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.text) for r in _threads(spark, rows)}
    assert found == {(1, 0): (None, 0, long), (1, 1): (None, 1, rows[1][3]), (1, 2): (0, 0, "Which night?"), (1, 3): (0, 0, "Which flood?"), (1, 4): (None, 4, "Yes."),
                     (1, 5): (None, 5, "Yes."), (1, 6): (5, 5, "> nine hundred summers were long\nOK"), (1, 7): (5, 5, "first"), (2, 0): (None, 0, rows[8][3])}


def test_threads_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("shardmart.llm.quote_threads.SLICE_TURNS", 7)
    rng, rows = random.Random(6), []
    for conv in range(6):
        said: list[str] = []
        for turn in range(40):
            own = " ".join(rng.choices("ab cd ef gh ij".split(), k=rng.randrange(5, 9)))
            quoted = rng.choice(said).split() if said and rng.random() < 0.7 else []
            cut = quoted[rng.randrange(len(quoted) - 3):] if quoted else []
            rows.append((conv, turn, "user", (f"> {' '.join(cut[:3])}\n> {' '.join(cut[3:])}\n" if cut else "") + own))
            said.append(own)
    wanted = {}
    for conv, turn, _, text in rows:
        quote = " ".join(line[2:].strip() for line in text.split("\n")[:-1]).strip()
        sources = [t for t in range(turn) if quote and f" {quote} " in f" {rows[conv * 40 + t][3].rsplit(chr(10))[-1]} " and (len(quote.split()) > 3)]
        above = max(sources, default=None)
        wanted[conv, turn] = (above, turn if above is None else wanted[conv, above][1], text.split("\n")[-1] if sources else text)
    found = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.text) for r in _threads(spark, rows)}
    assert found == wanted and sum(w[0] is not None for w in wanted.values()) > 50
    whole: dict = {}
    for (conv, turn), (_, thread, text) in sorted(wanted.items()):
        whole[conv, thread] = whole.get((conv, thread), "") + f"<|user|>\n{text}\n<|end|>\n"
    parts = formatted_threads(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumn("thread", F.lit("clash"))).orderBy("part").collect()
    joined: dict = {}
    for r in parts:
        joined[r.conv_id, r.thread] = joined.get((r.conv_id, r.thread), "") + r.conversation
    assert joined == whole
    assert formatted_threads(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0


def test_more_vectors_get_more_projections_at_the_same_recall():
    rng = np.random.default_rng(5)
    assert table_plan(50_000, 0.9) == (20, 6)
    unit = rng.standard_normal((4000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    other = rng.standard_normal((4000, 64))
    other -= (other * unit).sum(axis=1, keepdims=True) * unit
    near = 0.9 * unit + np.sqrt(1 - 0.81) * other / np.linalg.norm(other, axis=1, keepdims=True)
    compared = []
    for vectors in (50_000, 1_000_000, 50_000_000):
        tables, projections = table_plan(vectors, 0.9)
        met = buckets(unit, tables, projections)
        assert (met == buckets(near, tables, projections)).any(axis=1).mean() > 0.99
        compared.append((met == met[rng.permutation(4000)]).any(axis=1).mean())
    assert compared[0] > 5 * compared[1] > 25 * compared[2]


def test_archives_open_under_the_schemes_of_spark():
    assert [warc_zip.arrow_uri(p) for p in ("s3a://b/x", "hdfs://n/x", "file:/tmp/x", "/tmp/x")] == ["s3://b/x", "hdfs://n/x", "file:/tmp/x", "/tmp/x"]

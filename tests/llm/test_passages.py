"""Repeated passages, fill-in-the-middle texts and hard negatives against brute force; all input is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardmart.llm.hard_negatives import hard_negatives
from shardmart.llm.line_infill import boundary_set, infilled, restored, select
from shardmart.llm.repeated_passages import matches, without_repeated_passages


def _covered(texts: dict, width: int, keep_first: bool) -> dict:
    places: dict = {}
    for doc in sorted(texts):
        for at in range(len(texts[doc]) - width + 1):
            places.setdefault(texts[doc][at:at + width], []).append((doc, at))
    marks = {doc: np.zeros(len(text), bool) for doc, text in texts.items()}
    for found in places.values():
        for doc, at in found[keep_first:] if len(found) > 1 else ():
            marks[doc][at:at + width] = True
    return marks


@pytest.mark.parametrize(("keep_first", "group_runs"), [(True, None), (False, None), (True, 2), (False, 2)])
def test_repeated_passages_equal_brute_force(spark, keep_first, group_runs):
    random.seed(11)
    words = ["aa", "b", "cé", "dd d", "ab", " ", "漢"]
    shared = ["".join(random.choices(words, k=30)) for _ in range(4)]
    texts = ["".join(random.choice([*shared, "".join(random.choices(words, k=random.randrange(25)))]) for _ in range(random.randrange(6))) for _ in range(60)]
    texts += ["a" * 90, "xy" * 40, texts[5], "", "short", "\0" * 30]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7], (900, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in without_repeated_passages(docs, 24, keep_first, group_runs).collect()}
    raw = {i: t.encode() for i, t in rows}
    for doc, marks in _covered(raw, 24, keep_first).items():
        held = np.zeros(len(marks), bool)
        for s in found[doc].spans:
            held[s.start:s.end] = True
        assert (held == marks).all() and found[doc].n_bytes == len(marks), doc
        assert bytes(found[doc].kept) == bytes(b for b, m in zip(raw[doc], marks, strict=True) if not m)
    assert found[900].n_bytes == 0 and without_repeated_passages(docs, 24).count() == len(rows) + 2


def test_suffix_order_finds_earlier_and_later_matches():
    text = np.frombuffer(bytes(random.Random(1).choices(b"ab", k=3000)), np.uint8)
    for width in (8, 11, 25, 80):
        starts = np.arange(len(text) - width + 1)
        parts = [text[i:i + width].tobytes() for i in starts]
        first, last = {p: i for i, p in reversed(list(enumerate(parts)))}, {p: i for i, p in enumerate(parts)}
        earlier, later = matches(text, starts, width)
        assert earlier.tolist() == [first[p] < i for i, p in enumerate(parts)] and later.tolist() == [last[p] > i for i, p in enumerate(parts)]


def test_passages_of_odd_documents(spark, odd_docs):
    assert without_repeated_passages(odd_docs).count() == odd_docs.count()
    assert without_repeated_passages(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [range(5), range(0, 400_000, 3), range(0, 140_000), [*range(70_000), *range(70_000, 200_000, 2), 2_000_000], [65_535, 65_536]])
def test_boundary_sets_select_every_value(values):
    values = np.array(values)
    held = boundary_set(values)
    assert all(select(held, k) == values[k] for k in {0, len(values) - 1, *random.Random(2).choices(range(len(values)), k=300)})


def test_infilled_texts(spark, odd_docs):
    texts = ["a\nb\n", "é\n漢\n\nlast", "", None, "has <S> inside\n", "one line", *("\n".join("xyz"[: i % 4] * i for i in range(k)) for k in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = infilled(docs).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    forms = set()
    for row in rows:
        text = texts[row.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        drawn = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "plain" if not text or "<S>" in text else "spm" if h[3] % 100 < 50 else "psm"
        wanted = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (row.n, row.form, row.output, row.again) == (len(lines), form, wanted, text)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert infilled(odd_docs).count() == odd_docs.count() and infilled(odd_docs.limit(0)).count() == 0
    assert {r.form for r in infilled(docs, percent=0).collect()} == {"plain"}


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("shardmart.llm.hard_negatives.BLOCK_ROWS", 150)
    monkeypatch.setattr("shardmart.llm.hard_negatives.ANCHOR_ROWS", 20)
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((12, 20))[rng.integers(0, 12, 600)] * 30 + rng.standard_normal((600, 20)) * 12).astype(int)
    vectors[5:9] = vectors[5]
    labels = rng.integers(0, 4, 600)
    labels[599] = 77
    rows = [(i, int(labels[i]), vectors[i].tolist(), i % 10 == 0 or i == 599) for i in range(600)]
    odd = [(700, 1, None, True), (701, None, rows[0][2], True), (None, 1, rows[0][2], True), (702, 1, [None, *rows[0][2][1:]], False), (703, 1, [], True), (704, 1, [3, 4], True), rows[3]]
    given = spark.createDataFrame([*rows, *odd], "vec_id bigint, label int, vector array<bigint>, is_anchor boolean")
    found = {(r.anchor_id, r.positive_id, r.rank): (r.negative_id, r.positive_score, r.negative_score) for r in hard_negatives(given).collect()}
    scores, wanted = vectors @ vectors.T, {}
    for a in [*range(0, 600, 10), 599]:
        ranked = sorted((i for i in range(600) if i != a), key=lambda i: (-scores[a, i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            near = [i for i in ranked if labels[i] != labels[a] and 80 * scores[a, p] <= 100 * scores[a, i] <= 100 * scores[a, p]][:5]
            wanted |= {(a, p, k + 1): (n, scores[a, p], scores[a, n]) for k, n in enumerate(near)}
    assert found == wanted and len(wanted) > 300
    assert hard_negatives(given.limit(0)).count() == 0

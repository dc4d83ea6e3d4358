"""Every stage of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

STAGES = dict(corpus_pipeline.STAGES)
NOTICE = "this long notice was printed at the foot of every page of the old site and nobody ever read it to the end"


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Sound documents, a copy and a near copy, a shared notice, failing ones, NULLs, a repeated row and columns that operators use themselves."""
    texts = {i: _text(i) for i in range(30)}
    texts |= {40: texts[3], 41: texts[5] + " tail", 50: f"{_text(50)}\n{NOTICE}", 51: f"{_text(51)}\n{NOTICE}", 60: "too short", 61: "again " * 50, 62: "", 63: None}
    rows = [(i, t, "en", f"host{i % 3}" if i != 7 else None, len(t or ""), i, "x") for i, t in texts.items()]
    rows += [rows[2], (None, _text(99), None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, slot int, template string")


def _stage(spark, docs, name):
    out = STAGES[name](spark, docs, "")
    assert name == "token ids" or out.columns == docs.columns
    assert STAGES[name](spark, docs.limit(0), "").count() == 0
    return sorted(out.collect(), key=str), sorted(docs.collect(), key=str)


def test_quality_rules_reject_only_failing_documents(spark, docs):
    left, given = _stage(spark, docs, "quality rules")
    assert left == [r for r in given if r.doc_id not in (60, 61, 62, 63)]


def test_recurring_lines_go_and_the_rest_stays(spark, docs):
    left, given = _stage(spark, docs, "line dedup")
    texts = {r.doc_id: r.text for r in left}
    assert texts[50].endswith(NOTICE) and texts[51] == _text(51)
    assert 40 not in texts and texts[3] == _text(3)  # all that the copy says is a line of another document
    assert len(left) == len(given) - 1 and {r.n_chars for r in left if r.doc_id == 51} == {len(_text(51))}


def test_one_row_of_each_group_of_near_duplicates_stays(spark, docs):
    left, given = _stage(spark, docs, "near duplicates")
    ids = [r.doc_id for r in left]
    assert set(ids) == {r.doc_id for r in given} - {40, 41} and len(ids) == len(set(ids))


def test_the_mix_loses_no_document(spark, docs):
    left, given = _stage(spark, docs, "source mix")
    assert {str(r) for r in left} == {str(r) for r in given}


def test_token_ids_are_those_of_each_text(spark, docs, vocabulary):
    left, given = _stage(spark, docs, "token ids")
    library = Tokenizer.from_str(vocabulary)
    texts = {r.doc_id: r.text or "" for r in given}
    assert len(left) == len(given) and all(r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in left)


def test_the_whole_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids == {*range(30), 50, 51, None}

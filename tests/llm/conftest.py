"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest

from shardmart.llm.bpe import read_vocabulary

# Made up for the tests: NULLs, empty and odd texts, ties, repeated words and a long word.
ODD_TEXTS = [None, "", " \n\t ", "one", "one two three four", "One  two\n\n\nthree   é 漢字 <|endoftext|> x", "don't 12,345\r\n\r\n  end ", "z" * 3000 + " end", "\x1c  a b"]


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return read_vocabulary()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one row twice, a NULL id, and extra columns whose names operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, i, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id here", "s1", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words int, slot string")

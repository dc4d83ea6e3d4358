"""Operators on texts against brute-force versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shardmart.llm.bpe import encode_documents
from shardmart.llm.disclosure import neighbours, personal_data, sanitised, sensitive_spans
from shardmart.llm.host_quality import host_prior, judged, measures
from shardmart.llm.jaccard_join import near_duplicates
from shardmart.llm.line_templates import without_recurring_lines
from shardmart.llm.source_mix import mixed_order, schedule, shares
from shardmart.llm.token_sections import section_tokens


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")


def test_encoding_equals_the_library(odd_docs, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    rows = encode_documents(odd_docs, vocabulary, keep_ids=True).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_section_tokens_add_up_and_follow_the_boundary_rule(spark, odd_docs, vocabulary):
    whole = {r.doc_id: r.n_tokens for r in encode_documents(odd_docs.distinct(), vocabulary).collect()}
    parts = section_tokens(odd_docs.distinct(), vocabulary).groupBy("doc_id").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in parts} == {k: v for k, v in whole.items() if v}
    # " there" is one token; three of its six characters lie in either half, so the earlier section has it
    cut = spark.createDataFrame([(1, "Hello there", [(0, 8), (8, 11)]), (2, "Hello there", [(0, 7), (7, 11)]), (3, "Hello there", [(0, 5)])],
                                "doc_id bigint, text string, sections array<struct<start:int,end:int>>")
    counts = {(r.doc_id, r.section): r.n_tokens for r in section_tokens(cut, vocabulary).collect()}
    assert counts == {(1, 0): 2, (1, 1): 0, (2, 0): 1, (2, 1): 1, (3, None): 1, (3, 0): 1}


def test_personal_data_equals_plain_patterns():
    random.seed(3)
    pieces = ["a.b", "@", "x-y.com", " ", "+49 (30) 123-4567", "4111 1111 1111 1111", "1.2.3.4", "999.1.1.1", "_", "0", ".", "-", "é", "\n", "%", "12"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(random.choices(pieces, k=12))
        found = personal_data(text)
        assert [(a, b) for a, k, b in found if k == 0] == [m.span() for m in email.finditer(text)], text
        assert [(a, b) for a, k, b in found if k == 1] == [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))], text
    assert [k for _, k, _ in personal_data("card 4111 1111 1111 1111, call +49 30 1234567")] == [2, 3]


def test_telling_words_are_taken_out(spark, odd_docs):
    texts = [f"ask Zorblax now at z@ex.org line {'abcde'[i]}\nother" for i in range(5)] + [f"ask now line {i} at other words" for i in range(40)]
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in sensitive_spans(docs).collect()}
    assert rows[0].n_email == 1 and "removed:4:11" in rows[0].spans and "email:19:27" in rows[0].spans and ":0:3" not in rows[0].spans
    assert rows[9].spans == "" and rows[0].base_sha256 == hashlib.sha256(b"email:19:27").hexdigest()
    clean = {r.doc_id: r.text for r in sanitised(docs.join(sensitive_spans(docs), "doc_id")).collect()}
    assert clean[0] == "ask  now at [email] line a\nother" and clean[9] == texts[9]
    assert sensitive_spans(odd_docs).count() == odd_docs.count()


def test_measures_and_host_verdicts(spark, odd_docs):
    random.seed(5)
    for _ in range(200):
        text = "".join(random.choice(["a ", "b ", "#é ", "\n", "a b a b a b a b\n"]) for _ in range(30))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert measures(text.encode()) == {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": text.count("#"),
                                           "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside)}
    good = " ".join(f"w{i}" for i in range(40))
    docs = _docs(spark, [good] * 20, "fine").union(_docs(spark, ["short"] * 19 + [good], "spam")).union(_docs(spark, [good], None))
    kept = {(r.host, r.base_failed): r.kept for r in judged(docs, F.col("source")).collect()}
    assert kept == {("fine", False): True, ("spam", True): False, ("spam", False): False, (None, False): True}
    assert judged(odd_docs, F.col("source")).count() == odd_docs.count() and judged(odd_docs.limit(0), F.col("source")).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    random.seed(7)
    texts = []
    for _ in range(12):
        base = [f"w{random.randrange(500)}" for _ in range(random.choice([3, 6, 12, 60, 300]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(random.randrange(1 + len(base) // 40)):
                copy[random.randrange(len(copy))] = "new"
            texts.append(" ".join(copy) + random.choice(["", " tail"]))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(_docs(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    odd = near_duplicates(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.component_id == r.doc_id for r in odd)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_schedule_keeps_within_one_block():
    slots = shares([50, 30, 12.5, 7, 0.5], 400)
    given = np.array(schedule(slots))
    for i, n in enumerate(slots):
        owed = np.arange(1, 401) * n / 400
        assert sum(slots) == 400 and np.abs(np.cumsum(given == i) - owed).max() < 1


def test_mix_places_every_document(spark, odd_docs):
    docs = _docs(spark, ["x" * 50] * 300, "big").union(_docs(spark, ["y" * 50] * 30, "small"))
    mix = mixed_order(docs, {"big": 1, "small": 1}, block_chars=500)
    assert {r.source: r["count(DISTINCT doc_id)"] for r in mix.groupBy("source").agg(F.countDistinct("doc_id")).collect()} == {"big": 300, "small": 30}
    assert mix.groupBy("slot").agg(F.countDistinct("source").alias("n")).where("n > 1").count() == 0
    with pytest.raises(ValueError, match="small"):
        mixed_order(docs, {"big": 1})
    assert mixed_order(odd_docs).select("doc_id").distinct().count() == odd_docs.select("doc_id").distinct().count()
    assert mixed_order(odd_docs.limit(0)).count() == 0


def test_recurring_lines_stay_once(spark, odd_docs):
    notice = "Copyright {} by the makers of this page and all of its many parts and pieces since then"
    texts = [f"own text {'abcdefgh'[i]}\n{notice.format(1990 + i)}\nshort line" for i in range(8)]
    rows = {r.doc_id: r for r in without_recurring_lines(_docs(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[0].n_dropped == 0
    assert rows[3].text == "own text d\nshort line" and (rows[3].n_lines, rows[3].n_dropped) == (3, 1)
    odd = without_recurring_lines(odd_docs)
    assert sorted(map(str, odd.select("doc_id", "text").collect())) == sorted(map(str, odd_docs.select("doc_id", "text").collect()))
    assert without_recurring_lines(odd_docs.limit(0)).count() == 0


def test_only_lines_that_are_alike_share_a_template(spark):
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in "aeiou"]
    opening = "the first eight words of these lines are equal "
    unlike = [opening + " ".join(random.Random(i).choices(words, k=30)) for i in range(6)]
    tables = [" ".join(str(i * 100 + k) for k in range(45)) for i in range(3)]
    rows = without_recurring_lines(_docs(spark, unlike + tables)).collect()
    assert all(r.n_dropped == 0 for r in rows)
    changed = [" ".join(["x", w, *words]) for w in ("red", "green", "blue")]
    assert {r.doc_id: r.n_dropped for r in without_recurring_lines(_docs(spark, changed)).collect()} == {0: 0, 1: 1, 2: 1}


def test_short_lines_recur_by_their_share_of_documents(spark):
    notice, passage = "this page may be copied by anyone who names its makers", " ".join(f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    texts = [f"{'Yes.' if i < 60 else ''}\n{notice if i % 40 == 0 else ''}\n{passage if i in (7, 9) else ''}" for i in range(2000)]
    dropped = {r.doc_id: r.n_dropped for r in without_recurring_lines(_docs(spark, texts)).collect()}
    assert dropped == {i: int(i == 9 or (i % 40 == 0 and i > 0)) for i in range(2000)}


def test_sources_get_their_share_of_the_text(spark):
    docs = _docs(spark, ["x" * 100] * 2000, "big").union(_docs(spark, ["y" * 100] * 150, "small"))
    text = {r.source: r.chars for r in mixed_order(docs, {"big": 3, "small": 1}).groupBy("source").agg(F.sum(F.length("text")).alias("chars")).collect()}
    assert abs(text["small"] / sum(text.values()) - 0.25) < 0.02


def test_any_number_of_sources_is_mixed(spark):
    hosts = spark.range(12_000).selectExpr("id as doc_id", "repeat('x', 100) as text", "concat('host', id) as source")
    big = spark.range(12_000, 24_000).selectExpr("id as doc_id", "repeat('y', 100) as text", "'big' as source")
    mix = mixed_order(hosts.union(big), {"big": 12_000, **{f"host{i}": 1 for i in range(12_000)}}, block_chars=10_000)
    found = {r.big: (r.docs, r.chars) for r in mix.groupBy((F.col("source") == "big").alias("big")).agg(
        F.countDistinct("doc_id").alias("docs"), F.sum(F.length("text")).alias("chars")).collect()}
    assert found[True][0] == found[False][0] == 12_000
    assert abs(found[True][1] / found[False][1] - 1) < 0.02


def test_many_lines_of_one_log_dont_make_a_word_telling(spark):
    log = "\n".join(f"GET /{i} 10.1.2.3" for i in range(300))  # made up for the test
    rows = sensitive_spans(_docs(spark, [log] + ["GET page"] * 100 + ["other"] * 100)).collect()
    assert not any("general" in r.spans or "removed" in r.spans for r in rows)


def test_telling_words_are_marked_wherever_they_occur(spark):
    # the name and the address are made up for the test
    texts = [f"Zorblax\nwrite to z@ex.org {'abcd'[i]}" for i in range(4)] + ["seen: Zorblax"] + ["write to seen: others"] * 60
    spans = {r.doc_id: r.spans for r in sensitive_spans(_docs(spark, texts)).collect()}
    assert spans[0].startswith("general:0:7,email:") and spans[4] == "general:6:13" and spans[9] == ""


def test_disclosure_equals_brute_force(spark):
    # names and addresses are made up for the test
    rng = random.Random(9)
    people = [(f"name{'abcdefgh'[i]}", f"u{i}@ex{i}.org") for i in range(8)]
    texts = []
    for _ in range(300):
        words = [rng.choice("the of and to in is it on by as".split()) for _ in range(30)]
        if rng.random() < 0.4:
            name, address = people[min(rng.randrange(8), rng.randrange(8))]
            words[rng.randrange(8, 22)] = address
            words[rng.randrange(30)] = name
        elif rng.random() < 0.1:
            words[3] = rng.choice(people)[0]
        texts.append(" ".join(words))
    texts += texts[:20]
    total, split = len(texts), [t.split() for t in texts]
    near, holders, entities = {}, {}, {}
    for doc, words in enumerate(split):
        for w in {w for w in words if "@" not in w}:
            holders.setdefault(w, set()).add(doc)
        for at, e in enumerate(words):
            if "@" in e:
                entities.setdefault(e, set()).add(doc)
                around = frozenset(words[max(0, at - 10):at] + words[at + 1:at + 11])
                for w in around:
                    near.setdefault((w, e), []).append((doc, around))
    best: dict = {}
    for (w, e), met in near.items():
        both = len(met)
        score = math.log(total * both / (len(holders[w]) * len(entities[e]))) / math.log(total / both) * (1 - 0.5 ** len({a for _, a in met}))
        best[w] = max(score, best.get(w, 0))
    kinds = {w: "removed" if s >= 0.9 else "general" for w, s in best.items() if s >= 0.5}
    assert len(kinds) > 2
    for row in sensitive_spans(_docs(spark, texts)).collect():
        wanted = [f"{kinds.get(m[0], 'email')}:{m.start()}:{m.end()}" for m in re.finditer(r"\S+", texts[row.doc_id]) if m[0] in kinds or "@" in m[0]]
        assert row.spans == ",".join(wanted)


def test_many_items_on_one_long_line_fit_into_little_memory():
    line = "addresses of the test network:\n" + " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(100_000))  # made up for the test
    tracemalloc.start()
    spans = personal_data(line)
    pairs = neighbours(line, spans)
    assert len(spans) == 100_000 and pairs.shape[0] == 3 and tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_recurring_lines_equal_brute_force(spark):
    # made-up lines of 16 tokens, so pieces of two; copies change up to three tokens
    rng = random.Random(12)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]
    originals = [rng.choices(words, k=16) for _ in range(12)]
    texts = []
    for _ in range(60):
        line = list(rng.choice(originals))
        for place in rng.sample(range(16), rng.choice([0, 0, 1, 2, 3])):
            line[place] = rng.choice(words)
        texts.append(" ".join(line))
    docs = {line: texts.count(line) for line in texts}
    pieces = {line: [tuple(line.split()[i:i + 2]) for i in range(0, 16, 2)] for line in docs}
    groups: dict = {}
    for line in docs:
        like = [other for other in docs if sum(a != b for a, b in zip(pieces[line], pieces[other], strict=True)) <= 2]
        top = max(docs[other] for other in like)
        groups[line] = {other for other in like if docs[other] == top}
    found = {r.doc_id: r.n_dropped for r in without_recurring_lines(_docs(spark, texts)).collect()}
    for doc, line in enumerate(texts):
        if len(groups[line]) == 1:  # ties between equally common lines go either way
            template = next(iter(groups[line]))
            sure = [d for d, other in enumerate(texts) if groups[other] == {template}]
            if len(sure) > 2:  # 40 tokens
                assert found[doc] or doc == sure[0] or any(template in groups[texts[d]] for d in range(doc) if d not in sure)
    assert sum(found.values()) > 20


def test_small_hosts_dont_weaken_the_prior(spark):
    # every host fails a tenth of the time, so what differs between hosts of three documents is chance
    rng = random.Random(3)
    hosts = spark.createDataFrame([(f"h{i}", 3, sum(rng.random() < 0.1 for _ in range(3))) for i in range(3000)], "host string, docs bigint, failed bigint")
    alpha, beta = host_prior(hosts)
    assert alpha + beta > 20 and abs(alpha / (alpha + beta) - 0.1) < 0.02 and (2 + alpha) / (3 + alpha + beta) < 0.5
    mixed = spark.createDataFrame([(f"h{i}", 50, 50 * (i % 2)) for i in range(100)], "host string, docs bigint, failed bigint")
    assert sum(host_prior(mixed)) < 2


def test_an_unrelated_column_of_sections_is_left_alone(spark, vocabulary):
    docs = _docs(spark, ["one two"]).withColumn("sections", F.lit("a, b"))
    assert [tuple(r) for r in section_tokens(docs, vocabulary).collect()] == [(0, 0, 2)]

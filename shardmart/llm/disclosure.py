"""Personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers in every
whole text.  Removing them is not enough if a word near them, such as a rare
name, points to the same person.  How much a word t tells about a protected
value e is measured over the whole corpus, as their pointwise mutual information
in relation to the most that it could be:

    disclosure = log(N * docs(t, e) / (docs(t) * docs(e))) / log(N / docs(t, e))

which is 1 if t and e are only found together, and 0 if t tells nothing.  N, docs(t)
and docs(e) count documents, and docs(t, e) those with t among the ``NEAR`` words
before or after e.  Few meetings may be chance, and copies of a text show
nothing new, so the score is discounted by 1 - 2^-n, where n is the number of
different surroundings of e that t was met in.  A word is removed everywhere in the
corpus from ``REMOVE`` on, and generalised from ``GENERALISE`` on.  After a single
meeting that takes a word which is found nowhere else.

Words need a letter; numbers and signs alone name nobody.  NULL and empty texts
hold no personal data.  Rows with the same ``doc_id`` share their added spans; rows
whose ``doc_id`` is NULL get none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_rows, utf8
from shardmart.llm.shingles import mixed
from shardmart.session import materialize

KINDS = ("email", "ip", "card", "phone", "removed", "general")
REMOVE, GENERALISE = 0.9, 0.5
NEAR = 10
FILTER_BITS = 1 << 24  # 2 MB, however many words there are
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKS = b".,;:!?()[]{}<>\"'"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER = re.compile(rb"[A-Za-z\x80-\xFF]")
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``local@domain``; looks back from each domain, so long words cost no repeated scans."""
    free = 0
    for found in DOMAIN.finditer(text):
        start = at = found.start()
        while start > free and LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        if start < at:
            yield start, found.end()
            free = found.end()


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every personal item, sorted."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def span_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def term_hash(word: bytes) -> int:
    """A word without the marks around it and without case, as a signed 64-bit hash; 0 if it has no letter."""
    term = word.strip(MARKS).lower()
    return xxhash.xxh3_64_intdigest(term) - (1 << 63) if LETTER.search(term) else 0


def distinct_terms(text: bytes) -> np.ndarray:
    terms = np.unique(np.fromiter(map(term_hash, set(text.split())), np.int64))
    return terms[terms != 0]


def neighbours(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Each different personal item with each different word near it: item, surroundings and word, all as hashes."""
    if not spans:
        return np.zeros((3, 0), np.int64)
    words = np.array([w.span() for w in WORD.finditer(text)])
    start, _, end = np.array(spans).T
    after = np.searchsorted(words[:, 0], end)
    reach = np.arange(NEAR)
    near = np.concatenate([np.searchsorted(words[:, 0], start)[:, None] - 1 - reach, after[:, None] + reach], axis=1)
    edges = np.zeros(len(words) + 1, np.int64)  # words that touch an item are part of it
    np.add.at(edges, np.searchsorted(words[:, 1], start, "right"), 1)
    np.add.at(edges, after, -1)
    free = np.append(np.cumsum(edges[:-1]) == 0, False)
    near[(near < 0) | (near > len(words))] = len(words)
    item, place = np.nonzero(free[near])
    used, at = np.unique(near[item, place], return_inverse=True)
    terms = np.array([term_hash(text[a:b].encode("utf-8", "replace")) for a, b in words[used].tolist()], np.int64)[at]
    entities = np.array([xxhash.xxh3_64_intdigest(text[a:b].encode("utf-8", "replace")) - (1 << 63) for a, _, b in spans], np.int64)[item]
    entities, terms = np.unique(np.stack([entities, terms])[:, terms != 0], axis=1)
    first = np.flatnonzero(np.append(True, entities[1:] != entities[:-1])[:len(entities)])
    around = np.add.reduceat(mixed(terms.view(np.uint64)), first) if len(first) else np.zeros(0, np.uint64)
    return np.stack([entities, np.repeat(around, np.diff(np.append(first, len(entities)))).view(np.int64), terms])


def word_filter(words: DataFrame) -> np.ndarray:
    """Which of ``FILTER_BITS`` places the hashes in ``term`` fall on; of fixed size, so it can go to every task."""
    places = words.selectExpr(f"int(pmod(term, {FILTER_BITS}) div 32) as at", "shiftleft(1L, int(pmod(term, 32))) as bit")
    held = places.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[held["at"].to_numpy()] = held["bits"].to_numpy()
    return bits


def passing(terms: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = terms & (FILTER_BITS - 1)
    return (bits[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1


def telling_words(near: DataFrame, texts: DataFrame, total: int) -> DataFrame:
    """Words that disclose an item, as ``term`` with its highest ``disclosure``.

    ``near`` has a row per document, item and word near it.
    """
    candidates = word_filter(near)

    def count_terms(batch: pa.RecordBatch) -> dict:
        found = [terms[passing(terms, candidates)] for terms in map(distinct_terms, batch.column("text").to_pylist())]
        terms, count = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        return {"term": terms, "docs": count}

    entities = near.select("doc_id", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"))
    terms = map_rows(texts, count_terms, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("with_term"))
    pairs = (near.groupBy("entity", "term", "around").agg(F.count(F.lit(1)).alias("docs"))
             .groupBy("entity", "term").agg(F.sum("docs").alias("both"), F.count(F.lit(1)).alias("surroundings")))
    all_docs = F.lit(total)
    score = F.log(all_docs * F.col("both") / (F.col("with_term") * F.col("with_entity"))) / F.log(all_docs / F.col("both"))
    return (pairs.join(entities, "entity").join(terms, "term").where(F.col("both") < total)
            .withColumn("disclosure", score * (1 - F.pow(F.lit(2.0), -F.col("surroundings"))))
            .groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") > GENERALISE - 1e-9))


def sensitive_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: counts by kind, a digest of the personal items, and all spans with the words that disclose them."""
    def find(batch: pa.RecordBatch) -> dict:
        texts = [t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()]
        spans = [personal_data(t) for t in texts]
        kinds = [[kind for _, kind, _ in s] for s in spans]
        near = [neighbours(t, s) for t, s in zip(texts, spans, strict=True)]
        columns = pa.StructArray.from_arrays(list(np.concatenate(near, axis=1)), ["entity", "around", "term"])
        return {"doc_id": batch.column("doc_id"), **{f"n_{KINDS[i]}": [k.count(i) for k in kinds] for i in range(4)},
                "base_sha256": [hashlib.sha256(span_text(s).encode()).hexdigest() for s in spans],
                "base": [[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans],
                "near": pa.ListArray.from_arrays(np.cumsum([0, *(n.shape[1] for n in near)]).astype(np.int32), columns)}

    def place_words(batch: pa.RecordBatch) -> dict:
        doc_ids, found = [], []
        for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            terms = distinct_terms(raw)
            wanted = set(terms[passing(terms, told)].tolist())
            if not wanted:
                continue
            text = raw.decode("utf-8", "replace")
            spans, at, until = personal_data(text), 0, 0
            for word in WORD.finditer(text):
                while at < len(spans) and spans[at][0] < word.end():
                    until = max(until, spans[at][2])
                    at += 1
                if word.start() >= until and (term := term_hash(word[0].encode("utf-8", "replace"))) in wanted:
                    doc_ids.append(doc_id)
                    found.append((term, word.start(), word.end()))
        return dict(zip(("doc_id", "term", "start", "end"), (doc_ids, *zip(*found)) if found else ([],) * 4, strict=True))

    texts = docs.select("doc_id", utf8("text").alias("text"))
    found = materialize(map_rows(texts, find, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
                                 f"base {SPANS}, near array<struct<entity:bigint,around:bigint,term:bigint>>"), "personal-data")
    near = materialize(found.where("doc_id is not null").select("doc_id", F.inline("near")).distinct(), "words-near-items")
    kind = F.when(F.col("disclosure") >= REMOVE, KINDS.index("removed")).otherwise(KINDS.index("general"))
    telling = materialize(telling_words(near, texts, found.count()).select("term", kind.alias("kind")), "telling-words")
    told = word_filter(telling)
    marks = map_rows(texts.where("doc_id is not null"), place_words, "doc_id bigint, term bigint, start bigint, end bigint").join(telling, "term")
    added = marks.groupBy("doc_id").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    names = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPANS))))
    written = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return found.join(added, "doc_id", "left").select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.array_join(written, ",").alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """Apply the column ``spans`` to ``text``: personal items become their kind, general words ``[word]`` or ``[number]``, removed words go.

    Where spans overlap, the one that starts first counts.
    """
    def run(batch: pa.RecordBatch) -> dict:
        out = []
        for raw, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text, parts, at = raw.decode("utf-8", "replace"), [], 0
            for kind, start, end in (s.split(":") for s in (spans or "").split(",") if s):
                if int(start) >= at:
                    word = text[int(start):int(end)]
                    put = {"removed": "", "general": "[number]" if any(map(str.isdigit, word)) else "[word]"}.get(kind, f"[{kind}]")
                    parts += [text[at:int(start)], put]
                    at = int(end)
            out.append("".join([*parts, text[at:]]))
        return {"doc_id": batch.column("doc_id"), "text": out}

    return map_rows(docs.select("doc_id", utf8("text").alias("text"), "spans"), run, "doc_id bigint, text string")

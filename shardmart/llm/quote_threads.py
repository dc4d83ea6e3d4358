"""Conversations in reply order, rebuilt from the quotes in their messages.

Lines that start with ``>`` are quotes; the number of marks is their level.
Successive lines of one level form a passage, which ends at an empty line.  Its
words, without case, signs and line breaks, are looked for in the earlier
messages of the conversation: a hash of its first ``ANCHOR`` words finds the
messages that may hold it, and a comparison of the whole passage decides.  Passages
with fewer words must be a whole line there.  So quotes are found at any level, and
however they were wrapped.  If several messages said the same, the latest one
before the reply counts.

A message answers the one that most words of its outermost linked quotes come
from (the latest of equals).  Following answers upwards gives the first message
of its thread.  Linked passages are taken out of the text; lines with ``>`` that
no earlier message said, such as code, stay as they are.

A message without linked quotes starts a thread.  Messages with a NULL ``conv_id``
or ``turn`` are threads of their own, a NULL text is empty, and a NULL role is
``unknown``.  Repeated rows are returned as often as they occur.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardmart.llm.arrow import map_rows, utf8
from shardmart.session import materialize

ANCHOR = 4
SLICE_TURNS = 4096  # turns of one conversation that are searched or joined into a text together
MARKS = re.compile(r"[ \t]*((?:>[ \t]*)+)")
SIGNS = re.compile(r"[\W_]+")


def words_of(line: str) -> list[str]:
    return SIGNS.sub(" ", line.lower()).split()


def anchor(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words[:ANCHOR]).encode("utf-8", "replace")) - (1 << 63)


def parse(text: str) -> tuple[str, list[int], list[dict]]:
    """The words a message says itself, the anchors of all passages it could be quoted with, and its own quotes."""
    own: list[str] = []
    lines: set[int] = set()
    quotes: list[dict] = []
    last = 0
    for place, line in enumerate(text.split("\n")):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        words = words_of(line[marks.end():] if marks else line)
        if not level:
            own += words
            if 0 < len(words) < ANCHOR:
                lines.add(anchor(words))
        elif words and last == level:
            quotes[-1]["last"] = place
            quotes[-1]["words"] += words
        elif words:
            quotes.append({"first": place, "last": place, "level": level, "words": words})
        last = level if words else 0
    for quote in quotes:
        words = quote.pop("words")
        quote |= {"n_words": len(words), "anchor": anchor(words), "said": f" {' '.join(words)} "}
    return f" {' '.join(own)} ", sorted(lines | {anchor(own[i:i + ANCHOR]) for i in range(len(own) - ANCHOR + 1)}), quotes


def latest_before(asked: DataFrame, given: DataFrame, keys: list[str]) -> DataFrame:
    """``asked`` with ``source``, the latest ``turn`` of ``given`` with the same keys before its own; rows without one are left out.

    Turns are searched in slices, each of which knows the latest turn of the
    slices before it, so a frequent key isn't one task's work.
    """
    events = asked.withColumn("source", F.lit(None).cast("bigint")).unionByName(given.withColumn("source", F.col("turn")), allowMissingColumns=True)
    events = events.withColumn("slice", F.floor(F.col("turn") / SLICE_TURNS))
    ends = events.groupBy(*keys, "slice").agg(F.max("source").alias("end"))
    ends = ends.withColumn("before", F.max("end").over(Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))).drop("end")
    within = Window.partitionBy(*keys, "slice").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("latest", F.max("source").over(within)).join(ends, [*keys, "slice"])
    return found.where("source is null").withColumn("source", F.coalesce("latest", "before")).where("source is not null").drop("slice", "latest", "before")


def reply_threads(messages: DataFrame) -> DataFrame:
    """Per message: ``conv_id``, ``thread``, ``turn``, ``reply_to``, ``role``, ``n_quoted`` lines taken out and the ``text`` left."""
    def read(batch: pa.RecordBatch) -> dict:
        own, anchors, quotes = zip(*(parse(t.decode("utf-8", "replace")) for t in batch.column("text").to_pylist()), strict=True)
        return {**{c: batch.column(c) for c in ("conv_id", "turn", "message")}, "own": own, "anchors": anchors, "quotes": quotes}

    def without_quotes(batch: pa.RecordBatch) -> dict:
        left, taken = [], []
        for raw, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            lines = raw.decode("utf-8", "replace").split("\n")
            gone = {place for s in spans or () for place in range(s["first"], s["last"] + 1)}
            # marks without words go with the quotes that they part
            gone |= {i for i, line in enumerate(lines) if gone and (marks := MARKS.match(line)) and not line[marks.end():].strip()}
            text = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            left.append(text.strip() if gone else text)
            taken.append(len(gone))
        return {**{c: batch.column(c) for c in ("conv_id", "turn", "role", "thread", "reply_to")}, "n_quoted": taken, "text": left}

    texts = messages.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("unknown")).alias("role"), utf8("text").alias("text"))
    texts = texts.withColumn("message", F.xxhash64("text"))
    quote = "array<struct<first:int,last:int,level:int,n_words:int,anchor:bigint,said:string>>"
    parsed = materialize(map_rows(texts.where("conv_id is not null and turn is not null").dropDuplicates(["conv_id", "turn", "message"]), read,
                                  f"conv_id bigint, turn bigint, message bigint, own string, anchors array<bigint>, quotes {quote}"), "messages")
    quotes = materialize(parsed.select("conv_id", "turn", "message", F.inline("quotes")).withColumn("passage", F.xxhash64("said")), "quotes")
    wanted = quotes.select("conv_id", "anchor", "passage", "said").distinct()
    hits = parsed.select("conv_id", "turn", "message", F.explode("anchors").alias("anchor")).join(wanted, ["conv_id", "anchor"])
    given = (hits.join(parsed.select("conv_id", "turn", "message", "own"), ["conv_id", "turn", "message"])
             .where(F.contains("own", "said")).select("conv_id", "turn", "passage").distinct())
    links = materialize(latest_before(quotes.drop("said", "anchor"), given, ["conv_id", "passage"]), "linked-quotes")

    answers = (links.groupBy("conv_id", "turn", "level", "source").agg(F.sum("n_words").alias("words"))
               .groupBy("conv_id", "turn").agg(F.max_by("source", F.struct(-F.col("level"), "words", "source")).alias("reply_to")))
    tops = materialize(answers.withColumn("thread", F.col("reply_to")), "replies")
    while True:  # each round doubles how far up a message has been followed
        above = tops.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"))
        tops = materialize(tops.join(above, ["conv_id", "thread"], "left")
                           .select("conv_id", "turn", "reply_to", F.coalesce("higher", "thread").alias("thread"), F.col("higher").isNotNull().alias("moved")), "replies")
        if not tops.where("moved").limit(1).count():
            break
        tops = tops.drop("moved")
    spans = links.groupBy("conv_id", "turn", "message").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    rows = texts.join(spans, ["conv_id", "turn", "message"], "left").join(tops.drop("moved"), ["conv_id", "turn"], "left")
    return map_rows(rows.withColumn("thread", F.coalesce("thread", "turn")), without_quotes,
                    "conv_id bigint, thread bigint, turn bigint, reply_to bigint, role string, n_quoted bigint, text string")


def formatted_threads(messages: DataFrame) -> DataFrame:
    """One row per thread: ``conv_id``, ``thread``, ``part``, ``n_messages`` and the whole ``conversation`` in reply order.

    Threads that go on for more than ``SLICE_TURNS`` turns are continued in further parts.
    """
    said = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    threads = reply_threads(messages).withColumn("part", F.floor((F.col("turn") - F.col("thread")) / SLICE_TURNS))
    return (threads.groupBy("conv_id", "thread", "part")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.array_sort(F.collect_list(F.struct("turn", said.alias("said")))).alias("messages"))
            .select("conv_id", "thread", "part", "n_messages", F.array_join(F.col("messages.said"), "").alias("conversation")))

"""Line de-duplication by templates, with built-in Spark functions only.

A line is parsed like a log message, down a tree of fixed depth: first by its
number of tokens, then by its ``LEADING`` first tokens, which end in a leaf.
Tokens with a digit or an at sign are variable fields, as long as they are at most
a quarter of the line; a line with more of them, such as a row of a table, stands
for itself.  Within a leaf whole lines are compared.  Lines of ``PIECES`` tokens or
more are cut into that many pieces, and two are alike if at most two pieces differ, so
three quarters of them are equal.  Where one of the leading tokens varies, the
comparison takes the tree's path for any token there.  Each line joins the template of
the most common line that it is like; only the places that vary are generalised.

A template recurs if it is found in two documents or more, its copies hold at
least ``MIN_TOKENS`` tokens, and it is either long (``LONG`` tokens) or has at
least one token for every ``DOCS_A_TOKEN`` documents of the corpus.  So a long
line counts as copied at its first repetition, while a short one must be in a
share of all documents, the larger the shorter it is, at every corpus size.
Recurring lines are dropped from every document but the one with the
smallest ``doc_id``, which keeps one copy of what was said.

Lines without tokens are never dropped.  NULL texts stay NULL.  Repetitions
inside one document don't count.  Repeated rows of a ``doc_id`` count as
one document; rows whose ``doc_id`` is NULL are left as they are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardmart.session import materialize

PIECES, LEADING = 8, 3
PART_LINES = 5000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MIN_TOKENS, LONG, DOCS_A_TOKEN = 40, 20, 25
VARIABLE = r"(?<![^ \t\r\n])[^ \t\r\n0-9@]*+[0-9@][^ \t\r\n]*+"


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table that later steps read, and free the shuffles behind it at once; until Spark's driver collects garbage, they would fill the disks."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(FREE_SHUFFLES, before)


def parsed_lines(text: Column) -> Column:
    """Per line of a text its number of tokens, its leaf, the hashes of its pieces and their combination, which stands for the line."""
    def tokens(line: Column) -> Column:
        return F.array_remove(F.split(line, r"[ \t\r]+"), "")

    def choose(raw: Column, masked: Column) -> Column:
        return F.when(F.size(F.filter(masked, lambda t: t == "0")) * 4 <= F.size(masked), masked).otherwise(tokens(raw))

    def pieces(line: Column) -> Column:
        size = F.size(line)

        def piece(k: Column) -> Column:
            start = F.floor(k * size / PIECES).cast("int")
            return F.xxhash64(size, k, F.slice(line, start + 1, F.floor((k + 1) * size / PIECES).cast("int") - start))

        cut = F.transform(F.array(*map(F.lit, range(PIECES))), piece)
        return F.struct(size.alias("tokens"), F.hash(size, F.slice(line, 1, LEADING)).alias("leaf"), F.when(size >= PIECES, cut).otherwise(F.array(F.xxhash64(size, line))).alias("pieces"))

    def combined(line: Column) -> Column:
        return F.struct(line["tokens"].alias("tokens"), line["leaf"].alias("leaf"), F.aggregate(line["pieces"], F.lit(0).cast("bigint"), lambda x, y: x.bitwiseXOR(y)).alias("line"), line["pieces"].alias("pieces"))

    masked = F.transform(F.split(F.regexp_replace(text, VARIABLE, "0"), "\n"), tokens)
    return F.transform(F.transform(F.zip_with(F.split(text, "\n"), masked, choose), pieces), combined)


def alike(lines: DataFrame) -> DataFrame:
    """For each line that is like a more common one, that one as its ``template``."""
    lines = _stored(lines.where(f"size(pieces) = {PIECES}").groupBy("line").agg(F.any_value(F.struct("tokens", "leaf", "pieces")).alias("l"), F.count(F.lit(1)).alias("docs"))
                        .select("line", "docs", "l.*"), "distinct-lines")
    # two pieces that differ leave one of three parts equal, which rules out most lines
    bounds = [k * PIECES // 3 for k in range(4)]
    parts = lines.select("line", F.explode(F.array(*[F.xxhash64(F.lit(a), F.slice("pieces", a + 1, b - a)) for a, b in zip(bounds, bounds[1:])])).alias("part"))
    shared = parts.groupBy("part").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high").select("part")
    near = lines.join(parts.join(shared, "part").select("line").distinct(), "line")

    def path(changed: int) -> Column:
        """The leaf, or the path for any leading token if the piece that may differ begins among them."""
        return F.when(F.floor(F.col("tokens") * changed / PIECES) < LEADING, F.col("tokens")).otherwise(F.col("leaf"))

    keys = [F.xxhash64(path(i), F.lit(i), F.lit(j), F.col("line").bitwiseXOR(F.get("pieces", F.lit(i))).bitwiseXOR(F.get("pieces", F.lit(j)))) for i, j in combinations(range(PIECES), 2)]
    keyed = near.select("line", "docs", F.explode(F.array(*keys)).alias("key"))
    leaders = keyed.groupBy("key").agg(F.max(F.struct("docs", "line")).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "leader")
    return keyed.join(leaders, "key").groupBy("line").agg(F.max("leader")["line"].alias("template")).where("template <> line")


def _parts(text: str) -> Column:
    """A text in parts of ``PART_LINES`` lines, as all tokens of a very long one would not fit into memory together."""
    lines = F.split(text, "\n")
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / PART_LINES).cast("int")), lambda i: F.array_join(F.slice(lines, i * PART_LINES + 1, PART_LINES), "\n"))
    return F.when(F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))) < PART_LINES, F.array(F.col(text))).otherwise(cut)


def _flags(places: Column) -> Column:
    """Places as one byte per line, 1 for those given, so that looking up a line takes no search."""
    ordered = F.sort_array(places)
    gaps = F.zip_with(ordered, F.slice(F.concat(F.array(F.lit(-1)), ordered), 1, F.size(places)), lambda place, before: F.concat(F.repeat(F.lit("0"), place - before - 1), F.lit("1")))
    return F.array_join(gaps, "").cast("binary")


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, plus ``n_lines`` and ``n_dropped`` (lines before, lines taken out)."""
    parts = docs.where("doc_id is not null and text is not null").select("doc_id", F.posexplode(_parts("text")).alias("part", "lines"))
    parsed = _stored(parts.select("doc_id", "part", parsed_lines(F.col("lines")).alias("lines")), "lines")
    once = parsed.select("doc_id", F.explode("lines").alias("l")).select("doc_id", "l.line", "l.tokens", "l.leaf", "l.pieces").dropDuplicates(["doc_id", "line"])
    places = (parsed.select("doc_id", "part", F.posexplode("lines").alias("place", "l")).where("l.tokens > 0")
              .select("doc_id", (F.col("part") * PART_LINES + F.col("place")).alias("place"), "l.tokens", "l.line"))
    places = _stored(places.join(alike(once), "line", "left").select("doc_id", "place", "tokens", F.coalesce("template", "line").alias("template")), "line-places")
    total = parsed.select("doc_id").distinct().count()
    recurring = (places.select("doc_id", "template", "tokens").distinct().groupBy("template")
                 .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.sum("tokens").alias("held"), F.max("tokens").alias("size"))
                 .where(f"first_id < last_id and held >= {MIN_TOKENS} and (size >= {LONG} or held * {DOCS_A_TOKEN} >= {total})").select("template", "first_id"))
    dropped = places.join(recurring, "template").where("doc_id <> first_id").groupBy("doc_id").agg(_flags(F.collect_set("place")).alias("flags"), F.countDistinct("place").alias("gone"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, place: F.substring("flags", place + 1, F.lit(1)) != F.lit("1").cast("binary"))
    return (docs.select([F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]).join(dropped, "doc_id", "left")
            .withColumns({"text": F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
                          "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("bigint"),
                          "n_dropped": F.coalesce("gone", F.lit(0).cast("bigint"))}).drop("flags", "gone"))

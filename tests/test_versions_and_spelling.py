"""Versions valid at a sale, and near texts, against brute force; small inputs are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shardmart import jobs
from shardmart.operators.near_texts import near_texts
from shardmart.operators.validity import with_valid_version
from shardmart.plans.spelling import spelling_variants


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_row_gets_the_version_valid_at_it(spark):
    rng = random.Random(4)
    versions, rows = [], []
    for key in range(5):
        at = 0
        for number in range(1, 30):
            first = at + rng.randint(1, 4)
            at = first + rng.randint(0, 25)
            versions.append((key, number, first, at))
    rows = [(rng.choice([None, *range(6)]), rng.randint(0, 500), i // 2) for i in range(2000)]
    got = with_valid_version(spark.createDataFrame(rows, "k int, at bigint, n int"), "k", "at",
                             spark.createDataFrame(versions, "key bigint, version int, first bigint, last bigint"),
                             "key", "first", "last", ["version"], slice_width=16)

    def valid(key, at):
        return next((v for k, v, first, last in versions if k == key and first <= at <= last), None)

    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(((k, at, n, valid(k, at)) for k, at, n in rows), key=order)


def test_sales_carry_the_attributes_of_their_own_row(spark, odd):
    got = jobs.sales_by_customer_version_job(spark, odd)
    rows = jobs._rows(spark, odd, ["sale_total_price", *jobs.CUSTOMER_IDENTITY_COLUMNS])
    known = F.col("sale_customer_id").isNotNull()
    want = rows.select("id", F.col("sale_customer_id").alias("customer_id"), F.when(known, F.col("customer_email")).alias("email"),
                       F.when(known, F.col("customer_country")).alias("country"), "sale_total_price")
    seen = got.select(*want.columns)
    assert seen.count() == want.count() and seen.exceptAll(want).count() == 0
    history = jobs.customer_history_scd2_job(spark, odd).select("customer_id", "version", "is_current")
    used = got.where("customer_id is not null").select("customer_id", "version", "is_current").distinct()
    assert used.count() == history.count() and used.exceptAll(history).count() == 0


def test_all_near_texts_are_found(spark):
    rng = random.Random(7)
    texts = {"", "a", "é", "ab", "abc", "x" * 3000, "x" * 3001, "x" * 1500 + "yz" + "x" * 1498}
    texts |= {"".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(400)}
    rows = [(g, t) for g in ("one", "two") for t in texts if g == "one" or len(t) < 4] + [("one", None), ("one", "abc")]
    got = {(r["g"], *sorted((r["a"], r["b"])), r["distance"]) for r in near_texts(spark.createDataFrame(rows, "g string, t string"), "g", "t").collect()}
    want = set()
    for g in ("one", "two"):
        own = sorted({t for h, t in rows if h == g and t is not None and len(t) < 100})
        want |= {(g, a, b, d) for i, a in enumerate(own) for b in own[i + 1:] if (d := distance(a, b)) <= 2}
    assert {p for p in got if len(p[1]) < 100} == want
    assert {(len(p[1]), len(p[2]), p[3]) for p in got if len(p[1]) >= 100} == {(3000, 3001, 1), (3000, 3000, 2)}


def test_spelling_variants_of_lookups(spark, odd):
    entries = spark.createDataFrame([("c", 1, "Norway"), ("c", 2, " norway "), ("c", 3, "Norwegen"), ("c", 4, "Noway"), ("d", 5, "Norway"), ("c", 6, "NORWAY")],
                                    "lookup string, id bigint, value string")
    assert {(r["id_a"], r["id_b"], r["distance"]) for r in spelling_variants(entries).collect()} == {(1, 2, 0), (1, 6, 0), (2, 6, 0), (1, 4, 1), (2, 4, 1), (4, 6, 1)}
    countries = {r["country_id"]: r["country"] for r in jobs.dim_countries_job(spark, odd).collect()}
    plain = {i: c.strip().lower() for i, c in countries.items()}
    want = {(a, b, d) for a in plain for b in plain if a < b and (d := distance(plain[a], plain[b])) <= 2}
    got = jobs.lookup_spelling_variants_job(spark, odd).where("lookup = 'countries'").collect()
    assert {(r["id_a"], r["id_b"], r["distance"]) for r in got} == want and len(got) == len(want)
    assert all((r["value_a"], r["value_b"]) == (countries[r["id_a"]], countries[r["id_b"]]) for r in got)

"""Whole jobs take shard rows with their repeats, and count each row once; the rows are made up for the tests."""

from __future__ import annotations

import datetime
import re
import tempfile

import pytest

from shardmart.plans import normalise, persons, raw_marts
from shardmart.sources.shards import global_rows
from shardmart.sources.tables import raw_sales


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    """Three sales of one customer, each twice; the second sale names another email."""
    schema = raw_sales(spark, sf0001).schema
    once = [dict(source_file="pet_sales (900).csv", id=i, sale_customer_id=1, sale_seller_id=1, sale_product_id=1, sale_quantity=1,
                 sale_date="2021-02-03", customer_country="PE", seller_country="PE", customer_email=email, product_description="long text",
                 loaded_at=datetime.datetime(2021, 3, 1)) for i, email in ((1, "a@x"), (2, "b@x"), (3, "a@x"))]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in once * 2], schema).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(raw):
    return global_rows(raw, repeats=True)


def test_snowflake_holds_each_sale_once(rows):
    written = {r["table"]: r["rows"] for r in normalise.write_snowflake(rows, tempfile.mkdtemp(prefix="run-")).collect()}
    assert (written["sales"], written["suppliers"], written["customers"]) == (3, 3, 1)


def test_decode_check_counts_each_sale_once(rows):
    found = {r["column"]: r["mismatches"] for r in normalise.decode_consistency(rows, normalise.build_snowflake(rows)).collect()}
    assert set(found) == set(normalise.DECODED_COLUMNS)
    assert {c: n for c, n in found.items() if n} == {"customer_email": 1}


def test_person_has_each_purchase_once(rows):
    person = persons.write_persons(rows, tempfile.mkdtemp(prefix="run-")).first()
    assert (person["customer_ids"], person["purchase_count"]) == (1, 3)


def test_quarantine_shuffles_whole_rows_once(raw):
    classified = raw_marts.classify_raw_rows(raw)
    assert {r["id"]: r["reasons"] for r in classified.collect()} == {1: [], 2: ["changed_customer"], 3: ["changed_customer"]}
    assert classified.count() == 3
    plan = classified._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[[^\]]*product_description", plan)) == 1

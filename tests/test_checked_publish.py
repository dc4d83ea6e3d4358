"""Checks made while a mart is written decide whether it becomes current; CSV shards map by header name.  All rows are made up."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shardmart import jobs
from shardmart.operators import joins
from shardmart.plans import publish
from shardmart.sources.shards import RAW_SCHEMA, StagingLoadError, wide_table


def test_a_rejected_mart_keeps_its_earlier_copy(spark):
    target = tempfile.mkdtemp(prefix="run-")
    schema = "country string, customer_count bigint, country_revenue double"
    good = spark.createDataFrame([("Norge", 1, 2.0), ("é" * 50, 3, 4.0)], schema)
    months = spark.createDataFrame([(2020, 1, 5.0)], "year int, month int, monthly_revenue double")
    first = publish.publish_checked(spark, {"customer_country_distribution": good, "time_analysis": months}, target)
    assert {r["mart"]: tuple(r)[1:] for r in first.collect()} == {"customer_country_distribution": ("written", 2, 0, 0), "time_analysis": ("written", 1, 0, 0)}
    bad = spark.createDataFrame([(None, 1, 2.0), ("é" * 51, 3, 4.0), ("x", 1, 1.0)], schema)
    second = publish.publish_checked(spark, {"customer_country_distribution": bad, "time_analysis": months.where("year = 1"),
                                             "store_geo_distribution": good}, target)
    assert {r["mart"]: tuple(r)[1:] for r in second.collect()} == {
        "customer_country_distribution": ("rejected", 3, 1, 1), "time_analysis": ("skipped_empty", 0, 0, 0), "store_geo_distribution": ("written", 2, 0, 0)}
    current = publish.read_all_published(spark, target)
    assert sorted(current["customer_country_distribution"].collect()) == sorted(good.collect())
    assert current["time_analysis"].count() == 1 and current["store_geo_distribution"].count() == 2


def test_observed_counts_equal_the_marts(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-")
    status = {r["mart"]: r for r in jobs.publish_with_observed_checks_job(spark, sf0001, target).collect()}
    assert set(status) == set(publish.MART_SORT_KEYS)
    customers = jobs.customer_sales_job(spark, sf0001)
    texts = [c for c, kind in customers.dtypes if kind == "string"]
    long = sum(customers.where(F.char_length(c) > 50).count() for c in texts)
    assert (status["customer_sales"]["row_count"], status["customer_sales"]["long_texts"]) == (customers.count(), long)
    assert set(publish.read_all_published(spark, target)) == {name for name, r in status.items() if r["status"] == "written"}


def test_shards_with_other_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    names = [part.split()[0] for part in RAW_SCHEMA.replace("(18,2)", "").replace("(3,1)", "").split(",")]
    row = dict.fromkeys(names, "") | {"id": "7", "customer_first_name": ' a "b", \\', "customer_postal_code": "00120", "sale_customer_id": "3",
                                      "product_price": "12345678.90", "product_description": "one\r\ntwo\rthree\n", "pet_category": "NA"}
    for name, order in (("pet_sales.csv", names), ("pet_sales (2).csv", ["further", *names[::-1]])):
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            writer = csv.DictWriter(f, order, restval="x", lineterminator="\n")
            writer.writeheader()
            writer.writerow(row)
    got = {r["source_file"]: r.asDict() for r in wide_table(spark, folder).collect()}
    assert (got["pet_sales.csv"]["id"], got["pet_sales (2).csv"]["id"], got["pet_sales (2).csv"]["sale_customer_id"]) == (7, 20007, 20003)
    for found in got.values():
        assert {c: found[c] for c in ("customer_first_name", "customer_postal_code", "product_description", "pet_category", "store_name")} == {
            "customer_first_name": ' a "b", \\', "customer_postal_code": "00120", "product_description": "one\r\ntwo\rthree\n", "pet_category": "NA", "store_name": None}
        assert str(found["product_price"]) == "12345678.90"
    with open(os.path.join(folder, "pet_sales (3).csv"), "w") as f:
        f.write("id,sale_date\n1,2020-01-01\n")
    with pytest.raises(StagingLoadError, match="customer_first_name"):
        wide_table(spark, folder)


def test_hot_keys_are_found_in_a_sample(spark):
    rows = spark.range(400_000).select(F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 10 == 1, 2).otherwise(F.col("id")).alias("k"))
    assert sorted(joins.hot_keys(rows, ["k"], min_rows=20_000)["k"]) == [1, 2]
    assert joins.hot_keys(rows, ["k"])["k"] == []

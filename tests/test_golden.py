"""Hand-worked small tables with known answers for the marts and the normaliser.

All rows here are made up for the tests: a few customers, sellers and
products whose sales cover a repeated product, a gap year, zero revenue,
NULL and zero ratings, and every way a sale can be dropped.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shardmart import jobs
from shardmart.plans import normalise
from shardmart.sources.shards import global_rows
from shardmart.sources.tables import raw_sales


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write(spark, folder, "wh_countries", [("FR", 1), ("DE", 2)], "country string, country_id long")
    cust = "first_name string, last_name string, age int, email string, postal_code string, pet_name string, " \
           "id long, pet_type_id long, pet_breed_id long, pet_category_id long, country_id long"
    _write(spark, folder, "wh_customers", [("Ann", "A", 30, "a@x", "1", "p", 1, 1, 1, 1, 1),
                                           ("Bob", "B", 40, "b@x", "2", "q", 2, 1, 1, 1, 2),
                                           ("Cid", "C", 50, "c@x", "3", "r", 3, 1, 1, 1, None)], cust)
    _write(spark, folder, "wh_sellers", [("S", "One", "s1@x", "9", 1, 2), ("S", "Two", "s2@x", "8", 2, 1)],
           "first_name string, last_name string, email string, postal_code string, id long, country_id long")
    _write(spark, folder, "wh_product_names", [("Leash", 1), ("Ball", 2), ("Seed", 3), ("Cage", 4)],
           "name string, product_name_id long")
    _write(spark, folder, "wh_product_categories", [("Toy", 1), ("Food", 2), ("Home", 3)],
           "category string, product_category_id long")
    _write(spark, folder, "wh_product_brands", [("A", 1), ("B", 2)], "brand string, product_brand_id long")
    _write(spark, folder, "wh_product_sizes", [("S", 1)], "size string, product_size_id long")
    _write(spark, folder, "wh_product_colors", [("Red", 1)], "color string, product_color_id long")
    _write(spark, folder, "wh_product_materials", [("Wood", 1)], "material string, product_material_id long")
    prod = "price float, quantity int, product_id long, weight float, description string, rating float, " \
           "reviews int, release_date string, expiry_date string, product_name_id long, " \
           "product_category_id long, product_size_id long, product_color_id long, product_brand_id long, " \
           "product_material_id long, id long"
    _write(spark, folder, "wh_products", [
        (1.0, 1, 1, 1.0, "d", 4.0, 10, None, None, 1, 1, 1, 1, 1, 1, 1),
        (1.0, 1, 2, 1.0, "d", 2.0, 5, None, None, 2, 1, 1, 1, 2, 1, 2),
        (1.0, 1, 3, 1.0, "d", 0.0, 7, None, None, 3, 2, 1, 1, 1, 1, 3),
        (1.0, 1, 4, 1.0, "d", None, 0, None, None, 4, 3, 1, 1, 2, 1, 4)], prod)
    sales = [(1, "2020-01-15", 1, 1, 1, 2, 100.0), (2, "2021-01-10", 1, 1, 1, 1, 150.0),
             (3, "2023-01-05", 2, 2, 2, 3, 75.0), (4, "2020-02-01", 2, 2, 3, 1, 0.0),
             (5, "2021-02-01", 2, 1, 3, 4, 40.0), (6, "2021-03-01", 1, 2, 4, 2, 30.0),
             (7, "5/14/2021", 1, 1, 1, 1, 999.0), (8, None, 1, 1, 1, 1, 999.0),
             (9, "1900-06-01", 1, 1, 1, 1, 999.0), (10, "2100-01-01", 1, 1, 1, 1, 999.0),
             (11, "2021-01-20", 3, 1, 1, 1, 999.0)]
    _write(spark, folder, "wh_sales", sales,
           "id long, sale_date string, sale_customer_id long, sale_seller_id long, sale_product_id long, "
           "sale_quantity int, sale_total_price float")
    return folder


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_valid_sales(spark, golden):
    valid = jobs.valid_sales_job(spark, golden)
    assert sorted(r["sale_id"] for r in valid.collect()) == [1, 2, 3, 4, 5, 6]
    assert valid.agg(F.sum("sale_total_price")).first()[0] == 395.0


def test_product_marts(spark, golden):
    ps = _by(jobs.product_sales_job(spark, golden), "id")
    assert [(ps[i]["total_revenue"], ps[i]["total_quantity_sold"], ps[i]["avg_rating"], ps[i]["total_reviews"])
            for i in (1, 2, 3, 4)] == [(250.0, 3, 4.0, 20), (75.0, 3, 2.0, 5), (40.0, 5, 0.0, 14),
                                       (30.0, 2, None, 0)]
    assert [r["id"] for r in jobs.top_products_job(spark, golden).collect()] == [3, 1, 2, 4]
    cr = _by(jobs.category_revenue_job(spark, golden), "category")
    assert (cr["Toy"]["category_revenue"], cr["Toy"]["category_avg_rating"]) == (325.0, 3.0)
    assert (cr["Food"]["category_revenue"], cr["Food"]["category_avg_rating"]) == (40.0, 0.0)
    assert (cr["Home"]["category_revenue"], cr["Home"]["category_avg_rating"]) == (30.0, None)


def test_customer_and_seller_marts(spark, golden):
    top = jobs.top_customers_job(spark, golden).collect()
    assert [(r["customer_id"], r["country"], r["total_spent"], r["purchase_count"]) for r in top] == \
        [(1, "FR", 280.0, 3), (2, "DE", 115.0, 3)]
    assert top[0]["avg_order_value"] == pytest.approx(280 / 3)
    dist = _by(jobs.customer_country_distribution_job(spark, golden), "country")
    assert (dist["FR"]["customer_count"], dist["FR"]["country_revenue"]) == (1, 280.0)
    stores = jobs.top_stores_job(spark, golden).collect()
    assert [(r["seller_id"], r["country"], r["total_revenue"], r["order_count"]) for r in stores] == \
        [(1, "DE", 290.0, 3), (2, "FR", 105.0, 3)]
    assert stores[1]["avg_order_value"] == 35.0
    geo = _by(jobs.store_geo_distribution_job(spark, golden), "country")
    assert (geo["DE"]["location_revenue"], geo["DE"]["location_orders"]) == (290.0, 3)


def test_time_marts(spark, golden):
    assert jobs.time_analysis_job(spark, golden).count() == 6
    yoy = {(r["year"], r["month"]): (r["prev_year_revenue"], r["yoy_growth"])
           for r in jobs.yoy_analysis_job(spark, golden).collect()}
    assert yoy == {(2020, 1): (None, 0.0), (2021, 1): (100.0, 50.0), (2023, 1): (150.0, -50.0),
                   (2020, 2): (None, 0.0), (2021, 2): (0.0, None), (2021, 3): (None, 0.0)}


def test_quality_marts(spark, golden):
    pq = _by(jobs.product_quality_job(spark, golden), "id")
    assert [pq[i]["revenue_per_rating"] for i in (1, 2, 3, 4)] == [62.5, 37.5, 40.0, 30.0]
    order = lambda job: [r["id"] for r in job(spark, golden).collect()]
    assert order(jobs.top_rated_products_job) == [1, 2, 3, 4]
    assert order(jobs.lowest_rated_products_job) == [4, 3, 2, 1]
    assert order(jobs.most_reviewed_products_job) == [1, 3, 2, 4]
    r = jobs.rating_sales_correlation_job(spark, golden).first()[0]
    assert r == pytest.approx(-0.866025, abs=1e-6)


def test_rejection_reasons(spark, golden):
    got = {r["reason"]: r["sales"] for r in jobs.sales_rejection_summary_job(spark, golden).collect()}
    assert got == {"valid": 6, "bad_date": 2, "out_of_range": 2, "no_customer_country": 1}


@pytest.fixture(scope="module")
def golden_shards(spark, sf0001):
    schema = raw_sales(spark, sf0001).schema
    base = {f.name: None for f in schema.fields}
    loaded = datetime.datetime(2021, 1, 1)
    spec = [("pet_sales.csv", 1, "PE", "DE", "PE", "JP", "dog"),
            ("pet_sales.csv", 2, None, "PE", "PE", "JP", None),
            ("pet_sales (1).csv", 1, "FR", "DE", "BR", "JP", "cat"),
            ("pet_sales (1).csv", 2, "PE", "FR", "PE", None, None)]
    rows = []
    for source, local, cc, sc, stc, supc, pet in spec:
        row = dict(base, source_file=source, id=local, sale_customer_id=local, sale_seller_id=local,
                   sale_product_id=local, customer_country=cc, seller_country=sc, store_country=stc,
                   supplier_country=supc, customer_pet_type=pet, loaded_at=loaded)
        rows.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def test_normaliser_golden(spark, golden_shards):
    rows = global_rows(golden_shards, stride=1000)
    assert sorted(r["id"] for r in rows.collect()) == [1, 2, 1001, 1002]
    countries = {r["country"]: r["country_id"] for r in normalise.dim_countries(rows).collect()}
    assert countries == {"PE": 1, "FR": 2, "DE": 3, "BR": 4, "JP": 5}
    pets = {r["type"]: r["pet_type_id"] for r in normalise.dim_lookup(rows, "pet_types").collect()}
    assert pets == {"dog": 1, None: 2, "cat": 3}
    tables = normalise.build_snowflake(rows)
    cust = {r["id"]: (r["country_id"], r["pet_type_id"]) for r in tables["customers"].collect()}
    assert cust == {1: (1, 1), 2: (None, 2), 1001: (2, 3), 1002: (1, 2)}
    assert sorted(r["id"] for r in tables["suppliers"].collect()) == [1, 2, 3, 4]
    assert sorted(r["id"] for r in tables["products"].collect()) == [1, 2, 1001, 1002]


def test_planted_constraint_violations(spark, golden):
    from shardmart.plans import quality
    from shardmart.sources.tables import warehouse

    # Made-up sellers: a repeated key, a NULL key, an orphan country,
    # a NULL country (allowed), a 51-character name and a key beyond 32 bits.
    folder = tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(golden):
        if name != "wh_sellers.parquet":
            spark.read.parquet(os.path.join(golden, name)).write.parquet(os.path.join(folder, name))
    _write(spark, folder, "wh_sellers", [
        ("S", "One", "s1@x", "9", 1, 2), ("S", "One", "s1@x", "9", 1, 2), ("S", "Null", "n@x", "7", None, 1),
        ("S", "Orphan", "o@x", "6", 5, 99), ("S", "NoCountry", "c@x", "5", 6, None),
        ("x" * 51, "Long", "l@x", "4", 7, 1), ("S", "Big", "b@x", "3", 2 ** 40, 1),
        ("S", "Two", "s2@x", "8", 2, 1)],
        "first_name string, last_name string, email string, postal_code string, id long, country_id long")
    wh = warehouse(spark, folder)
    pk = {(r["table"], r["key_value"]): r["rows"] for r in quality.check_primary_key(wh).collect()}
    assert pk == {("wh_sellers", 1): 2}
    nn = {(r["table"], r["column"]): r["nulls"] for r in quality.check_not_null(wh).collect()}
    assert nn[("wh_sellers", "id")] == 1 and nn[("wh_sales", "id")] == 0
    fk = {(r["child_table"], r["child_column"], r["value"]): r["rows"]
          for r in quality.check_foreign_key(wh).collect()}
    assert fk == {("wh_sellers", "country_id", 99): 1}
    types = {(r["table"], r["column"], r["rule"]): r["violations"]
             for r in quality.check_column_types(wh).collect()}
    assert types[("wh_sellers", "first_name", "too_long")] == 1
    assert types[("wh_sellers", "id", "int32_overflow")] == 1
    assert types[("wh_sales", "sale_date", "bad_date_text")] == 1
    audit = quality.warehouse_constraint_audit(wh)
    failing = {(r["check"], r["table"], r["column"]) for r in audit.where(~F.col("passed")).collect()}
    assert ("primary_key", "wh_sellers", "id") in failing and ("foreign_key", "wh_sellers", "country_id") in failing

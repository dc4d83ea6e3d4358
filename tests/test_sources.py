"""Round trips through CSV shards and an embedded JDBC database."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shardmart.sources.jdbc import jdbc_append, jdbc_overwrite, jdbc_scan
from shardmart.sources.shards import files_by_header, read_csv_shards, shard_csv_paths, shard_files, union_shards
from shardmart.sources.tables import raw_sales


def test_csv_shards_round_trip(spark, sf0001):
    raw = raw_sales(spark, sf0001).select("id", "customer_first_name", "sale_date", "sale_total_price",
                                          "source_file")
    folder = tempfile.mkdtemp(prefix="run-")
    files = [r["source_file"] for r in raw.select("source_file").distinct().collect()]
    for name in files:
        part = raw.where(F.col("source_file") == name).drop("source_file").toPandas()
        part.to_csv(os.path.join(folder, name), index=False)
    schema = "id bigint, customer_first_name string, sale_date string, sale_total_price decimal(18,2)"
    back = read_csv_shards(spark, [os.path.join(folder, n) for n in files], schema=schema)
    want = raw.withColumn("customer_first_name", F.nullif("customer_first_name", F.lit("")))
    want = want.withColumn("sale_date", F.nullif("sale_date", F.lit("")))
    assert back.count() == raw.count()
    assert back.select(*want.columns).exceptAll(want).count() == 0


def test_files_are_grouped_by_header_in_one_scan(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    texts = {"a (1).csv": 'id,"b c"\n1,2\n', "a+2.csv": '\nid,"b c"\n3,4\n', "a.csv": "b c,id\n5,6\n", "quoted.csv": '"id",b c\n7,8\n', "empty.csv": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    paths = [*shard_files(spark, folder), f"{folder}/empty.csv"]  # files without a byte are not listed
    found = {names: sorted(os.path.basename(p) for p in files) for names, files in files_by_header(spark, paths).items()}
    assert found == {("id", "b c"): ["a (1).csv", "a+2.csv", "quoted.csv"], ("b c", "id"): ["a.csv"], (): ["empty.csv"]}


def test_shard_paths_and_union(spark):
    assert shard_csv_paths("/d", "pet_sales", 3) == ["/d/pet_sales.csv", "/d/pet_sales (1).csv",
                                                      "/d/pet_sales (2).csv"]
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 5)], "id long, b int")
    out = union_shards([a, b]).orderBy("id").collect()
    assert out[0]["b"] is None and out[1]["a"] is None


def test_jdbc_round_trip_embedded(spark, sf0001):
    db = os.path.join(tempfile.mkdtemp(prefix="run-"), "db")
    url = f"jdbc:derby:{db};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    countries = spark.read.parquet(os.path.join(sf0001, "wh_countries.parquet"))
    sellers = spark.read.parquet(os.path.join(sf0001, "wh_sellers.parquet")).select("id", "country_id")
    assert jdbc_append([("countries", countries), ("sellers", sellers)], url, props) == ["countries", "sellers"]
    back = jdbc_scan(spark, url, "sellers", props, partition_column="id", lower_bound=0,
                     upper_bound=10_000, num_partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert back.exceptAll(sellers).count() == 0 and back.count() == sellers.count()
    jdbc_overwrite(sellers.limit(3), url, "sellers", props)
    assert jdbc_scan(spark, url, "sellers", props).count() == 3


def test_select_by_substring_keeps_source_order(spark, sf0001):
    from shardmart.operators.columns import select_by_substring, strip_prefix

    raw = raw_sales(spark, sf0001)
    sellers = select_by_substring(raw, ["seller"])
    assert sellers.columns == [c for c in raw.columns if "seller" in c]
    renamed = select_by_substring(raw, ["seller"], rename=strip_prefix(sellers.columns, "seller_"))
    assert renamed.columns[:2] == ["first_name", "last_name"]
    assert "sale_seller_id" in renamed.columns
    with_id = select_by_substring(raw, ["store"], extra=["id"])
    assert with_id.columns[0] == "id" and all("store" in c for c in with_id.columns[1:])


def test_cluster_settings_scale_with_input():
    from shardmart.session import cluster_settings

    small = cluster_settings(10 * 1024 ** 3, 8000)
    big = cluster_settings(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24000
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_typed_csv_load_all_or_nothing(spark):
    import pytest

    from shardmart.sources.shards import StagingLoadError, load_typed_shards

    folder = tempfile.mkdtemp(prefix="run-")
    schema = "id bigint, sale_date string, sale_total_price decimal(18,2)"
    # Made-up shard files: one clean, one with a date in another layout.
    with open(os.path.join(folder, "pet_sales.csv"), "w") as f:
        f.write("id,sale_date,sale_total_price\n1,2021-03-04,10.50\n2,,3.00\n")
    good = load_typed_shards(spark, [os.path.join(folder, "pet_sales.csv")], schema, ["sale_date"])
    rows = sorted(good.collect(), key=lambda r: r["id"])
    assert str(rows[0]["sale_date"]) == "2021-03-04" and rows[1]["sale_date"] is None
    with open(os.path.join(folder, "pet_sales (1).csv"), "w") as f:
        f.write("id,sale_date,sale_total_price\n1,3/4/2021,1.00\n")
    with pytest.raises(StagingLoadError):
        load_typed_shards(spark, [os.path.join(folder, "pet_sales.csv"),
                                  os.path.join(folder, "pet_sales (1).csv")], schema, ["sale_date"])


def test_csv_quoting_and_bad_numbers(spark):
    import pytest

    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up shard text with quoting edge cases.
    text = ('id,customer_first_name,customer_postal_code,note,sale_quantity\n'
            '1,"Smith, Jr.",01234,"He said ""hi""",2\n'
            '2,,00077,"two\nlines",3\n'
            '3,NA,10001,plain,\n')
    path = os.path.join(folder, "pet_sales (4).csv")
    with open(path, "w") as f:
        f.write(text)
    schema = "id bigint, customer_first_name string, customer_postal_code string, note string, sale_quantity int"
    rows = {r["id"]: r for r in read_csv_shards(spark, [path], schema=schema).collect()}
    assert rows[1]["customer_first_name"] == "Smith, Jr." and rows[1]["note"] == 'He said "hi"'
    assert rows[1]["customer_postal_code"] == "01234" and rows[2]["note"] == "two\nlines"
    assert rows[2]["customer_first_name"] is None and rows[3]["customer_first_name"] == "NA"
    assert rows[3]["sale_quantity"] is None and rows[1]["source_file"] == "pet_sales (4).csv"
    nulls = read_csv_shards(spark, [path], schema=schema, null_values=["NA"]).where(F.col("id") == 3)
    assert nulls.first()["customer_first_name"] is None
    with open(path, "a") as f:
        f.write("4,Bad,1,x,many\n")
    with pytest.raises(Exception):
        read_csv_shards(spark, [path], schema=schema).collect()

"""Edge cases with hand-worked results: rounding, hot keys, stride errors, empty and one-month inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shardmart.functions.measures import round_half_even
from shardmart.operators import joins
from shardmart.plans import analytics, enriched
from shardmart.sources.shards import StrideError, check_stride
from shardmart.sources.tables import warehouse


def test_rounds_once_and_ties_to_even(spark):
    df = spark.createDataFrame([(0.0134999999999,), (0.0125,), (0.0135,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 3)).collect()] == [0.013, 0.012, 0.014, None]


def test_every_shard_at_fault_is_named(spark):
    rows = [(f"pet_sales ({i}).csv", 5000, 1, 1, 1) for i in range(30)]
    raw = spark.createDataFrame(rows, "source_file string, id bigint, sale_customer_id bigint, sale_seller_id bigint, sale_product_id bigint")
    with pytest.raises(StrideError) as error:
        check_stride(raw, 1000)
    assert all(name in str(error.value) for name, *_ in rows)


def test_hot_keys_on_all_joins_read_the_fact_once(spark, sf001, monkeypatch):
    wh = warehouse(spark, sf001)
    plain = enriched.valid_sales(wh)
    total = plain.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*plain.columns).cast("decimal(38,0)"))).first()
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    split = enriched.valid_sales(wh)
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sale_seller_id") and sum("Relation" in line and "sale_seller_id" in line for line in plan.splitlines()) == 1
    assert split.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*plain.columns).cast("decimal(38,0)"))).first() == total


def test_segments_without_sales_and_forecast_from_one_month(spark):
    sales = spark.createDataFrame([], "customer_id bigint, parsed_date date, sale_total_price double")
    assert analytics.customer_segments(sales).count() == 0
    month = spark.createDataFrame([(2021, 3, 50.0)], "year int, month int, monthly_revenue double")
    assert {r.forecast_revenue for r in analytics.monthly_revenue_forecast(month).collect()} == {50.0}

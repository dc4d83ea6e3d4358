"""Jobs that write tables: publishing again, reports from what is stored, repaired dates."""

from __future__ import annotations

import datetime
import os
import tempfile

from shardmart import jobs
from shardmart.plans import date_repair, publish, quality


def _new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_reports_show_what_is_published(spark, sf0001, odd, capsys):
    target = _new_folder()
    first = jobs.reports_from_published_marts_job(spark, sf0001, target).collect()
    assert "Published tables" in capsys.readouterr().out
    months = jobs.report_recent_months_job(spark, sf0001).collect()
    shown = [r["number"] for r in first if r["report"] == "report_recent_months" and r["field"] == "revenue"]
    assert shown == [r["revenue"] for r in months]
    names = [r["text"] for r in first if r["report"] == "report_top_products" and r["field"] == "name"]
    assert names == [r["name"] for r in jobs.report_top_products_job(spark, sf0001).collect()]
    # Publishing other sales to the same place replaces every mart.
    jobs.build_and_publish_marts_job(spark, odd, target)
    second = jobs.published_reports(spark, target).collect()
    assert second != first
    stored = publish.read_published(spark, target, "product_sales")
    assert stored.count() == jobs.product_sales_job(spark, odd).count()


def test_published_marts_are_stored_in_order(spark, sf0001):
    target = _new_folder()
    jobs.build_and_publish_marts_job(spark, sf0001, target)
    stored = publish.read_published(spark, target, "customer_sales")
    for path in stored.inputFiles():
        ids = [r["customer_id"] for r in spark.read.parquet(path).coalesce(1).collect()]
        assert ids == sorted(ids)


def test_shards_to_published_marts(spark, sf0001):
    rows = jobs.shards_to_published_marts_job(spark, sf0001).collect()
    assert len(rows) == 17 + 16
    assert {r["status"] for r in rows} == {"written"}
    revenue = {r["table"]: r["revenue"] for r in rows if r["stage"] == "mart" and r["revenue"] is not None}
    assert set(revenue) == set(quality.REVENUE_COLUMNS)
    assert len({round(v, 2) for v in revenue.values()}) == 1


def test_upsert_replaces_the_fact_in_its_place(spark, sf0001):
    target = _new_folder()
    once = jobs.fact_sales_upsert_job(spark, sf0001, target)
    twice = jobs.fact_sales_upsert_job(spark, sf0001, target)
    assert once.exceptAll(twice).count() == 0 and once.count() == twice.count()
    assert publish.read_published(spark, target, "wh_sales").inputFiles() == twice.inputFiles()


def test_recovered_dates(spark):
    texts = {"5/14/2021": datetime.date(2021, 5, 14), "14.05.2021": datetime.date(2021, 5, 14),
             "2021-05-14 00:00:00": datetime.date(2021, 5, 14), "2/30/2021": None, "14/5/2021": None,
             "5/14/21": None, "2021-05-14 10:00:00": None, "5/14/2021\n": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "sale_date string")
    got = df.select("sale_date", date_repair.recovered_date("sale_date").alias("day")).collect()
    assert {r["sale_date"]: r["day"] for r in got} == texts


def test_repaired_fact_keeps_only_unreadable_dates(spark, sf001):
    target = _new_folder()
    lost = jobs.recover_sale_dates_job(spark, sf001, target)
    again = jobs.recover_sale_dates_job(spark, target)
    assert os.path.isdir(os.path.join(target, "wh_sales.parquet"))
    unreadable = lost.where("recovered_date is null")
    assert again.count() == unreadable.count() > 0
    assert again.exceptAll(unreadable).count() == 0


def test_store_and_supplier_keys_with_hot_combinations_split(spark, odd, monkeypatch):
    from shardmart.operators import joins

    plain = jobs.sales_fact_with_store_and_supplier_job(spark, odd)
    # Treat every store and supplier with more than one sale as hot.
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    split = jobs.sales_fact_with_store_and_supplier_job(spark, odd)
    assert plain.count() == split.count() == jobs.fact_sales_extract_job(spark, odd).count()
    assert plain.exceptAll(split).count() == 0

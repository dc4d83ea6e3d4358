"""Streams of shard files that stop and resume; the shard rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import random
import shutil
import tempfile
from decimal import Decimal

import pytest

from shardmart.streaming import shard_stream

SCHEMA = ("source_file string, id bigint, sale_date string, sale_customer_id bigint, sale_seller_id bigint, sale_product_id bigint, "
          "sale_quantity int, sale_total_price decimal(18,2), loaded_at timestamp")


def _shard(n: int) -> list[tuple]:
    rng = random.Random(n)
    loaded = datetime.datetime(2021, 1 + n // 2, 5, 12)  # two files at a time share their load time
    rows = [(f"pet_sales ({n}).csv", i, f"2021-0{rng.randint(1, 4)}-1{rng.randint(0, 9)}", 1, 1, 1, 1, rng.choice([None, Decimal(0), Decimal(rng.randint(-5, 9))]), loaded)
            for i in range(1, 6)]
    return [*rows, (rows[0][0], 6, "2021-02-30", 1, 1, 1, 1, Decimal(9), loaded), rows[2]]


def _land(spark, landing: str, files: dict[int, list[tuple]]) -> None:
    for place, rows in files.items():
        path = f"{landing}/part={place}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_600_000_000 + place, 1_600_000_000 + place))


def _expected(shards: list[list[tuple]]) -> dict:
    months: dict = {}
    for rows in sorted(shards, key=lambda r: (r[0][-1], r[0][0])):
        sums: dict = {}
        for row in set(rows):
            if row[2] != "2021-02-30":
                sums[row[2][5:7]] = sums.get(row[2][5:7], 0) + (row[7] or 0)
        for month, revenue in sums.items():
            first, final, count, last = months.get(month, (revenue, 0, -1, None))
            changed = count < 0 or revenue != 0
            months[month] = (first, final + revenue, count + changed, rows[0][-1] if changed and count >= 0 else last)
    return {int(m): v for m, v in months.items() if v[2] > 0}


def _found(df) -> dict:
    return {r["month"]: (r["first_revenue"], r["final_revenue"], r["restatements"], r["last_restated_at"]) for r in df.collect()}


def test_monthly_revenue_has_a_version_after_each_file(spark):
    work = tempfile.mkdtemp(prefix="run-")
    shards = [_shard(n) for n in range(7)]
    _land(spark, f"{work}/landing", dict(enumerate(shards)))
    got = shard_stream.stream_monthly_revenue(spark, f"{work}/landing", work, files_per_batch=4)
    want: dict = {}
    running: dict = {}
    for rows in shards:
        for month in {row[2][5:7] for row in rows if row[2] != "2021-02-30"}:
            sales = [row for row in set(rows) if row[2][5:7] == month and row[2] != "2021-02-30"]
            prices = [row[7] for row in sales if row[7] is not None]
            revenue, orders = running.get(month, (None, 0))
            running[month] = ((revenue or 0) + sum(prices) if prices else revenue, orders + len(sales))
            want[rows[0][0], int(month)] = running[month]
    versions = shard_stream.VersionedTotals(spark, f"{work}/monthly", ["year", "month"], ["revenue", "orders"]).versions()
    assert {(r["source_file"], r["month"]): (r["revenue"], r["orders"]) for r in versions.collect()} == want
    assert {r["month"]: (r["revenue"], r["orders"]) for r in got.collect()} == {int(m): total for m, total in running.items()}


def test_product_totals_dont_depend_on_the_grouping_of_files(spark):
    work = tempfile.mkdtemp(prefix="run-")
    shards = [_shard(n) for n in range(5)]
    # each file comes in two parts, and the first one lands again at the end
    _land(spark, f"{work}/landing", {2 * i + k: rows[k::2] for i, rows in enumerate(shards) for k in (0, 1)} | {10: shards[0]})
    found = [{tuple(r) for r in shard_stream.stream_product_totals(spark, f"{work}/landing", f"{work}/{n}", files_per_batch=n).collect()} for n in (3, 11)]
    want = {(n * 10000 + 1, sum(row[7] or 0 for row in set(rows)), 6, 6, rows[0][-1]) for n, rows in enumerate(shards)}
    assert found == [want, want]


def test_product_totals_look_up_the_shards_of_a_batch_once(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-")
    batch = spark.createDataFrame([row for n in range(3) for row in _shard(n)], SCHEMA)
    real, looked_up = type(batch).collect, []
    monkeypatch.setattr(type(batch), "collect", lambda self: looked_up.append(self.columns) or real(self))
    shard_stream.product_totals_batch(f"{work}/seen", f"{work}/totals")(batch, 0)
    assert looked_up.count(["shard"]) == 1


def test_a_backlog_enters_the_fact_once(spark):
    work = tempfile.mkdtemp(prefix="run-")
    shards = [_shard(n) for n in range(5)]
    _land(spark, f"{work}/landing", dict(enumerate([*shards, shards[1]])))
    fact = shard_stream.stream_into_fact(spark, f"{work}/landing", work, files_per_batch=4)
    assert sorted(r["id"] for r in fact.collect()) == [n * 10000 + i for n in range(5) for i in range(1, 7)]


def test_files_of_a_backlog_are_looked_up_in_few_tasks(spark):
    work = tempfile.mkdtemp(prefix="run-")
    # more files than are looked up without tasks; most repeat the first one
    _land(spark, f"{work}/parts", {0: _shard(0)})
    part = next(name for name in os.listdir(f"{work}/parts/part=0") if name.endswith(".parquet"))
    os.makedirs(f"{work}/landing")
    for place in range(40):
        shutil.copy(f"{work}/parts/part=0/{part}", f"{work}/landing/{place}.parquet")
    tasks, rows = [], []

    def handle(batch, batch_id):
        tracker = spark.sparkContext.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(spark.streams.active[0].runId))]
        tasks.extend(tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds)
        rows.append(batch.count())

    before = spark.conf.get(shard_stream.LISTING_TASKS)
    shard_stream.run_shard_stream(spark, f"{work}/landing", shard_stream.stream_schema(spark, f"{work}/landing"), f"{work}/checkpoint", handle, 40)
    assert rows == [40 * 7] and tasks and max(tasks) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(shard_stream.LISTING_TASKS) == before


def test_an_unreadable_commit_log_stops_the_batch(spark):
    work = tempfile.mkdtemp(prefix="run-")
    table = shard_stream.BatchTable(spark, f"{work}/table")
    table.write(spark.range(3), 0)
    for name in os.listdir(table.commits_path):
        if name.endswith(".parquet"):
            with open(f"{table.commits_path}/{name}", "wb") as file:
                file.write(b"damaged for the test")
    fresh = shard_stream.BatchTable(spark, f"{work}/table")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        fresh.committed(0)
    assert shard_stream.BatchTable(spark, f"{work}/other").commits() is None


def test_files_of_one_commit_load_in_several_tasks(spark):
    work = tempfile.mkdtemp(prefix="run-")
    raw = spark.createDataFrame([row for n in range(12) for row in _shard(n % 6)[:1] for row in [(f"pet_sales ({n}).csv", *row[1:])]], SCHEMA)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put these few rows together again
    spark.conf.set(merging, "false")
    try:
        assert shard_stream.incremental_ingest(spark, raw, f"{work}/sales", f"{work}/log", "first") == 12
    finally:
        spark.conf.set(merging, "true")
    written = spark.read.parquet(f"{work}/sales")
    assert len(written.inputFiles()) > 3 and written.select("commit_id").distinct().count() == 1
    assert shard_stream.read_ingested_fact(spark, f"{work}/sales", f"{work}/log").count() == 12

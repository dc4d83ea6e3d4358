"""Merging shards into a warehouse; the small tables are made up for the tests."""

from __future__ import annotations

import tempfile
from shardmart.session import partitions_for
from shardmart.sources.tables import warehouse
from shardmart.streaming.shard_stream import upsert_by_key


def test_known_ids_are_not_broadcast(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old")], "id bigint, text string")
    merged = upsert_by_key(target, spark.createDataFrame([(2, "new"), (3, "new")], target.schema), "id")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {tuple(r) for r in merged.collect()} == {(1, "old"), (2, "new"), (3, "new")}


def test_partitions_follow_the_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(spark, 10) == least and partitions_for(spark, 100_000_001) == 201

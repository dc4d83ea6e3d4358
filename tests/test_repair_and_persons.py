"""Repaired warehouses pass their checks; persons add up to the customers and sales they stand for."""

from __future__ import annotations

import tempfile

from shardmart import jobs
from shardmart.plans import quality
from shardmart.sources.tables import WAREHOUSE_TABLES, warehouse


def test_a_repaired_warehouse_obeys_its_keys(spark, odd):
    target = tempfile.mkdtemp(prefix="run-")
    before = warehouse(spark, odd)
    counts = {r["table"]: r for r in jobs.warehouse_repair_job(spark, odd, target).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    repeats = {r["table"]: r["n"] for r in quality.check_primary_key(before).groupBy("table").agg({"rows": "sum", "key_value": "count"})
               .selectExpr("table", "`sum(rows)` - `count(key_value)` as n").collect()}
    assert {t: r["repeats_removed"] for t, r in counts.items() if r["repeats_removed"]} == repeats
    assert sum(r["placeholders_added"] for r in counts.values()) > 0
    repaired = warehouse(spark, target)
    assert quality.check_primary_key(repaired).count() == 0 and quality.check_foreign_key(repaired).count() == 0
    for name in WAREHOUSE_TABLES:
        assert repaired.table(name).schema.simpleString() == before.table(name).schema.simpleString()
    assert repaired.sales.exceptAll(before.sales.distinct()).count() == 0
    again = jobs.warehouse_repair_job(spark, target, tempfile.mkdtemp(prefix="run-"))
    assert again.where("repeats_removed + placeholders_added > 0").count() == 0


def test_persons_hold_all_customers_and_purchases(spark, odd):
    got = jobs.unified_customers_job(spark, odd).toPandas().set_index("cluster_id")
    clusters = jobs.customer_identity_clusters_job(spark, odd).toPandas()
    person = dict(zip(clusters["customer_id"], clusters["cluster_id"]))
    columns = ["first_name", "last_name", "email", "country", "postal_code"]
    newest = {}
    rows = jobs._rows(spark, odd, [f"customer_{c}" for c in columns] + ["loaded_at"]).where("sale_customer_id is not null")
    for row in rows.collect():
        for c in columns:
            if row[f"customer_{c}"] is not None:
                key = person[row["sale_customer_id"]], c
                newest[key] = max(newest.get(key, (row["loaded_at"], 0, "")), (row["loaded_at"], row["id"], row[f"customer_{c}"]))
    for cluster, row in got.iterrows():
        assert [row[c] for c in columns] == [newest[cluster, c][2] if (cluster, c) in newest else None for c in columns]
    assert got["customer_ids"].to_dict() == clusters.groupby("cluster_id").size().to_dict()
    valid = jobs.raw_valid_sales_job(spark, odd).where("customer_id is not null").toPandas()
    valid["person"] = valid["customer_id"].map(person)
    bought = valid.groupby("person").size().to_dict()
    assert got["purchase_count"].to_dict() == {p: bought.get(p, 0) for p in got.index}
    assert sum(got["total_spent"]) == sum(p for p in valid["sale_total_price"] if p is not None)

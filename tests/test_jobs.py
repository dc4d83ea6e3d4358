"""Jobs without reference SQL, checked against brute force or exact round trips."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shardmart import jobs
from shardmart.operators.ids import dense_ids
from shardmart.operators.runs import consecutive_runs
from shardmart.plans import analytics, marts, normalise, publish, raw_marts
from shardmart.sources.shards import (StagingLoadError, StrideError, distinct_rows, global_rows,
                                      scan_with_offset, typed_staging_load)
from shardmart.sources.tables import raw_sales
from shardmart.streaming import shard_stream


def _valid_pd(spark, folder) -> pd.DataFrame:
    return jobs.valid_sales_job(spark, folder).toPandas()


# ------------------------------------------------------------- sketches

def test_approx_distinct_customers_within_error(spark, sf001):
    got = jobs.approx_distinct_customers_by_country_job(spark, sf001).toPandas()
    exact = _valid_pd(spark, sf001).groupby("customer_country")["customer_id"].nunique()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        true = exact[row["customer_country"]]
        if true < 100:
            assert row["approx_customers"] == true
        else:
            assert abs(row["approx_customers"] - true) <= 0.05 * true


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    got = jobs.approx_sale_amount_quantiles_job(spark, sf001).toPandas()
    valid = _valid_pd(spark, sf001)
    valid = valid[valid["sale_total_price"].notna()]
    for _, row in got.iterrows():
        cat = row["category"]
        prices = sorted(valid[valid["category"] == cat]["sale_total_price"] if cat is not None
                        else valid[valid["category"].isna()]["sale_total_price"])
        n = len(prices)
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = row[col]
            assert value in prices
            lo = prices.index(value) + 1
            hi = n - prices[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_products_heavy_hitters(spark, sf001):
    got = jobs.approx_top_products_job(spark, sf001).toPandas().set_index("id")["approx_sales"]
    valid = _valid_pd(spark, sf001)
    n = len(valid)
    counts = valid.groupby("id").size()
    for pid, c in counts.items():
        if c > 0.01 * n:
            assert pid in got.index
        if c <= 0.009 * n:
            assert pid not in got.index
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.001 * n
        assert est >= counts[pid] - 0.001 * n


def test_misra_gries_partition_bound():
    # Made-up stream: one heavy key and many light ones.
    keys = [1] * 500 + list(range(2, 1502))
    batches = [pd.DataFrame({"id": keys[i:i + 100]}) for i in range(0, len(keys), 100)]
    out = next(analytics._misra_gries(9)(iter(batches)))
    est = dict(zip(out["id"], out["count"]))
    assert est[1] <= 500 and est[1] >= 500 - len(keys) / 10


# -------------------------------------------------------------- operators

def test_dense_ids_small_buckets_match_brute_force(spark):
    rows = [(i * 7 % 101, f"v{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "k long, v string").dropDuplicates(["k"])
    got = dense_ids(df, ["k"], "n", bucket_width=5).orderBy("k").toPandas()
    assert list(got["n"]) == list(range(1, len(got) + 1))


def test_consecutive_runs_slices_agree(spark, sf001):
    rows = global_rows(raw_sales(spark, sf001))
    attrs = ["customer_email", "customer_country"]
    base = rows.where(F.col("sale_customer_id").isNotNull())
    wide = consecutive_runs(base, "sale_customer_id", "id", attrs, slice_width=1 << 40).toPandas()
    narrow = consecutive_runs(base, "sale_customer_id", "id", attrs, slice_width=37).toPandas()
    key = ["sale_customer_id", "version"]
    pd.testing.assert_frame_equal(wide.sort_values(key).reset_index(drop=True),
                                  narrow.sort_values(key).reset_index(drop=True)[wide.columns])


def test_customer_history_brute_force(spark, odd):
    rows = global_rows(raw_sales(spark, odd)).toPandas()
    got = jobs.customer_history_scd2_job(spark, odd).toPandas()
    attrs = ["customer_first_name", "customer_last_name", "customer_email", "customer_country",
             "customer_postal_code"]
    expected = []
    for cid, grp in rows[rows["sale_customer_id"].notna()].sort_values("id").groupby("sale_customer_id"):
        version, prev = 0, None
        for _, r in grp.iterrows():
            cur = tuple(None if pd.isna(r[a]) else r[a] for a in attrs)
            if cur != prev:
                version += 1
                prev = cur
            expected.append((int(cid), version))
    runs = got.groupby("customer_id")["version"].max()
    brute = pd.DataFrame(expected, columns=["c", "v"]).groupby("c")["v"].max()
    assert runs.sort_index().tolist() == brute.sort_index().tolist()
    assert got.groupby("customer_id")["is_current"].sum().eq(1).all()


def test_pearson_constant_column_is_zero(spark):
    # Made-up products: every rating equal, so correlation is undefined.
    pq = spark.createDataFrame([(1, 4.5, 10), (2, 4.5, 20), (3, 4.5, 30)],
                               "id long, rating double, total_quantity_sold long")
    assert marts.rating_sales_correlation(pq).first()[0] == 0.0
    reg = marts.rating_quantity_regression(pq).first()
    assert reg["n"] == 3 and reg["slope"] is None and reg["r2"] is None


def test_yoy_growth_rules(spark):
    # Made-up monthly revenue with a gap year and a zero month.
    ta = spark.createDataFrame([(2019, 1, 100.0, 1, 1.0), (2021, 1, 150.0, 1, 1.0), (2022, 1, 0.0, 1, 0.0),
                                (2023, 1, 10.0, 1, 1.0)],
                               "year int, month int, monthly_revenue double, order_count long, "
                               "avg_order_value double")
    got = {r["year"]: r for r in marts.yoy_analysis(ta).collect()}
    assert got[2019]["yoy_growth"] == 0.0 and got[2019]["prev_year_revenue"] is None
    assert got[2021]["prev_year_revenue"] == 100.0 and got[2021]["yoy_growth"] == 50.0
    assert got[2023]["yoy_growth"] is None


# ------------------------------------------------------------ shard rows

def test_reference_stride_fails_and_wider_stride_succeeds(spark, sf001):
    raw = raw_sales(spark, sf001)
    with pytest.raises(StrideError, match="pet_sales"):
        scan_with_offset(raw, 1000)
    out = scan_with_offset(raw, 10000)
    assert out.count() == raw.count()
    assert out.select("id").distinct().count() == distinct_rows(raw).count()


def test_typed_staging_load_all_or_nothing(spark, sf001):
    with pytest.raises(StagingLoadError, match="sale_date"):
        typed_staging_load(raw_sales(spark, sf001))
    clean = spark.createDataFrame([("2021-01-02", "", None)],
                                  "sale_date string, product_release_date string, product_expiry_date string")
    row = typed_staging_load(clean).first()
    assert str(row["sale_date"]) == "2021-01-02" and row["product_release_date"] is None


def test_quarantine_brute_force(spark, odd):
    got = jobs.raw_rows_quarantine_job(spark, odd).toPandas()
    raw = distinct_rows(raw_sales(spark, odd)).toPandas().sort_values(["source_file", "id"])
    assert len(got) == len(raw)
    changed = set()
    for (_, _), grp in raw[raw["sale_customer_id"].notna()].groupby(["source_file", "sale_customer_id"]):
        seen = []
        for _, r in grp.sort_values("id").iterrows():
            email = None if pd.isna(r["customer_email"]) else r["customer_email"]
            if any(e != email for e in seen):
                changed.add((r["source_file"], r["id"]))
            seen.append(email)
    flagged = {(r.source_file, r.id) for r in got.itertuples() if "changed_customer" in list(r.reasons)}
    assert flagged == changed
    assert (got["accepted"] == got["reasons"].map(len).eq(0)).all()


def test_decode_consistency_counts_first_row_differences(spark, odd):
    got = jobs.snowflake_decode_consistency_job(spark, odd).toPandas().set_index("column")["mismatches"]
    rows = global_rows(raw_sales(spark, odd)).toPandas().sort_values("id")
    with_cust = rows[rows["sale_customer_id"].notna()]
    first = with_cust.groupby("sale_customer_id")["customer_email"].transform(lambda s: s.iloc[0])
    differ = ~((with_cust["customer_email"] == first) | (with_cust["customer_email"].isna() & first.isna()))
    missing_cust = rows["sale_customer_id"].isna() & rows["customer_email"].notna()
    assert got["customer_email"] == differ.sum() + missing_cust.sum()
    assert got["sale_quantity"] == 0 and got["sale_date"] == 0
    assert len(got) == 34


def test_snowflake_written_parents_first(spark, sf001):
    status = jobs.normalise_shards_to_snowflake_job(spark, sf001).toPandas()
    order = list(status.sort_values("write_order")["table"])
    assert order.index("countries") < order.index("customers") < order.index("sales")
    assert order.index("product_materials") < order.index("products")
    facts = status.set_index("table")["rows"]
    assert facts["sales"] == facts["suppliers"] == jobs.fact_sales_extract_job(spark, sf001).count()


def test_identity_clusters_brute_force(spark, odd):
    got = jobs.customer_identity_clusters_job(spark, odd).toPandas()
    rows = global_rows(raw_sales(spark, odd)).toPandas()
    rows = rows[rows["sale_customer_id"].notna()]
    parent = {int(c): int(c) for c in rows["sale_customer_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in rows.itertuples():
        keys = []
        if isinstance(r.customer_email, str):
            keys.append("e:" + r.customer_email.strip(" ").lower())
        if all(isinstance(v, str) for v in (r.customer_first_name, r.customer_last_name,
                                             r.customer_postal_code)):
            keys.append(("n", r.customer_first_name, r.customer_last_name, r.customer_postal_code))
        for k in keys:
            if k in by_key:
                union(by_key[k], int(r.sale_customer_id))
            else:
                by_key[k] = int(r.sale_customer_id)
    want = {c: find(c) for c in parent}
    assert dict(zip(got["customer_id"], got["cluster_id"])) == want
    sizes = pd.Series(want).value_counts()
    assert all(got["cluster_size"] == got["cluster_id"].map(sizes))


# ------------------------------------------------------ quality and publish

def test_constraint_audit_agrees_with_checks(spark, sf001):
    audit = jobs.warehouse_constraint_audit_job(spark, sf001).toPandas()
    fk = jobs.check_foreign_key_job(spark, sf001).toPandas()
    fk_lines = audit[audit["check"] == "foreign_key"]
    assert fk_lines["violations"].sum() == fk["rows"].sum()
    assert (audit[audit["check"] == "not_null"].shape[0]) == 11
    assert (audit["passed"] == (audit["violations"] == 0)).all()


def test_column_types_brute_force(spark, sf001):
    got = jobs.check_column_types_job(spark, sf001).toPandas()
    products = pd.read_parquet(os.path.join(sf001, "wh_products.parquet"))
    long_desc = int((products["description"].dropna().str.len() > 1024).sum())
    line = got[(got["table"] == "wh_products") & (got["column"] == "description")]
    assert (line["violations"].sum() if len(line) else 0) == long_desc


def test_revenue_reconciliation_all_match(spark, sf001):
    got = jobs.revenue_reconciliation_job(spark, sf001).toPandas()
    assert len(got) == 8 and got["matches"].all()


def test_publish_reports_each_mart(spark, sf001, monkeypatch):
    valid = jobs.valid_sales_job(spark, sf001)
    built = publish.build_marts(valid)
    built["empty_mart"] = built["product_sales"].where(F.lit(False))
    built["broken_mart"] = built["product_sales"].select(F.col("id").alias("other"))
    monkeypatch.setitem(publish.MART_SORT_KEYS, "broken_mart", ("id",))
    target = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(publish.PublishError) as err:
        publish.publish_marts(spark, built, target)
    status = {row[0]: row for row in err.value.status}
    assert status["empty_mart"][1] == "skipped_empty"
    assert status["broken_mart"][1] == "failed"
    assert status["product_sales"][1] == "written"
    assert status["product_sales"][2] == jobs.product_sales_job(spark, sf001).count()
    stats = publish.mart_table_stats(spark, target).toPandas()
    assert "product_sales" in set(stats["table"]) and "broken_mart" not in set(stats["table"])
    assert stats["size"].str.match(r"^\d+\.\d\d (B|KiB|MiB)$").all()
    first = publish.read_published(spark, target, "top_products")
    # A second publish with an empty top_products keeps the earlier version current.
    again = {"top_products": built["top_products"].where(F.lit(False)),
             "product_sales": built["product_sales"]}
    status2 = {row["mart"]: row["status"] for row in publish.publish_marts(spark, again, target).collect()}
    assert status2 == {"top_products": "skipped_empty", "product_sales": "written"}
    kept = publish.read_published(spark, target, "top_products")
    assert kept.exceptAll(first).count() == 0 and kept.count() == 10


def test_build_and_publish_marts_job(spark, sf0001):
    status = jobs.build_and_publish_marts_job(spark, sf0001).toPandas()
    assert len(status) == 16 and set(status["status"]) <= {"written", "skipped_empty"}


# -------------------------------------------------------- incremental

def test_incremental_ingest_restarts_without_loss(spark, sf001):
    raw = raw_sales(spark, sf001)
    base = tempfile.mkdtemp(prefix="run-")
    fact, log = f"{base}/sales", f"{base}/log"
    first = shard_stream.incremental_ingest(spark, raw, fact, log, "a", files_per_commit=3, max_commits=1)
    assert first == 3
    # A commit whose rows were written but whose log line was not (a stop
    # between the two writes) stays invisible to readers.
    orphan = (jobs.fact_sales_extract_job(spark, sf001).limit(5).withColumn("shard", F.lit(0))
              .withColumn("commit_id", F.lit("lost-000000")))
    orphan.write.mode("append").partitionBy("commit_id").parquet(fact)
    rest = shard_stream.incremental_ingest(spark, raw, fact, log, "b", files_per_commit=2)
    assert rest == raw.select("source_file").distinct().count() - 3
    again = shard_stream.incremental_ingest(spark, raw, fact, log, "c")
    assert again == 0
    loaded = shard_stream.read_ingested_fact(spark, fact, log)
    expected = jobs.fact_sales_extract_job(spark, sf001)
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected).count() == 0


def test_loads_stop_at_ids_outside_the_stride(spark, sf001):
    raw = raw_sales(spark, sf001)
    base = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(StrideError):
        shard_stream.incremental_ingest(spark, raw, f"{base}/sales", f"{base}/log", "a", stride=10)
    with pytest.raises(StrideError):
        shard_stream.fact_ingest_batch(f"{base}/streamed", stride=10)(raw, 0)
    assert not os.path.exists(f"{base}/sales") and not os.path.exists(f"{base}/log") and not os.path.exists(f"{base}/streamed")


def test_upsert_is_idempotent(spark, sf001):
    merged = jobs.fact_sales_upsert_job(spark, sf001)
    source = jobs.fact_sales_extract_job(spark, sf001).withColumn(
        "sale_total_price", F.col("sale_total_price").cast("double"))
    twice = shard_stream.upsert_by_key(merged, source, "id")
    assert twice.exceptAll(merged).count() == 0 and merged.exceptAll(twice).count() == 0
    assert merged.select("id").distinct().count() == merged.count()


def test_segments_and_forecast_shapes(spark, sf001):
    seg = jobs.customer_segments_job(spark, sf001).toPandas()
    assert seg["customer_id"].is_unique
    assert seg[["r_score", "f_score", "m_score"]].isin([1, 2, 3, 4]).all().all()
    fc = jobs.monthly_revenue_forecast_job(spark, sf001).toPandas()
    assert len(fc) == 12
    months = (fc["year"] * 12 + fc["month"]).tolist()
    assert months == list(range(months[0], months[0] + 12))


def test_store_and_supplier_marts_cover_all_rows(spark, sf001):
    rows = distinct_rows(raw_sales(spark, sf001))
    n = rows.count()
    assert raw_marts.store_sales(rows).agg(F.sum("sales")).first()[0] == n
    assert raw_marts.supplier_country_sales(rows).agg(F.sum("sales")).first()[0] == n
    assert jobs.late_sales_by_delay_job(spark, sf001).agg(F.sum("sales")).first()[0] == n


def test_publish_blocked_by_failing_audit(spark, sf0001):
    audit = jobs.warehouse_constraint_audit_job(spark, sf0001)
    target = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(publish.PublishBlocked):
        publish.build_and_publish(spark, jobs.valid_sales_job(spark, sf0001), target, audit=audit)
    assert not os.listdir(target)


def test_versioned_totals_replay_and_buckets(spark):
    # Made-up per-batch totals for a handful of keys.
    base = tempfile.mkdtemp(prefix="run-")
    totals = shard_stream.VersionedTotals(spark, f"{base}/t", ["k"], ["n"], buckets=4)
    b0 = spark.createDataFrame([(1, 5), (2, 1), (3, 2)], "k long, n long")
    b1 = spark.createDataFrame([(1, 1), (9, 4)], "k long, n long")
    totals.merge(b0, 0)
    totals.merge(b1, 1)
    totals.merge(b1, 1)  # a replayed batch rewrites the same version
    got = {r["k"]: r["n"] for r in totals.current().collect()}
    assert got == {1: 6, 2: 1, 3: 2, 9: 4}


def test_changed_customer_flags_made_up_rows(spark):
    # Made-up rows: two customers of one file with emails changing and NULL.
    rows = spark.createDataFrame(
        [("f", 1, 1, "a"), ("f", 2, 1, "a"), ("f", 3, 1, None), ("f", 4, 1, "a"), ("f", 5, 1, "b"),
         ("f", 6, 2, None), ("f", 7, 2, None), ("f", 8, 2, "x"), ("g", 1, 1, "z")],
        "source_file string, id long, sale_customer_id long, customer_email string")
    got = {(r["source_file"], r["id"]): r["changed"]
           for r in raw_marts.changed_customer_flags(rows).collect()}
    assert got == {("f", 1): False, ("f", 2): False, ("f", 3): True, ("f", 4): True, ("f", 5): True,
                   ("f", 6): False, ("f", 7): False, ("f", 8): True, ("g", 1): False}


def test_split_hot_join_matches_plain_join(spark, sf001):
    from shardmart.operators.joins import hot_keys, split_hot_join

    sales = spark.read.parquet(os.path.join(sf001, "wh_sales.parquet")).select(
        "id", "sale_seller_id", "sale_product_id").distinct()
    sellers = spark.read.parquet(os.path.join(sf001, "wh_sellers.parquet")).select(
        F.col("id").alias("seller_id"), "country_id").distinct()
    hot = hot_keys(sales, ["sale_seller_id", "sale_product_id"], min_rows=50)
    counts = sales.where("sale_seller_id is not null").groupBy("sale_seller_id").count().where("count > 50").collect()
    assert hot["sale_seller_id"] and set(hot["sale_seller_id"]) == {r["sale_seller_id"] for r in counts}
    for how in ("inner", "left"):
        split = split_hot_join(sales, sellers, "sale_seller_id", "seller_id", hot["sale_seller_id"], how)
        plain = sales.join(sellers, sales["sale_seller_id"] == sellers["seller_id"], how)
        assert split.count() == plain.count()
        assert split.exceptAll(plain).count() == 0


def test_lookup_ids_survive_repartitioning(spark, sf001):
    rows = global_rows(raw_sales(spark, sf001))
    few = normalise.dim_lookup(rows.repartition(2), "product_names")
    many = normalise.dim_lookup(rows.repartition(23, "customer_email"), "product_names")
    assert few.exceptAll(many).count() == 0 and many.exceptAll(few).count() == 0
    ids = sorted(r["product_name_id"] for r in few.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_marts_run_over_the_built_snowflake(spark, sf001):
    from shardmart.plans import enriched, quality
    from shardmart.sources.tables import snowflake_warehouse

    target = tempfile.mkdtemp(prefix="run-") + "/snowflake"
    status = normalise.write_snowflake(global_rows(raw_sales(spark, sf001)), target).toPandas()
    assert len(status) == 17
    wh = snowflake_warehouse(spark, target)
    assert quality.check_foreign_key(wh).count() == 0
    assert quality.check_primary_key(wh).count() == 0
    valid = enriched.valid_sales(wh)
    built = publish.build_marts(valid)
    totals = quality.revenue_reconciliation(valid, built).toPandas()
    assert totals["matches"].all() and totals["total"].iloc[0] > 0
    rows = global_rows(raw_sales(spark, sf001))
    assert enriched.enriched_sales(wh).count() <= rows.count()


def test_decode_consistency_with_hot_keys_split(spark, odd, monkeypatch):
    from shardmart.operators import joins

    plain = {r["column"]: r["mismatches"] for r in jobs.snowflake_decode_consistency_job(spark, odd).collect()}
    # Treat every key with more than five rows as hot, so both join paths run.
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    split = {r["column"]: r["mismatches"] for r in jobs.snowflake_decode_consistency_job(spark, odd).collect()}
    assert split == plain


def test_identity_clusters_with_hot_keys_split(spark, odd, monkeypatch):
    from shardmart.operators import joins

    plain = {r["customer_id"]: r["cluster_id"] for r in jobs.customer_identity_clusters_job(spark, odd).collect()}
    # Treat every identity key and cluster label shared by more than one customer as hot.
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    split = {r["customer_id"]: r["cluster_id"] for r in jobs.customer_identity_clusters_job(spark, odd).collect()}
    assert split == plain

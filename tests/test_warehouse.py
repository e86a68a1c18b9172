"""Stored models: rebuilds, resuming a stopped refresh, exception history and named views."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmart import jobs, schemas
from starmart.plans import nightly
from starmart.plans.nightly import validate_star_model
from starmart.sources.feed import read_feed
from starmart.sources.warehouse import warehouse_for


def _rows(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


def test_two_builds_give_the_same_tables(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/sf0.001"
    feed = read_feed(spark, location)
    wh = warehouse_for(spark, location)
    first = nightly.build_star_model(feed, wh)
    second = nightly.build_star_model(feed, wh)
    assert first.run_id != second.run_id
    assert first.row_counts == second.row_counts
    for name in ("dim_date", "stg_transactions"):
        a = wh.read_table(first.run_id, name, schemas.MODEL_TABLES[name])
        b = wh.read_table(second.run_id, name, schemas.MODEL_TABLES[name])
        assert _rows(a) == _rows(b)
    a = wh.read_table(first.run_id, "dim_account", schemas.DIM_ACCOUNT)
    b = wh.read_table(second.run_id, "dim_account", schemas.DIM_ACCOUNT)
    assert _rows(a, ["account_key"]) == _rows(b, ["account_key"])
    assert wh.latest_published() == second.run_id


@pytest.mark.parametrize("stop_after", ["stg_transactions", "dim_account", "fact_transaction", "dq_exceptions"])
def test_stopped_refresh_resumes_to_the_same_end_state(spark, data_dir, fresh_warehouse, stop_after):
    location = f"{data_dir}/sf0.001"
    feed = read_feed(spark, location)
    wh = warehouse_for(spark, location)
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    uninterrupted = nightly.nightly_refresh(feed, wh, detected_at=when)
    run_id = nightly.new_run_id()
    with pytest.raises(nightly.RefreshStopped):
        nightly.nightly_refresh(feed, wh, run_id=run_id, detected_at=when, stop_after=stop_after)
    assert wh.latest_published() == uninterrupted.build.run_id
    resumed = nightly.nightly_refresh(feed, wh, run_id=run_id, detected_at=when)
    assert resumed.summary() == uninterrupted.summary()
    assert wh.latest_published() == run_id
    for name in ("fact_transaction", "dim_date"):
        a = wh.read_table(uninterrupted.build.run_id, name, schemas.MODEL_TABLES[name])
        b = wh.read_table(run_id, name, schemas.MODEL_TABLES[name])
        drop = ["account_key", "merchant_key"] if name == "fact_transaction" else []
        assert _rows(a, drop) == _rows(b, drop)


def test_history_keeps_other_runs_and_replaces_a_repeated_run(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/sf0.001"
    wh, run_id, _ = nightly.current_run(spark, location)
    t1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    nightly.validate_star_model(wh, run_id, detected_at=t1, keep_history=True)
    nightly.validate_star_model(wh, run_id, detected_at=t2, keep_history=True)
    nightly.validate_star_model(wh, run_id, detected_at=t2, keep_history=True)
    hist = wh.read_history()
    per_run = {r["detected_at"]: r["count"] for r in hist.groupBy("detected_at").count().collect()}
    current = wh.read_exceptions(run_id).count()
    assert per_run == {t1.replace(tzinfo=None): current, t2.replace(tzinfo=None): current}


def test_views_follow_the_stored_tables(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/sf0.001"
    counts = {r["name"]: r["row_count"] for r in jobs.register_reporting_views(spark, location).collect()}
    assert counts["vw_monthly_kpi"] == jobs.monthly_kpi(spark, location).count()
    assert counts["vw_daily_spend"] == jobs.daily_spend(spark, location).count()
    assert counts["dq_exceptions"] == jobs.collect_exceptions(spark, location).count()
    view = {(r["year"], r["month"]): r["net_revenue"] for r in spark.table("vw_monthly_kpi").collect()}
    frame = {(r["year"], r["month"]): r["net_revenue"] for r in jobs.monthly_kpi(spark, location).collect()}
    assert view == frame


def test_validation_summary_counts_match_exceptions(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/sf0.001"
    summary = jobs.validate_star_model(spark, location).collect()[0]
    exceptions = jobs.collect_exceptions(spark, location)
    assert summary["total_exceptions"] == exceptions.count()
    per_rule = {r["rule"]: r["count"] for r in exceptions.groupBy("rule").count().collect()}
    assert {k: v for k, v in summary["by_rule"].items() if v} == per_rule
    assert summary["passed"] is (summary["total_exceptions"] == 0)


def test_gate_reports_but_never_blocks(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/sf0.001"
    row = jobs.nightly_refresh(spark, location, max_exception_rate=0.0).collect()[0]
    assert row["gate_ok"] is (row["exception_rate"] <= 0.0)
    assert warehouse_for(spark, location).latest_published() is not None


def test_incremental_upsert_equals_dedupe(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/sf0.001"
    merged = jobs.incremental_fact_upsert(spark, location, batch_months=4)
    latest = jobs.dedupe_feed_latest(spark, location)
    assert merged.count() == latest.count()
    a = merged.select("transaction_id", "loaded_at", "amount")
    b = latest.select("transaction_id", "loaded_at", "amount")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = jobs.incremental_fact_upsert(spark, location, batch_months=4)
    assert again.exceptAll(merged).count() == 0


def test_custom_rule_adds_repeated_transactions(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/sf0.001"
    out = jobs.custom_rule_repeated_transaction(spark, location)
    repeated = out.where(F.col("rule") == "repeated_transaction")
    fact = jobs.build_fact_transaction(spark, location)
    multi = fact.groupBy("transaction_id").count().where("count > 1")
    expected = fact.join(multi, "transaction_id", "left_semi").count()
    assert repeated.count() == expected
    standard = out.where(F.col("rule") != "repeated_transaction").drop("detected_at")
    assert _rows(standard) == _rows(jobs.collect_exceptions(spark, location).drop("detected_at"))


def test_reports_follow_a_replaced_feed(spark, data_dir, fresh_warehouse):
    import tempfile

    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_feed(spark, f"{data_dir}/sf0.001")
    source.accounts.write.parquet(f"{location}/accounts.parquet")
    source.merchants.write.parquet(f"{location}/merchants.parquet")
    source.transactions.write.parquet(f"{location}/txn_feed.parquet")
    before = jobs.measures_total(spark, location).collect()[0]["total_transactions"]
    again = jobs.measures_total(spark, location).collect()[0]["total_transactions"]
    assert before == again
    source.transactions.where(F.col("txn_date") < "2023").write.mode("overwrite").parquet(f"{location}/txn_feed.parquet")
    after = jobs.measures_total(spark, location).collect()[0]["total_transactions"]
    assert after < before


def test_views_follow_a_rebuild(spark, data_dir, fresh_warehouse):
    import tempfile

    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_feed(spark, f"{data_dir}/sf0.001")
    source.accounts.write.parquet(f"{location}/accounts.parquet")
    source.merchants.write.parquet(f"{location}/merchants.parquet")
    source.transactions.write.parquet(f"{location}/txn_feed.parquet")
    jobs.register_reporting_views(spark, location)
    before = spark.table("vw_monthly_kpi").count()
    source.transactions.where(F.col("txn_date") < "2023").write.mode("overwrite").parquet(f"{location}/txn_feed.parquet")
    jobs.nightly_refresh(spark, location)
    after = spark.table("vw_monthly_kpi").count()
    assert 0 < after < before


def test_names_follow_a_rebuild_by_another_session(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/sf0.001"
    jobs.register_reporting_views(spark, location)
    feed = read_feed(spark, location)
    other = spark.newSession()
    other.conf.set("spark.starmart.warehouse", fresh_warehouse)
    small = type(feed)(feed.accounts, feed.merchants, other.read.parquet(f"{location}/txn_feed.parquet").limit(1000))
    run_id = nightly.nightly_refresh(small, warehouse_for(other, location)).build.run_id
    rows = warehouse_for(spark, location).read_model(run_id).fact_transaction.count()
    assert spark.table("fact_transaction").count() == rows < feed.transactions.count()
    assert spark.table("vw_dq_exceptions").agg(F.sum("exception_count")).first()[0] == spark.table("dq_exceptions").count()
    read = spark.sql("select count(amount) from fact_transaction")
    read.collect()
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*array_contains\(Subquery", plan)


def test_upsert_merges_new_deliveries_of_a_merged_window_and_other_batch_widths(spark, data_dir, fresh_warehouse):
    import tempfile

    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_feed(spark, f"{data_dir}/sf0.001").transactions
    source.where(F.col("loaded_at") < "2024-08-20").write.parquet(f"{location}/txn_feed.parquet")
    jobs.incremental_fact_upsert(spark, location, batch_months=2)
    source.where(F.col("loaded_at") >= "2024-08-20").write.mode("append").parquet(f"{location}/txn_feed.parquet")
    merged = jobs.incremental_fact_upsert(spark, location, batch_months=12)
    latest = jobs.dedupe_feed_latest(spark, location)
    columns = ["transaction_id", "loaded_at", "amount"]
    assert _rows(merged.select(columns)) == _rows(latest.select(columns))


def test_staging_replaces_what_readers_see(spark, fresh_warehouse, data_dir):
    location = f"{data_dir}/odd"
    warehouse = warehouse_for(spark, location)
    feed = read_feed(spark, location)
    older = type(feed)(feed.accounts, feed.merchants, feed.transactions.limit(3))
    nightly.build_star_model(older, warehouse, steps=("stg_transactions",), publish=False)
    assert jobs.staged_feed(spark, location).count() == 3
    assert jobs.stage_feed(spark, location).count() == feed.transactions.count()
    assert jobs.staged_feed(spark, location).count() == feed.transactions.count()


def test_deliveries_are_published_or_held_back_whole(spark, fresh_warehouse, data_dir):
    location = f"{data_dir}/odd"
    fact = jobs.build_fact_transaction(spark, location).drop("account_key", "merchant_key")
    warehouse = warehouse_for(spark, location)
    for _ in range(2):
        gate = jobs.gated_delivery_load(spark, location, max_exception_rate=0.2).collect()
        shown, held = (
            warehouse.read_newest(name, schemas.FACT_TRANSACTION).drop("account_key", "merchant_key")
            for name in ("published_fact", "held_back_fact")
        )
        assert shown.count() == sum(r["fact_rows"] for r in gate if r["published"])
        assert held.count() == sum(r["fact_rows"] for r in gate if not r["published"])
        both = shown.unionByName(held)
        assert both.exceptAll(fact).count() == 0 and fact.exceptAll(both).count() == 0

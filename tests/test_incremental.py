"""A model brought up to date from new deliveries equals one built from the whole feed."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart import jobs, schemas
from starmart.plans import incremental, nightly
from starmart.sources.feed import read_feed
from starmart.sources.warehouse import warehouse_for
from tests.fixtures import golden_feed


def _tables(warehouse, run_id) -> dict[str, Counter]:
    model = warehouse.read_model(run_id)
    facts = model.fact_transaction.join(model.dim_account.select("account_key", "account_id"), "account_key", "left").join(
        model.dim_merchant.select("merchant_key", "merchant_id"), "merchant_key", "left"
    )
    frames = {
        "dim_date": model.dim_date, "stg_transactions": model.stg_transactions,
        "fact_transaction": facts.drop("account_key", "merchant_key"),
        "dim_account": model.dim_account.drop("account_key"), "dim_merchant": model.dim_merchant.drop("merchant_key"),
        "dq_exceptions": warehouse.read_exceptions(run_id).drop("detected_at"),
    }
    return {name: Counter(map(tuple, df.collect())) for name, df in frames.items()}


def _built(feed, warehouse) -> str:
    run_id = nightly.build_star_model(feed, warehouse, publish=False).run_id
    nightly.validate_star_model(warehouse, run_id)
    return run_id


@pytest.mark.parametrize(("scale", "since"), [("odd", "2023-01-04"), ("sf0.001", "2022-02-01"), ("sf0.001", "2021-01-01")])
def test_added_deliveries_end_where_a_full_build_ends(spark, data_dir, fresh_warehouse, scale, since):
    location = f"{data_dir}/{scale}"
    warehouse, feed = warehouse_for(spark, location), read_feed(spark, location)
    first = _built(replace(feed, transactions=feed.transactions.where(F.col("loaded_at") < since)), warehouse)
    second, changes = incremental.add_deliveries(warehouse, first, feed.transactions)
    before, after, full = (_tables(warehouse, run) for run in (first, second, _built(feed, warehouse)))
    assert after == full
    for name, change in changes.items():
        assert change.before == before[name].total() and change.after == after[name].total()
        assert (change.added, change.removed) == ((after[name] - before[name]).total(), (before[name] - after[name]).total())
    again, unchanged = incremental.add_deliveries(warehouse, second, feed.transactions)
    assert again == second and all(c.added == c.removed == 0 for c in unchanged.values())


def test_years_leave_the_calendar_when_their_share_falls(spark, fresh_warehouse):
    feed = golden_feed(spark)
    warehouse = warehouse_for(spark, "golden")
    later = feed.transactions.where("txn_date like '2024%'").withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1 day"))
    many = later.crossJoin(spark.range(400)).drop("id")
    first = _built(feed, warehouse)
    second, changes = incremental.add_deliveries(warehouse, first, many)
    full = _built(replace(feed, transactions=feed.transactions.union(many)), warehouse)
    assert changes["dim_date"].removed > 0
    assert _tables(warehouse, second) == _tables(warehouse, full)


def test_report_and_published_model(spark, data_dir, fresh_warehouse):
    location = f"{data_dir}/odd"
    report = {r["table_name"]: r for r in jobs.incremental_model_refresh(spark, location).collect()}
    assert set(report) == {*schemas.MODEL_TABLES, "dq_exceptions"}
    assert all(r["rows_after"] == r["rows_before"] + r["rows_added"] - r["rows_removed"] for r in report.values())
    warehouse, feed = warehouse_for(spark, location), read_feed(spark, location)
    early = replace(feed, transactions=feed.transactions.where(F.col("loaded_at") < dt.datetime(2023, 6, 1)))
    nightly.nightly_refresh(early, warehouse)
    jobs.add_new_deliveries(spark, location)
    assert jobs.measures_total(spark, location).first()["total_transactions"] == report["fact_transaction"]["rows_after"]

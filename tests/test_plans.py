"""Physical plans: no Python in the hot path, pruned scans, pushed filters, bounded broadcasts."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart import jobs
from starmart.plans.upsert import loaded_between
from starmart.sources.feed import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "daily_spend",
        "monthly_kpi",
        "measures_by_region_category",
        "time_intelligence_by_region_month",
        "exception_impact_by_month",
        "top_merchants_by_month",
        "account_activity_summary",
        "ticket_amount_quantiles_by_category",
        "check_constraints",
        "dedupe_feed_latest",
        "correction_impact_by_month",
        "exception_trend_by_month",
        "time_intelligence_by_category_month",
    ],
)
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in text]


def test_dimensions_of_known_small_size_are_broadcast(spark, data_dir):
    text = plan_text(jobs.daily_spend(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_feed_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.approx_distinct_accounts_by_merchant(spark, f"{data_dir}/sf0.001"))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("amount" not in line and "txn_date" not in line for line in read_schema)


def test_load_time_batches_push_their_filter_to_the_scan(spark, data_dir):
    import datetime as dt

    feed = read_table(spark, f"{data_dir}/sf0.001", "txn_feed")
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    text = plan_text(loaded_between(feed, int(start.timestamp()) * 1_000_000, None).select("transaction_id"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "loaded_at" in pushed[0]


def test_top_merchants_limit_each_month_before_the_shuffle(spark, data_dir):
    text = plan_text(jobs.top_merchants_by_month(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "name",
    [
        "net_revenue_ly_by_month",
        "time_intelligence_by_region_month",
        "net_revenue_ytd_by_day",
        "executive_summary_monthly",
        "all_measures_by_segment_month",
    ],
)
def test_period_comparisons_read_the_fact_once(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if line.startswith("Location") and "fact_transaction" in line]
    assert len(scans) == 1

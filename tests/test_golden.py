"""Ten hand-checked transactions through the whole model, rules, views and measures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators import  views
from starmart.plans.nightly import model_from_feed
from tests.fixtures import golden_feed

RUN_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def model(spark):
    # At the default share the single 2099 row would stretch the calendar, so 0.2 is used.
    return model_from_feed(golden_feed(spark), min_share=0.2)


def test_calendar_and_fact_sizes(model):
    assert model.calendar == (2023, 2024)
    assert model.dim_date.count() == 731
    assert model.fact_transaction.count() == 10


def test_three_net_totals(model):
    monthly = sum(r["net_revenue"] for r in views.monthly_kpi(model).collect())
    daily = sum(r["net_amount"] for r in views.daily_spend(model).collect())
    assert monthly == Decimal("215.00")
    assert daily == Decimal("90.00")


def test_daily_spend_rows(model):
    got = sorted(
        (str(r["date"]), r["region"], r["category"], r["txn_count"], r["net_amount"], r["refund_amount"])
        for r in views.daily_spend(model).collect()
    )
    assert got == [
        ("2023-01-15", "North", "Food", 1, Decimal("100.00"), Decimal("0.00")),
        ("2023-02-10", "North", "Fuel", 1, Decimal("50.00"), Decimal("0.00")),
        ("2023-02-10", "South", "Food", 1, Decimal("-20.00"), Decimal("20.00")),
        ("2024-02-29", "North", "Food", 1, Decimal("-30.00"), Decimal("0.00")),
        ("2024-02-29", "North", "Fuel", 1, Decimal("-10.00"), Decimal("-10.00")),
    ]

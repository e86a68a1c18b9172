"""Reports on the small made-up feed give the rows worked out by hand from it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators import reports
from starmart.plans.nightly import model_from_feed
from tests.compare import diff
from tests.fixtures import golden_feed


@pytest.fixture(scope="module")
def feed(spark):
    return golden_feed(spark)


@pytest.fixture(scope="module")
def model(feed):
    return model_from_feed(feed, min_share=0.2)


def _same(df, expected):
    assert not diff([tuple(r) for r in df.collect()], expected)


def test_refunds_by_category(model):
    _same(reports.refund_summary_by_category(model), [
        ("Food", 5, 1, Decimal("20.00"), 0, 0.2),
        ("Fuel", 3, 1, Decimal("-10.00"), 1, 1 / 3),
        (None, 2, 0, None, 0, 0.0),
    ])


def test_weekends_against_weekdays(model):
    _same(reports.weekend_vs_weekday_spend(model), [
        (2023, True, 1, Decimal("100.00"), 100.0, 1 / 105),
        (2023, False, 2, Decimal("30.00"), 35.0, 2 / 260),
        (2024, True, 1, Decimal("60.00"), 60.0, 1 / 104),
        (2024, False, 4, Decimal("25.00"), 6.25, 4 / 262),
    ])


def test_cohorts_by_opening_year(model):
    _same(reports.cohort_spend_by_opening_year(model), [
        (2020, 2023, 2, Decimal("150.00"), 1),
        (2021, 2023, 1, Decimal("-20.00"), 1),
        (2020, 2024, 2, Decimal("-40.00"), 1),
        (2021, 2024, 1, Decimal("40.00"), 1),
        (None, 2024, 2, Decimal("85.00"), 0),
    ])


def test_account_activity(feed):
    _same(reports.account_activity_summary(feed.transactions, feed.accounts), [
        ("A1", 4, Decimal("110.00"), dt.date(2023, 1, 15), dt.date(2024, 2, 29), True),
        ("A2", 4, Decimal("170.00"), dt.date(2023, 2, 10), dt.date(2099, 1, 1), True),
        ("A9", 2, Decimal("85.00"), dt.date(2024, 1, 20), dt.date(2024, 4, 1), False),
    ])


def test_merchant_shares(feed):
    _same(reports.merchant_revenue_share(feed.transactions, feed.merchants), [
        (10, 5, Decimal("190.00"), 190 / 365, True),
        (20, 3, Decimal("110.00"), 110 / 365, True),
        (99, 2, Decimal("65.00"), 65 / 365, False),
    ])


def test_leading_merchants_by_month(feed):
    _same(reports.top_merchants_by_month(feed.transactions, feed.merchants, calendar=(2023, 2024)), [
        (2023, 1, 1, 10, Decimal("100.00"), 1),
        (2023, 2, 1, 20, Decimal("50.00"), 1),
        (2023, 2, 2, 10, Decimal("-20.00"), 1),
        (2024, 1, 1, 10, Decimal("60.00"), 1),
        (2024, 2, 1, 20, Decimal("-10.00"), 1),
        (2024, 2, 2, 10, Decimal("-30.00"), 1),
    ])

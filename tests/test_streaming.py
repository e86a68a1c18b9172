"""Stream jobs over a landing folder the test writes: exact results, restarts and lateness."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from starmart import jobs, schemas
from starmart.operators.feed_checks import dedupe_feed_latest
from starmart.sources.warehouse import warehouse_for
from starmart.streaming import feed_stream as fs

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _row(tid, account, merchant, day, amount, refund, hours):
    return (tid, account, merchant, day, None if amount is None else Decimal(amount), refund, T0 + dt.timedelta(hours=hours))


# Deliveries made up for the test, in arrival order; odd rows included on purpose.
DELIVERIES = [
    [
        _row("T1", "A1", 1, "2024-02-28", "10.00", False, 1),
        _row("T2", "A2", 2, "2024-02-28", "5.00", True, 2),
        _row("T3", None, 1, "2024-02-29", "7.00", False, 3),  # null account
    ],
    [
        _row("T1", "A1", 1, "2024-02-28", "11.00", False, 30),  # corrected version
        _row("T4", "a1", 9, "junk", "-4.00", False, 31),  # unknown ids, bad date, negative
        _row("T5", "A2", 2, "2099-01-01", "3.00", None, 32),  # out-of-range year, null flag
    ],
    [
        _row("T6", "A1", 2, "2024-03-10", "8.00", True, 200),
        _row("T6", "A1", 2, "2024-03-10", "8.00", True, 200),  # identical re-send
        _row("T7", "A2", 1, "2024-02-27", "2.00", False, 201),  # late: days behind the newest day
    ],
]


@pytest.fixture
def landing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, schemas.TXN_FEED).coalesce(1).write.parquet(f"{folder}/delivery-{i}")
    return f"{folder}/delivery-*"


@pytest.fixture
def masters(spark):
    accounts = spark.createDataFrame([("A1", "North", "Retail", "2020-01-01"), ("A2", "South", "SME", None)], schemas.ACCOUNTS)
    merchants = spark.createDataFrame([(1, "Grocer", "Food"), (2, "Garage", "Fuel")], schemas.MERCHANTS)
    return accounts, merchants


def _all_rows(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], schemas.TXN_FEED)


def _target(spark, name):
    return fs.StreamTarget.of(warehouse_for(spark, "/made-up/landing"), name, "/made-up/landing")


def test_fact_stream_holds_each_record_once(spark, fresh_warehouse, landing, masters):
    out = fs.stream_fact_load(spark, landing, *masters, _target(spark, "fact")).collect()
    assert len(out) == 9
    by_id = {}
    for r in out:
        by_id.setdefault(r["transaction_id"], []).append(r)
    assert by_id["T3"][0]["account_known"] is False
    t4 = by_id["T4"][0]
    assert (t4["account_known"], t4["merchant_known"], t4["date_key"]) == (False, False, None)
    assert by_id["T5"][0]["is_refund"] is False and by_id["T5"][0]["date_key"] == 20990101
    assert by_id["T2"][0]["signed_amount"] == Decimal("-5.00")
    assert len(by_id["T6"]) == 2


def test_fact_stream_resumes_after_stops(spark, fresh_warehouse, landing, masters):
    target = _target(spark, "resume")

    def failing(batch_id, after_write):
        def writer(batch, bid):
            if bid == batch_id and not after_write:
                raise RuntimeError("stop before writing")
            target.append_batch(batch, bid)
            if bid == batch_id and after_write:
                raise RuntimeError("stop after writing")
        return writer

    for writer in (failing(1, False), failing(2, True)):
        with pytest.raises(StreamingQueryException):
            fs.stream_fact_load(spark, landing, *masters, target, 1, writer)
    out = fs.stream_fact_load(spark, landing, *masters, target)
    plain = fs.stream_fact_load(spark, landing, *masters, _target(spark, "plain"))
    assert out.count() == 9
    assert out.exceptAll(plain).count() == 0 and plain.exceptAll(out).count() == 0


def test_stream_job_called_again_adds_only_new_deliveries(spark, fresh_warehouse, landing, data_dir):
    location = f"{data_dir}/sf0.001"
    assert jobs.stream_feed_to_fact(spark, location, landing).count() == 9
    assert jobs.stream_feed_to_fact(spark, location, landing).count() == 9
    late = spark.createDataFrame([_row("T8", "A1", 1, "2024-03-11", "1.00", False, 300)], schemas.TXN_FEED)
    late.write.parquet(landing.replace("*", "3"))
    assert jobs.stream_feed_to_fact(spark, location, landing, max_files=1).count() == 10


def test_upsert_stream_keeps_latest_versions(spark, fresh_warehouse, landing):
    out = fs.stream_latest_versions(spark, landing, _target(spark, "latest"))
    expected = dedupe_feed_latest(_all_rows(spark))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    assert {r["transaction_id"]: r["amount"] for r in out.collect()}["T1"] == Decimal("11.00")


def test_exception_stream_flags_each_rule(spark, fresh_warehouse, landing, masters):
    out = fs.stream_exceptions_load(spark, landing, *masters, _target(spark, "exceptions"), years=(2024, 2024))
    got = sorted((r["transaction_id"], r["rule"]) for r in out.collect())
    assert got == [
        ("T3", "orphan_account"),
        ("T4", "missing_or_out_of_range_date"),
        ("T4", "negative_non_refund"),
        ("T4", "orphan_account"),
        ("T4", "orphan_merchant"),
        ("T5", "missing_or_out_of_range_date"),
    ]


def test_daily_stream_counts_late_records(spark, fresh_warehouse, landing):
    out = {r["txn_day"]: (r["txn_count"], r["net_amount"]) for r in fs.stream_daily_spend(spark, landing, _target(spark, "daily")).collect()}
    assert out[dt.date(2024, 2, 28)] == (3, Decimal("16.00"))
    assert out[dt.date(2024, 2, 27)] == (1, Decimal("2.00"))
    assert out[None] == (1, Decimal("-4.00"))


def _t(day, hour):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


# Deliveries made up for the test: transaction day and load time of each record, in arrival order.
TIMED_DELIVERIES = [
    [("W1", "2024-03-01", _t(1, 10)), ("W2", "2024-03-02", _t(2, 9))],
    [("W3", "2024-03-06", _t(6, 12))],
    [("W4", "2024-03-02", _t(6, 13)), ("W5", "2024-03-05", _t(6, 14)), ("W6", "2024-03-10", _t(9, 8))],
    [("W7", "2024-03-12", _t(12, 1))],
]


def test_watermark_finalises_days_and_drops_later_records(spark, fresh_warehouse):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(TIMED_DELIVERIES):
        frame = [(tid, "A1", 1, day, Decimal("1.00"), False, loaded) for tid, day, loaded in rows]
        spark.createDataFrame(frame, schemas.TXN_FEED).coalesce(1).write.parquet(f"{folder}/delivery-{i}")
    out = fs.stream_daily_spend_finalised(spark, f"{folder}/delivery-*", _target(spark, "final"), lateness="3 days")
    days = sorted((r["txn_day"], r["txn_count"]) for r in out.collect())
    # W4 arrives more than three days after its day began and is dropped, so
    # 2 March is written once; W6 is dated after its arrival and left out; the
    # watermark after W7 (12 March less three days) finalises 5 and 6 March.
    assert days == [
        (dt.date(2024, 3, 1), 1),
        (dt.date(2024, 3, 2), 1),
        (dt.date(2024, 3, 5), 1),
        (dt.date(2024, 3, 6), 1),
    ]

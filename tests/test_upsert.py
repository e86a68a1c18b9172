"""Keyed upserts: latest delivery wins, batches are idempotent, compaction changes nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart import schemas
from starmart.operators.feed_checks import dedupe_feed_latest
from starmart.plans.upsert import VersionedUpsertTable, loaded_between
from starmart.sources.feed import read_table
from starmart.sources.warehouse import warehouse_for

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_later_delivery_wins_whatever_the_order(spark, fresh_warehouse):
    # Deliveries made up for the test: T1 corrected later, T2 delivered once, T3 sent twice identically.
    def row(tid, amount, hours):
        return (tid, "A1", 1, "2024-01-01", Decimal(amount), False, T0 + dt.timedelta(hours=hours))

    first = spark.createDataFrame([row("T1", "10.00", 1), row("T3", "5.00", 1), row("T3", "5.00", 1)], schemas.TXN_FEED)
    second = spark.createDataFrame([row("T1", "12.00", 5), row("T2", "7.00", 2)], schemas.TXN_FEED)
    stale = spark.createDataFrame([row("T1", "9.00", 0)], schemas.TXN_FEED)
    table = VersionedUpsertTable(warehouse_for(spark, "/made-up/feed"), "unit", schemas.TXN_FEED, compact_every=2)
    table.merge(first, 1)
    table.merge(second, 2)
    table.merge(stale, 3)
    table.merge(first, 1)
    got = {r["transaction_id"]: r["amount"] for r in table.read().collect()}
    assert got == {"T1": Decimal("12.00"), "T2": Decimal("7.00"), "T3": Decimal("5.00")}
    reopened = VersionedUpsertTable(warehouse_for(spark, "/made-up/feed"), "unit", schemas.TXN_FEED, compact_every=2)
    assert _rows(reopened.read()) == _rows(table.read())
    assert sorted(reopened.committed()) == [1, 2, 3]


def test_batches_and_compaction_equal_a_full_dedupe(spark, data_dir, fresh_warehouse):
    feed = read_table(spark, f"{data_dir}/sf0.001", "txn_feed")
    cuts = [None, dt.datetime(2022, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc),
            dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), None]
    table = VersionedUpsertTable(warehouse_for(spark, f"{data_dir}/sf0.001"), "cuts", schemas.TXN_FEED, compact_every=2)
    cuts = [c and int(c.timestamp()) * 1_000_000 for c in cuts]
    for i in range(len(cuts) - 1):
        table.merge(loaded_between(feed, cuts[i], cuts[i + 1]), i)
    table.merge(loaded_between(feed, cuts[1], cuts[2]), 1)
    assert _rows(table.read()) == _rows(dedupe_feed_latest(feed))
    table.compact()
    assert _rows(table.read()) == _rows(dedupe_feed_latest(feed))

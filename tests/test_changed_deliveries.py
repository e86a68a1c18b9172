"""Keys that outlive rebuilds, traced exceptions, summaries, repairs and deliveries with other columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs, schemas
from starmart.operators.repairs import repair_feed_records, repair_log
from starmart.plans import nightly, summaries
from starmart.plans.imperfect import load_imperfect
from starmart.plans.key_map import KeyMap
from starmart.plans.traces import exceptions_with_records
from starmart.sources.feed import Feed
from starmart.sources.warehouse import warehouse_for
from starmart.streaming.feed_stream import StreamTarget
from starmart.streaming.repeats import stream_repeats_load
from tests.fixtures import LOADED, golden_feed


def test_keys_never_change_once_given(spark, fresh_warehouse):
    keys = KeyMap(warehouse_for(spark, "keys"), "account")

    def build(label: str, *ids: str | None) -> dict:
        keys.extend(spark.createDataFrame([(i,) for i in ids], "account_id string"), "account_id", label)
        return {r["id"]: (r["key"], r["build"]) for r in keys.read().collect()}

    first = build("one", "m", "b", "b", None, "B")
    assert first == {"B": (1, "one"), "b": (2, "one"), "m": (3, "one")}
    second = build("two", "a", "m", " m", "z")  # b is missing from this extract
    assert second == first | {" m": (4, "two"), "a": (5, "two"), "z": (6, "two")}
    assert build("three", "a", "m", " m", "z") == second
    assert build("four") == second


def test_exceptions_stand_beside_their_own_record(spark, fresh_warehouse):
    """A transaction made up for the test: delivered three times, twice alike, with one good delivery."""
    feed = golden_feed(spark)
    later = LOADED + dt.timedelta(days=1)
    rows = [("R", "A1", 99, "2024-01-05", Decimal("1.00"), None, LOADED)] * 2 + [("R", "A1", 10, "2024-01-05", Decimal("1.00"), None, later)]
    transactions = feed.transactions.union(spark.createDataFrame(rows, schemas.TXN_FEED))
    feed = Feed(feed.accounts.union(feed.accounts.where("account_id = 'A1'")), feed.merchants, transactions)
    warehouse = warehouse_for(spark, "traces")
    run_id = nightly.nightly_refresh(feed, warehouse).build.run_id
    got = exceptions_with_records(warehouse, run_id).collect()
    own = [tuple(r) for r in got if r["transaction_id"] == "R"]
    assert len(own) == 4 and {(r[1], r[4], r[7]) for r in own} == {("orphan_merchant", 99, None)}
    names = ["transaction_id", "rule", "severity"]
    assert sorted(tuple(r[n] for n in names) for r in got) == sorted(map(tuple, warehouse.read_exceptions(run_id).select(*names).collect()))


def test_quarters_from_monthly_summaries(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    got = {(r["year"], r["quarter"], r["category"]): r for r in jobs.quarterly_report_from_summaries(spark, location).collect()}
    model = nightly.current_model(spark, location)
    rows = (
        model.fact_transaction.join(model.dim_date, "date_key").join(model.dim_account, "account_key", "left")
        .join(model.dim_merchant, "merchant_key", "left").groupBy("year", "quarter", "category")
        .agg(F.count("*").alias("n"), F.sum("signed_amount").alias("net"), F.countDistinct("account_id").alias("ids"), F.sort_array(F.collect_list("amount")).alias("amounts"))
    ).collect()
    assert len(rows) == len(got)
    for r in rows:
        own = got[r["year"], r["quarter"], r["category"]]
        assert (own["total_transactions"], own["net_revenue"]) == (r["n"], r["net"])
        assert abs(own["active_accounts"] - r["ids"]) <= 0.05 * r["ids"]
        amounts = r["amounts"]
        ranks = [i for i, a in enumerate(amounts, 1) if a == own["median_amount"]]
        assert min(abs(i - -(-len(amounts) // 2)) for i in ranks) <= 0.01 * len(amounts)


def test_summaries_without_accounts_or_amounts(spark):
    rows = [("T1", "A9", 10, "2024-01-20", None, False, LOADED), ("T2", None, None, "2024-02-20", None, False, LOADED)]
    feed = golden_feed(spark)
    model = nightly.model_from_feed(Feed(feed.accounts, feed.merchants, spark.createDataFrame(rows, schemas.TXN_FEED)))
    got = summaries.report_from_summaries(summaries.summarise_months(model), ["year"]).collect()
    assert [tuple(r) for r in got] == [(2024, 2, None, 0, None)]


def test_only_unambiguous_values_are_repaired(spark):
    accounts = spark.createDataFrame([("A1",), ("A1",), ("b2",), ("B2",), ("É3",), (None,)], "account_id string")
    cases = [  # delivered id and date, repaired id and date
        (" a1 ", "2024-1-5", "A1", "2024-01-05"), ("A1", "5/1/2024", "A1", "2024-01-05"), ("b2 ", " 2024/12/31 ", "b2 ", "2024-12-31"),
        ("B2", "2023-02-29", "B2", "2023-02-29"), ("é3", "2024-1/5", "é3", "2024-1/5"), (None, None, None, None), ("", "", "", ""),
        ("x", "29/2/2023", "x", "29/2/2023"), ("A1\n", "2024-01-05\n", "A1\n", "2024-01-05\n"),
    ]
    rows = [(str(i), c[0], 1, c[1], None, None, LOADED) for i, c in enumerate(cases)]
    once = repair_feed_records(spark.createDataFrame(rows, schemas.TXN_FEED), accounts)
    got = {int(r["transaction_id"]): r for r in once.collect()}
    for i, (given_id, given_date, new_id, new_date) in enumerate(cases):
        assert (got[i]["account_id"], got[i]["txn_date"]) == (new_id, new_date)
        assert (got[i]["account_repaired"], got[i]["date_repaired"]) == (given_id != new_id, given_date != new_date)
    assert repair_log(once).count() == 4
    again = repair_feed_records(once.select(*schemas.TXN_FEED.names), accounts)
    assert not again.where("account_repaired or date_repaired").count()


def test_deliveries_with_other_columns_lose_no_row(spark, tmp_path, fresh_warehouse):
    """Deliveries made up for the test: one as declared, one with text amounts, an extra and a missing column, one empty."""
    feed = golden_feed(spark).transactions
    texts = ["12.50", "(3.00)", "", None, "1e3", " 4", "-5", "7.1", "abc", "99999999999999999999"]
    odd = spark.createDataFrame([(f"T{i}", t, LOADED, f"c{i}" if i else None) for i, t in enumerate(texts)], "transaction_id string, amount string, loaded_at timestamp, channel string")
    for name, rows in {"plain": feed, "odd": odd, "empty": feed.limit(0)}.items():
        rows.write.parquet(f"{tmp_path}/{name}")
    report = load_imperfect(warehouse_for(spark, "odd files"), [f"{tmp_path}/{n}" for n in ("plain", "odd", "empty")])
    got = {r["delivery"]: tuple(r)[1:] for r in report.collect()}
    missing = ["account_id", "merchant_id", "txn_date", "is_refund"]
    total = feed.agg(F.sum("amount")).first()[0]
    assert got == {"plain": (10, 10, 0, [], [], total), "odd": (10, 4, 6, missing, ["channel"], Decimal("14.60")), "empty": (0, 0, 0, [], [], None)}


@pytest.mark.parametrize("files", [1, None])
def test_repeated_deliveries_are_reported_once_across_batches_and_restarts(spark, tmp_path, fresh_warehouse, files):
    """Ids made up for the test; each list is one delivery file, and the stream is started again after the second."""
    deliveries = [["a", "b", "c", "c"], ["b", "d", "e"], ["a", "f", "d", "d"], ["a", "g"]]
    target = StreamTarget.of(warehouse_for(spark, "repeats"), f"repeats-{files}", str(tmp_path))
    sent = []
    for i, ids in enumerate(deliveries):
        rows = [(t, None, None, None, None, None, LOADED + dt.timedelta(days=i)) for t in ids]
        sent += [(r[0], r[6].replace(tzinfo=None)) for r in rows]
        spark.createDataFrame(rows, schemas.TXN_FEED).coalesce(1).write.parquet(f"{tmp_path}/{i}")
        if i % 2:
            got = stream_repeats_load(spark, f"{tmp_path}/*", target, files)
    ids = [t for t, _ in sent]
    utc = [(r[0], str(r[1])) for r in got.select("transaction_id", F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert sorted(utc) == sorted((t, str(at)) for t, at in sent if ids.count(t) > 1)

"""Laws that must hold on any input: keys, row preservation, additivity, partition independence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import parse_iso_date
from starmart.operators import feed_checks
from starmart.operators.keys import add_surrogate_key
from starmart.plans.nightly import model_from_feed
from starmart.sources.feed import read_feed


@pytest.fixture(scope="module")
def odd_feed(spark, data_dir):
    return read_feed(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def odd_model(odd_feed):
    return model_from_feed(odd_feed)


def test_parse_iso_date_is_strict(spark):
    # Date texts made up for the test, each a layout the feed is known to send.
    texts = [
        ("2024-01-05", dt.date(2024, 1, 5)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2024-13-01", None),
        ("2024-1-5", None),
        ("2024/01/05", None),
        ("05/01/2024", None),
        (" 2024-01-05", None),
        ("2024-01-05 ", None),
        ("2024-01-05\n", None),
        ("", None),
        ("N/A", None),
        ("+024-01-05", None),
        ("2O24-01-05", None),
        ("２０２４-01-05", None),
        ("2024-01-5 ", None),
        ("2024_01_05", None),
        ("20240105  ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r["d"] for r in df.select(parse_iso_date("t").alias("d")).collect()]
    assert got == [d for _, d in texts]


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_dense_ordered_and_partition_independent(spark, partitions):
    ids = [f"id{i % 37:03d}" for i in range(500)] + ["hot"] * 300
    df = spark.createDataFrame([(i,) for i in ids], "natural string").repartition(partitions)
    keyed, rows = add_surrogate_key(df, "k", ["natural"])
    got = keyed.collect()
    assert rows == len(ids)
    keys = sorted(r["k"] for r in got)
    assert keys == list(range(1, len(ids) + 1))
    by_key = sorted(got, key=lambda r: r["k"])
    assert [r["natural"] for r in by_key] == sorted(ids)


def test_dimensions_keep_every_extract_row(odd_feed, odd_model):
    assert odd_model.dim_account.count() == odd_feed.accounts.count()
    assert odd_model.dim_merchant.count() == odd_feed.merchants.count()
    original = sorted(map(tuple, odd_feed.merchants.collect()), key=repr)
    kept = sorted(map(tuple, odd_model.dim_merchant.drop("merchant_key").collect()), key=repr)
    assert original == kept


def test_fact_rows_multiply_only_by_repeated_ids(odd_feed, odd_model):
    acc = odd_feed.accounts.groupBy("account_id").count().withColumnRenamed("count", "a")
    mer = odd_feed.merchants.groupBy("merchant_id").count().withColumnRenamed("count", "m")
    expected = (
        odd_feed.transactions.join(acc, "account_id", "left")
        .join(mer, "merchant_id", "left")
        .agg(F.sum(F.coalesce(F.col("a"), F.lit(1)) * F.coalesce(F.col("m"), F.lit(1))))
        .collect()[0][0]
    )
    assert odd_model.fact_transaction.count() == expected


def test_refunds_are_never_positive(odd_model):
    bad = odd_model.fact_transaction.where(F.col("is_refund") & (F.col("signed_amount") > 0)).count()
    assert bad == 0


def test_dedupe_is_idempotent_and_one_row_per_id(odd_feed):
    once = feed_checks.dedupe_feed_latest(odd_feed.transactions)
    twice = feed_checks.dedupe_feed_latest(once)
    ids = odd_feed.transactions.select("transaction_id").distinct().count()
    assert once.count() == ids
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_stage_copy_equals_the_feed(odd_feed, odd_model):
    assert odd_model.stg_transactions.schema == schemas.STG_TRANSACTIONS
    assert odd_model.stg_transactions.exceptAll(odd_feed.transactions).count() == 0
    assert odd_feed.transactions.exceptAll(odd_model.stg_transactions).count() == 0

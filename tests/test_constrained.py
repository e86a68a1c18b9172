"""The constrained load sets apart exactly the rows that break a declared constraint."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from starmart import schemas
from starmart.plans.constrained import load_constrained
from starmart.sources.warehouse import Warehouse
from tests.fixtures import LOADED, golden_feed


def test_rejected_rows_name_the_constraints_they_break(spark, tmp_path):
    # Rows made up for the test: repeated and overlong accounts, and transactions no database would take.
    feed = golden_feed(spark)
    accounts = [
        ("A1", "North", "Retail", "2020-01-01"),  # equal to a row of the feed
        ("A1", "East", "Retail", "2020-01-01"),  # another version
        ("A3", "North", "x" * 21, "2020-01-01"),
        (None, "North", "Retail", "2020-01-01"),
    ]
    transactions = [
        ("T" * 21, "A1", 10, "2023-01-15", None, False, LOADED),
        (None, "A1", 10, "2023-01-15", Decimal(1), False, LOADED),
        ("T11", "A3", 10, "2023-01-15", Decimal(1), None, LOADED),  # its account is rejected, the row stays
    ]
    feed = replace(
        feed,
        accounts=feed.accounts.union(spark.createDataFrame(accounts, schemas.ACCOUNTS)),
        transactions=feed.transactions.union(spark.createDataFrame(transactions, schemas.TXN_FEED)),
    )
    warehouse = Warehouse(spark, str(tmp_path))
    run_id = load_constrained(feed, warehouse, min_share=0.2)

    def table(name, *columns):
        return {tuple(r) for r in spark.read.parquet(warehouse.table_path(run_id, name)).select(*columns).collect()}

    def rejected(name, *columns):
        rows = spark.read.parquet(warehouse.table_path(run_id, name)).select(*columns, "constraints").collect()
        return {(*r[:-1], *r[-1]) for r in rows}

    assert table("dim_account", "account_key", "account_id", "region") == {(1, "A1", "North"), (2, "A2", "South")}
    assert rejected("rejected_accounts", "account_id", "region", "copies") == {
        ("A1", "North", 1, "unique:account_id"),
        ("A1", "East", 1, "unique:account_id"),
        ("A3", "North", 1, "length:segment"),
        (None, "North", 1, "unique:account_id"),
    }
    assert rejected("rejected_merchants", "merchant_id") == set()
    assert rejected("rejected_transactions", "transaction_id") == {
        ("T" * 21, "length:transaction_id", "not_null:amount"),
        (None, "pk:transaction_id"),
        ("T8", "fk:date_key"),
    }
    loaded = table("fact_transaction", "transaction_id", "account_key")
    assert loaded == {
        ("T1", 1), ("T2", 1), ("T3", 2), ("T4", 2), ("T5", None), ("T6", 1), ("T7", 1), ("T9", 2), ("T10", None), ("T11", None),
    }

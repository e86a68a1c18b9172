"""Small hand-built feeds for tests.

The rows are made up for the tests: ten transactions that break every rule
once or twice, and master extracts with two accounts and two merchants.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starmart import schemas
from starmart.sources.feed import Feed

LOADED = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)

# id, account, merchant, txn_date, amount, refund; what each row exercises is in the comment.
GOLDEN_TRANSACTIONS = [
    ("T1", "A1", 10, "2023-01-15", "100.00", False),  # clean
    ("T2", "A1", 20, "2023-02-10", "50.00", False),  # clean
    ("T3", "A2", 10, "2023-02-10", "20.00", True),  # refund, signed -20
    ("T4", "A2", 99, "2024-01-05", "40.00", False),  # unknown merchant
    ("T5", "A9", 10, "2024-01-20", "60.00", False),  # unknown account
    ("T6", "A1", 10, "2024-02-29", "-30.00", False),  # negative non-refund on a leap day
    ("T7", "A1", 20, "2024-02-29", "-10.00", True),  # negative refund stays -10
    ("T8", "A2", 20, "2099-01-01", "70.00", False),  # date outside the calendar
    ("T9", "A2", 10, "junk", "80.00", False),  # unparseable date
    ("T10", "A9", 99, "2024-04-01", "25.00", False),  # unknown account and merchant
]


def golden_feed(spark: SparkSession) -> Feed:
    accounts = spark.createDataFrame(
        [("A1", "North", "Retail", "2020-01-01"), ("A2", "South", "SME", "2021-05-05")], schemas.ACCOUNTS
    )
    merchants = spark.createDataFrame([(10, "Grocer", "Food"), (20, "Garage", "Fuel")], schemas.MERCHANTS)
    txns = spark.createDataFrame(
        [(t, a, m, d, Decimal(x), r, LOADED) for t, a, m, d, x, r in GOLDEN_TRANSACTIONS], schemas.TXN_FEED
    )
    return Feed(accounts, merchants, txns)

"""Why the reported revenue is higher than the latest state of the transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import signed_amount
from starmart.functions.dates import parse_iso_date
from starmart.operators.facts import join_dimension
from starmart.operators.feed_checks import latest_versions
from starmart.schemas import MONEY_SUM

CAUSES = ("latest_revenue", "superseded_revenue", "resent_revenue", "multiplied_revenue", "reported_revenue")


def _repeats(master: DataFrame, key: str, name: str) -> DataFrame:
    """The ids that occur more than once in a master extract, with their number of rows."""
    return master.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name)).where(F.col(name) > 1)


def revenue_overstatement_by_month(transactions: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Reported net revenue per month, split by what it consists of.

    The latest delivery of each transaction, earlier deliveries that a
    correction replaced, identical copies, and fact rows added because a master
    id is repeated. The four parts add up to the reported revenue. Rows without
    a readable date form a month of nulls.

    Copies are counted before any join, so a transaction sent very often is
    reduced in parallel, and only repeated master ids take part in the joins.
    """
    day = parse_iso_date("txn_date")
    rows = transactions.select(
        "transaction_id", "loaded_at", "account_id", "merchant_id", F.year(day).alias("year"), F.month(day).alias("month"),
        F.coalesce(signed_amount("amount", "is_refund"), F.lit(0)).alias("revenue"),
    )
    deliveries = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    deliveries = join_dimension(deliveries, _repeats(accounts, "account_id", "accounts"), "account_id", None)
    deliveries = join_dimension(deliveries, _repeats(merchants, "merchant_id", "merchants"), "merchant_id", None)
    made = F.coalesce("accounts", F.lit(1)) * F.coalesce("merchants", F.lit(1))  # fact rows of one feed row
    once, none = F.col("revenue"), F.lit(0)
    parts = {
        "latest_revenue": none,
        "superseded_revenue": once,
        "resent_revenue": once * (F.col("copies") - 1),
        "multiplied_revenue": once * (F.col("copies") * (made - 1)),
        "reported_revenue": once * (F.col("copies") * made),
    }
    # The latest delivery is among those counted once above, so it moves from one part to the other.
    moved = dict.fromkeys(CAUSES, none) | {"latest_revenue": once, "superseded_revenue": -once}

    def monthly(df: DataFrame, sums: dict) -> DataFrame:
        return df.groupBy("year", "month").agg(*[F.sum(c).cast(MONEY_SUM).alias(n) for n, c in sums.items()])

    both = monthly(deliveries, parts).unionByName(monthly(latest_versions(rows), moved))
    return monthly(both, {n: F.col(n) for n in CAUSES})

"""Checks and reductions on the raw feed, before any model is built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import date_key, parse_iso_date
from starmart.schemas import MONEY_SUM

FEED_COLUMNS = tuple(schemas.TXN_FEED.fieldNames())
VERSION_COLUMNS = ("account_id", "merchant_id", "txn_date", "amount", "is_refund")


def parse_txn_dates(transactions: DataFrame) -> DataFrame:
    """Each feed row with its date text parsed into ``txn_day`` and ``date_key``; no row dropped."""
    day = parse_iso_date("txn_date")
    return transactions.select(
        "transaction_id", "loaded_at", "txn_date", day.alias("txn_day"), date_key(day).alias("date_key")
    )


def feed_profile(transactions: DataFrame) -> DataFrame:
    """Per feed column: rows, nulls and distinct non-null values.

    Every column is read and reduced to its values on its own, so a task never
    holds the values of several columns. Counting them all in one aggregate
    would copy each row once per column.
    """
    profiles = []
    for c in FEED_COLUMNS:
        values = transactions.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        profiles.append(values.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        ).select(F.lit(c).alias("column_name"), "row_count", "null_count", "distinct_count"))
    return reduce(DataFrame.unionByName, profiles)


def repeated_feed_records(transactions: DataFrame) -> DataFrame:
    """Transactions delivered more than once: deliveries, distinct versions, first and last load.

    Versions compare the business columns with nulls equal to nulls.
    """
    return (
        transactions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.struct(*VERSION_COLUMNS)).alias("distinct_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("deliveries") > 1)
        .withColumn("corrected", F.col("distinct_versions") > 1)
    )


def latest_versions(rows: DataFrame, key: str = "transaction_id", order: str = "loaded_at") -> DataFrame:
    """The row with the greatest ``order`` per ``key``, all columns unchanged.

    ``max_by`` combines map-side, so a key delivered very often is reduced in
    parallel before the shuffle instead of being gathered into one task.
    """
    cols = rows.columns
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_latest"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in cols])
    )


def dedupe_feed_latest(transactions: DataFrame) -> DataFrame:
    """The feed reduced to the latest delivered version of each transaction."""
    return latest_versions(transactions.select(*FEED_COLUMNS))


def load_day(ts: str = "loaded_at"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def late_arrivals_by_load_day(transactions: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per delivery day: rows, late rows, worst lag, unparseable and future-dated rows."""
    lag = F.datediff(F.col("load_day"), F.col("txn_day"))
    return (
        transactions.select(load_day().alias("load_day"), parse_iso_date("txn_date").alias("txn_day"))
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > late_after_days).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
            F.count_if(F.col("txn_day").isNull()).alias("unparseable_rows"),
            F.count_if(lag < 0).alias("future_dated_rows"),
        )
    )


def unparseable_date_values(transactions: DataFrame) -> DataFrame:
    """Every date text the model cannot parse, with how often it occurs."""
    return (
        transactions.where(parse_iso_date("txn_date").isNull())
        .groupBy("txn_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _distinct_ids(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def unmatched_natural_ids(transactions: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Account and merchant ids in the feed that match no master record, with their volume.

    The feed is first reduced to one row per id, so the anti joins only move
    distinct ids; a null id never matches and forms its own row.
    """
    out = []
    for kind, col, master in (("account", "account_id", accounts), ("merchant", "merchant_id", merchants)):
        per_id = transactions.groupBy(col).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast(MONEY_SUM).alias("amount_total")
        )
        missing = per_id.join(_distinct_ids(master, col), col, "left_anti")
        out.append(
            missing.select(
                F.lit(kind).alias("kind"), F.col(col).cast("string").alias("id_value"), "row_count", "amount_total"
            )
        )
    return out[0].unionByName(out[1])


def duplicate_natural_ids(accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Natural ids sent more than once in the master extracts, and whether the copies agree."""
    out = []
    for table, col, df in (("accounts", "account_id", accounts), ("merchants", "merchant_id", merchants)):
        out.append(
            df.groupBy(col)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*df.columns)).alias("versions"))
            .where(F.col("copies") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.col(col).cast("string").alias("id_value"),
                "copies",
                "versions",
                (F.col("versions") > 1).alias("conflicting"),
            )
        )
    return out[0].unionByName(out[1])



def correction_impact_by_month(transactions: DataFrame) -> DataFrame:
    """Per transaction month: transactions corrected after their first delivery and the revenue they moved.

    For each transaction id the first and the latest delivered versions are
    found with ``min_by`` and ``max_by`` (combined map-side, so a heavily
    re-sent id is reduced in parallel). A transaction is corrected when the
    two versions differ in any business column. The month is the one of the
    latest version's transaction day; rows without a parseable date form one
    row with null year and month. Signed amounts treat refunds as negative.
    """
    from starmart.functions.amounts import signed_amount

    version = F.struct(*VERSION_COLUMNS, signed_amount("amount", "is_refund").alias("signed"))
    per_id = transactions.groupBy("transaction_id").agg(
        F.min_by(version, "loaded_at").alias("first"),
        F.max_by(version, "loaded_at").alias("latest"),
    )
    first_cols = F.struct(*[F.col(f"first.{c}") for c in VERSION_COLUMNS])
    latest_cols = F.struct(*[F.col(f"latest.{c}") for c in VERSION_COLUMNS])
    day = parse_iso_date(F.col("latest.txn_date"))
    corrected = ~first_cols.eqNullSafe(latest_cols)
    return (
        per_id.select(
            F.year(day).alias("year"),
            F.month(day).alias("month"),
            corrected.alias("corrected"),
            F.col("first.signed").alias("first_signed"),
            F.col("latest.signed").alias("latest_signed"),
        )
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if("corrected").alias("corrected_transactions"),
            F.sum("first_signed").cast(MONEY_SUM).alias("first_delivered_net"),
            F.sum("latest_signed").cast(MONEY_SUM).alias("latest_delivered_net"),
        )
        .withColumn(
            "net_change",
            (F.coalesce(F.col("latest_delivered_net"), F.lit(0)) - F.coalesce(F.col("first_delivered_net"), F.lit(0)))
            .cast(MONEY_SUM),
        )
    )

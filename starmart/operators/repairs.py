"""Repairing account ids and dates that are right but written differently."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import ISO_DATE_FORMAT, parse_iso_date
from starmart.operators.facts import join_dimension

YEAR_FIRST = r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})\z"
DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def _plain_id(text: Column) -> Column:
    """An id without surrounding spaces and with A-Z in lower case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def readable_date(text: Column) -> Column:
    """The day named by yyyy-M-d, yyyy/M/d or d/M/yyyy, spaces around it ignored; null if there is no such day."""

    def day(pattern: str, *groups: int) -> Column:
        year, *rest = [F.regexp_extract(F.trim(text), pattern, g) for g in groups]
        return parse_iso_date(F.concat_ws("-", year, *[F.lpad(part, 2, "0") for part in rest]))

    return F.coalesce(day(YEAR_FIRST, 1, 3, 4), day(DAY_FIRST, 3, 2, 1))


def repair_feed_records(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """The feed with repaired account ids and dates, row by row, and what was repaired.

    An id that is no known account becomes the one that it equals but for
    surrounding spaces and the case of A-Z, if there is exactly one. A date that
    the model cannot read becomes ``yyyy-MM-dd`` if it names a day in a known
    layout. All else stays as given. ``given_account_id`` and ``given_txn_date``
    keep the delivered values.
    """
    known = (
        accounts.where("account_id is not null").groupBy(_plain_id(F.col("account_id")).alias("plain_id"))
        .agg(F.min("account_id").alias("only_id"), F.max("account_id").alias("other_id"))
        .where("only_id = other_id").drop("other_id")
    )
    matched = join_dimension(transactions.withColumn("plain_id", _plain_id(F.col("account_id"))), known, "plain_id", None)
    found = F.when(parse_iso_date("txn_date").isNull(), readable_date(F.col("txn_date")))
    return matched.select(
        "transaction_id",
        F.coalesce("only_id", "account_id").alias("account_id"),
        "merchant_id",
        F.coalesce(F.date_format(found, ISO_DATE_FORMAT), "txn_date").alias("txn_date"),
        "amount", "is_refund", "loaded_at",
        F.coalesce(F.col("only_id") != F.col("account_id"), F.lit(False)).alias("account_repaired"),
        found.isNotNull().alias("date_repaired"),
        F.col("account_id").alias("given_account_id"),
        F.col("txn_date").alias("given_txn_date"),
    )


def repair_log(repaired: DataFrame) -> DataFrame:
    """One row per repaired value: its transaction, delivery, column, old and new text."""

    def change(flag: str, column: str) -> Column:
        return F.when(F.col(flag), F.struct(F.lit(column).alias("column"), F.col(f"given_{column}").alias("old"), F.col(column).alias("new")))

    changes = F.array_compact(F.array(change("account_repaired", "account_id"), change("date_repaired", "txn_date")))
    return repaired.select("transaction_id", "loaded_at", F.inline(changes))

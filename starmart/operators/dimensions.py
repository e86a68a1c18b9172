"""Dimension builders: the reporting calendar and the account and merchant dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import calendar_columns, parse_iso_date
from starmart.operators.keys import add_surrogate_key

DEFAULT_MIN_SHARE = 0.01


def year_histogram(transactions: DataFrame, date_col: str = "txn_date") -> DataFrame:
    """Rows per year over feed rows whose date parses; repeats each count.

    The aggregate combines map-side, so its shuffle carries one row per year
    per task whatever the feed size.
    """
    return (
        transactions.select(F.year(parse_iso_date(date_col)).alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def calendar_years(histogram: DataFrame, min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Share, qualification and calendar membership for a (year, row_count) histogram.

    A year qualifies when it holds at least ``min_share`` of the rows. The
    calendar runs from the lowest to the highest qualifying year, so thin
    years between them are in and far outliers (a stray 2099) are out. The
    windows run over the per-year table, which has at most 10,000 rows.
    """
    everything = Window.partitionBy(F.lit(1))
    with_share = histogram.select(
        F.col("year").cast("int").alias("year"),
        "row_count",
        (F.col("row_count") / F.sum("row_count").over(everything)).alias("share"),
    ).withColumn("qualifies", F.col("share") >= F.lit(min_share))
    qualifying = F.when(F.col("qualifies"), F.col("year"))
    lo = F.min(qualifying).over(everything)
    hi = F.max(qualifying).over(everything)
    return with_share.select(
        "year",
        "row_count",
        "share",
        "qualifies",
        F.coalesce((F.col("year") >= lo) & (F.col("year") <= hi), F.lit(False)).alias("in_calendar"),
    )


def calendar_year_bounds(
    transactions: DataFrame, min_share: float = DEFAULT_MIN_SHARE, date_col: str = "txn_date"
) -> DataFrame:
    """Per year: rows, share of parseable rows, whether it qualifies, whether it is in the calendar."""
    return calendar_years(year_histogram(transactions, date_col), min_share)


def year_counts(transactions: DataFrame, date_col: str = "txn_date") -> dict[int, int]:
    """Feed rows per year; only this histogram reaches the driver, one row per year."""
    return {r["year"]: r["row_count"] for r in year_histogram(transactions, date_col).collect()}


def dominant_years(counts: dict[int, int], min_share: float = DEFAULT_MIN_SHARE) -> tuple[int, int] | None:
    """Lowest and highest year with at least ``min_share`` of the rows, or None when there is none."""
    total = sum(counts.values())
    years = [year for year, n in counts.items() if total and n / total >= min_share]
    return (min(years), max(years)) if years else None


def dominant_year_bounds(
    transactions: DataFrame, min_share: float = DEFAULT_MIN_SHARE, date_col: str = "txn_date"
) -> tuple[int, int] | None:
    """Lowest and highest qualifying year, or None when no year qualifies."""
    return dominant_years(year_counts(transactions, date_col), min_share)


def date_spine(spark: SparkSession, bounds: tuple[int, int] | None) -> DataFrame:
    """One row per day from 1 January of the low year to 31 December of the high year."""
    if bounds is None:
        return spark.createDataFrame([], "date date")
    lo, hi = bounds
    days = (dt.date(hi, 12, 31) - dt.date(lo, 1, 1)).days + 1
    parts = max(1, min(64, days // 100_000 + 1))
    return spark.range(0, days, 1, parts).select(
        F.date_add(F.lit(dt.date(lo, 1, 1)), F.col("id").cast("int")).alias("date")
    )


def build_dim_date(spark: SparkSession, bounds: tuple[int, int] | None) -> DataFrame:
    """The gap-free reporting calendar between ``bounds`` (empty when None)."""
    spine = date_spine(spark, bounds)
    cols = calendar_columns("date")
    return schemas.conform(spine.select(*[c.alias(n) for n, c in cols.items()]), schemas.DIM_DATE)


def build_dim_account(accounts: DataFrame) -> tuple[DataFrame, int]:
    """Every extract row with ``account_key`` 1..N in account_id order; nothing merged.

    Text is kept exactly as delivered; ``opened_on`` becomes a date by the
    strict ISO rule, else null. Returns the dimension and its row count.
    """
    conformed = accounts.select(
        "account_id", "region", "segment", parse_iso_date("opened_on").alias("opened_on")
    )
    keyed, rows = add_surrogate_key(conformed, "account_key", ["account_id"])
    return schemas.conform(keyed, schemas.DIM_ACCOUNT), rows


def build_dim_merchant(merchants: DataFrame) -> tuple[DataFrame, int]:
    """Every extract row with ``merchant_key`` 1..N in merchant_id order; nothing merged."""
    keyed, rows = add_surrogate_key(
        merchants.select("merchant_id", "merchant_name", "category"), "merchant_key", ["merchant_id"]
    )
    return schemas.conform(keyed, schemas.DIM_MERCHANT), rows

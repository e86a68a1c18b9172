"""A model that meets every declared warehouse constraint, for databases that enforce them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import date_key, parse_iso_date
from starmart.model import StarModel
from starmart.operators.dimensions import (
    DEFAULT_MIN_SHARE,
    build_dim_account,
    build_dim_date,
    build_dim_merchant,
    dominant_year_bounds,
)
from starmart.operators.facts import build_fact
from starmart.operators.keys import deal_for_sorting
from starmart.operators.feed_checks import latest_versions
from starmart.operators.quality import LENGTH_LIMITS, check_constraints
from starmart.sources.feed import Feed
from starmart.sources.warehouse import Warehouse, new_run_id


def _broken(**constraints: Column) -> Column:
    """The names of the constraints whose condition holds for a row."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in constraints.items()]))


def _too_long(table: str) -> dict[str, Column]:
    return {f"length:{c}": F.length(c) > limit for c, limit in LENGTH_LIMITS[table].items()}


def fitting_masters(rows: DataFrame, key: str, table: str) -> tuple[DataFrame, DataFrame]:
    """One row per id that fits ``table``, and all other rows with the constraints they break.

    Of several fitting versions of an id the greatest one stays. Rejected rows
    that are equal are held once, with their number in ``copies``. Equal rows
    are combined before any shuffle, so an id sent very often is no burden.
    """
    columns = rows.columns
    checked = (
        rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("constraints", _broken(**{f"unique:{key}": F.col(key).isNull()}, **_too_long(table)))
    )
    fitting = checked.where(F.size("constraints") == 0)
    kept = fitting.groupBy(key).agg(F.max(F.struct(*columns)).alias("kept"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"kept.{c}")) for c in columns])
    repeated = (
        fitting.join(kept, key)
        .withColumn("copies", F.col("copies") - same.cast("int")).where("copies > 0")
        .withColumn("constraints", F.array(F.lit(f"unique:{key}")))
    )
    rejected = checked.where(F.size("constraints") > 0).unionByName(repeated.select(*checked.columns))
    return kept.select("kept.*"), rejected


def checked_transactions(transactions: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """The latest delivery of each transaction and the constraints that it breaks.

    The calendar has every day of its years, so a date is outside exactly when its year is.
    """
    year = F.floor(date_key(parse_iso_date("txn_date")) / 10_000)
    outside = year.isNotNull() if years is None else ~year.between(*years)
    return latest_versions(transactions).withColumn("constraints", _broken(**{
        "pk:transaction_id": F.col("transaction_id").isNull(),
        **_too_long("fact_transaction"),
        "not_null:amount": F.col("amount").isNull(),
        "fk:date_key": outside,
    }))


def load_constrained(feed: Feed, warehouse: Warehouse, min_share: float = DEFAULT_MIN_SHARE) -> str:
    """Write the four model tables and the rejected rows of each source; return the run id.

    The tables are checked as written. A violation stops the load before its
    ``constraints_met`` marker, without which a run is not for loading. Years
    with less than ``min_share`` of the dated rows are outside the calendar.
    """
    run_id = new_run_id()
    years = dominant_year_bounds(feed.transactions, min_share)
    accounts, rejected_accounts = fitting_masters(feed.accounts, "account_id", "dim_account")
    merchants, rejected_merchants = fitting_masters(feed.merchants, "merchant_id", "dim_merchant")
    dim_account, account_rows = build_dim_account(accounts)
    dim_merchant, merchant_rows = build_dim_merchant(merchants)
    date_rows = warehouse.write_table(build_dim_date(warehouse.spark, years), run_id, "dim_date")
    written_rows = {}
    for name, rows in {
        "dim_account": dim_account,
        "dim_merchant": dim_merchant,
        "rejected_accounts": rejected_accounts,
        "rejected_merchants": rejected_merchants,
        "checked_transactions": checked_transactions(feed.transactions, years),
    }.items():
        written_rows[name] = warehouse.write_table(rows, run_id, name)

    dim_account = warehouse.read_table(run_id, "dim_account", schemas.DIM_ACCOUNT)
    dim_merchant = warehouse.read_table(run_id, "dim_merchant", schemas.DIM_MERCHANT)
    checked = warehouse.spark.read.parquet(warehouse.table_path(run_id, "checked_transactions"))
    warehouse.write_table(checked.where(F.size("constraints") > 0), run_id, "rejected_transactions")
    accepted = checked.where(F.size("constraints") == 0)
    fact = build_fact(accepted, dim_account, dim_merchant, account_rows, merchant_rows)
    fact = deal_for_sorting(fact, checked, written_rows["checked_transactions"])
    fact_rows = warehouse.write_table(fact, run_id, "fact_transaction", sort_within=["date_key"])

    written = StarModel(
        dim_date=warehouse.read_table(run_id, "dim_date", schemas.DIM_DATE),
        dim_account=dim_account,
        dim_merchant=dim_merchant,
        fact_transaction=warehouse.read_table(run_id, "fact_transaction", schemas.FACT_TRANSACTION),
        calendar=years,
        date_rows=date_rows,
        account_rows=account_rows,
        merchant_rows=merchant_rows,
    )
    violated = check_constraints(written).where("violations > 0").collect()
    if violated:
        raise RuntimeError(f"The loaded tables of run {run_id} break constraints: {violated}")
    warehouse.mark(run_id, "constraints_met", fact_rows)
    return run_id

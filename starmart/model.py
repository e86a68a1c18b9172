"""The star model as a set of DataFrames plus the facts about it the planner cannot see."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Attributes each dimension offers for slicing and filtering.
DATE_ATTRIBUTES = ("date", "year", "quarter", "month", "month_name", "day", "day_of_week", "is_weekend")
ACCOUNT_ATTRIBUTES = ("account_id", "region", "segment", "opened_on")
MERCHANT_ATTRIBUTES = ("merchant_id", "merchant_name", "category")


@dataclass(frozen=True)
class StarModel:
    """Calendar, account and merchant dimensions around the transaction fact.

    ``calendar`` holds the first and last calendar year (None for an empty
    calendar) and the ``*_rows`` fields the known dimension sizes. Joins use
    them to decide, with a proven bound, whether a dimension is broadcast.
    """

    dim_date: DataFrame
    dim_account: DataFrame
    dim_merchant: DataFrame
    fact_transaction: DataFrame
    calendar: tuple[int, int] | None
    date_rows: int | None = None
    account_rows: int | None = None
    merchant_rows: int | None = None
    stg_transactions: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        out = {
            "dim_date": self.dim_date,
            "dim_account": self.dim_account,
            "dim_merchant": self.dim_merchant,
            "fact_transaction": self.fact_transaction,
        }
        if self.stg_transactions is not None:
            out["stg_transactions"] = self.stg_transactions
        return out

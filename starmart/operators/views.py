"""The three reporting views and the exception drill-through.

The views use inner joins, so each drops rows its joins cannot resolve:
``daily_spend`` needs the date, account and merchant; ``monthly_kpi`` only a
calendar date. Measures, by contrast, keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import ratio
from starmart.model import StarModel
from starmart.operators.facts import star_join
from starmart.schemas import MONEY_SUM


def daily_spend(model: StarModel) -> DataFrame:
    """Per date, region and category: rows, net amount and refunded amount."""
    joined = star_join(
        model,
        date_cols=("date", "year", "month"),
        account_cols=("region",),
        merchant_cols=("category",),
        how="inner",
    )
    return joined.groupBy("date", "year", "month", "region", "category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("signed_amount").cast(MONEY_SUM).alias("net_amount"),
        F.sum(F.when(F.col("is_refund"), F.col("amount")).otherwise(F.lit(0))).cast(MONEY_SUM).alias("refund_amount"),
    )


def monthly_kpi(model: StarModel) -> DataFrame:
    """Per calendar month with rows: count, net revenue, average ticket and refund rate."""
    joined = star_join(model, date_cols=("year", "month", "month_name"), how="inner")
    return joined.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("signed_amount").cast(MONEY_SUM).alias("net_revenue"),
        ratio(F.sum("amount"), F.count("amount")).alias("avg_ticket"),
        ratio(F.count_if(F.col("is_refund")), F.count(F.lit(1))).alias("refund_rate"),
    )


def dq_rollup(exceptions: DataFrame) -> DataFrame:
    """Exception rows per rule and severity; a rule with no hits has no row."""
    return exceptions.groupBy("rule", "severity").agg(F.count(F.lit(1)).alias("exception_count"))


def exception_detail(model: StarModel, exceptions: DataFrame) -> DataFrame:
    """Each exception beside every fact row of its transaction_id.

    The model relates the two by transaction_id alone, so a transaction
    delivered twice pairs each of its exceptions with both fact rows.
    Adaptive execution splits a transaction_id that dominates the join.
    """
    fact = model.fact_transaction.select(
        "transaction_id", "date_key", "amount", "signed_amount", "is_refund"
    )
    return exceptions.select("transaction_id", "rule", "severity").join(fact, "transaction_id").select(
        "transaction_id", "rule", "severity", "date_key", "amount", "signed_amount", "is_refund"
    )


def dq_rollup_history(history: DataFrame) -> DataFrame:
    """Exception rows per run time, rule and severity of a kept exception history."""
    return history.groupBy("detected_at", "rule", "severity").agg(
        F.count(F.lit(1)).alias("exception_count")
    )

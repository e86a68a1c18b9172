"""Approximate aggregates: sketch-based distinct counts and quantiles.

Both sketches merge map-side (an HLL sketch for distinct counts, a
Greenwald-Khanna summary for quantiles), so a hot group never gathers its
raw rows in one task and the shuffle carries one small sketch per group per
task. The distinct-count sketch is kept as one object per group, so the
aggregate stays compact and code-generated even at high precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_iso_date
from starmart.model import StarModel
from starmart.operators.facts import star_join
from starmart.schemas import MONEY

# Distinct-count sketch size: 2**14 buckets, about 0.8% relative standard error,
# so a 5% error is more than six standard errors away.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str, lg_k: int = DISTINCT_LG_K):
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def active_accounts_by_month(transactions: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct account ids per month of the transaction day."""
    day = parse_iso_date("txn_date")
    return (
        transactions.where(F.col("account_id").isNotNull())
        .select("account_id", F.year(day).alias("year"), F.month(day).alias("month"))
        .where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(distinct_estimate("account_id", lg_k).alias("active_accounts"))
    )


def distinct_accounts_by_merchant(transactions: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct account ids per merchant."""
    return (
        transactions.where(F.col("merchant_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("merchant_id")
        .agg(distinct_estimate("account_id", lg_k).alias("distinct_accounts"))
    )


def ticket_amount_quantiles_by_category(
    model: StarModel, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact row count and estimated 50th, 90th and 99th percentile amount per category."""
    detail = star_join(model, merchant_cols=("category",)).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        detail.groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "category",
            "rows",
            F.col("_q")[0].cast(MONEY).alias("p50"),
            F.col("_q")[1].cast(MONEY).alias("p90"),
            F.col("_q")[2].cast(MONEY).alias("p99"),
        )
    )

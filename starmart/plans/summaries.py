"""Monthly summaries that answer coarser questions without reading transactions again.

A summary row holds what can be merged: counts, sums, a sketch of the distinct
accounts and a sketch of the amounts. A quarter, a year or all categories
together come from merging rows. Sums stay exact; an account that is active in
several months counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.model import StarModel
from starmart.operators.approx import DISTINCT_LG_K
from starmart.operators.facts import star_join
from starmart.schemas import MONEY, MONEY_SUM
from starmart.sources.warehouse import Warehouse

SUMMARIES = "monthly_summaries"
SUMMARY_SCHEMA = (
    "year int, month int, category string, total_transactions bigint, net_revenue decimal(28,2), "
    "amounts bigint, accounts binary, amount_ranks binary"
)
AMOUNT_K = 2_000  # ranks of amounts are off by about 0.15 % of the rows; below 2,000 amounts they are exact


def summarise_months(model: StarModel) -> DataFrame:
    """One mergeable summary per calendar month and merchant category; rows without a calendar date are left out."""
    rows = star_join(model, date_cols=("year", "month"), account_cols=("account_id",), merchant_cols=("category",))
    return rows.where("year is not null").groupBy("year", "month", "category").agg(
        F.count("*").alias("total_transactions"),
        F.sum("signed_amount").cast(MONEY_SUM).alias("net_revenue"),
        F.count("amount").alias("amounts"),
        F.hll_sketch_agg("account_id", DISTINCT_LG_K).alias("accounts"),
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("bigint"), AMOUNT_K).alias("amount_ranks"),
    )


def stored_summaries(warehouse: Warehouse, run_id: str) -> DataFrame:
    """The monthly summaries of a run; written once."""
    if SUMMARIES not in warehouse.steps(run_id):
        summaries = summarise_months(warehouse.read_model(run_id))
        warehouse.mark(run_id, SUMMARIES, warehouse.write_table(summaries, run_id, SUMMARIES))
    return warehouse.spark.read.schema(SUMMARY_SCHEMA).parquet(warehouse.table_path(run_id, SUMMARIES))


def report_from_summaries(summaries: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Transactions, net revenue, distinct accounts and median amount per value of ``by``, from summaries alone.

    The median is one of the amounts, and null where there is none.
    """
    median = F.kll_sketch_get_quantile_bigint("amount_ranks", F.lit(0.5)).cast("decimal(20,0)") / 100
    return (
        summaries.groupBy(*by).agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
            F.sum("amounts").alias("amounts"),
            F.kll_merge_agg_bigint("amount_ranks", AMOUNT_K).alias("amount_ranks"),
        )
        .withColumn("median_amount", F.when(F.col("amounts") > 0, median).cast(MONEY))
        .drop("amounts", "amount_ranks")
    )

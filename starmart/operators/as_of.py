"""Reports and validations as they stood at past month ends.

Both work from changes instead of replaying the feed for every month end: the
feed is reduced once to a small table of what each delivery month added (and
took back), and past states are running sums over that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import is_refund_flag, ratio, signed_amount
from starmart.functions.dates import parse_iso_date
from starmart.operators.dimensions import DEFAULT_MIN_SHARE
from starmart.operators.facts import join_dimension
from starmart.operators.feed_checks import load_day
from starmart.schemas import MONEY_SUM


def _delivery_month() -> Column:
    """First day of the UTC month in which a record was delivered."""
    return F.trunc(load_day(), "month")


def _months_of(changes: DataFrame) -> Column:
    """The delivery months of a checkpointed change table, in order, as an array literal."""
    months = sorted(r["delivered"] for r in changes.select("delivered").distinct().collect())
    return F.array(*[F.lit(m) for m in months]).cast("array<date>")


def revenue_as_known_at_month_end(transactions: DataFrame) -> DataFrame:
    """Monthly count and net revenue as reported at the end of each delivery month.

    A report covers the latest version of each transaction delivered by then.
    A version therefore enters the reports in its delivery month and leaves
    them in the month that delivers its successor.
    """
    version = F.struct(parse_iso_date("txn_date").alias("day"), signed_amount("amount", "is_refund").alias("net"))
    versions = transactions.groupBy("transaction_id", _delivery_month().alias("delivered")).agg(
        F.max_by(version, "loaded_at").alias("v")
    )
    successor = F.lead("delivered").over(Window.partitionBy("transaction_id").orderBy("delivered"))
    moves = versions.withColumn("replaced", successor).select(
        F.year("v.day").alias("year"),
        F.month("v.day").alias("month"),
        F.col("v.net").alias("net"),
        F.explode(F.array(
            F.struct(F.col("delivered"), F.lit(1).alias("sign")),
            F.struct(F.col("replaced").alias("delivered"), F.lit(-1).alias("sign")),
        )).alias("move"),
    )
    changes = (
        moves.where(F.col("move.delivered").isNotNull())
        .groupBy("move.delivered", "year", "month")
        .agg(
            F.sum("move.sign").alias("txns"),
            F.sum(F.when(F.col("net").isNotNull(), F.col("move.sign"))).alias("amounts"),
            F.sum(F.col("net") * F.col("move.sign")).cast(MONEY_SUM).alias("net"),
        )
        .checkpoint(eager=True)
    )
    by_month = Window.partitionBy("year", "month").orderBy("delivered")
    until_now = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select(
        "year",
        "month",
        "delivered",
        F.lead("delivered").over(by_month).alias("next_change"),
        F.sum("txns").over(until_now).alias("txn_count"),
        F.sum("amounts").over(until_now).alias("amounts"),
        F.sum("net").over(until_now).cast(MONEY_SUM).alias("net"),
    )
    unchanged = F.filter(
        _months_of(changes),
        lambda m: (m >= F.col("delivered")) & (F.col("next_change").isNull() | (m < F.col("next_change"))),
    )
    return states.where(F.col("txn_count") > 0).withColumn("as_of", F.explode(unchanged)).select(
        F.year("as_of").alias("as_of_year"),
        F.month("as_of").alias("as_of_month"),
        "year",
        "month",
        "txn_count",
        F.when(F.col("amounts") > 0, F.col("net")).alias("net_revenue"),
    )


def _with_copies(rows: DataFrame, master: DataFrame, key: str, name: str) -> DataFrame:
    """Each row with how many master records share its id; null when there is none."""
    copies = master.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return join_dimension(rows, copies, key, None)


def validation_history(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame, min_share: float = DEFAULT_MIN_SHARE
) -> DataFrame:
    """What the standard rules would have found at the end of each delivery month.

    A run at the start of a month checks everything delivered before it
    against the calendar of those same rows. Which years that calendar spans
    changes between runs, so the changes are kept per transaction year and the
    date rule is decided per run. An id that several master records share
    gives as many fact rows, as in the model.
    """
    rows = transactions.select(
        _delivery_month().alias("delivered"),
        F.year(parse_iso_date("txn_date")).alias("year"),
        "account_id",
        "merchant_id",
        (F.coalesce(F.col("amount") < 0, F.lit(False)) & ~is_refund_flag("is_refund")).alias("negative"),
    )
    per_ids = rows.groupBy("delivered", "year", "account_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("negative").alias("negative")
    )
    matched = _with_copies(_with_copies(per_ids, accounts, "account_id", "a"), merchants, "merchant_id", "m")
    copies = F.coalesce("a", F.lit(1)) * F.coalesce("m", F.lit(1))
    changes = (
        matched.groupBy("delivered", "year")
        .agg(
            F.sum("n").alias("feed_rows"),
            F.sum(F.col("n") * copies).alias("fact_rows"),
            F.sum(F.when(F.col("m").isNull(), F.col("n") * copies).otherwise(0)).alias("no_merchant"),
            F.sum(F.when(F.col("a").isNull(), F.col("n") * copies).otherwise(0)).alias("no_account"),
            F.sum(F.col("negative") * copies).alias("negative"),
        )
        .checkpoint(eager=True)
    )
    sums = ("feed_rows", "fact_rows", "no_merchant", "no_account", "negative")
    later = F.filter(_months_of(changes), lambda m: m >= F.col("delivered"))
    known = changes.withColumn("run", F.explode(later)).groupBy("run", "year").agg(*[F.sum(c).alias(c) for c in sums])
    run = Window.partitionBy("run")
    dated = F.sum(F.when(F.col("year").isNotNull(), F.col("feed_rows"))).over(run)
    qualifying = F.when(F.col("feed_rows") / F.col("dated") >= min_share, F.col("year"))
    inside = F.col("year").between(F.min(qualifying).over(run), F.max(qualifying).over(run))
    totals = (
        known.withColumn("dated", dated)
        .withColumn("inside", F.coalesce(inside, F.lit(False)))
        .groupBy("run")
        .agg(
            *[F.sum(c).alias(c) for c in sums],
            F.sum(F.when(F.col("inside"), 0).otherwise(F.col("fact_rows"))).alias("no_date"),
        )
    )
    found = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), F.col(count).alias("exception_count"))
        for rule, severity, count in (
            ("orphan_merchant", "error", "no_merchant"),
            ("orphan_account", "error", "no_account"),
            ("missing_or_out_of_range_date", "error", "no_date"),
            ("negative_non_refund", "warning", "negative"),
        )
    ])
    # The run time is midnight UTC whatever the session time zone.
    run_time = F.timestamp_seconds(F.unix_date(F.add_months("run", 1)).cast("long") * 86_400)
    return totals.select(
        run_time.alias("detected_at"), F.col("fact_rows").alias("total_fact_rows"), F.inline(found)
    ).select(
        "detected_at",
        "rule",
        "severity",
        "exception_count",
        "total_fact_rows",
        ratio("exception_count", "total_fact_rows").alias("exception_rate"),
    )

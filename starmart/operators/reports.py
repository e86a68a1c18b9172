"""Report pages built on the model and the feed: explorers, summaries and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import ratio, signed_amount
from starmart.functions.dates import parse_iso_date
from starmart.model import StarModel
from starmart.operators.dimensions import DEFAULT_MIN_SHARE, calendar_years
from starmart.operators.facts import join_dimension, star_join
from starmart.operators.measures import base_measures
from starmart.operators.periods import compare_periods
from starmart.operators.quality import STANDARD_RULES, checked_fact, hit_count, rule_hits
from starmart.operators.views import monthly_kpi
from starmart.schemas import MONEY_SUM


def net_revenue_reconciliation(model: StarModel) -> DataFrame:
    """Net revenue and rows of the three populations the report totals use.

    ``all_rows`` is every fact row (the measures), ``calendar_rows`` those
    with a calendar date (the monthly view) and ``resolved_rows`` those that
    also resolve both keys (the daily view). One scan computes all three.
    """
    checked = checked_fact(model)
    in_cal = F.coalesce(F.col("in_calendar"), F.lit(False))
    resolved = in_cal & F.col("account_key").isNotNull() & F.col("merchant_key").isNotNull()
    stats = checked.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.sum("signed_amount").cast(MONEY_SUM).alias("s_all"),
        F.count_if(in_cal).alias("n_cal"),
        F.sum(F.when(in_cal, F.col("signed_amount"))).cast(MONEY_SUM).alias("s_cal"),
        F.count_if(resolved).alias("n_res"),
        F.sum(F.when(resolved, F.col("signed_amount"))).cast(MONEY_SUM).alias("s_res"),
    )
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("population"),
            F.col(f"n_{k}").alias("fact_rows"),
            F.col(f"s_{k}").alias("net_revenue"),
            (F.col("n_all") - F.col(f"n_{k}")).alias("excluded_rows"),
        )
        for name, k in (("all_rows", "all"), ("calendar_rows", "cal"), ("resolved_rows", "res"))
    ])
    return stats.select(F.inline(rows))


def exception_measures_by_rule(model: StarModel, rules=STANDARD_RULES) -> DataFrame:
    """Per rule with hits: exception count, all fact rows, rate and quality score.

    Slicing by rule narrows only the exceptions; the transaction total stays
    the whole fact. One scan counts the fact rows and every rule's hits.
    """
    predicate_rules = [r for r in rules if r.predicate is not None]
    stats = checked_fact(model).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        *[F.count_if(r.predicate()).alias(f"r{i}") for i, r in enumerate(predicate_rules)],
    )
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"), F.col(f"r{i}").alias("exception_count"))
        for i, r in enumerate(predicate_rules)
    ])
    rate = ratio("exception_count", "total_transactions")
    return (
        stats.select("total_transactions", F.inline(rows))
        .where(F.col("exception_count") > 0)
        .select(
            "rule", "severity", "exception_count", "total_transactions",
            rate.alias("exception_rate"), (F.lit(1.0) - rate).alias("data_quality_score"),
        )
    )


def exception_impact_by_month(model: StarModel) -> DataFrame:
    """Per calendar month (and one null bucket): volume and net revenue on rows breaking a rule."""
    fact = checked_fact(model).withColumn("_flagged", hit_count(STANDARD_RULES) > 0)
    detail = star_join(model, date_cols=("year", "month"), fact=fact)
    return detail.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("signed_amount").cast(MONEY_SUM).alias("net_revenue"),
        F.count_if("_flagged").alias("flagged_rows"),
        F.sum(F.when(F.col("_flagged"), F.col("signed_amount"))).cast(MONEY_SUM).alias("flagged_net_revenue"),
        ratio(F.count_if("_flagged"), F.count(F.lit(1))).alias("flagged_share"),
    )


def executive_summary_monthly(model: StarModel) -> DataFrame:
    """Every calendar month: KPIs (zero count when empty), year-to-date and month-over-month."""
    kpi = monthly_kpi(model).drop("month_name")
    return compare_periods(kpi, "month", (), model.calendar).select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMM").alias("month_name"),
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        "net_revenue",
        "avg_ticket",
        "refund_rate",
        "net_revenue_ytd",
        "net_revenue_mom_pct",
    )


def spend_by_region_segment_month(model: StarModel) -> DataFrame:
    """Monthly count, net revenue and refunds per region and segment; nothing dropped."""
    slices = ("year", "month", "region", "segment")
    return base_measures(model, slices).select(
        *slices, F.col("total_transactions").alias("txn_count"), "net_revenue", "refund_count"
    )


def refund_summary_by_category(model: StarModel) -> DataFrame:
    """Per merchant category: refunds, refunded amount as stored, negative refunds, refund rate."""
    detail = star_join(model, merchant_cols=("category",))
    refund = F.col("is_refund")
    return detail.groupBy("category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(refund).alias("refund_count"),
        F.sum(F.when(refund, F.col("amount"))).cast(MONEY_SUM).alias("refund_amount"),
        F.count_if(refund & (F.col("amount") < 0)).alias("negative_refund_count"),
        ratio(F.count_if(refund), F.count(F.lit(1))).alias("refund_rate"),
    )


def weekend_vs_weekday_spend(model: StarModel) -> DataFrame:
    """Per year and weekend flag: activity, average ticket and transactions per calendar day."""
    detail = star_join(model, date_cols=("year", "is_weekend"), how="inner")
    activity = detail.groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("signed_amount").cast(MONEY_SUM).alias("net_revenue"),
        ratio(F.sum("amount"), F.count("amount")).alias("avg_ticket"),
    )
    days = model.dim_date.groupBy("year", "is_weekend").agg(F.count(F.lit(1)).alias("_days"))
    return activity.join(days, ["year", "is_weekend"]).select(
        "year", "is_weekend", "txn_count", "net_revenue", "avg_ticket",
        ratio("txn_count", "_days").alias("avg_daily_txns"),
    )


def cohort_spend_by_opening_year(model: StarModel) -> DataFrame:
    """Per account opening-year cohort and transaction year: count, net spend, active accounts."""
    inside = star_join(model, date_cols=("year",), how="inner")
    detail = star_join(model, account_cols=("opened_on",), fact=inside)
    return (
        detail.select(
            F.year("opened_on").alias("cohort_year"), F.col("year").alias("txn_year"),
            "signed_amount", "account_key",
        )
        .groupBy("cohort_year", "txn_year")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("signed_amount").cast(MONEY_SUM).alias("net_revenue"),
            F.count_distinct("account_key").alias("active_accounts"),
        )
    )


def _known(ids: DataFrame, master: DataFrame, col: str) -> DataFrame:
    """``ids`` (one row per id) with ``known``: whether the id is in ``master``."""
    master_ids = master.select(col).where(F.col(col).isNotNull()).distinct().withColumn("known", F.lit(True))
    return ids.join(master_ids, col, "left").withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def account_activity_summary(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account id in the feed: count, net spend, first and last day, whether it is known."""
    per_account = (
        transactions.where(F.col("account_id").isNotNull())
        .select("account_id", signed_amount("amount", "is_refund").alias("s"), parse_iso_date("txn_date").alias("d"))
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("s").cast(MONEY_SUM).alias("net_revenue"),
            F.min("d").alias("first_txn_day"),
            F.max("d").alias("last_txn_day"),
        )
    )
    return _known(per_account, accounts, "account_id").select(
        "account_id", "txn_count", "net_revenue", "first_txn_day", "last_txn_day", "known"
    )


def merchant_revenue_share(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant id (null included): count, net revenue, share of total net revenue, known.

    The feed is read once, into a checkpointed row per merchant. The grand
    total is the sum of those rows and is passed back as a literal.
    """
    per_merchant = (
        transactions.select("merchant_id", signed_amount("amount", "is_refund").alias("s"))
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("s").cast(MONEY_SUM).alias("net_revenue"))
        .checkpoint(eager=True)
    )
    total = per_merchant.agg(F.sum("net_revenue").cast(MONEY_SUM).alias("t")).first()["t"]
    share = ratio(F.col("net_revenue"), F.lit(total).cast(MONEY_SUM)) if total is not None else F.lit(None)
    return _known(per_merchant, merchants, "merchant_id").select(
        "merchant_id", "txn_count", "net_revenue", share.cast("double").alias("share_of_net"), "known"
    )


def top_merchants_by_month(
    transactions: DataFrame,
    merchants: DataFrame,
    calendar: tuple[int, int] | None = None,
    top: int = 5,
    min_share: float = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """The ``top`` known merchants by net revenue in each calendar month.

    Ranked by net revenue descending (a null sum last), ties to the smaller
    merchant id. The feed is aggregated once per month and merchant; the
    calendar years (unless ``calendar`` is given) come from that same
    aggregate, and only the aggregate is joined to the known merchant ids.
    The filter on the rank lets Spark keep only the leading rows of each
    month inside every task before the shuffle.
    """
    # The date is parsed once per row; year and month are read from the parsed day.
    parsed = transactions.select(
        "merchant_id", parse_iso_date("txn_date").alias("d"), signed_amount("amount", "is_refund").alias("s")
    )
    per_month = (
        parsed.select("merchant_id", F.year("d").alias("year"), F.month("d").alias("month"), "s")
        .where(F.col("year").isNotNull())
        .groupBy("year", "month", "merchant_id")
        .agg(F.sum("s").cast(MONEY_SUM).alias("net_revenue"), F.count(F.lit(1)).alias("txn_count"))
    )
    if calendar is None:
        # Both the calendar and the ranking read this aggregate (one row per
        # month and merchant), so it is computed once and checkpointed.
        per_month = per_month.checkpoint(eager=True)
        years = calendar_years(
            per_month.groupBy("year").agg(F.sum("txn_count").alias("row_count")), min_share
        ).where("in_calendar").select("year")
    else:
        lo, hi = calendar
        years = per_month.select("year").distinct().where(F.col("year").between(lo, hi))
    known = merchants.select("merchant_id").where(F.col("merchant_id").isNotNull()).distinct()
    candidates = (
        per_month.join(known, "merchant_id", "left_semi")
        .join(F.broadcast(years), "year", "left_semi")
    )
    order = Window.partitionBy("year", "month").orderBy(F.col("net_revenue").desc_nulls_last(), "merchant_id")
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("year", "month", F.col("rank").cast("int").alias("rank"), "merchant_id", "net_revenue", "txn_count")
    )


def exception_trend_by_month(model: StarModel, rules=STANDARD_RULES) -> DataFrame:
    """Exception rows per rule and calendar month of the transaction, for trend charts.

    Rows whose date is missing or outside the calendar fall under a null year
    and month. One calendar lookup supplies the month and the calendar
    membership the date rule needs; hits are exploded in the same scan.
    """
    calendar = model.dim_date.select("date_key", "year", "month", F.lit(True).alias("in_calendar"))
    checked = join_dimension(model.fact_transaction, calendar, "date_key", model.date_rows)
    hits = checked.select("year", "month", F.explode(rule_hits(rules)).alias("hit"))
    return hits.groupBy("year", "month", "hit.rule", "hit.severity").agg(
        F.count(F.lit(1)).alias("exception_count")
    ).select("year", "month", "rule", "severity", "exception_count")

"""Runnable jobs: each takes a SparkSession and a feed location and returns a DataFrame.

A feed location is a folder holding ``accounts``, ``merchants`` and
``txn_feed`` as Parquet. Jobs that check the raw feed read it directly.
Building jobs write their tables into the warehouse of that location (see
:mod:`starmart.sources.warehouse`) and return what they stored. Report jobs
read the latest published model of the location, running the nightly
refresh first when none has been published yet.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import approx, as_of, feed_checks, measures, overstatement, repairs, reports, time_intelligence, views
from starmart.operators.dimensions import calendar_year_bounds as _calendar_year_bounds, dominant_year_bounds
from starmart.operators.facts import transaction_detail as _transaction_detail
from starmart.operators.keys import spread
from starmart.operators.quality import (
    STANDARD_RULES,
    check_constraints as _check_constraints,
    collect_exceptions as _collect_exceptions,
    repeated_transaction_rule,
)
from starmart.plans import incremental, nightly, summaries, traces
from starmart.plans.constrained import load_constrained
from starmart.plans.deliveries import DEFAULT_MAX_EXCEPTION_RATE, load_deliveries
from starmart.plans.drill_through import lookup_transactions
from starmart.plans.nightly import current_exceptions, current_model, current_run
from starmart.plans.views import register_reporting_views as _register_views
from starmart.sources.feed import feed_fingerprint, read_feed, read_table
from starmart.sources.warehouse import new_run_id, warehouse_for

DEFAULT_SEGMENT_YEAR = 2024
DEFAULT_REFRESH_SINCE = dt.datetime(2023, 1, 4, tzinfo=dt.timezone.utc)


def _feed_txns(spark: SparkSession, location: str) -> DataFrame:
    """The transaction feed, spread over all cores when stored as too few parts."""
    return spread(read_table(spark, location, "txn_feed"))


def _feed(spark: SparkSession, location: str):
    feed = read_feed(spark, location)
    return type(feed)(feed.accounts, feed.merchants, spread(feed.transactions))


# --- the raw feed ------------------------------------------------------------

def feed_profile(spark: SparkSession, location: str) -> DataFrame:
    """Rows, nulls and distinct values of every feed column."""
    return feed_checks.feed_profile(_feed_txns(spark, location))


def repeated_feed_records(spark: SparkSession, location: str) -> DataFrame:
    """Transactions delivered more than once, re-sends told apart from corrections."""
    return feed_checks.repeated_feed_records(_feed_txns(spark, location))


def dedupe_feed_latest(spark: SparkSession, location: str) -> DataFrame:
    """The latest delivered version of each transaction."""
    return feed_checks.dedupe_feed_latest(_feed_txns(spark, location))


def late_arrivals_by_load_day(spark: SparkSession, location: str) -> DataFrame:
    """Per delivery day: late, unparseable and future-dated records."""
    return feed_checks.late_arrivals_by_load_day(_feed_txns(spark, location))


def unparseable_date_values(spark: SparkSession, location: str) -> DataFrame:
    """Date texts the model cannot parse, with their frequency."""
    return feed_checks.unparseable_date_values(_feed_txns(spark, location))


def parse_txn_dates(spark: SparkSession, location: str) -> DataFrame:
    """Each feed row's date text parsed into a day and a yyyymmdd key."""
    return feed_checks.parse_txn_dates(_feed_txns(spark, location))


def calendar_year_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Which years the reporting calendar spans, and why."""
    return _calendar_year_bounds(_feed_txns(spark, location))


def unmatched_natural_ids(spark: SparkSession, location: str) -> DataFrame:
    """Feed account and merchant ids that match no master record."""
    feed = _feed(spark, location)
    return feed_checks.unmatched_natural_ids(feed.transactions, feed.accounts, feed.merchants)


def duplicate_natural_ids(spark: SparkSession, location: str) -> DataFrame:
    """Natural ids sent more than once in the master extracts."""
    feed = read_feed(spark, location)
    return feed_checks.duplicate_natural_ids(feed.accounts, feed.merchants)


def account_activity_summary(spark: SparkSession, location: str) -> DataFrame:
    """Activity and net spend per account id seen in the feed."""
    feed = _feed(spark, location)
    return reports.account_activity_summary(feed.transactions, feed.accounts)


def merchant_revenue_share(spark: SparkSession, location: str) -> DataFrame:
    """Each merchant's share of total net revenue."""
    feed = _feed(spark, location)
    return reports.merchant_revenue_share(feed.transactions, feed.merchants)


def top_merchants_by_month(spark: SparkSession, location: str) -> DataFrame:
    """The five known merchants with the highest net revenue per calendar month."""
    feed = _feed(spark, location)
    return reports.top_merchants_by_month(feed.transactions, feed.merchants)


def approx_active_accounts_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct active accounts per month."""
    return approx.active_accounts_by_month(_feed_txns(spark, location))


def approx_distinct_accounts_by_merchant(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct accounts per merchant."""
    return approx.distinct_accounts_by_merchant(_feed_txns(spark, location))


# --- building ------------------------------------------------------------------

def _build_steps(spark: SparkSession, location: str, steps: tuple[str, ...]) -> tuple:
    warehouse = warehouse_for(spark, location)
    result = nightly.build_star_model(read_feed(spark, location), warehouse, steps=steps, publish=False)
    return warehouse, result.run_id


def _built_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    warehouse, run_id = _build_steps(spark, location, (name,))
    return warehouse.read_table(run_id, name, schemas.MODEL_TABLES[name])


def stage_feed(spark: SparkSession, location: str) -> DataFrame:
    """Replace the staged copy of the raw feed and return it as readers now see it."""
    _build_steps(spark, location, ("stg_transactions",))
    return staged_feed(spark, location)


def staged_feed(spark: SparkSession, location: str) -> DataFrame:
    """The newest staged copy of the raw feed, from staging alone or from a model build."""
    return warehouse_for(spark, location).read_newest("stg_transactions", schemas.STG_TRANSACTIONS)


def gated_delivery_load(
    spark: SparkSession, location: str, max_exception_rate: float = DEFAULT_MAX_EXCEPTION_RATE
) -> DataFrame:
    """Validate each day's delivery and let readers see it only if its exception rate is acceptable."""
    warehouse, run_id, _ = current_run(spark, location)
    return load_deliveries(warehouse, run_id, max_exception_rate)


def load_constrained_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Write a model that meets every declared constraint, rejected rows apart; return its fact."""
    warehouse = warehouse_for(spark, location)
    run_id = load_constrained(read_feed(spark, location), warehouse)
    return warehouse.read_table(run_id, "fact_transaction", schemas.FACT_TRANSACTION)


def build_dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the gap-free reporting calendar."""
    return _built_table(spark, location, "dim_date")


def build_dim_account(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the account dimension with dense surrogate keys."""
    return _built_table(spark, location, "dim_account")


def build_dim_merchant(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the merchant dimension with dense surrogate keys."""
    return _built_table(spark, location, "dim_merchant")


def build_fact_transaction(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the transaction fact (with the tables it is built from)."""
    return _built_table(spark, location, "fact_transaction")


def build_star_model(spark: SparkSession, location: str) -> DataFrame:
    """Build and publish the five model tables; return each table's row count."""
    warehouse = warehouse_for(spark, location)
    inputs = feed_fingerprint(spark, location)
    result = nightly.build_star_model(read_feed(spark, location), warehouse, inputs=inputs)
    rows = [(name, int(result.row_counts[name])) for name in nightly.BUILD_STEPS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _summary_frame(spark: SparkSession, summary: tuple) -> DataFrame:
    from starmart.operators.quality import SUMMARY_SCHEMA

    return spark.createDataFrame([summary], SUMMARY_SCHEMA)


def add_new_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Bring the published model up to date from the feed rows it does not hold yet; report what changed.

    Accounts and merchants stay as they are in the model.
    """
    warehouse = warehouse_for(spark, location)
    run_id = warehouse.latest_published() or current_run(spark, location)[1]
    inputs = feed_fingerprint(spark, location)
    _, changes = incremental.add_deliveries(warehouse, run_id, read_table(spark, location, "txn_feed"), inputs=inputs)
    return incremental.change_report(warehouse, changes)


def incremental_model_refresh(spark: SparkSession, location: str, since: dt.datetime = DEFAULT_REFRESH_SINCE) -> DataFrame:
    """Build and validate the model of all deliveries before ``since``, add the later ones to it, and report what changed.

    Shows what a refresh from new deliveries does to each table. Readers keep the published model.
    """
    warehouse = warehouse_for(spark, location)
    feed = read_feed(spark, location)
    earlier = replace(feed, transactions=feed.transactions.where(F.col("loaded_at") < F.lit(since)))
    run_id = nightly.build_star_model(earlier, warehouse, publish=False).run_id
    nightly.validate_star_model(warehouse, run_id)
    _, changes = incremental.add_deliveries(warehouse, run_id, feed.transactions, publish=False)
    return incremental.change_report(warehouse, changes)


def validate_star_model(spark: SparkSession, location: str) -> DataFrame:
    """Validate the published model, replace its dq_exceptions and return the run summary."""
    warehouse, run_id, _ = current_run(spark, location)
    result = nightly.validate_star_model(warehouse, run_id)
    return _summary_frame(spark, result.summary())


def validate_append_history(
    spark: SparkSession, location: str, detected_at: dt.datetime | None = None
) -> DataFrame:
    """Validate and add this run's exceptions to the kept history; summarise the history."""
    warehouse, run_id, _ = current_run(spark, location)
    nightly.validate_star_model(warehouse, run_id, detected_at=detected_at, keep_history=True)
    return views.dq_rollup_history(warehouse.read_history())


def nightly_refresh(spark: SparkSession, location: str, max_exception_rate: float | None = None) -> DataFrame:
    """Rebuild, validate and publish; report the summary and the threshold gate."""
    warehouse = warehouse_for(spark, location)
    inputs = feed_fingerprint(spark, location)
    result = nightly.nightly_refresh(
        read_feed(spark, location), warehouse, max_exception_rate=max_exception_rate, inputs=inputs
    )
    return spark.createDataFrame(
        [result.summary()],
        "total_fact_rows bigint, total_exceptions bigint, exception_rate double, passed boolean, gate_ok boolean",
    )


def refresh_restart_after_stop(spark: SparkSession, location: str, stop_after: str = "dim_account") -> DataFrame:
    """Stop a refresh after one table, resume it under the same run id, and report each table.

    Returns one row per table of the run: its rows, whether the first
    attempt wrote it, and whether the resumed run is the published one.
    """
    warehouse = warehouse_for(spark, location)
    feed = read_feed(spark, location)
    inputs = feed_fingerprint(spark, location)
    run_id = nightly.new_run_id()
    first: list[str] = []
    try:
        nightly.nightly_refresh(feed, warehouse, run_id=run_id, stop_after=stop_after, inputs=inputs)
    except nightly.RefreshStopped:
        first = list(warehouse.steps(run_id))
    nightly.nightly_refresh(feed, warehouse, run_id=run_id, inputs=inputs)
    published = warehouse.latest_published() == run_id
    steps = warehouse.steps(run_id)
    rows = [
        (name, int(steps[name][0]), name in first, published)
        for name in (*nightly.BUILD_STEPS, "dq_exceptions")
    ]
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, written_before_stop boolean, published boolean"
    )


def collect_exceptions(spark: SparkSession, location: str) -> DataFrame:
    """Validate the published model and return the dq_exceptions it wrote."""
    warehouse, run_id, _ = current_run(spark, location)
    nightly.validate_star_model(warehouse, run_id)
    return warehouse.read_exceptions(run_id)


def _rule_hits(spark: SparkSession, location: str, rule_name: str) -> DataFrame:
    return current_exceptions(spark, location).where(F.col("rule") == rule_name).select("transaction_id")


def orphan_merchant(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows whose merchant did not resolve."""
    return _rule_hits(spark, location, "orphan_merchant")


def orphan_account(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows whose account did not resolve."""
    return _rule_hits(spark, location, "orphan_account")


def missing_or_out_of_range_date(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows with no usable date or a date outside the calendar."""
    return _rule_hits(spark, location, "missing_or_out_of_range_date")


def negative_non_refund(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows with a negative amount not flagged as a refund."""
    return _rule_hits(spark, location, "negative_non_refund")


def validation_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summary of the published model's validation: totals, rate, hits per rule, passed."""
    from starmart.operators.quality import validation_summary as summarise

    return summarise(current_model(spark, location))


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Violations of the declared warehouse constraints on the published model."""
    return _check_constraints(current_model(spark, location))


def custom_rule_repeated_transaction(spark: SparkSession, location: str) -> DataFrame:
    """Exceptions of the standard rules plus a rule for transactions in several fact rows."""
    model = current_model(spark, location)
    rules = (*STANDARD_RULES, repeated_transaction_rule())
    return _collect_exceptions(model, nightly.utc_now(), rules)


def exception_detail(spark: SparkSession, location: str) -> DataFrame:
    """Each recorded exception beside the fact rows of its transaction."""
    return views.exception_detail(current_model(spark, location), current_exceptions(spark, location))


def dq_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Exception rows per rule and severity."""
    return views.dq_rollup(current_exceptions(spark, location))


def register_reporting_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the model tables and reporting views by name; return each name's row count."""
    warehouse, _, _ = current_run(spark, location, validated=True)
    return _register_views(spark, warehouse)


# --- the past ------------------------------------------------------------------------

def revenue_as_known_at_month_end(spark: SparkSession, location: str) -> DataFrame:
    """The monthly revenue report as it stood at each past month end."""
    return as_of.revenue_as_known_at_month_end(_feed_txns(spark, location))


def backfill_validation_history(spark: SparkSession, location: str) -> DataFrame:
    """The exceptions per rule that monthly validations would have found since the feed began."""
    feed = _feed(spark, location)
    return as_of.validation_history(feed.transactions, feed.accounts, feed.merchants)


# --- reports on the published model ------------------------------------------------

def transaction_detail(spark: SparkSession, location: str) -> DataFrame:
    """Every fact row with its calendar, account and merchant attributes."""
    return _transaction_detail(current_model(spark, location))


def daily_spend(spark: SparkSession, location: str) -> DataFrame:
    """Daily net spend by region and category over fully resolved rows."""
    return views.daily_spend(current_model(spark, location))


def monthly_kpi(spark: SparkSession, location: str) -> DataFrame:
    """Monthly KPIs over rows with a calendar date."""
    return views.monthly_kpi(current_model(spark, location))


def measures_total(spark: SparkSession, location: str) -> DataFrame:
    """Grand totals of all measures."""
    return measures.evaluate_measures(current_model(spark, location))


def measures_by_region_category(spark: SparkSession, location: str) -> DataFrame:
    """All measures per account region and merchant category."""
    return measures.evaluate_measures(current_model(spark, location), by=("region", "category"))


def measures_at_every_level(spark: SparkSession, location: str) -> DataFrame:
    """All measures by year, region, segment and category, with every subtotal and the grand total."""
    return measures.measures_at_every_level(current_model(spark, location), ("year", "region", "segment", "category"))


def drill_through_lookup(
    spark: SparkSession, location: str, account_id: str = "AC0000000002", merchant_id: int = 2, date_key: int = 20230615
) -> DataFrame:
    """The transactions of one account, of one merchant and of one day, read from files laid out for it."""
    warehouse, run_id, _ = current_run(spark, location)
    return lookup_transactions(warehouse, run_id, account_id, merchant_id, date_key)


def measures_by_segment_for_year(spark: SparkSession, location: str, year: int = DEFAULT_SEGMENT_YEAR) -> DataFrame:
    """Core measures per account segment for one calendar year."""
    return measures.evaluate_measures(
        current_model(spark, location),
        by=("segment",),
        measures=measures.CORE_MEASURES,
        where=F.col("year") == F.lit(year),
        where_columns=("year",),
    )


def measures_by_month_category(spark: SparkSession, location: str) -> DataFrame:
    """Core measures per calendar month and merchant category."""
    return measures.evaluate_measures(
        current_model(spark, location), by=("year", "month", "category"), measures=measures.CORE_MEASURES
    )


def all_measures_by_segment_month(spark: SparkSession, location: str) -> DataFrame:
    """All twelve measures, time comparisons included, over a dense grid of months and segments."""
    return measures.evaluate_measures(
        current_model(spark, location),
        by=("year", "month", "segment"),
        measures=measures.ALL_MEASURES + measures.TIME_MEASURES,
    )


def exception_measures_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Data-quality measures per merchant category."""
    return measures.evaluate_measures(
        current_model(spark, location),
        by=("category",),
        measures=("total_transactions", *measures.QUALITY_MEASURES),
    )


def exception_measures_by_rule(spark: SparkSession, location: str) -> DataFrame:
    """Exception count, rate and score per rule."""
    return reports.exception_measures_by_rule(current_model(spark, location))


def net_revenue_ytd_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Year-to-date net revenue for every calendar month."""
    tc = time_intelligence.time_comparisons(current_model(spark, location), "month")
    return tc.select("year", "month", "net_revenue", "net_revenue_ytd")


def net_revenue_ly_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Net revenue of the same month a year earlier, for every calendar month."""
    tc = time_intelligence.time_comparisons(current_model(spark, location), "month")
    return tc.select("year", "month", "net_revenue", "net_revenue_ly")


def net_revenue_mom_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Month-over-month change in net revenue, for every calendar month."""
    tc = time_intelligence.time_comparisons(current_model(spark, location), "month")
    return tc.select("year", "month", "net_revenue", "net_revenue_prev", "net_revenue_mom_pct")


def time_intelligence_by_region_month(spark: SparkSession, location: str) -> DataFrame:
    """YTD, last-year and month-over-month net revenue per region over a dense month grid."""
    tc = time_intelligence.time_comparisons(current_model(spark, location), "month", by=("region",))
    return tc.select(
        "year", "month", "region", "net_revenue", "net_revenue_ytd", "net_revenue_ly", "net_revenue_mom_pct"
    )


def net_revenue_ytd_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Daily running year-to-date net revenue."""
    return time_intelligence.ytd_by_day(current_model(spark, location))


def time_intelligence_by_quarter(spark: SparkSession, location: str) -> DataFrame:
    """Quarterly net revenue with year-to-date and same quarter last year."""
    tc = time_intelligence.time_comparisons(current_model(spark, location), "quarter")
    return tc.select("year", "quarter", "net_revenue", "net_revenue_ytd", "net_revenue_ly")


def net_revenue_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """The three net revenue totals and the rows each leaves out."""
    return reports.net_revenue_reconciliation(current_model(spark, location))


def exception_impact_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Volume and net revenue on rows breaking a rule, per month."""
    return reports.exception_impact_by_month(current_model(spark, location))


def executive_summary_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly KPIs with year-to-date and month-over-month for every calendar month."""
    return reports.executive_summary_monthly(current_model(spark, location))


def spend_by_region_segment_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly spend cube by region and segment."""
    return reports.spend_by_region_segment_month(current_model(spark, location))


def refund_summary_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Refund volume and rate per merchant category."""
    return reports.refund_summary_by_category(current_model(spark, location))


def weekend_vs_weekday_spend(spark: SparkSession, location: str) -> DataFrame:
    """Weekend against weekday activity per year."""
    return reports.weekend_vs_weekday_spend(current_model(spark, location))


def cohort_spend_by_opening_year(spark: SparkSession, location: str) -> DataFrame:
    """Net spend and active accounts per opening-year cohort and transaction year."""
    return reports.cohort_spend_by_opening_year(current_model(spark, location))


def ticket_amount_quantiles_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Approximate ticket amount quantiles per merchant category."""
    return approx.ticket_amount_quantiles_by_category(current_model(spark, location))


# --- incremental loads and generated feeds ---------------------------------------------

INCREMENTAL_FACT = (
    "transaction_id string, account_id string, merchant_id bigint, loaded_at timestamp, txn_day date, "
    "date_key int, amount decimal(18,2), is_refund boolean, signed_amount decimal(18,2)"
)


def incremental_fact_upsert(spark: SparkSession, location: str, batch_months: int = 6) -> DataFrame:
    """Merge the feed into a stored transaction table in load-time batches; return the table.

    Each call goes on from the greatest ``loaded_at`` merged before, that time
    included, so new deliveries and batches missed by a stopped call are
    merged whatever batch width is used. Merging a record again changes
    nothing. A batch covers ``batch_months`` calendar months of ``loaded_at``.
    """
    from starmart.functions.amounts import is_refund_flag, signed_amount
    from starmart.functions.dates import date_key, parse_iso_date
    from starmart.plans.upsert import VersionedUpsertTable, loaded_between

    feed = read_table(spark, location, "txn_feed")
    schema = spark.createDataFrame([], INCREMENTAL_FACT).schema
    table = VersionedUpsertTable(warehouse_for(spark, location), "latest_transactions", schema)
    done = table.merged_until()
    todo = feed if done is None else feed.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(done)))
    months = F.sequence(F.date_trunc("month", F.min("loaded_at")), F.max("loaded_at"), F.make_ym_interval(months=F.lit(batch_months)))
    cuts = todo.agg(F.transform(months, F.unix_micros).alias("cuts")).first()["cuts"]
    day = parse_iso_date("txn_date")
    first_id = max(table.committed(), default=0) + 1
    for i, start in enumerate(cuts or []):
        end = cuts[i + 1] if i + 1 < len(cuts) else None
        batch = loaded_between(todo, start, end).select(
            "transaction_id", "account_id", "merchant_id", "loaded_at",
            day.alias("txn_day"), date_key(day).alias("date_key"), "amount",
            is_refund_flag("is_refund").alias("is_refund"),
            signed_amount("amount", "is_refund").alias("signed_amount"),
        )
        table.merge(batch, first_id + i)
    return table.read()


def inject_feed_defects(spark: SparkSession, location: str, rate: float = 0.02, seed: int = 7) -> DataFrame:
    """The feed with about ``rate`` of its rows given one defect each."""
    from starmart.sources.synthetic import inject_defects

    return inject_defects(_feed_txns(spark, location), rate, seed)


# --- streams over a landing folder -----------------------------------------------------

# Each job reads everything that has landed since it last ran, in batches of at most
# ``max_files`` files, and goes on from its checkpoint into the same stored table.

def _stream_target(spark: SparkSession, location: str, name: str, landing: str):
    from starmart.streaming.feed_stream import StreamTarget

    return StreamTarget.of(warehouse_for(spark, location), name, landing)


def stream_feed_to_fact(
    spark: SparkSession, location: str, landing: str, max_files: int | None = None
) -> DataFrame:
    """Append every record landed in ``landing`` to a stored fact; masters come from ``location``."""
    from starmart.streaming import feed_stream

    feed = read_feed(spark, location)
    target = _stream_target(spark, location, "fact", landing)
    return feed_stream.stream_fact_load(spark, landing, feed.accounts, feed.merchants, target, max_files)


def stream_dedupe_upsert(
    spark: SparkSession, location: str, landing: str, max_files: int | None = None
) -> DataFrame:
    """Keep the latest version of each landed transaction in a stored table."""
    from starmart.streaming import feed_stream

    target = _stream_target(spark, location, "latest", landing)
    return feed_stream.stream_latest_versions(spark, landing, target, max_files)


def stream_exceptions(
    spark: SparkSession,
    location: str,
    landing: str,
    years: tuple[int, int] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Store the rule hits of every landed record as it arrives.

    The calendar spans ``years``, or else the years that dominate the feed in ``location``.
    """
    from starmart.streaming import feed_stream

    feed = read_feed(spark, location)
    name = "exceptions" if years is None else f"exceptions-{years[0]}-{years[1]}"
    target = _stream_target(spark, location, name, landing)
    calendar = years or dominant_year_bounds(feed.transactions)
    return feed_stream.stream_exceptions_load(
        spark, landing, feed.accounts, feed.merchants, target, calendar, max_files
    )


def stream_daily_spend(
    spark: SparkSession, location: str, landing: str, max_files: int | None = None
) -> DataFrame:
    """Keep running daily totals of the landed records stored."""
    from starmart.streaming import feed_stream

    target = _stream_target(spark, location, "daily", landing)
    return feed_stream.stream_daily_spend(spark, landing, target, max_files)


def stream_daily_spend_with_watermark(
    spark: SparkSession, location: str, landing: str, lateness: str = "7 days", max_files: int | None = None
) -> DataFrame:
    """Store each day's totals once the day is final; records later than ``lateness`` are dropped."""
    from starmart.streaming import feed_stream

    target = _stream_target(spark, location, f"daily-final-{lateness.replace(' ', '-')}", landing)
    return feed_stream.stream_daily_spend_finalised(spark, landing, target, lateness, max_files)


def correction_impact_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Corrected re-deliveries per transaction month and how far they moved net revenue."""
    return feed_checks.correction_impact_by_month(_feed_txns(spark, location))


def time_intelligence_by_category_month(spark: SparkSession, location: str) -> DataFrame:
    """YTD, last-year and month-over-month net revenue per merchant category over a dense month grid."""
    tc = time_intelligence.time_comparisons(current_model(spark, location), "month", by=("category",))
    return tc.select(
        "year", "month", "category", "net_revenue", "net_revenue_ytd", "net_revenue_ly", "net_revenue_mom_pct"
    )


def exception_trend_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Exception rows per rule and transaction month of the published model."""
    return reports.exception_trend_by_month(current_model(spark, location))


def trace_exceptions_to_feed(spark: SparkSession, location: str) -> DataFrame:
    """Each exception of the published model beside the delivered record that caused it."""
    warehouse, run_id, _ = current_run(spark, location)
    return traces.exceptions_with_records(warehouse, run_id)


def quarterly_report_from_summaries(spark: SparkSession, location: str) -> DataFrame:
    """Quarterly figures per category, distinct accounts and median amounts included, from monthly summaries alone."""
    warehouse, run_id, _ = current_run(spark, location)
    quarter = F.ceil(F.col("month") / 3).cast("int").alias("quarter")
    return summaries.report_from_summaries(summaries.stored_summaries(warehouse, run_id), ["year", quarter, "category"]).select(
        "year", "quarter", "category", "total_transactions", "net_revenue", "active_accounts", "median_amount"
    )


def revenue_overstatement_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Reported net revenue per month, split into latest, superseded, re-sent and multiplied amounts."""
    feed = _feed(spark, location)
    return overstatement.revenue_overstatement_by_month(feed.transactions, feed.accounts, feed.merchants)


def repair_feed_records(spark: SparkSession, location: str) -> DataFrame:
    """Store the feed with repaired account ids and dates, and a log of all repairs; return the repaired feed.

    Its feed columns can be given to ``build_star_model`` in place of the delivered ones.
    """
    feed, warehouse, run_id = _feed(spark, location), warehouse_for(spark, location), new_run_id()
    repaired = repairs.repair_feed_records(feed.transactions, feed.accounts)
    warehouse.write_table(repaired, run_id, "repaired_feed")
    stored = warehouse.read_table(run_id, "repaired_feed", repaired.schema)
    warehouse.write_table(repairs.repair_log(stored), run_id, "repair_log")
    return stored.drop("given_account_id", "given_txn_date")


def stream_repeated_transactions(spark: SparkSession, location: str, landing: str, max_files: int | None = None) -> DataFrame:
    """Store every landed delivery of a transaction that arrives more than once, however far apart."""
    from starmart.streaming import repeats

    return repeats.stream_repeats_load(spark, landing, _stream_target(spark, location, "repeated-deliveries", landing), max_files)

"""The nightly jobs: build the star model, validate it, refresh both, resume after a stop.

The build writes five tables in dependency order. The staging copy is
written first and the calendar and fact are built from it, and the fact is
built from the stored dimensions, so every table of a run agrees with the
others even when the run is stopped and resumed. Each finished table is
marked; a resumed run skips marked tables and rewrites the rest.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.model import StarModel
from starmart.operators.dimensions import (
    DEFAULT_MIN_SHARE,
    build_dim_account,
    build_dim_date,
    build_dim_merchant,
    dominant_year_bounds,
    dominant_years,
    year_counts,
)
from starmart.operators.facts import build_fact
from starmart.operators.keys import deal_for_sorting, spread
from starmart.operators.quality import STANDARD_RULES, Rule, checked_fact, collect_exceptions, summary_row
from starmart.sources.feed import Feed, feed_fingerprint, read_feed
from starmart.sources.warehouse import EXCEPTIONS, PUBLISHED, Warehouse, new_run_id, warehouse_for

BUILD_STEPS = ("stg_transactions", "dim_date", "dim_account", "dim_merchant", "fact_transaction")
# Steps grouped so that each depends only on earlier groups.
BUILD_STAGES = (("stg_transactions", "dim_account", "dim_merchant"), ("dim_date", "fact_transaction"))
DEPENDS_ON = {
    "stg_transactions": (),
    "dim_date": (),
    "dim_account": (),
    "dim_merchant": (),
    "fact_transaction": ("stg_transactions", "dim_account", "dim_merchant"),
}


class RefreshStopped(RuntimeError):
    """Raised when a build is told to stop after a given step."""


@dataclass
class BuildResult:
    run_id: str
    row_counts: dict[str, int] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)


def _with_dependencies(steps: Sequence[str]) -> list[str]:
    wanted: set[str] = set()

    def add(step: str) -> None:
        if step not in wanted:
            wanted.add(step)
            for dep in DEPENDS_ON[step]:
                add(dep)

    for s in steps:
        add(s)
    return [s for s in BUILD_STEPS if s in wanted]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def build_star_model(
    feed: Feed,
    warehouse: Warehouse,
    run_id: str | None = None,
    steps: Sequence[str] = BUILD_STEPS,
    min_share: float = DEFAULT_MIN_SHARE,
    bounds: tuple[int, int] | None = None,
    stop_after: str | None = None,
    publish: bool = True,
    inputs: str | None = None,
) -> BuildResult:
    """Build the model tables of a run, skipping tables the run already finished.

    ``steps`` limits the build to some tables (their inputs are built too).
    ``bounds`` fixes the calendar years instead of deriving them from the
    feed. ``stop_after`` stops the run after a step, as a crash would.
    The run is published only when all five tables are present; ``inputs``
    (a fingerprint of the feed files) is recorded with the publication.
    """
    done = warehouse.steps(run_id) if run_id else {}
    run_id = run_id or new_run_id()
    result = BuildResult(run_id, {k: v[0] for k, v in done.items() if k in BUILD_STEPS})

    lock = threading.Lock()

    def finish(step: str, rows: int, detail: dict | None = None) -> None:
        warehouse.mark(run_id, step, rows, detail)
        with lock:
            done[step] = (rows, detail or {})
            result.row_counts[step] = rows
            result.written.append(step)
        if stop_after == step:
            raise RefreshStopped(f"stopped after {step}")

    def stored(name: str) -> DataFrame:
        return warehouse.read_table(run_id, name, schemas.MODEL_TABLES[name])

    def run_step(step: str) -> None:
        if step == "stg_transactions":
            staged = spread(schemas.conform(feed.transactions, schemas.STG_TRANSACTIONS))
            written = warehouse.write_measured(staged, run_id, step, until=F.max(F.unix_micros("loaded_at")))
            finish(step, written["rows"], {"until": written.get("until")})
        elif step == "dim_date":
            dated = stored("stg_transactions") if "stg_transactions" in done else feed.transactions
            counts = None if bounds else year_counts(dated)
            years = bounds or dominant_years(counts, min_share)
            dim = build_dim_date(warehouse.spark, years)
            rows = warehouse.write_table(dim.coalesce(1) if years else dim, run_id, step)
            finish(step, rows, {"bounds": list(years) if years else None, "year_counts": counts, "min_share": min_share})
        elif step == "dim_account":
            dim, _ = build_dim_account(feed.accounts)
            finish(step, warehouse.write_table(dim, run_id, step))
        elif step == "dim_merchant":
            dim, _ = build_dim_merchant(feed.merchants)
            finish(step, warehouse.write_table(dim, run_id, step))
        elif step == "fact_transaction":
            staged = stored("stg_transactions")
            fact = build_fact(
                staged,
                stored("dim_account"),
                stored("dim_merchant"),
                done["dim_account"][0],
                done["dim_merchant"][0],
            )
            fact = deal_for_sorting(fact, staged, done["stg_transactions"][0])
            finish(step, warehouse.write_table(fact, run_id, step, sort_within=["date_key"]))

    # Steps of one stage are independent, so they run as concurrent Spark jobs:
    # small dimension builds then share the cluster with the large staging
    # write instead of waiting for it.
    wanted = _with_dependencies(steps)
    for stage in BUILD_STAGES:
        todo = [s for s in stage if s in wanted and s not in done]
        if len(todo) == 1:
            run_step(todo[0])
        elif todo:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                futures = [pool.submit(run_step, s) for s in todo]
            failures = [f.exception() for f in futures if f.exception() is not None]
            if failures:
                raise failures[0]
    if publish and all(s in done for s in BUILD_STEPS) and PUBLISHED not in done:
        warehouse.publish(run_id, done["fact_transaction"][0], inputs)
    return result


@dataclass
class ValidationResult:
    run_id: str
    detected_at: dt.datetime
    total_fact_rows: int
    by_rule: dict[str, int]

    def summary(self) -> tuple[int, int, float, dict[str, int], bool]:
        return summary_row(self.total_fact_rows, self.by_rule)


def validate_star_model(
    warehouse: Warehouse,
    run_id: str,
    rules: Sequence[Rule] = STANDARD_RULES,
    detected_at: dt.datetime | None = None,
    keep_history: bool = False,
) -> ValidationResult:
    """Check the stored model of a run and write its exceptions.

    The fact is read once: fact rows and the hits of each predicate rule are
    counted as observed metrics of the same scan that writes the exceptions.
    Each validation writes a part of its own and readers move to it when it
    is complete, so a failed or running validation disturbs nobody.
    With ``keep_history`` its rows stay in ``dq_exceptions`` as history when
    later validations follow, except one of the same run time.
    """
    detected_at = detected_at or utc_now()
    model = warehouse.read_model(run_id)
    obs = Observation(f"validate-{run_id}")
    predicate_rules = [r for r in rules if r.predicate is not None]
    checked = checked_fact(model).observe(
        obs,
        F.count(F.lit(1)).alias("_fact_rows"),
        *[F.count_if(r.predicate()).alias(f"_r{i}") for i, r in enumerate(predicate_rules)],
    )
    exceptions = collect_exceptions(model, detected_at, rules, checked=checked, dated=True)
    part = new_run_id()
    warehouse.write_table(exceptions, part, EXCEPTIONS)
    metrics = obs.get
    by_rule = {r.name: 0 for r in rules}
    for i, r in enumerate(predicate_rules):
        by_rule[r.name] = int(metrics.get(f"_r{i}", 0))
    table_rules = [r.name for r in rules if r.table_fn is not None]
    if table_rules:
        stored = warehouse.read_table(part, EXCEPTIONS, schemas.DQ_EXCEPTIONS)
        for row in stored.where(F.col("rule").isin(table_rules)).groupBy("rule").count().collect():
            by_rule[row["rule"]] = int(row["count"])
    total = sum(by_rule.values())
    warehouse.mark_validation(run_id, total, detected_at, [part], keep_history)
    if PUBLISHED in warehouse.steps(run_id):
        warehouse.show(run_id)
    return ValidationResult(run_id, detected_at, int(metrics.get("_fact_rows", 0)), by_rule)


@dataclass
class RefreshResult:
    build: BuildResult
    validation: ValidationResult
    max_exception_rate: float | None

    def summary(self) -> tuple[int, int, float, bool, bool]:
        fact_rows, total, rate, _, passed = self.validation.summary()
        gate_ok = self.max_exception_rate is None or rate <= self.max_exception_rate
        return fact_rows, total, rate, passed, gate_ok


def nightly_refresh(
    feed: Feed,
    warehouse: Warehouse,
    run_id: str | None = None,
    max_exception_rate: float | None = None,
    detected_at: dt.datetime | None = None,
    min_share: float = DEFAULT_MIN_SHARE,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_after: str | None = None,
    inputs: str | None = None,
) -> RefreshResult:
    """Rebuild the model, validate what was written, then publish the run.

    Publishing comes last, so readers see the new model and its exceptions
    together or not at all. Calling again with the run id of a stopped run
    resumes it. The gate only reports; the tables are written regardless.
    """
    build = build_star_model(
        feed, warehouse, run_id=run_id, min_share=min_share, stop_after=stop_after, publish=False
    )
    steps = warehouse.steps(build.run_id)
    if "dq_exceptions" in steps and detected_at is None:
        detected_at = dt.datetime.fromisoformat(steps["dq_exceptions"][1]["detected_at"])
    validation = validate_star_model(warehouse, build.run_id, rules, detected_at)
    if stop_after == "dq_exceptions":
        raise RefreshStopped("stopped after dq_exceptions")
    if PUBLISHED not in steps:
        warehouse.publish(build.run_id, build.row_counts.get("fact_transaction", 0), inputs)
    return RefreshResult(build, validation, max_exception_rate)


def current_run(
    spark: SparkSession, location: str, validated: bool = False
) -> tuple[Warehouse, str, dict[str, tuple[int, dict]]]:
    """The latest published run of the feed as it is now, and its steps.

    When the feed files changed since the last publication, or nothing was
    published yet, a nightly refresh runs first. With ``validated`` the run
    is also validated when it has no exceptions table yet.
    """
    warehouse = warehouse_for(spark, location)
    inputs = feed_fingerprint(spark, location)
    run_id, steps = warehouse.latest_published_steps(inputs)
    if run_id is None:
        run_id = nightly_refresh(read_feed(spark, location), warehouse, inputs=inputs).build.run_id
        steps = warehouse.steps(run_id)
    elif not steps:
        steps = warehouse.steps(run_id)
    elif validated and "dq_exceptions" not in steps:
        steps = warehouse.steps(run_id)
        if "dq_exceptions" not in steps:
            validate_star_model(warehouse, run_id)
            steps = warehouse.steps(run_id)
    return warehouse, run_id, steps


def current_model(spark: SparkSession, location: str) -> StarModel:
    """The published model for a feed location (built on first use)."""
    warehouse, run_id, steps = current_run(spark, location)
    return warehouse.read_model(run_id, steps)


def current_exceptions(spark: SparkSession, location: str) -> DataFrame:
    """The exceptions table of the published model (validated on first use)."""
    warehouse, run_id, _ = current_run(spark, location, validated=True)
    return warehouse.read_exceptions(run_id)


def model_from_feed(
    feed: Feed, min_share: float = DEFAULT_MIN_SHARE, bounds: tuple[int, int] | None = None
) -> StarModel:
    """The star model of a feed as lazy DataFrames, without writing anything.

    For ad-hoc analysis and tests; scheduled jobs use the stored model. The
    dimensions are checkpointed while their keys are numbered, so the model
    stays consistent however often it is evaluated.
    """
    years = bounds or dominant_year_bounds(feed.transactions, min_share)
    spark = feed.transactions.sparkSession
    dim_date = build_dim_date(spark, years)
    dim_account, account_rows = build_dim_account(feed.accounts)
    dim_merchant, merchant_rows = build_dim_merchant(feed.merchants)
    fact = build_fact(feed.transactions, dim_account, dim_merchant, account_rows, merchant_rows)
    date_rows = 0 if years is None else (dt.date(years[1], 12, 31) - dt.date(years[0], 1, 1)).days + 1
    return StarModel(
        dim_date=dim_date,
        dim_account=dim_account,
        dim_merchant=dim_merchant,
        fact_transaction=fact,
        calendar=years,
        date_rows=date_rows,
        account_rows=account_rows,
        merchant_rows=merchant_rows,
        stg_transactions=schemas.conform(feed.transactions, schemas.STG_TRANSACTIONS),
    )

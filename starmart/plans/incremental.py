"""Bring a stored model up to date from new deliveries alone.

A run that adds deliveries shares every stored part of the run before it. It
writes only the new feed rows, their fact rows and what changes elsewhere:

- The calendar follows the whole feed. The rows per year are kept with it, so
  only the new rows are counted.
- Exceptions found earlier stay as they are, except in years that enter or leave
  the calendar: facts of these years, and of no others, are read and checked again.

The masters and their keys stay. The result equals a full build over all
deliveries, and applying deliveries that are already stored changes nothing.
Each refresh adds a part to the large tables, so run a full build now and then.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.dimensions import build_dim_date, dominant_years, year_counts
from starmart.operators.facts import build_fact
from starmart.operators.keys import deal_for_sorting, spread
from starmart.operators.quality import STANDARD_RULES, Rule, collect_exceptions
from starmart.plans.upsert import loaded_between
from starmart.sources.warehouse import EXCEPTIONS, Warehouse, new_run_id

CHANGES = "table_name string, rows_before long, rows_added long, rows_removed long, rows_after long"


@dataclass(frozen=True)
class Change:
    """How many rows of a table were added and removed, equal rows cancelling out."""

    before: int
    added: int = 0
    removed: int = 0

    @property
    def after(self) -> int:
        return self.before + self.added - self.removed


def _years(bounds: Sequence[int] | None) -> set[int]:
    return set(range(bounds[0], bounds[1] + 1)) if bounds else set()


def _in_years(years: set[int]) -> Column:
    """Whether ``date_key`` lies in one of the years, as ranges that file statistics can rule out."""
    found = F.lit(False)
    for year in sorted(years):
        found = found | F.col("date_key").between(year * 10_000, year * 10_000 + 9_999)
    return F.coalesce(found, F.lit(False))


def _net_change(dropped: DataFrame, added: DataFrame) -> tuple[int, int]:
    """Rows added and removed as multisets, run times aside."""
    columns = ["transaction_id", "rule", "severity"]
    both = dropped.select(*columns, F.lit(-1).alias("n")).union(added.select(*columns, F.lit(1)))
    net = both.groupBy(*columns).agg(F.sum("n").alias("n"))
    row = net.agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


def add_deliveries(
    warehouse: Warehouse,
    run_id: str,
    transactions: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    detected_at: dt.datetime | None = None,
    publish: bool = True,
    inputs: str | None = None,
) -> tuple[str, dict[str, Change]]:
    """Add the rows of ``transactions`` that were loaded after those a validated run holds.

    Returns the new run and what changed in each table. Without new rows the
    run stays the current one. Rules must be predicates: a rule that compares
    rows needs a full validation.
    """
    if any(rule.predicate is None for rule in rules):
        raise ValueError("rules given as table functions need a full validation")
    steps = warehouse.steps(run_id)
    model = warehouse.read_model(run_id, steps)
    changes = {name: Change(rows) for name, (rows, _) in steps.items() if name in {*schemas.MODEL_TABLES, EXCEPTIONS}}
    until = steps["stg_transactions"][1]["until"]
    new = new_run_id()

    fresh = loaded_between(schemas.conform(transactions, schemas.STG_TRANSACTIONS), None if until is None else until + 1, None)
    staged = warehouse.write_measured(spread(fresh), new, "stg_transactions", until=F.max(F.unix_micros("loaded_at")))
    if not staged["rows"]:
        return run_id, changes
    fresh = warehouse.read_table(new, "stg_transactions", schemas.STG_TRANSACTIONS)
    fact = build_fact(fresh, model.dim_account, model.dim_merchant, model.account_rows, model.merchant_rows)
    fact = deal_for_sorting(fact, fresh, staged["rows"])
    fact_rows = warehouse.write_table(fact, new, "fact_transaction", sort_within=["date_key"])
    fact = warehouse.read_table(new, "fact_transaction", schemas.FACT_TRANSACTION)

    calendar = steps["dim_date"][1]
    counts, years = calendar["year_counts"], calendar["bounds"]
    if counts is not None:  # else the years are fixed
        counts = Counter({int(year): n for year, n in counts.items()}) + Counter(year_counts(fresh))
        years = dominant_years(counts, calendar["min_share"])
    moved = _years(years) ^ _years(calendar["bounds"])
    parts = {name: detail.get("parts", [run_id]) for name, (_, detail) in steps.items()}
    dim_date = model.dim_date
    if moved:
        days = warehouse.write_table(build_dim_date(warehouse.spark, years).coalesce(1), new, "dim_date")
        dim_date, parts["dim_date"] = warehouse.read_table(new, "dim_date", schemas.DIM_DATE), [new]
        entered = dim_date.where(F.col("year").isin(*moved)).count()
        changes["dim_date"] = Change(changes["dim_date"].before, entered, changes["dim_date"].before + entered - days)

    detected_at = detected_at or dt.datetime.now(dt.timezone.utc)
    recheck = fact.union(model.fact_transaction.where(_in_years(moved))) if moved else fact
    hits = collect_exceptions(replace(model, dim_date=dim_date, fact_transaction=recheck), detected_at, rules, dated=True)
    warehouse.write_table(hits, new, EXCEPTIONS)
    held = warehouse.read_table(run_id, EXCEPTIONS, schemas.DATED_EXCEPTIONS, parts[EXCEPTIONS])
    hits = warehouse.read_table(new, EXCEPTIONS, schemas.DATED_EXCEPTIONS)
    changes[EXCEPTIONS] = Change(changes[EXCEPTIONS].before, *_net_change(held.where(_in_years(moved)), hits))
    parts[EXCEPTIONS] = [*parts[EXCEPTIONS], new]
    if moved:
        kept = new_run_id()
        warehouse.write_table(held.where(~_in_years(moved)), kept, EXCEPTIONS)
        parts[EXCEPTIONS] = [kept, new]

    changes["stg_transactions"] = Change(changes["stg_transactions"].before, staged["rows"])
    changes["fact_transaction"] = Change(changes["fact_transaction"].before, fact_rows)
    details = {
        "stg_transactions": {"until": staged["until"]},
        "dim_date": {**calendar, "bounds": list(years) if years else None, "year_counts": counts},
    }
    for name in ("stg_transactions", "fact_transaction"):
        parts[name] = [*parts[name], new]
    for name in schemas.MODEL_TABLES:
        warehouse.mark(new, name, changes[name].after, {**details.get(name, {}), "parts": parts[name]})
    warehouse.mark_validation(new, changes[EXCEPTIONS].after, detected_at, parts[EXCEPTIONS])
    if publish:
        warehouse.publish(new, changes["fact_transaction"].after, inputs)
    return new, changes


def change_report(warehouse: Warehouse, changes: dict[str, Change]) -> DataFrame:
    """One row per table: its rows before and after, and those added and removed."""
    rows = [(name, c.before, c.added, c.removed, c.after) for name, c in changes.items()]
    return warehouse.spark.createDataFrame(rows, CHANGES)

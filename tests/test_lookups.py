"""Lookups by account, merchant or day read a small part of the stored fact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import drill_through, nightly


def _rows_read(df) -> int:
    """Rows that the scan handed on while the query ran."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("key", ["account_key", "merchant_key", "date_key"])
def test_a_lookup_reads_little_of_the_fact(spark, data_dir, key):
    warehouse, run_id, steps = nightly.current_run(spark, f"{data_dir}/sf0.1")
    stored = warehouse.read_model(run_id).fact_transaction
    fact = stored if key == "date_key" else drill_through.clustered_fact(warehouse, run_id)
    value = fact.where(F.col(key).isNotNull()).groupBy(key).count().orderBy(F.abs(F.col("count") - 100), key).first()[key]
    found = fact.where(F.col(key) == value)
    full = stored.where(F.coalesce(F.col(key), F.lit(-1)) == value)  # no statistics apply to this
    assert sorted(map(repr, found.collect())) == sorted(map(repr, full.collect()))
    share = _rows_read(found) / steps["fact_transaction"][0]
    assert share < 0.15, f"{share:.3f} of the rows read"

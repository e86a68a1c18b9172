"""Work on a large feed stays in portions that one task can hold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from starmart.operators import feed_checks
from starmart.operators.clustering import cluster_by_keys
from starmart.operators.keys import deal_for_sorting
from starmart.plans import nightly
from starmart.schemas import TXN_FEED
from starmart.sources.feed import read_feed
from starmart.sources.warehouse import warehouse_for


def test_profile_counts_each_column_on_its_own(spark):
    """Four records made up for the test."""
    rows = [("T1", "A", 1, "", None, None, None), ("T1", "a", None, None, None, True, None), ("T2", "A ", 1, "", None, False, None), ("T2",) + (None,) * 6]
    profile = feed_checks.feed_profile(spark.createDataFrame(rows, TXN_FEED))
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()  # which copies every row once per column
    assert [tuple(r) for r in profile.collect()] == [
        ("transaction_id", 4, 0, 2), ("account_id", 4, 1, 3), ("merchant_id", 4, 2, 1), ("txn_date", 4, 2, 1),
        ("amount", 4, 4, 0), ("is_refund", 4, 2, 2), ("loaded_at", 4, 4, 0),
    ]
    empty = feed_checks.feed_profile(spark.createDataFrame([], TXN_FEED)).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, 0)] * 7


def test_fact_is_sorted_in_bounded_portions(spark, data_dir, fresh_warehouse, monkeypatch):
    monkeypatch.setattr(nightly, "deal_for_sorting", partial(deal_for_sorting, at_once=500))
    location = f"{data_dir}/sf0.001"
    warehouse = warehouse_for(spark, location)
    built = nightly.build_star_model(read_feed(spark, location), warehouse, publish=False)
    rows, fact = built.row_counts["fact_transaction"], warehouse.read_model(built.run_id).fact_transaction
    in_files = [r["count"] for r in fact.groupBy(F.input_file_name()).count().collect()]
    assert sum(in_files) == rows > 2000
    assert max(in_files) < 750


def test_rows_are_placed_by_searching_the_ranges(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 7 > 0, F.col("id") % 3000).alias("a"), (F.col("id") % 11).alias("b"))
    clustered = cluster_by_keys(df, ["a", "b"], 16)
    assert "lambda" not in clustered._jdf.queryExecution().optimizedPlan().toString()  # which would compare every row with every range
    assert clustered.exceptAll(df).isEmpty() and clustered.count() == df.count()
    spans = clustered.groupBy(F.spark_partition_id()).agg((F.max("a") - F.min("a")).alias("a"), (F.max("b") - F.min("b")).alias("b"))
    assert spans.agg(F.avg("a")).first()[0] < 1500

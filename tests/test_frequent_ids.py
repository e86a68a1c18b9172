"""Joins with dimensions that are too large to broadcast, where a few ids hold most rows."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from starmart.operators.facts import join_around_frequent


@pytest.fixture
def plain_shuffles(spark):
    """Shuffle joins as they are, without small tables being broadcast or partitions merged."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_no_task_gets_the_rows_of_a_frequent_id(spark, plain_shuffles):
    """A third of the rows has one id, a sixth another, a tenth none; some ids are unknown, one is repeated."""
    n = F.col("n")
    key = F.when(n % 3 == 0, 7).when(n % 6 == 1, 8).when(n % 10 == 2, None).otherwise(n % 5000)
    rows = spark.range(0, 60_000, 1, 8).withColumnRenamed("id", "n").select("n", key.cast("long").alias("merchant_id"))
    dim = spark.range(0, 4000).select(F.col("id").alias("merchant_id"), (F.col("id") + 1).alias("merchant_key"))
    dim = dim.union(spark.createDataFrame([(8, 9000), (None, 9001)], "merchant_id long, merchant_key long"))
    got = join_around_frequent(rows, dim, "merchant_id")
    plain = rows.join(dim, "merchant_id", "left").select(got.columns)
    assert got.exceptAll(plain).count() == plain.exceptAll(got).count() == 0
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 2 * statistics.median(sizes)


def test_tables_without_rows_or_ids(spark):
    dim = spark.createDataFrame([], "merchant_id long, merchant_key long")
    rows = spark.createDataFrame([(None,), (1,)], "merchant_id long")
    assert sorted(map(tuple, join_around_frequent(rows, dim, "merchant_id").collect()), key=str) == [(1, None), (None, None)]
    assert join_around_frequent(rows.limit(0), dim, "merchant_id").count() == 0

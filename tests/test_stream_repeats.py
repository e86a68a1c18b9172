"""Repeated deliveries are found on a stream of many small batches without comparing all of them each time."""

from __future__ import annotations

import datetime as dt
import tempfile
from glob import glob

from pyspark.sql import functions as F

from starmart import jobs
from starmart.schemas import TXN_FEED


def test_many_small_batches_are_compared_a_few_times(spark, fresh_warehouse):
    """Each delivery, made up for the test, repeats a transaction of the first one and one of its own."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def land(day: int) -> None:
        ids = ["alone", "T0", "T1", "T2", "T3"] if day == 0 else [f"T{day % 3}", f"own{day}", f"own{day}", f"new{day}"]
        rows = [(i, None, None, None, None, None, start + dt.timedelta(days=day)) for i in ids]
        spark.createDataFrame(rows, TXN_FEED).coalesce(1).write.mode("append").parquet(landing)

    def check() -> None:
        found = jobs.stream_repeated_transactions(spark, landing, landing, max_files=1).select("transaction_id", "loaded_at")
        feed = spark.read.schema(TXN_FEED).parquet(landing).select("transaction_id", "loaded_at")
        expected = feed.join(feed.groupBy("transaction_id").count().where("count > 1"), "transaction_id", "left_semi")
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()

    for day in range(9):
        land(day)
    check()
    assert len(glob(f"{fresh_warehouse}/**/repeated/from=*", recursive=True)) == 5
    check()  # nothing new has landed
    land(9)
    check()
    assert spark.read.parquet(landing).where(F.col("transaction_id") == "T3").count() == 1

"""Transactions delivered more than once, found while the feed streams in.

The stream remembers every delivery, however long ago. Each batch stores the ids
and load times of its own. New deliveries are compared with all earlier ones as
soon as at least as many batches came since the last comparison as before it, and
when the run ends. So a long feed in small batches is compared a few times, not
once per batch, and every repeated delivery is stored by the end of the run. A
first delivery is reported when the second one is.

A batch or comparison that is repeated after a stop replaces what it had written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import repeated_transaction_rule
from starmart.streaming.feed_stream import STREAM_EXCEPTIONS, StreamTarget, read_feed_stream, run_available

ARRIVED = "transaction_id string, loaded_at timestamp, batch int"
REPEATED = "transaction_id string, now bigint, earlier bigint, alone timestamp"


def _arrived(target: StreamTarget) -> DataFrame:
    return target.warehouse.spark.read.schema(ARRIVED).parquet(f"{target.base}/arrived")


def repeated_deliveries(target: StreamTarget, first: int, last: int) -> DataFrame:
    """The deliveries that batches ``first`` to ``last`` show to be repeated: their own, and earlier ones alone until then."""
    rule, new = repeated_transaction_rule(), F.col("batch") >= first
    arrived, path = _arrived(target).where(F.col("batch") <= last), f"{target.base}/repeated/from={first}"
    counted = arrived.groupBy("transaction_id").agg(
        F.count_if(new).alias("now"), F.count_if(~new).alias("earlier"),
        F.min(F.when(~new, F.col("loaded_at"))).alias("alone"),
    )
    counted.where("now > 0 AND now + earlier > 1").write.mode("overwrite").parquet(path)
    repeated = target.warehouse.spark.read.schema(REPEATED).parquet(path)
    found = arrived.where(new).select("transaction_id", "loaded_at").join(repeated, "transaction_id", "left_semi").union(
        repeated.where("earlier = 1").select("transaction_id", "alone")
    )
    return found.select("transaction_id", "loaded_at", F.lit(rule.name).alias("rule"), F.lit(rule.severity).alias("severity"))


def stream_repeats_load(spark: SparkSession, landing: str, target: StreamTarget, max_files: int | None = None) -> DataFrame:
    """Append the repeated deliveries among all landed records to the stored ones; return those."""
    run = f"stream-{target.name}-{target.stream_run}"
    compared = max((batches for batches, _ in target.warehouse.steps(run).values()), default=0)

    def compare(last: int) -> None:
        nonlocal compared
        target.append_batch(repeated_deliveries(target, compared, last), compared)
        target.warehouse.mark(run, f"compared-{last:012d}", last + 1)
        compared = last + 1

    def remember(batch: DataFrame, batch_id: int) -> None:
        batch.select("transaction_id", "loaded_at").write.mode("overwrite").parquet(f"{target.base}/arrived/batch={batch_id}")
        if batch_id >= compared and batch_id + 1 >= 2 * compared:
            compare(batch_id)

    run_available(read_feed_stream(spark, landing, max_files), target, remember)
    try:
        last = _arrived(target).agg(F.max("batch")).first()[0]
    except AnalysisException:  # nothing has landed yet
        last = None
    if last is not None and last >= compared:
        compare(last)
    return target.read_appended(STREAM_EXCEPTIONS)

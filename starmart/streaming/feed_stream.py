"""Structured Streaming over the delivered feed.

The feed arrives as files in a landing folder, read in arrival order.
Every sink is idempotent per micro-batch: a batch writes its own folder (or
version) and Spark commits the batch in its checkpoint only afterwards, so a
query stopped at any point, even mid-batch, restarts from its checkpoint and
re-runs the uncommitted batch into the same place. Nothing is lost and
nothing is written twice.

Master extracts are fixed lookups for the life of a query; their distinct ids
are checkpointed once when the query starts instead of being re-read by every
micro-batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.amounts import is_refund_flag, signed_amount
from starmart.functions.dates import date_key, parse_iso_date
from starmart.operators.feed_checks import load_day
from starmart.operators.keys import broadcast_if_small
from starmart.plans.upsert import VersionedUpsertTable
from starmart.schemas import MONEY_SUM
from starmart.sources.warehouse import Warehouse

STREAM_FACT = (
    "transaction_id string, account_id string, merchant_id bigint, account_known boolean, "
    "merchant_known boolean, date_key int, amount decimal(18,2), is_refund boolean, "
    "signed_amount decimal(18,2), loaded_at timestamp"
)
STREAM_EXCEPTIONS = "transaction_id string, loaded_at timestamp, rule string, severity string"
STREAM_DAILY = "txn_day date, txn_count bigint, net_amount decimal(28,2)"


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files of a landing folder as a stream, oldest file first."""
    reader = spark.readStream.schema(schemas.TXN_FEED).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def known_ids(master: DataFrame, col: str, flag: str) -> DataFrame:
    """Distinct non-null ids of a master extract with a true ``flag``, materialised once.

    The checkpointed lookup carries no size statistics, so it is counted
    once here and broadcast to every micro-batch only within the row bound;
    a larger lookup is joined by shuffle.
    """
    ids = master.select(col).where(F.col(col).isNotNull()).distinct()
    stored = ids.select(col, F.lit(0).cast("bigint").alias("_salt"), F.lit(True).alias(flag)).checkpoint(eager=True)
    return broadcast_if_small(stored, stored.count())


def _flag_known(stream: DataFrame, ids: DataFrame, col: str, flag: str) -> DataFrame:
    # Null ids match nothing. Salted, they spread over all tasks when the join is a shuffle.
    salt = F.when(F.col(col).isNull(), F.xxhash64("transaction_id", "loaded_at")).otherwise(F.lit(0))
    flagged = stream.withColumn("_salt", salt).join(ids, [col, "_salt"], "left").drop("_salt")
    return flagged.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def fact_rows(stream: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each delivered record as a fact row, with whether its ids are known."""
    flagged = _flag_known(stream, known_ids(accounts, "account_id", "account_known"), "account_id", "account_known")
    flagged = _flag_known(
        flagged, known_ids(merchants, "merchant_id", "merchant_known"), "merchant_id", "merchant_known"
    )
    return flagged.select(
        "transaction_id",
        "account_id",
        "merchant_id",
        "account_known",
        "merchant_known",
        date_key(parse_iso_date("txn_date")).alias("date_key"),
        "amount",
        is_refund_flag("is_refund").alias("is_refund"),
        signed_amount("amount", "is_refund").alias("signed_amount"),
        "loaded_at",
    )


def exception_rows(
    stream: DataFrame, accounts: DataFrame, merchants: DataFrame, years: tuple[int, int] | None
) -> DataFrame:
    """One row per rule a delivered record breaks, checked as it arrives.

    ``years`` are the first and last year of the reporting calendar; without
    a calendar every record breaks the date rule.
    """
    facts = fact_rows(stream, accounts, merchants)
    lo, hi = years or (1, 0)
    checks: list[tuple[str, str, Column]] = [
        ("orphan_merchant", "error", ~F.col("merchant_known")),
        ("orphan_account", "error", ~F.col("account_known")),
        (
            "missing_or_out_of_range_date",
            "error",
            F.col("date_key").isNull() | ~(F.col("date_key") / 10000).cast("int").between(lo, hi),
        ),
        ("negative_non_refund", "warning", F.coalesce(F.col("amount") < 0, F.lit(False)) & ~F.col("is_refund")),
    ]
    hits = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity"))) for name, sev, cond in checks
    ]))
    return facts.select("transaction_id", "loaded_at", F.explode(hits).alias("h")).select(
        "transaction_id", "loaded_at", "h.rule", "h.severity"
    )


def daily_spend_totals(stream: DataFrame) -> DataFrame:
    """Running count and net amount per transaction day (null day included); late records update their day."""
    return (
        stream.select(parse_iso_date("txn_date").alias("txn_day"), signed_amount("amount", "is_refund").alias("s"))
        .groupBy("txn_day")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("s").cast(MONEY_SUM).alias("net_amount"))
    )


def _utc_midnight(day: Column) -> Column:
    """The start of a day in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def daily_spend_finalised(stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Daily totals emitted once per day, after ``lateness``; later records are dropped.

    The event time is the start of the transaction day, with a watermark of
    ``lateness``. A record counts only when it arrived less than
    ``lateness`` after the start of its day and not before that day; records
    dated after their own arrival (such as a stray 2099) would drag the
    watermark forward and are left out, as are records whose date does not
    parse. Because the feed arrives in load-time order, a day is finalised
    only after a record at least ``lateness`` newer has arrived, and every
    record still to come for that day is then too late by the same rule, so
    each day is written exactly once.
    """
    allowance = F.expr(f"INTERVAL {lateness}")
    return (
        stream.select(
            _utc_midnight(parse_iso_date("txn_date")).alias("txn_ts"),
            "loaded_at",
            signed_amount("amount", "is_refund").alias("s"),
        )
        .where(
            F.col("txn_ts").isNotNull()
            & (F.col("txn_ts") <= F.col("loaded_at"))
            & (F.col("loaded_at") < F.col("txn_ts") + allowance)
        )
        .withWatermark("txn_ts", lateness)
        .groupBy("txn_ts")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("s").cast(MONEY_SUM).alias("net_amount"))
        .select(load_day("txn_ts").alias("txn_day"), "txn_count", "net_amount")
    )


BatchWriter = Callable[[DataFrame, int], None]


@dataclass
class StreamTarget:
    """Where one streaming job keeps its checkpoint and its output.

    The place depends only on the job's name and its landing folder, so a job
    that is started again goes on from its checkpoint into the same table.
    """

    warehouse: Warehouse
    name: str
    stream_run: str

    @classmethod
    def of(cls, warehouse: Warehouse, name: str, landing: str) -> StreamTarget:
        return cls(warehouse, name, hashlib.sha1(landing.encode()).hexdigest()[:16])

    @property
    def base(self) -> str:
        return f"{self.warehouse.root}/streams/{self.name}/{self.stream_run}"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.base}/output"

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch into its own folder, replacing a partial earlier attempt."""
        batch.write.mode("overwrite").parquet(f"{self.output}/batch={batch_id}")

    def read_appended(self, schema: str) -> DataFrame:
        spark = self.warehouse.spark
        cols = spark.createDataFrame([], schema).columns
        try:
            return spark.read.schema(schema).parquet(self.output).select(*cols)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def snapshot_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the whole current result as version ``batch_id`` and mark it committed."""
        step = f"v{batch_id:012d}"
        rows = self.warehouse.write_table(batch, f"stream-{self.name}-{self.stream_run}", step)
        self.warehouse.mark(f"stream-{self.name}-{self.stream_run}", step, rows)

    def read_snapshot(self, schema: str) -> DataFrame:
        run = f"stream-{self.name}-{self.stream_run}"
        versions = [s for s in self.warehouse.steps(run) if s.startswith("v")]
        if not versions:
            return self.warehouse.spark.createDataFrame([], schema)
        return self.warehouse.spark.read.schema(schema).parquet(self.warehouse.table_path(run, max(versions)))

    def upsert_table(self) -> VersionedUpsertTable:
        return VersionedUpsertTable(self.warehouse, f"{self.name}-{self.stream_run}", schemas.TXN_FEED)


def run_available(
    df: DataFrame, target: StreamTarget, writer: BatchWriter, output_mode: str = "append"
) -> StreamingQuery:
    """Process everything that has landed, batch by batch, then stop; resumes from the checkpoint."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(writer)
        .option("checkpointLocation", target.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_fact_load(
    spark: SparkSession, landing: str, accounts: DataFrame, merchants: DataFrame, target: StreamTarget,
    max_files_per_trigger: int | None = None, writer: BatchWriter | None = None,
) -> DataFrame:
    """Append every landed record to the stored stream fact; return the stored rows."""
    facts = fact_rows(read_feed_stream(spark, landing, max_files_per_trigger), accounts, merchants)
    run_available(facts, target, writer or target.append_batch)
    return target.read_appended(STREAM_FACT)


def stream_exceptions_load(
    spark: SparkSession, landing: str, accounts: DataFrame, merchants: DataFrame, target: StreamTarget,
    years: tuple[int, int] | None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the rule hits of every landed record; return the stored hits."""
    hits = exception_rows(read_feed_stream(spark, landing, max_files_per_trigger), accounts, merchants, years)
    run_available(hits, target, target.append_batch)
    return target.read_appended(STREAM_EXCEPTIONS)


def stream_latest_versions(
    spark: SparkSession, landing: str, target: StreamTarget, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert every landed record by transaction id, later deliveries winning; return the table."""
    table = target.upsert_table()
    run_available(
        read_feed_stream(spark, landing, max_files_per_trigger),
        target,
        lambda batch, batch_id: table.merge(batch, batch_id),
    )
    return table.read()


def stream_daily_spend(
    spark: SparkSession, landing: str, target: StreamTarget, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the running daily totals stored, rewritten after every batch; return them."""
    totals = daily_spend_totals(read_feed_stream(spark, landing, max_files_per_trigger))
    run_available(totals, target, target.snapshot_batch, output_mode="complete")
    return target.read_snapshot(STREAM_DAILY)


def stream_daily_spend_finalised(
    spark: SparkSession, landing: str, target: StreamTarget, lateness: str = "7 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each day's totals once it is final; return the finalised days."""
    days = daily_spend_finalised(read_feed_stream(spark, landing, max_files_per_trigger), lateness)
    run_available(days, target, target.append_batch)
    return target.read_appended(STREAM_DAILY)


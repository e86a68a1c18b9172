"""A quality gate in front of readers: each day's delivery is published or held back as a whole."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from starmart import schemas
from starmart.functions.amounts import ratio
from starmart.operators.facts import build_fact
from starmart.operators.feed_checks import load_day
from starmart.operators.quality import checked_fact, hit_count
from starmart.sources.warehouse import Warehouse, new_run_id

DEFAULT_MAX_EXCEPTION_RATE = 0.05
PUBLISHED_FACT = "published_fact"
HELD_BACK_FACT = "held_back_fact"
CHECKED = StructType([
    *schemas.FACT_TRANSACTION.fields,
    StructField("load_day", DateType()),
    StructField("hits", IntegerType()),
])


def load_deliveries(warehouse: Warehouse, model_run: str, max_exception_rate: float) -> DataFrame:
    """Check every delivery, store it as published or held back, and return one row per delivery.

    A delivery is what arrived on one UTC day. Its fact rows use the keys and
    the calendar of the model run ``model_run``. All deliveries are checked
    first. Both tables are then written to folders of their own and readers
    move to them once they are complete, so loading again changes nothing and
    an unchecked delivery is never visible.
    """
    model = warehouse.read_model(model_run)
    deliveries = model.stg_transactions.withColumn("load_day", load_day())
    fact = build_fact(
        deliveries, model.dim_account, model.dim_merchant, model.account_rows, model.merchant_rows, ["load_day"]
    )
    checked = checked_fact(replace(model, fact_transaction=fact)).withColumn("hits", hit_count())
    run_id = new_run_id()
    warehouse.write_table(schemas.conform(checked, CHECKED), run_id, "checked_fact")
    checked = warehouse.read_table(run_id, "checked_fact", CHECKED)
    gate = (
        checked.groupBy("load_day")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("hits").alias("exception_count"))
        .withColumn("exception_rate", ratio("exception_count", "fact_rows"))
        .withColumn("published", F.col("exception_rate") <= max_exception_rate)
        .checkpoint(eager=True)
    )
    # One row per calendar day of deliveries, so the gate is always small enough to broadcast.
    judged = checked.join(F.broadcast(gate.select("load_day", "published")), "load_day")
    for name, chosen in ((HELD_BACK_FACT, ~F.col("published")), (PUBLISHED_FACT, F.col("published"))):
        rows = warehouse.write_table(schemas.conform(judged.where(chosen), schemas.FACT_TRANSACTION), run_id, name)
        warehouse.mark(run_id, name, rows)
    return gate

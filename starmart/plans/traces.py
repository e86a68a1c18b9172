"""Exceptions traced to the delivered record that caused them.

``dq_exceptions`` names a transaction, and a transaction can be delivered many
times. Here every exception is stored with the place of its record in the staged
feed (file and row), and with the keys of its fact row. The files of a run never
change, so the place identifies the record for good, even among identical copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.facts import build_fact
from starmart.operators.quality import STANDARD_RULES, Rule, checked_fact, rule_hits
from starmart.sources.warehouse import Warehouse

TRACED = "traced_exceptions"
TRACED_SCHEMA = (
    "transaction_id string, rule string, severity string, "
    "record_file string, record_row bigint, account_key int, merchant_key int"
)
PLACE = ("record_file", "record_row")


def _placed_records(staged: DataFrame) -> DataFrame:
    """The staged feed with the file and row that hold each record."""
    return staged.select("*", F.col("_metadata.file_name").alias("record_file"), F.col("_metadata.row_index").alias("record_row"))


def traced_exceptions(warehouse: Warehouse, run_id: str, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """The exceptions of a run with the fact row each belongs to; written once per run.

    A fact row is its record's place and its two dimension keys, which tell
    apart the rows that a repeated master id makes of one record. Only rules
    that look at one row at a time can be traced.
    """
    if TRACED not in warehouse.steps(run_id):
        model = warehouse.read_model(run_id)
        fact = build_fact(
            _placed_records(model.stg_transactions), model.dim_account, model.dim_merchant,
            model.account_rows, model.merchant_rows, keep=PLACE,
        )
        hits = checked_fact(replace(model, fact_transaction=fact)).withColumn("hit", F.explode(rule_hits(rules)))
        traced = hits.select("transaction_id", "hit.rule", "hit.severity", *PLACE, "account_key", "merchant_key")
        warehouse.mark(run_id, TRACED, warehouse.write_table(traced, run_id, TRACED))
    return warehouse.spark.read.schema(TRACED_SCHEMA).parquet(warehouse.table_path(run_id, TRACED))


def exceptions_with_records(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Each exception beside its own record, exactly as it was delivered.

    Places are unique, so the result has one row per exception however often
    a transaction was delivered.
    """
    records = _placed_records(warehouse.read_model(run_id).stg_transactions).drop("transaction_id")
    return traced_exceptions(warehouse, run_id).join(records, list(PLACE)).select(
        "transaction_id", "rule", "severity", "account_id", "merchant_id", "txn_date", "amount", "is_refund", "loaded_at"
    )

"""Drill-through: the transactions of one account, one merchant or one day, without reading the whole fact.

The stored fact is sorted by date within its files, so a day is found by the
statistics of their pages. For accounts and merchants, each published fact gets
a copy that is clustered by both keys together, written when the first lookup asks
for it. The statistics of its small pages and the bloom filters of its row groups
let a lookup skip nearly everything else, and ever more as the fact grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.clustering import cluster_by_keys
from starmart.sources.warehouse import Warehouse

CLUSTERED = "fact_by_keys"
LAYOUT = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 500,
    "parquet.bloom.filter.enabled#account_key": "true",
    "parquet.bloom.filter.enabled#merchant_key": "true",
}


def clustered_fact(warehouse: Warehouse, run_id: str, files: int | None = None) -> DataFrame:
    """The fact of a run, clustered by account and merchant; written once."""
    if CLUSTERED not in warehouse.steps(run_id):
        fact = warehouse.read_model(run_id).fact_transaction
        clustered = cluster_by_keys(fact, ["account_key", "merchant_key"], files)
        clustered.write.mode("overwrite").options(**LAYOUT).parquet(warehouse.table_path(run_id, CLUSTERED))
        warehouse.mark(run_id, CLUSTERED, 0)
    return warehouse.read_table(run_id, CLUSTERED, schemas.FACT_TRANSACTION)


def _key_condition(dim: DataFrame, natural: str, value, key: str) -> Column:
    """A condition on the surrogate key that finds one natural id; rows sharing an id have consecutive keys."""
    low, high = dim.where(F.col(natural) == F.lit(value)).agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(False)
    return F.col(key) == low if low == high else F.col(key).between(low, high)


def lookup_transactions(warehouse: Warehouse, run_id: str, account_id: str, merchant_id: int, date_key: int) -> DataFrame:
    """The fact rows of an account, of a merchant and of a day, each under its own ``lookup``."""
    model, fact = warehouse.read_model(run_id), clustered_fact(warehouse, run_id)
    found = [
        rows.where(condition).select(F.lit(lookup).alias("lookup"), "transaction_id", "date_key", "amount", "signed_amount", "is_refund")
        for lookup, rows, condition in (
            ("account", fact, _key_condition(model.dim_account, "account_id", account_id, "account_key")),
            ("merchant", fact, _key_condition(model.dim_merchant, "merchant_id", merchant_id, "merchant_key")),
            ("date", model.fact_transaction, F.col("date_key") == date_key),
        )
    ]
    return found[0].union(found[1]).union(found[2])

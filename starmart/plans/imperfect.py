"""Loading delivery files whose columns differ from the declared ones, without losing a record.

Deliveries with the same columns are read together in one scan. A missing column
gives nulls, an unexpected one is kept beside the row, and a value of another
type is converted. A row with a value that cannot be converted is set aside with
its original values and the reason.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from starmart import schemas
from starmart.schemas import MONEY_SUM
from starmart.sources.warehouse import Warehouse, new_run_id

LOADED = "loaded_deliveries"
REJECTED = "rejected_records"
KEPT = "delivery string, source_file string, extra map<string,string>"
REJECTED_SCHEMA = "delivery string, source_file string, reason string, original string"
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?\z"


def _converted(field: StructField, given: StructType) -> Column:
    """The declared column made from the delivered one, null where there is none or it cannot be converted."""
    if field.name not in given.names:
        return F.lit(None).cast(field.dataType)
    value = F.col(field.name)
    if given[field.name].dataType == field.dataType:
        return value
    typed = value.cast("string").try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        typed = F.when(value.cast("string").rlike(PLAIN_DECIMAL), typed)
    return typed


def _read_alike(spark: SparkSession, paths: Sequence[str], given: StructType, schema: StructType) -> DataFrame:
    """Deliveries that share their columns: converted rows with their source, original values and reason to reject."""
    source = F.col("_metadata.file_path")
    extra = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c in given.names if c not in schema.names]
    reasons = [
        F.when(F.col(f.name).isNotNull() & _converted(f, given).isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}"))
        for f in schema.fields if f.name in given.names
    ]
    return spark.read.schema(given).parquet(*paths).select(
        *[_converted(f, given).alias(f.name) for f in schema.fields],
        F.regexp_extract(source, "([^/]+)/[^/]+$", 1).alias("delivery"),
        source.alias("source_file"),
        (F.map_from_entries(F.array(*extra)) if extra else F.create_map()).cast("map<string,string>").alias("extra"),
        F.concat_ws("; ", *reasons).alias("reason"),
        F.to_json(F.struct(*given.names), {"ignoreNullFields": "false"}).alias("original"),
    )


def load_imperfect(warehouse: Warehouse, paths: Sequence[str], schema: StructType = schemas.TXN_FEED) -> DataFrame:
    """Load delivery folders of Parquet files and report on each.

    ``paths`` name one folder per delivery; the folder's name names the delivery.
    Loaded rows go to ``loaded_deliveries`` and the others to ``rejected_records``,
    both with the file they came from. The report has one row per delivery,
    those without rows included: delivered, loaded and rejected rows, missing
    and unexpected columns and the total of loaded amounts.
    """
    spark, run_id = warehouse.spark, new_run_id()
    alike: dict[str, list[str]] = defaultdict(list)
    columns = {path: spark.read.parquet(path).schema for path in paths}  # reads one footer each
    for path, given in columns.items():
        alike[given.json()].append(path)
    rows = reduce(DataFrame.unionByName, [_read_alike(spark, own, columns[own[0]], schema) for own in alike.values()])
    warehouse.write_table(rows.where("reason = ''").drop("reason", "original"), run_id, LOADED)
    warehouse.write_table(rows.where("reason <> ''").select("delivery", "source_file", "reason", "original"), run_id, REJECTED)
    loaded, rejected = read_loaded(warehouse, run_id, schema), read_rejected(warehouse, run_id)

    files = [
        (path.rstrip("/").rsplit("/", 1)[-1], [c for c in schema.names if c not in given.names], [c for c in given.names if c not in schema.names])
        for path, given in columns.items()
    ]
    report = spark.createDataFrame(files, "delivery string, missing_columns array<string>, extra_columns array<string>")
    counts = loaded.groupBy("delivery").agg(F.count("*").alias("loaded_rows"), F.sum("amount").cast(MONEY_SUM).alias("amount_total"))
    report = report.join(counts, "delivery", "left").join(rejected.groupBy("delivery").agg(F.count("*").alias("rejected_rows")), "delivery", "left")
    report = report.fillna(0, ["loaded_rows", "rejected_rows"])
    return report.select(
        "delivery", (F.col("loaded_rows") + F.col("rejected_rows")).alias("delivered_rows"), "loaded_rows", "rejected_rows",
        "missing_columns", "extra_columns", "amount_total",
    )


def read_loaded(warehouse: Warehouse, run_id: str, schema: StructType = schemas.TXN_FEED) -> DataFrame:
    """The rows that a load took in, with their delivery, file and unexpected values."""
    kept = warehouse.spark.createDataFrame([], KEPT).schema
    return warehouse.read_table(run_id, LOADED, StructType([*schema.fields, *kept.fields]))


def read_rejected(warehouse: Warehouse, run_id: str) -> DataFrame:
    """The records that a load set aside, as delivered, with file and reason."""
    return warehouse.spark.read.schema(REJECTED_SCHEMA).parquet(warehouse.table_path(run_id, REJECTED))

"""Reading the raw feed: two master-data extracts and the transaction feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart import schemas


@dataclass(frozen=True)
class Feed:
    """The three raw inputs of a model build, as lazy DataFrames."""

    accounts: DataFrame
    merchants: DataFrame
    transactions: DataFrame


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` in a feed folder holding one ``<name>.<fmt>`` per table."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table with its declared schema; nothing is inferred."""
    schema = schema or schemas.FEED_TABLES[name]
    return spark.read.schema(schema).format(fmt).load(table_path(location, name, fmt))


def read_feed(spark: SparkSession, location: str, fmt: str = "parquet") -> Feed:
    """Read ``accounts``, ``merchants`` and ``txn_feed`` from a feed folder."""
    return Feed(
        accounts=read_table(spark, location, "accounts", schemas.ACCOUNTS, fmt),
        merchants=read_table(spark, location, "merchants", schemas.MERCHANTS, fmt),
        transactions=read_table(spark, location, "txn_feed", schemas.TXN_FEED, fmt),
    )


def feed_fingerprint(spark: SparkSession, location: str, fmt: str = "parquet") -> str:
    """A summary of the feed's files: per table its bytes, number of files and time of the latest change.

    Asks the file system two questions per table and runs no Spark job. A
    replaced, added or removed file changes the answers.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parts = []
    for name in schemas.FEED_TABLES:
        path = hadoop.Path(table_path(location, name, fmt))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        content = files.getContentSummary(path)
        parts += [content.getLength(), content.getFileCount(), files.getFileStatus(path).getModificationTime()]
    return "-".join(map(str, parts))

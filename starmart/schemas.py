"""Declared table schemas.

Every table is read and written with an explicit schema, so a delivery with a
drifting type fails loudly instead of being inferred into something else.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Raw inputs, as the master-data extracts and the transaction feed deliver them.
ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("opened_on", T.StringType()),
])

MERCHANTS = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

TXN_FEED = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("txn_date", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("is_refund", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The star model.
DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])

DIM_ACCOUNT = T.StructType([
    T.StructField("account_key", T.IntegerType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

DIM_MERCHANT = T.StructType([
    T.StructField("merchant_key", T.IntegerType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

FACT_TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("account_key", T.IntegerType()),
    T.StructField("merchant_key", T.IntegerType()),
    T.StructField("amount", MONEY),
    T.StructField("signed_amount", MONEY),
    T.StructField("is_refund", T.BooleanType()),
])

STG_TRANSACTIONS = TXN_FEED

DQ_EXCEPTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("detected_at", T.TimestampType()),
])

# As stored: with the date of the fact row that breaks the rule.
DATED_EXCEPTIONS = T.StructType([*DQ_EXCEPTIONS.fields, T.StructField("date_key", T.IntegerType())])

MODEL_TABLES = {
    "dim_date": DIM_DATE,
    "dim_account": DIM_ACCOUNT,
    "dim_merchant": DIM_MERCHANT,
    "fact_transaction": FACT_TRANSACTION,
    "stg_transactions": STG_TRANSACTIONS,
}

FEED_TABLES = {
    "accounts": ACCOUNTS,
    "merchants": MERCHANTS,
    "txn_feed": TXN_FEED,
}


def conform(df, schema: T.StructType):
    """Select, order and cast the columns of ``df`` to ``schema``."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

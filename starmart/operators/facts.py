"""The transaction fact and the star join that puts dimension attributes beside it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.functions.amounts import is_refund_flag, signed_amount
from starmart.functions.dates import date_key, parse_iso_date
from starmart.model import StarModel
from starmart.operators.keys import BROADCAST_MAX_ROWS, broadcast_if_small

FREQUENT_SHARE = 0.001


def join_dimension(
    df: DataFrame, dim: DataFrame, key: str, dim_rows: int | None, how: str = "left"
) -> DataFrame:
    """Join ``dim`` on ``key``; a small dimension (by its known size) is broadcast.

    A large dimension is joined by shuffle, where adaptive execution splits
    hot keys. For a left join, rows with a null key are kept out of the
    shuffle: they can never match and would otherwise all land in one task.
    """
    small = broadcast_if_small(dim, dim_rows)
    if small is not dim or how != "left":
        return df.join(small, key, how)
    matched = df.where(F.col(key).isNotNull()).join(dim, key, "left")
    unmatched = df.where(F.col(key).isNull()).select(
        *[F.col(c) for c in df.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields if f.name != key],
    )
    return matched.unionByName(unmatched)


def lookup_key(
    df: DataFrame, dim: DataFrame, natural: str, surrogate: str, dim_rows: int | None
) -> DataFrame:
    """Left join from a natural id to its surrogate key; a miss or a null id gives null.

    Ids match only when exactly equal, and an id repeated in the dimension
    multiplies rows. A small dimension is broadcast, a large one joined by
    :func:`join_around_frequent`.
    """
    keys = dim.select(natural, surrogate)
    if dim_rows is None or dim_rows > BROADCAST_MAX_ROWS:
        return join_around_frequent(df, keys, natural)
    return join_dimension(df, keys, natural, dim_rows)


def join_around_frequent(df: DataFrame, dim: DataFrame, key: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Left join with a large dimension in which no frequent id is shuffled.

    One pass over the key column finds every id that holds more than ``share``
    of the rows, at most ``1 / share`` ids. Only their dimension rows are
    broadcast, after they have been counted; rows with these ids or none stay
    where they are. All others are shuffled, and no id among them is large.
    """
    frequent = df.select(key).where(F.col(key).isNotNull()).freqItems([key], share).first()[0]
    stays = F.col(key).isNull() | F.col(key).isin(frequent)
    few = dim.where(F.col(key).isin(frequent))
    if few.limit(BROADCAST_MAX_ROWS + 1).count() > BROADCAST_MAX_ROWS:
        return join_dimension(df, dim, key, None)
    return df.where(stays).join(F.broadcast(few), key, "left").unionByName(df.where(~stays).join(dim, key, "left"))


def build_fact(
    transactions: DataFrame,
    dim_account: DataFrame,
    dim_merchant: DataFrame,
    account_rows: int | None = None,
    merchant_rows: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The seven-column transaction fact.

    Every feed row is kept, bad ones included, so validation can find them;
    an id repeated in an extract multiplies rows. ``date_key`` comes from the
    strict date parse without consulting the calendar, the refund flag reads
    null as false, and refunds are negated into ``signed_amount``. ``keep``
    names further columns of ``transactions`` to carry along.
    """
    parsed = transactions.select(
        "transaction_id",
        "account_id",
        "merchant_id",
        date_key(parse_iso_date("txn_date")).alias("date_key"),
        "amount",
        is_refund_flag("is_refund").alias("is_refund"),
        *keep,
    )
    with_account = lookup_key(parsed, dim_account, "account_id", "account_key", account_rows)
    with_both = lookup_key(with_account, dim_merchant, "merchant_id", "merchant_key", merchant_rows)
    return schemas.conform(
        with_both.withColumn("signed_amount", signed_amount("amount", "is_refund")),
        StructType([*schemas.FACT_TRANSACTION.fields, *[transactions.schema[c] for c in keep]]),
    )


def star_join(
    model: StarModel,
    date_cols: Sequence[str] = (),
    account_cols: Sequence[str] = (),
    merchant_cols: Sequence[str] = (),
    how: str = "left",
    fact: DataFrame | None = None,
) -> DataFrame:
    """Join the fact to only the dimensions whose columns are asked for.

    ``how="left"`` keeps every fact row, with null attributes where a key is
    null or dangles; ``how="inner"`` drops such rows, as the reporting views do.
    Each dimension is broadcast when its known size allows.
    """
    out = fact if fact is not None else model.fact_transaction
    if date_cols:
        dim = model.dim_date.select("date_key", *date_cols)
        out = join_dimension(out, dim, "date_key", model.date_rows, how)
    if account_cols:
        dim = model.dim_account.select("account_key", *account_cols)
        out = join_dimension(out, dim, "account_key", model.account_rows, how)
    if merchant_cols:
        dim = model.dim_merchant.select("merchant_key", *merchant_cols)
        out = join_dimension(out, dim, "merchant_key", model.merchant_rows, how)
    return out


def transaction_detail(model: StarModel) -> DataFrame:
    """Every fact row beside its calendar, account and merchant attributes; no row lost."""
    return star_join(
        model,
        date_cols=("date", "year", "month"),
        account_cols=("region", "segment"),
        merchant_cols=("merchant_name", "category"),
    ).select(
        "transaction_id", "date", "year", "month", "region", "segment",
        "merchant_name", "category", "amount", "signed_amount", "is_refund",
    )

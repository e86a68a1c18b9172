"""Laying out a large table so that a lookup by any of several keys reads little of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 8  # each key is divided into 2**BITS ranges


def _with_ranges(df: DataFrame, cuts: dict[str, Sequence[int]]) -> DataFrame:
    """Add ``_range_<key>``, the number of cuts up to a key's value (0 for null), for every key.

    The sorted cuts are searched by halves, all keys at once: ``BITS`` comparisons a key.
    """
    arrays = {key: F.array(*map(F.lit, values)) for key, values in cuts.items() if values}
    df = df.withColumns({f"_range_{key}": F.lit(0) for key in cuts})
    for bit in reversed(range(BITS)):
        df = df.withColumns({
            f"_range_{key}": F.col(f"_range_{key}")
            + F.when(F.get(values, F.col(f"_range_{key}") + ((1 << bit) - 1)) <= F.col(key), 1 << bit).otherwise(0)
            for key, values in arrays.items()
        }) if arrays else df
    return df


def cluster_by_keys(df: DataFrame, keys: Sequence[str], files: int | None = None) -> DataFrame:
    """Bring rows together that are close in all of ``keys``.

    Every key is divided into ranges of about equal row counts. The bits of the
    range numbers are interleaved, so rows near each other in this order agree
    in the leading bits of every key. Written as Parquet, each file, row group
    and page then spans a small part of every key, which its statistics show.
    A very frequent value is spread over several files by the remaining keys.
    """
    shares = F.array(*[F.lit(i / 2**BITS) for i in range(1, 2**BITS)])
    cuts = df.agg(*[F.percentile_approx(k, shares, 10_000).alias(k) for k in keys]).first()
    ranged = _with_ranges(df, {k: sorted(set(cuts[k] or [])) for k in keys})
    order = F.lit(0)
    for bit in range(BITS):
        for place, number in enumerate(F.col(f"_range_{k}") for k in keys):
            order = order + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(keys) + place)
    by = ["_order", *keys]
    placed = ranged.select(*df.columns, order.alias("_order"))
    spread = placed.repartitionByRange(files, *by) if files else placed.repartitionByRange(*by)
    return spread.sortWithinPartitions(*by).drop("_order")

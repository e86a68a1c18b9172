"""Dense surrogate keys and size-checked broadcast joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task for a join.
# Beyond it the join shuffles both sides and adaptive execution splits hot keys.
BROADCAST_MAX_ROWS = 2_000_000

# Rows that a task sorts at once when a table is written in order.
SORTED_ROWS = 2_000_000

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an under-partitioned input over at least ``min_partitions`` tasks.

    A feed delivered as a few large unsplittable files is scanned by one task
    per file; everything written from it inherits that. Inputs that already
    have enough partitions, as a large feed of many files does, are returned
    untouched, so no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return _deal(df, target)


def _deal(df: DataFrame, partitions: int) -> DataFrame:
    # Hash on each row's position rather than round-robin: rows spread evenly,
    # even identical copies, without the local sort round-robin needs to stay
    # repeatable when a task is retried.
    return df.withColumn("_spread", F.monotonically_increasing_id()).repartition(partitions, "_spread").drop("_spread")


def deal_for_sorting(df: DataFrame, source: DataFrame, rows: int, at_once: int = SORTED_ROWS) -> DataFrame:
    """Deal ``df`` out to more tasks if those reading its ``source`` of ``rows`` rows would each sort over ``at_once``.

    A sort takes memory in proportion to its rows. Tables that are small
    enough stay as they are, without a shuffle.
    """
    if rows <= at_once * source.rdd.getNumPartitions():
        return df
    return _deal(df, rows // at_once + 1)


def broadcast_if_small(dim: DataFrame, rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for a broadcast join only when its known row count is within ``max_rows``."""
    if rows is not None and rows <= max_rows:
        return F.broadcast(dim)
    return dim


def add_surrogate_key(
    df: DataFrame, key_name: str, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Prepend a dense integer key 1..N that increases with ``order_by``.

    Rows that tie on ``order_by`` get consecutive keys in no particular order.
    A global ``row_number`` would pull every row into one task, so the rows are
    range-partitioned instead (a tie-breaking column spreads even a single hot
    id over several partitions), sorted within partitions and checkpointed so
    the partitioning cannot change between the counting and the numbering.
    Each row's key is then its position inside its partition plus the number
    of rows in all earlier partitions; only one count per partition is
    aggregated, and that small table is broadcast back.

    Returns the keyed DataFrame and its row count.
    """
    cols = list(df.columns)
    order = [F.col(c) for c in order_by] + [F.col("_tie")]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
    )
    mid = F.monotonically_increasing_id()
    positioned = ranged.select(
        *cols,
        F.shiftright(mid, _POSITION_BITS).alias("_part"),
        (mid.bitwiseAND((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    # One count per partition: a table bounded by the partition count, not by the data.
    counts = sorted(
        (r["_part"], r["_n"])
        for r in positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offset_rows, total = [], 0
    for part, n in counts:
        offset_rows.append((part, total))
        total += n
    small = df.sparkSession.createDataFrame(offset_rows, "_part long, _offset long")
    keyed = positioned.join(F.broadcast(small), "_part").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(key_name), *cols
    )
    return keyed, total

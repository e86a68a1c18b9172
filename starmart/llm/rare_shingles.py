"""Links between documents of different groups, found without fail by their rarest shingles.

All shingles get one order, rare ones first. If two sets have enough in common,
then the first shingle they share comes early in both: so early that as many as
the link needs can still follow. Each document is therefore listed under its
first few shingles only, and only documents listed under the same shingle are
compared.

Copies that are linked already share whole lists. In every list the largest
group is left alone; the others are compared with it and with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

SLOTS = 1 << 20


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _used_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task fall into each slot."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for own in batch.column("shingles"):
            np.add.at(counts, _slots(np.frombuffer(own.as_buffer(), np.uint64)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _first_shingles(counts: bytes, percent: int):
    """The rarest shingles of every document, with their places in its order."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(counts, np.int64)
        for batch in batches:
            ids, found, places, sizes = [], [], [], []
            for doc, own in zip(batch.column("id").to_pylist(), batch.column("shingles")):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                listed = len(own) - -(-percent * len(own) // 100) + 1
                order = np.lexsort((own, known[_slots(own)]))[:listed]
                found.append(own[order].view(np.int64))
                places.append(np.arange(len(order)))
                ids.append(np.full(len(order), doc))
                sizes.append(np.full(len(order), len(own)))
            if ids:
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in (ids, found, places, sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "shingle", "place", "size"])

    return first


def candidates_between_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a > b`` of different groups that can have ``percent`` per cent of their union in common.

    ``sets``: stored rows of ``id, shingles`` (sorted 64-bit integers, not empty);
    ``groups``: ``node, component`` of documents linked so far.
    """
    used = sets.select("shingles").mapInArrow(_used_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)  # shingles that share a slot count as equally rare, which any order may do
    counts[used["slot"].to_numpy()] = used["n"].to_numpy()
    listed = sets.mapInArrow(_first_shingles(counts.tobytes(), percent), "id long, shingle long, place long, size long")
    grouped = stored(
        listed.join(groups.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id")), "rare-shingles"
    )
    lists = (
        grouped.groupBy("shingle", "component").count()
        .groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("several"))
        .where("several > 1").drop("several")
    )
    mixed = grouped.join(lists, "shingle")
    side = F.struct("id", "component", "place", "size")
    others = mixed.where("component != largest").select("shingle", side.alias("x"))
    pairs = others.join(mixed.select("shingle", side.alias("y")), "shingle").where(
        (F.col("x.component") != F.col("y.component"))
        & (F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place")) * (100 + percent) >= F.expr("x.size + y.size") * percent)
    )
    return pairs.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()

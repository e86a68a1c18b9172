"""Exact top-k search by inner product with a vector-approximation file.

Every vector is kept twice: as one byte per component, naming the cell of a
uniform grid that holds the component, and exactly. A search first scans the
small cells. They bound each inner product from above and below, and the kth
best lower bound over all vectors is a score that the kth result reaches for
certain. Only vectors whose upper bound reaches it can be results; their exact
components are read in the order of their bounds until no unread vector can
still enter the first k.

Work is dealt in blocks: a row of the approximation file holds up to
``BLOCK_ROWS`` vectors, a row of queries up to ``QUERY_ROWS``, and every query
block meets every vector block once through an equality join on a group number.
Vector blocks are dealt over the groups and query blocks copied into each. The
number of groups depends on the cores alone, so the copies grow with the queries
only, and they are always shuffled: together they may exceed any one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

BLOCK_ROWS = 2048
QUERY_ROWS = 256
CELLS = 256
LARGEST = 2.0**63 - 1024  # the largest double below the end of 64-bit integers
READ_AT_ONCE = 64
GROUPS_PER_CORE = 4

BLOCK_SCHEMA = (
    "block long, rows int, dims int, low double, step double, ids binary, cells binary, vectors binary"
)


def integer_components(vectors: list[np.ndarray], scale: float) -> tuple[np.ndarray, int]:
    """floor(scale * x) of every component as doubles holding whole numbers, padded with zeros."""
    dims = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors):
        row[: len(v)] = np.floor(scale * v.astype(np.float64))
    return np.clip(out, -LARGEST, LARGEST), dims


def _packed(whole: np.ndarray) -> bytes:
    """Whole numbers as 32-bit integers if all of them fit, else as 64-bit ones; the last byte tells which."""
    width = 4 if np.abs(whole).max(initial=0) < 2**31 else 8
    return whole.astype(f"i{width}").tobytes() + bytes([width])


def _unpacked(blob: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(blob, f"i{blob[-1]}", (len(blob) - 1) // blob[-1]).reshape(rows, -1)


def pack_blocks(id_column: str, vector_column: str, scale: float, rows: int):
    """A function for mapInArrow that turns rows into blocks of at most ``rows`` vectors."""

    def block(ids: list[int], vectors: list[np.ndarray]) -> dict:
        exact, dims = integer_components(vectors, scale)
        low = float(exact.min()) if exact.size else 0.0
        step = max(1.0, (float(exact.max()) - low + 1) / CELLS) if exact.size else 1.0
        cells = np.minimum((exact - low) // step, CELLS - 1).astype(np.uint8)
        return {
            "block": min(ids), "rows": len(ids), "dims": dims, "low": low, "step": step,
            "ids": np.array(ids, np.int64).tobytes(), "cells": cells.tobytes(),
            "vectors": _packed(exact),
        }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("block", pa.int64()), ("rows", pa.int32()), ("dims", pa.int32()), ("low", pa.float64()),
            ("step", pa.float64()), ("ids", pa.binary()), ("cells", pa.binary()), ("vectors", pa.binary()),
        ])
        ids, vectors = [], []
        for batch in batches:
            keys = batch.column(id_column).to_pylist()
            for key, v in zip(keys, batch.column(vector_column)):
                ids.append(key)
                vectors.append(v.values.to_numpy(zero_copy_only=False))
                if len(ids) == rows:
                    yield pa.RecordBatch.from_pylist([block(ids, vectors)], schema)
                    ids, vectors = [], []
        if ids:
            yield pa.RecordBatch.from_pylist([block(ids, vectors)], schema)

    return pack


def approximation_file(
    df: DataFrame, id_column: str, vector_column: str, scale: float = 1024.0, rows: int = BLOCK_ROWS, once: bool = False
) -> DataFrame:
    """Blocks of vectors with their grid cells and exact integer components.

    Rows whose id or vector is null, or whose vector holds a null or a
    non-finite component, are left out. ``once`` takes one vector per id, the
    smallest.
    """
    usable = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")).where(
        F.col("id").isNotNull()
        & F.col("v").isNotNull()
        & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    )
    if once:
        usable = usable.groupBy("id").agg(F.min("v").alias("v"))
    return usable.mapInArrow(pack_blocks("id", "v", scale, rows), BLOCK_SCHEMA)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number matrices over their common components.

    Products that exceed 64 bits stand at the largest or smallest 64-bit integer.
    """
    dims = min(a.shape[1], b.shape[1])
    a, b = a[:, :dims], b[:, :dims]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(dims, 1)
    near = a.astype(np.float64) @ b.astype(np.float64).T
    if largest < 2.0**53:
        return near.astype(np.int64)
    # Integer sums wrap around, so they are right whenever the result fits.
    wrapped = a.astype(np.int64) @ b.astype(np.int64).T
    ends = np.iinfo(np.int64)
    return np.where(near >= 2.0**63, ends.max, np.where(near < -(2.0**63), ends.min, wrapped))


def _bounds(queries: np.ndarray, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of every query's inner product with every vector of a block."""
    cells = np.frombuffer(row["cells"], np.uint8).reshape(row["rows"], row["dims"])
    dims = min(queries.shape[1], cells.shape[1])
    q, corner = queries[:, :dims].astype(np.float64), cells[:, :dims].astype(np.float64) * row["step"] + row["low"]
    base, width = q @ corner.T, row["step"]
    slack = 1e-9 * (np.abs(q).sum(1) * (np.abs(corner).max(initial=0) + width) + 1)[:, None]
    low = base + np.minimum(q, 0).sum(1)[:, None] * width
    high = base + np.maximum(q, 0).sum(1)[:, None] * width
    return low - slack, high + slack


def _sure_scores(k: int):
    """For each query, the k best lower bounds in a block of vectors."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                low, _ = _bounds(_unpacked(row["q_vectors"], row["q_rows"]), row)
                low[names[:, None] == ids[None, :]] = -np.inf
                take = min(k, low.shape[1])
                best = -np.partition(-low, take - 1, axis=1)[:, :take]
                found = np.isfinite(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names, found.sum(1))), pa.array(best[found])], ["query_id", "bound"]
                )

    return scan


def _best_exact(k: int):
    """For each query, the k best exact scores in a block, reading vectors in the order of their bounds."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries = _unpacked(row["q_vectors"], row["q_rows"])
                vectors = _unpacked(row["vectors"], row["rows"])
                least = np.frombuffer(row["q_least"], np.float64)
                _, high = _bounds(queries, row)
                possible = (high >= least[:, None]) & (names[:, None] != ids[None, :])
                out = []
                for i in np.flatnonzero(possible.any(axis=1)):
                    near = np.flatnonzero(possible[i])
                    near = near[np.argsort(-high[i][near], kind="stable")]
                    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
                    for at in range(0, len(near), READ_AT_ONCE):
                        if len(best) == k and high[i][near[at]] < best[-1]:
                            break
                        some = near[at : at + READ_AT_ONCE]
                        best = np.concatenate([best, _product(queries[i : i + 1], vectors[some])[0]])
                        best_ids = np.concatenate([best_ids, ids[some]])
                        order = np.lexsort((best_ids, -best))[:k]
                        best, best_ids = best[order], best_ids[order]
                    out.append((np.full(len(best), names[i]), best_ids, best))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"]
                    )

    return read


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: float = 1024.0,
) -> DataFrame:
    """The k vectors with the highest inner product for every query, exactly.

    Components are compared as floor(scale * x). A row never finds itself (the
    same id); ties go to the smaller id; with fewer than k other vectors all
    are returned. Null or non-finite vectors take no part on either side, and
    shorter vectors count as padded with zeros. A repeated query id is asked
    once; a vector that is stored several times can be found as often. Integer
    components and scores beyond 64 bits are held at the end of that range.
    Result: ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    file = stored(approximation_file(vectors, id_column, vector_column, scale), "vector-cells")
    asked = stored(
        approximation_file(queries, id_column, vector_column, scale, QUERY_ROWS, once=True).select(
            F.col("block").alias("q_block"), F.col("rows").alias("q_rows"),
            F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
        ),
        "vector-queries",
    )
    groups = GROUPS_PER_CORE * spark.sparkContext.defaultParallelism
    # Blocks are dealt in turn: by their task and their place in it, which make up this id.
    place = F.monotonically_increasing_id()
    turn = F.shiftright(place, 33) + place.bitwiseAND((1 << 33) - 1)
    dealt = file.withColumn("group", F.pmod(turn, F.lit(groups)).cast("int"))

    cells = dealt.select("group", "rows", "dims", "low", "step", "ids", "cells")
    sure = _meet(cells, asked, groups).mapInArrow(_sure_scores(k), "query_id long, bound double")
    order = Window.partitionBy("query_id").orderBy(F.desc("bound"))
    least = (
        sure.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)
        .groupBy("query_id").agg(F.when(F.count("*") == k, F.min("bound")).otherwise(F.lit(float("-inf"))).alias("least"))
    )
    exact = _meet(dealt, _with_least(asked, least), groups).mapInArrow(_best_exact(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        exact.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _meet(blocks: DataFrame, asked: DataFrame, groups: int) -> DataFrame:
    """Every vector block beside every query block.

    Spark's size estimate of the copied query blocks leaves out the copying, so
    without the hint it would collect them on the driver to broadcast them.
    """
    everywhere = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return blocks.hint("merge").join(everywhere, "group")


def _with_least(asked: DataFrame, least: DataFrame) -> DataFrame:
    """Query blocks with, in the order of their ids, the score that each query's kth result reaches."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for ids, known in zip(batch.column("q_ids").to_pylist(), batch.column("known").to_pylist()):
                least_of = {x["query_id"]: x["least"] for x in known or []}
                names = np.frombuffer(ids, np.int64)
                values.append(np.array([least_of.get(int(x), -np.inf) for x in names], np.float64).tobytes())
            kept = [batch.column(n) for n in ("q_rows", "q_ids", "q_vectors")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(values, pa.binary())], ["q_rows", "q_ids", "q_vectors", "q_least"])

    names = asked.mapInArrow(_query_names, "q_block long, query_id long")
    known = names.join(least, "query_id").groupBy("q_block").agg(
        F.collect_list(F.struct("query_id", "least")).alias("known")
    )
    return asked.join(known, "q_block", "left").mapInArrow(
        fill, "q_rows int, q_ids binary, q_vectors binary, q_least binary"
    )


def _query_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(batch.column("q_block").to_pylist(), batch.column("q_ids").to_pylist()):
            names = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), block)), pa.array(names)], ["q_block", "query_id"])

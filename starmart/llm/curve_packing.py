"""Packing documents into training sequences along a space-filling curve.

Every document is encoded and its tokens are projected to a few dimensions, so
that texts with similar words lie close together. A Hilbert curve through that
space puts neighbours next to each other in one order. Documents are laid end
to end in this order and the line is cut into sequences of full length, so a
sequence holds related texts and only the very last one needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.word_tokens import word_tokenizer

DIMENSIONS = 4
CURVE_BITS = 5
PIECES = "row long, doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_DIRECTIONS = np.random.default_rng(11).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of cells with whole coordinates below 2**bits.

    Works from the highest bit of the coordinates down, undoing the reflections
    and exchanges of axes that the curve makes on its way, then reads the
    coordinates' bits in turn as a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for axis in x:
            inverted = (axis & bit) != 0
            exchanged = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, exchanged)
            axis ^= exchanged
        bit >>= 1
    key = np.zeros(x.shape[1], np.int64)
    last = np.zeros_like(key)
    for place in range(bits - 1, -1, -1):
        for axis in x:
            last = last ^ ((axis >> place) & 1)
            key = key << 1 | last
    return key


def _encode(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            ids, sizes, places = [], [], []
            for text in batch.column("text"):
                own = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id))
                ids.append(own.tobytes())
                sizes.append(len(own))
                places.append(_DIRECTIONS[own & 0xFFFF].mean(axis=0, dtype=np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 *(pa.array([float(p[d]) for p in places], pa.float64()) for d in range(DIMENSIONS))],
                ["row", "doc_id", "n", "ids", *(f"x{d}" for d in range(DIMENSIONS))],
            )

    return encode


def _keys(cuts: list[list[float]]):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.searchsorted(np.array(c), batch.column(f"x{d}").to_numpy(), "right") for d, c in enumerate(cuts)]
            key = hilbert_keys(np.stack(cells, axis=1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n"), pa.array(key)], ["row", "n", "key"])

    return keys


def _line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each document begins on its task's part of the line."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = before + np.cumsum(batch.column("n").to_numpy())
        sizes = batch.column("n").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(ends - sizes), batch.column("n")],
            ["row", "part", "at", "n"],
        )
        before = int(ends[-1]) if len(ends) else before


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("row", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
        ])
        for batch in batches:
            out = []
            for row, doc, at, ids in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "at", "ids"))):
                size, start = len(ids) // 4, 0
                while start < size:
                    sequence, offset = divmod(at + start, length)
                    end = min(size, start + length - offset)
                    out.append((row, doc, start, end - start, ids[4 * start : 4 * end], size, sequence, offset))
                    start = end
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else [pa.array([], f.type) for f in schema], schema=schema)

    return cut


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens.

    One row per piece: the document and the place of the piece in it, its
    token ids (unsigned 32-bit, little-endian), the document's number of
    tokens, and the sequence and the place there. ``row`` tells documents with
    equal or null ids apart. Each document ends with ``end_id``; null texts
    are empty. Sequences are full except for the last.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    axes = [f"x{d}" for d in range(DIMENSIONS)]
    encoded = stored(
        rows.mapInArrow(_encode(tokenizer_path, end_id), "row long, doc_id long, n long, ids binary, " + ", ".join(f"{a} double" for a in axes)),
        "encoded",
    )
    shares = [i / (1 << CURVE_BITS) for i in range(1, 1 << CURVE_BITS)]
    cuts = [c or [0.0] for c in encoded.approxQuantile(axes, shares, 0.005)]
    keyed = encoded.select("row", "n", *axes).mapInArrow(_keys(cuts), "row long, n long, key long")
    line = stored(
        keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
        .mapInArrow(_line_up, "row long, part int, at long, n long"),
        "line",
    )
    offsets, total = [], 0
    for row in sorted(line.groupBy("part").agg(F.sum("n").alias("n")).collect()):
        offsets.append((row["part"], total))
        total += row["n"]
    earlier = docs.sparkSession.createDataFrame(offsets, "part int, earlier long")
    placed = line.join(F.broadcast(earlier), "part").select("row", (F.col("at") + F.col("earlier")).alias("at"))
    return encoded.select("row", "doc_id", "ids").join(placed, "row").select("row", "doc_id", "at", "ids").mapInArrow(_cut(length), PIECES)

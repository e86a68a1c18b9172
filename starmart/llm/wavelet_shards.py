"""Token ids in wavelet-matrix shards that answer queries without being unpacked.

A shard is one compressed file with the tokens of neighbouring documents. Its
wavelet matrix holds one plane of bits for each binary digit of the ids, from
the highest down. Between planes the tokens are dealt anew: those with a 0
first, those with a 1 after them, each in their former order. With the number
of ones before every block of bits, any token can be read, the occurrences of
an id before any place counted, and its k-th occurrence found, in one step per
plane.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.word_tokens import word_tokenizer
from starmart.sources.warehouse import shared_folder

BLOCK_BYTES = 64
SHARD_TOKENS = 1 << 20
SHARD_SCHEMA = (
    "part int, before long, n_tokens long, depth int, doc_ids binary, lengths binary, zeros binary, planes binary, ones binary"
)
_ARROW = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("depth", pa.int32()), ("doc_ids", pa.binary()),
    ("lengths", pa.binary()), ("zeros", pa.binary()), ("planes", pa.binary()), ("ones", pa.binary()),
])


@dataclass
class WaveletMatrix:
    """Bit planes from the highest digit down, the zeros in each, and the ones before each block."""

    size: int
    zeros: np.ndarray
    planes: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build the matrix of an array of unsigned ids."""
        depth = max(1, int(tokens.max(initial=0)).bit_length())
        blocks = len(tokens) // (8 * BLOCK_BYTES) + 1
        planes = np.zeros((depth, blocks * BLOCK_BYTES), np.uint8)
        zeros = np.zeros(depth, np.int64)
        now = tokens.astype(np.uint16 if depth <= 16 else np.uint32)
        for level in range(depth):
            bits = (now >> (depth - 1 - level)) & 1 == 1
            packed = np.packbits(bits)
            planes[level, : len(packed)] = packed
            low = now[~bits]
            zeros[level] = len(low)
            now = np.concatenate([low, now[bits]])
        per_block = np.bitwise_count(planes).reshape(depth, blocks, BLOCK_BYTES).sum(axis=2, dtype=np.int64)
        ones = np.concatenate([np.zeros((depth, 1), np.int64), np.cumsum(per_block, axis=1)[:, :-1]], axis=1)
        return cls(len(tokens), zeros, planes, ones)

    def _ones_before(self, level: int, place: int) -> int:
        block, byte = place // (8 * BLOCK_BYTES), place // 8
        count = int(self.ones[level, block]) + int(np.bitwise_count(self.planes[level, block * BLOCK_BYTES : byte]).sum())
        return count + (int(self.planes[level, byte]) >> (8 - place % 8)).bit_count()

    def _bit(self, level: int, place: int) -> int:
        return int(self.planes[level, place // 8]) >> (7 - place % 8) & 1

    def token(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level in range(len(self.zeros)):
            bit, ones = self._bit(level, place), self._ones_before(level, place)
            value = value << 1 | bit
            place = int(self.zeros[level]) + ones if bit else place - ones
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before the place ``end``, by default anywhere."""
        start, end = 0, self.size if end is None else end
        if token >> len(self.zeros):
            return 0
        for level in range(len(self.zeros)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return end - start

    def find(self, token: int, k: int = 0) -> int | None:
        """The place of the k-th occurrence of an id, from 0; None if there are fewer."""
        if self.count(token) <= k:
            return None
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            if self.count(token, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.size).view(bool)
            zeros, earlier = self.zeros[level], np.empty_like(values)
            earlier[~bits] = values[:zeros]
            earlier[bits] = values[zeros:] | values.dtype.type(1 << (len(self.zeros) - 1 - level))
            values = earlier
        return values.astype(np.uint32)


def _encode(path: str, end_id: int, shard_tokens: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = word_tokenizer(path), TaskContext.get().partitionId(), 0
        names, pieces, held = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(pieces))
            row = {
                "part": part, "before": before, "n_tokens": held, "depth": len(matrix.zeros), "doc_ids": np.array(names, np.int64).tobytes(),
                "lengths": np.array([len(p) for p in pieces], np.int64).tobytes(), "zeros": matrix.zeros.tobytes(),
                "planes": matrix.planes.tobytes(), "ones": matrix.ones.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], _ARROW)

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id))
                names.append(name)
                pieces.append(ids)
                held += len(ids)
                if held >= shard_tokens:
                    yield shard()
                    before, names, pieces, held = before + held, [], [], 0
        if pieces:
            yield shard()

    return encode


def write_shards(
    docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 1, shard_tokens: int = SHARD_TOKENS
) -> str:
    """Encode whole texts in ascending ``doc_id`` order and write one file per shard; return the folder.

    Every document ends with ``end_id``; null texts are empty. A shard closes
    once it holds ``shard_tokens`` ids, and a document is never split. Rows
    without an id are left out.
    """
    folder = folder or f"{shared_folder(docs.sparkSession)}/token-shards-{uuid.uuid4().hex}"
    ordered = (
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    (
        ordered.mapInArrow(_encode(tokenizer_path, end_id, shard_tokens), SHARD_SCHEMA)
        .write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(folder)
    )
    return folder


def matrix_of(row: dict) -> WaveletMatrix:
    """The wavelet matrix of a shard's row."""
    depth = row["depth"]
    return WaveletMatrix(
        row["n_tokens"], np.frombuffer(row["zeros"], np.int64), np.frombuffer(row["planes"], np.uint8).reshape(depth, -1),
        np.frombuffer(row["ones"], np.int64).reshape(depth, -1),
    )


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tokens = matrix_of(row).tokens()
            lengths = np.frombuffer(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(tokens[e - n : e].astype("<u4").tobytes()) for e, n in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(np.frombuffer(row["doc_ids"], np.int64)),
                 pa.array(row["before"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from its shard.

    ``start`` counts the ids of all documents before it. The shards of a task
    know their place within it; the sums of earlier tasks, one number each,
    are added here.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    offsets, total = [], 0
    for row in sorted(shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()):
        offsets.append((row["part"], total))
        total += row["n"]
    earlier = spark.createDataFrame(offsets, "part int, earlier long")
    documents = shards.mapInArrow(_summaries, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents.join(F.broadcast(earlier), "part").select(
        "doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"
    )

"""Packing documents into few sequences by linear grouping.

Only documents longer than a sequence are cut. What remains is a bin-packing
problem with lengths up to the size of a sequence:

1. Long pieces are lined up by length and dealt into groups of equal number;
   each group counts as one length, that of its longest piece.
2. For so few lengths, the best mixes for one sequence are found by linear
   programming. This works on a table of lengths, whatever the number of documents.
3. The actual pieces take the places of their group's length.
4. Shorter pieces, and the few long ones without a place, go where they leave
   the least room, each task filling its own share of the sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.bin_patterns import bin_patterns
from starmart.llm.storage import stored
from starmart.llm.word_tokens import word_tokenizer

GROUPS = 128
LONG_SHARE = 0.4  # pieces above this share of a sequence are placed by patterns
PIECES_PER_TASK = 8192
OPENED = 1 << 40  # sequences opened by a task are numbered from here on

PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
])


def _encode(path: str, length: int, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), length)):
                    own = ids[start : start + length]
                    out.append((doc, piece, start, len(own), own.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [()] * 5, PIECE_SCHEMA)], schema=PIECE_SCHEMA)

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """All documents as pieces of at most ``length`` tokens, with an ``id`` for each piece.

    Each document ends with ``end_id``; null texts are empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInArrow(_encode(tokenizer_path, length, end_id), "doc_id long, piece int, start long, length long, ids binary")
    return stored(pieces.withColumn("id", F.monotonically_increasing_id()), "token-pieces")


def _line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of each row within its task."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        places = np.arange(before, before + len(batch))
        before += len(batch)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("length"), pa.array(np.full(len(batch), part, np.int32)), pa.array(places)],
            ["id", "length", "part", "place"],
        )


def _take_places(group_size: int, places: list[list[tuple[int, int, int]]]):
    """The planned sequence of each long piece; null where its group has more pieces than places.

    ``places`` lists for each group, in turn: the first place of a pattern, the
    first sequence of that pattern, and how many pieces of the group it takes.
    """

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, rank = np.divmod(batch.column("place").to_numpy(), group_size)
            sequence = np.full(len(group), -1)
            for g in np.unique(group):
                firsts, sequences, several = np.array(places[g]).T
                own = np.flatnonzero((group == g) & (rank < firsts[-1]))
                at = np.searchsorted(firsts, rank[own], "right") - 1
                sequence[own] = sequences[at] + (rank[own] - firsts[at]) // several[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("length"), pa.array(sequence, mask=sequence < 0)], ["id", "length", "sequence_id"]
            )

    return take


def _place_long(pieces: DataFrame, counts: dict[int, int], length: int) -> DataFrame:
    """``id, length, sequence_id`` of the long pieces; a null sequence is still to be found."""
    lengths = sorted(counts, reverse=True)
    ends = np.cumsum([counts[n] for n in lengths])
    group_size = max(1, -(-int(ends[-1]) // GROUPS)) if lengths else 1
    firsts = np.arange(0, int(ends[-1]) if lengths else 0, group_size)
    sizes = np.array([lengths[np.searchsorted(ends, at, "right")] for at in firsts], np.int64)
    numbers = np.diff(np.append(firsts, ends[-1:]))
    places: list[list[tuple[int, int, int]]] = [[] for _ in firsts]
    taken, sequences = np.zeros(len(firsts), np.int64), 0
    for pattern, times in bin_patterns(sizes, numbers, length) if lengths else ():
        for g in np.flatnonzero(pattern > 0):
            places[g].append((int(taken[g]), sequences, int(pattern[g])))
        taken += np.maximum(pattern, 0) * int(times)
        sequences += int(times)
    for g, own in enumerate(places):
        own.append((int(taken[g]), 0, 1))

    line = stored(
        pieces.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
        .mapInArrow(_line_up, "id long, length long, part int, place long"),
        "long-pieces",
    )
    offsets, total = [], 0
    for part, n in sorted(line.groupBy("part").count().collect()):
        offsets.append((part, total))
        total += n
    earlier = pieces.sparkSession.createDataFrame(offsets, "part int, earlier long")
    return (
        line.join(F.broadcast(earlier), "part").select("id", "length", (F.col("place") + F.col("earlier")).alias("place"))
        .mapInArrow(_take_places(group_size, places), "id long, length long, sequence_id long")
    )


def _best_fit(length: int):
    """Put every piece into the sequence where it leaves the least room; rows with no id are sequences begun before."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun: list[list[int]] = [[] for _ in range(length + 1)]  # sequences by the room they have
        rooms = 0  # bit n is set while a sequence has room for n tokens
        opened = OPENED * (TaskContext.get().partitionId() + 1)
        for batch in batches:
            ids, found = batch.column("id").to_pylist(), []
            for piece, size, sequence in zip(ids, batch.column("length").to_pylist(), batch.column("sequence_id").to_pylist()):
                if piece is None:
                    room = length - size
                else:
                    enough = rooms >> size
                    if enough:
                        room = size + (enough & -enough).bit_length() - 1
                        sequence = begun[room].pop()
                        if not begun[room]:
                            rooms ^= 1 << room
                    else:
                        room, sequence, opened = length, opened, opened + 1
                    found.append((piece, sequence, size))
                    room -= size
                begun[room].append(sequence)
                rooms |= 1 << room
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "sequence_id", "length"])

    return fill


def place_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``id, sequence_id, offset`` for pieces ``id, length`` of at most ``length`` tokens.

    Sequences are numbered in no particular order. Takes a stored table, as
    it is read several times.
    """
    spark = pieces.sparkSession
    long = int(length * LONG_SHARE)
    counts = {r["length"]: r["count"] for r in pieces.where(F.col("length") < length).groupBy("length").count().collect()}
    placed = stored(
        _place_long(pieces.where((F.col("length") > long) & (F.col("length") < length)), {n: c for n, c in counts.items() if n > long}, length),
        "placed-pieces",
    )
    planned = placed.where("sequence_id is not null")
    begun = planned.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    rest = pieces.where(F.col("length") <= long).select("id", "length").union(placed.where("sequence_id is null").select("id", "length"))
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(counts.values()) // PIECES_PER_TASK))
    # Sequences begun by patterns come first, then pieces from the longest to the shortest.
    filled = stored(
        begun.select(F.lit(None).cast("long").alias("id"), "length", "sequence_id")
        .union(rest.select("id", "length", F.lit(None).cast("long")))
        .repartition(tasks, F.xxhash64("id", "sequence_id"))
        .sortWithinPartitions(F.col("id").isNotNull(), F.desc("length"), "id", "sequence_id")
        .mapInArrow(_best_fit(length), "id long, sequence_id long, length long"),
        "filled-sequences",
    )
    full = pieces.where(F.col("length") == length).select("id", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    before = Window.partitionBy("sequence_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    shared = planned.select("id", "sequence_id", "length").union(filled)
    return shared.select("id", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")).union(full)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of all documents with their token ids and their places in the sequences.

    ``ids`` holds unsigned 32-bit integers, little-endian. Rows with equal or
    null ids are documents of their own; an empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer_path, length, end_id)
    return pieces.join(place_pieces(pieces.select("id", "length"), length), "id").drop("id")

"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

Texts are split into words by the vocabulary's pattern. Each task keeps the
distinct words it meets and encodes new ones together. A table with one row per
word and byte is joined with the table of merges, which gives every adjoining
pair its rank. A recursive query then contracts, in every word, the leftmost
pair of minimum rank and looks up the two pairs that this makes, until no pair
of any word can be merged. Decoding joins the ids with the vocabulary and
aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HELD_WORDS = 400_000
WORDS_AT_ONCE = 20_000

CONTRACT = """
with recursive line(word, ids, ranks, least_rank) as (
    select word, list(id order by place), list(coalesce(merged, 2147483647) order by place),
        min(coalesce(merged, 2147483647))
    from bytes left join merges on merges.first = bytes.id and merges.second = bytes.next
    group by word
    union all
    select word, ids, ranks, list_min(ranks) from (
        select word,
            ids[1:best - 1] || [least_rank] || ids[best + 2:] as ids,
            ranks[1:greatest(best - 2, 0)]
                || case when best > 1 then [coalesce(before.merged, 2147483647)] else [] end
                || [coalesce(behind.merged, 2147483647)] || ranks[best + 2:] as ranks
        from (select *, list_position(ranks, least_rank) as best from line where least_rank < 2147483647) pair
        left join merges before on best > 1 and before.first = ids[best - 1] and before.second = least_rank
        left join merges behind on behind.first = least_rank and behind.second = ids[best + 2]
    ) contracted
),
done as (
    select word, ids, generate_subscripts(ids, 1) as place, unnest(ids) as id
    from line where least_rank = 2147483647
)
select word, any_value(ids) as ids, string_agg(shown, '' order by place) as decoded
from done join vocabulary using (id)
group by word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes and their rank, which is their id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteTokenizer:
    """Encodes and decodes the distinct words of texts in a DuckDB database of its own."""

    def __init__(self, path: str):
        import duckdb
        import regex

        ranks = read_ranks(path)
        self.split = regex.compile(PATTERN).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, bytes] = {}
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        first, second, merged = (pa.array(c, pa.int32()) for c in zip(*merges))
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", first=first, second=second, merged=merged)
        # Bytes are shown as the characters with the same numbers, so that text functions can join them.
        self._table("vocabulary", id=pa.array(ranks.values(), pa.int32()), shown=pa.array([t.decode("latin-1") for t in ranks]))

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"create or replace table {name} as select * from given")
        self.database.unregister("given")

    def _learn(self, words: list[str]) -> None:
        """Encode new words and decode them again, keeping both results."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(r) for r in raw])
        ends = np.cumsum(lengths)
        ids = self.single[np.frombuffer(b"".join(raw), np.uint8)]
        following = np.append(ids[1:], np.int32(-1))
        following[ends - 1] = -1
        self._table(
            "bytes",
            word=pa.array(np.repeat(np.arange(len(raw), dtype=np.int32), lengths)),
            place=pa.array(np.arange(len(ids))),
            id=pa.array(ids),
            next=pa.array(following),
        )
        for batch in self.database.sql(CONTRACT).to_arrow_table().to_batches():
            lists = batch.column("ids")
            numbers = lists.flatten().to_numpy().astype("<u4").tobytes()
            stops = (4 * np.cumsum(lists.value_lengths().to_numpy())).tolist()
            start = 0
            for word, stop, decoded in zip(batch.column("word").to_pylist(), stops, batch.column("decoded").to_pylist()):
                self.ids[words[word]] = numbers[start:stop]
                self.decoded[words[word]] = decoded.encode("latin-1")
                start = stop

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids, as little-endian unsigned 32-bit integers, and the bytes they decode to."""
        parts = [self.split(t) for t in texts]
        if len(self.ids) > HELD_WORDS:
            self.ids.clear()
            self.decoded.clear()
        new = [w for w in set().union(*parts) if w not in self.ids]
        for at in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[at : at + WORDS_AT_ONCE])
        for own in parts:
            yield b"".join(map(self.ids.__getitem__, own)), b"".join(map(self.decoded.__getitem__, own))


@cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per file and worker process."""
    return ByteTokenizer(path)


def rank_file(folder: str | None = None, name: str = BYTE_BPE) -> str:
    """Path of a rank file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _slices(texts: pa.Array, chars: int = 1 << 21) -> Iterator[tuple[int, list[str]]]:
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= chars:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every whole text, both binary; null texts are empty.

    ``ids`` are little-endian unsigned 32-bit integers, as the tiktoken library
    gives them without special tokens; ``decoded`` are the bytes made from them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        for batch in batches:
            for first, texts in _slices(batch.column("text")):
                ids, decoded = zip(*tokenizer.encode(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first : first + len(texts)], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, decoded binary")

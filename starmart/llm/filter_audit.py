"""What each filter of a cleaning pipeline removes, in every order the filters could run.

Five filters judge every whole text:

- A: fewer than 200 words
- B: less than half of the words distinct
- C: more than 2 per cent capital letters A-Z
- D: holds one of the marks # $ % & * |
- E: an exact copy of a text with a smaller id, anywhere in the table

Four of them look at one text only. For the copies, texts are gathered by how
they begin: each task folds its own texts into a compressed trie first, so a
text that many documents share leaves it once, and ranges of beginnings are
then folded into tries that keep the smallest id of every text. Where much
text begins alike, longer beginnings tell regions apart, so a trie never has
to hold more than one region.

Every document becomes a set of failed filters. There are at most 32 of them,
so the effect of any order follows from one small table of counts per part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.text_tries import TextTrie
from starmart.operators.facts import join_dimension

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
FIRST_LENGTH = 16
REGION_BYTES = 4 << 20
FOLD_BYTES = 32 << 20  # text that a task holds before it passes its distinct texts on


def _failed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which of the filters A to D every text fails, as bits."""
    for batch in batches:
        texts, found = batch.column("text"), []
        for text, points in zip(texts.cast(pa.binary()), pc.utf8_length(texts).to_pylist()):
            text = text.as_py()
            words = text.split()
            fails = (
                len(words) < 200,
                100 * len(set(words)) < 50 * len(words),
                100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * points,
                len(text.translate(None, MARKS)) < len(text),
            )
            found.append(sum(1 << i for i, failed in enumerate(fails) if failed))
        kept = [batch.column(c) for c in ("doc_id", "digest", "part")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.int32())], ["doc_id", "digest", "part", "failed"])


def _beginning(length: int) -> Column:
    return F.substring(F.col("text").cast("binary"), 1, length)


def crowded_beginnings(texts: DataFrame, region_bytes: int) -> set[tuple[int, int]]:
    """Length and checksum of every beginning that over ``region_bytes`` of distinct texts share.

    There can be no more of them, per length, than the table is times larger
    than a region. Two beginnings with one checksum only lengthen both.
    """
    found, length = set(), FIRST_LENGTH
    while True:
        regions = (
            texts.groupBy(_beginning(length).alias("beginning"), "digest").agg(F.max(F.octet_length("text")).alias("bytes"))
            .groupBy("beginning").agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("longest"))
            .where((F.col("bytes") > region_bytes) & (F.col("bytes") > F.col("longest")))
        )
        crowded = [r[0] for r in regions.select(F.crc32("beginning")).distinct().collect()]
        if not crowded:
            return found
        found |= {(length, c) for c in crowded}
        texts = texts.where(F.crc32(_beginning(length)).isin(crowded) & (F.octet_length("text") > length))
        length *= 8


def _fold(crowded: set[tuple[int, int]]):
    """The distinct texts of a task with their smallest ids, under the beginning that names their region."""

    def rows(trie: TextTrie) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for text, (doc, digest) in trie:
            length = FIRST_LENGTH
            while (length, zlib.crc32(text[:length])) in crowded:
                length *= 8
            out.append((text[:length], text, doc, digest))
            size += len(text)
            if size > 8 << 20:
                yield _batch(out)
                out, size = [], 0
        yield _batch(out)

    def _batch(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [(), (), (), ()]
        kinds = (pa.binary(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["beginning", "text", "doc_id", "digest"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            docs, digests = batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist()
            for text, doc, digest in zip(batch.column("text").cast(pa.binary()), docs, digests):
                trie.add(text.as_py(), (doc, digest))
                if trie.held > FOLD_BYTES:
                    yield from rows(trie)
                    trie = TextTrie()
        yield from rows(trie)

    return fold


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id of every text, from rows in the order of their regions."""
    trie, region = TextTrie(), None

    def firsts() -> pa.RecordBatch:
        ids, digests = list(zip(*(value for _, value in trie))) or [(), ()]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.int64())], ["doc_id", "digest"])

    for batch in batches:
        docs, digests = batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist()
        for beginning, text, doc, digest in zip(batch.column("beginning"), batch.column("text"), docs, digests):
            beginning = beginning.as_py()
            if beginning != region and trie.held > 1 << 20:
                yield firsts()
                trie = TextTrie()
            region = beginning
            trie.add(text.as_py(), (doc, digest))
    yield firsts()


def first_copies(texts: DataFrame, region_bytes: int = REGION_BYTES) -> DataFrame:
    """``doc_id, digest`` of the document with the smallest id among those with the same text.

    Takes rows of ``doc_id, text, digest`` without nulls, the digest being
    any function of the text.
    """
    crowded = crowded_beginnings(texts, region_bytes)
    folded = stored(
        texts.mapInArrow(_fold(crowded), "beginning binary, text binary, doc_id long, digest long"), "folded-texts"
    )
    return folded.repartitionByRange("beginning").sortWithinPartitions("beginning").mapInArrow(_first_holders, "doc_id long, digest long")


def failed_filters(docs: DataFrame, part_column: str = "source", region_bytes: int = REGION_BYTES) -> DataFrame:
    """``doc_id, part, failed`` for every document: bit i is set if it fails the i-th filter.

    Null texts are empty. A document with a null id is no copy, and others are
    no copies of it. Rows that repeat both the id and the text of the first
    document with that text are no copies either.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        text.alias("text"), F.xxhash64(text).alias("digest"),
    )
    firsts = first_copies(rows.where("doc_id is not null").select("doc_id", "text", "digest"), region_bytes)
    own = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "digest"))
    judged = rows.mapInArrow(_failed, "doc_id long, digest long, part string, failed int").select("doc_id", "part", "failed", own.alias("row"))
    first = firsts.select(own.alias("row"), F.lit(True).alias("first"))
    copy = F.col("row").isNotNull() & F.col("first").isNull()
    return join_dimension(judged, first, "row", None).select(
        "doc_id", "part", F.when(copy, F.col("failed").bitwiseOR(COPY)).otherwise(F.col("failed")).alias("failed")
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part_column: str = "source", region_bytes: int = REGION_BYTES) -> DataFrame:
    """The effect of every filter at every step of all 120 orders, per part of the table.

    ``kept``: documents left after the step; ``removed`` by it; ``redundant``:
    failing its filter but removed earlier; ``unique_fails``: failing no other
    filter; ``good_lost`` and ``toxic_lost``: removed documents labelled with
    quality 1 and toxic 1; ``shapley``: what the filter removes, summed over
    all orders. An id with several labels counts as good, or toxic, if one of
    them says so. An empty table gives no rows.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("int")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("toxic"),
    )
    sets = (
        join_dimension(failed_filters(docs, part_column, region_bytes), marks, "doc_id", None)
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
        .groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    )
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            steps.append(f"('{''.join(order)}', {step}, {before}, {own})")
            before |= own
    orders = F.expr(f"inline(array({', '.join(steps)}))")

    def total(column: str, condition: str) -> Column:
        return F.expr(f"aggregate(sets, 0L, (sum, s) -> sum + if({condition}, s.{column}, 0L))")

    own_fault, in_time = "s.failed & own != 0", "s.failed & before = 0"
    return sets.select("part", "sets", orders).toDF("part", "sets", "filter_order", "step", "before", "own").select(
        "part", "filter_order", "step",
        total("n", "s.failed & (before | own) = 0").alias("kept"),
        total("n", f"{own_fault} and {in_time}").alias("removed"),
        total("n", f"{own_fault} and not {in_time}").alias("redundant"),
        total("n", "s.failed = own").alias("unique_fails"),
        total("good", f"{own_fault} and {in_time}").alias("good_lost"),
        total("toxic", f"{own_fault} and {in_time}").alias("toxic_lost"),
        # Of a document's failed filters, each comes first in an equal share of the orders.
        F.expr(f"aggregate(sets, 0L, (sum, s) -> sum + if({own_fault}, s.n * 120 div bit_count(s.failed), 0L))").alias("shapley"),
    )

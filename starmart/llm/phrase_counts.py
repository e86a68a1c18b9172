"""Exact counts of the frequent phrases of each language, shorter phrases before longer ones.

A phrase can only be frequent if its parts are. After the words, pairs are
counted only where both words may be frequent, and longer phrases only where
the phrases that are one word shorter may be. What may be frequent is looked up in a bit table of
fixed size: it holds a bit for every frequent phrase, so it never hides one,
however large the corpus is; a clash of bits only costs a count in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import mix, text_bytes, word_hashes
from starmart.llm.storage import stored

BLANK, END = b" \t", b".,;:!?\n\v\f\r"
TABLE_BITS = 1 << 26
SEGMENT_BYTES = 2 << 20
ROWS_AT_ONCE = 1 << 16
COUNTED = "key string, n long"  # a language and a phrase, on lines of their own: one text is shuffled in less space than two
ALL_WORDS = ""  # the phrase under which all words of a language are counted

_LOWER = bytes(c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in range(256))
_SOLID = bytes(c not in BLANK + END for c in range(256))
_ENDS = bytes(c in END for c in range(256))


def _flags(raw: bytes, table: bytes) -> np.ndarray:
    """Whether each byte has the property that a table of all bytes gives."""
    return np.frombuffer(raw.translate(table), bool)


class Words:
    """The words of some texts: ``names``, and for every word its number there and its piece of text.

    A piece ends where a text or a clause ends; phrases lie within pieces.
    """

    def __init__(self, texts: pa.Array):
        raw, starts = text_bytes(texts)
        raw, starts = raw[starts[0] : starts[-1]].tobytes().translate(_LOWER), starts - starts[0]
        solid = _flags(raw, _SOLID)
        first = np.zeros(len(raw) + 1, bool)
        first[starts] = True
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | first[1:-1]
        ends[:-1] &= ~solid[1:] | first[1:-1]
        at = np.flatnonzero(begins)
        offsets = np.append(0, np.cumsum(np.flatnonzero(ends) + 1 - at)).astype(np.int32)
        letters = pa.py_buffer(raw.translate(None, BLANK + END))
        found = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        self.names = found.dictionary
        self.ids = found.indices.to_numpy().astype(np.int64)
        self.piece = np.cumsum(_flags(raw, _ENDS) | first[:-1], dtype=np.int32)[at]


def _places(phrases: pa.Array, words: int) -> np.ndarray:
    """The bit of each phrase of so many words."""
    hashes, _ = word_hashes(phrases)
    return _bits(hashes.reshape(-1, words).T)


def _bits(hashes) -> np.ndarray:
    """The bit of phrases whose first, second, ... words have these hashes."""
    joined = reduce(lambda before, own: mix(before * np.uint64(0x9E3779B97F4A7C15) + own), hashes)
    return (joined & np.uint64(TABLE_BITS - 1)).astype(np.int64)


def _marked(table: Broadcast, places: np.ndarray) -> np.ndarray:
    bits = np.frombuffer(table.value, np.uint8)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def frequent_table(counts: DataFrame, words: int) -> Broadcast:
    """A bit table of the phrases of so many words; its size does not depend on their number."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # Spark counts the bits of a bitmap from 1
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch.column("phrase"), words) + 1)], ["place"])

    parts = (
        counts.where(F.col("phrase") != ALL_WORDS).select("phrase").mapInArrow(places, "place long")
        .groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    table = bytearray(TABLE_BITS // 8)
    for bucket, bits in parts.collect():
        table[(bucket - 1) * len(bits) : bucket * len(bits)] = bits
    return counts.sparkSession.sparkContext.broadcast(bytes(table))


def _by_language(count):
    """Apply a count of texts to the texts of each language in turn, some megabytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column("lang"), batch.column("text")
            for lang in langs.unique().to_pylist():
                own, i = texts.filter(pc.equal(langs, lang)), 0
                ends = np.cumsum(pc.binary_length(own).to_numpy())
                while i < len(own):
                    before = ends[i - 1] if i else 0
                    j = max(i + 1, int(np.searchsorted(ends, before + SEGMENT_BYTES)))
                    for phrases, n in count(Words(own.slice(i, j - i))):
                        for at in range(0, len(n), ROWS_AT_ONCE):
                            some = pa.array(n[at : at + ROWS_AT_ONCE], pa.int64())
                            keys = pc.binary_join_element_wise(lang, phrases.slice(at, len(some)), "\n")
                            yield pa.RecordBatch.from_arrays([keys, some], ["key", "n"])
                    i = j

    return run


def _count_words(words: Words):
    yield words.names, np.bincount(words.ids, minlength=len(words.names))
    yield pa.array([ALL_WORDS]), np.array([len(words.ids)])


def _pairs(words: Words, frequent: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Where two words that may be frequent follow each other, and both their numbers in one."""
    known = _marked(frequent, _places(words.names, 1))[words.ids]
    at = np.flatnonzero(known[:-1] & known[1:] & (words.piece[:-1] == words.piece[1:]))
    return at, words.ids[at] << 32 | words.ids[at + 1]


def _joined(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, " ")


def _split(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_pairs(frequent: Broadcast):
    def count(words: Words):
        pairs, n = np.unique(_pairs(words, frequent)[1], return_counts=True)
        yield _joined(*(words.names.take(pa.array(side)) for side in _split(pairs))), n

    return count


def _count_longer(frequent: Broadcast, frequent_pairs: Broadcast, frequent_triples: Broadcast | None = None):
    """Phrases of three words in which both pairs may be frequent, or of four words in which both triples may be too."""

    def count(words: Words):
        at, pairs = _pairs(words, frequent)
        hashes = word_hashes(words.names)[0]
        good = _marked(frequent_pairs, _bits([hashes[side] for side in _split(pairs)]))
        at, (distinct, number) = at[good], np.unique(pairs[good], return_inverse=True)
        names = _joined(*(words.names.take(pa.array(side)) for side in _split(distinct)))
        three = np.flatnonzero(at[1:] == at[:-1] + 1)
        if frequent_triples is None:
            found, n = np.unique(number[three] << 32 | words.ids[at[three] + 2], return_counts=True)
            pair, last = _split(found)
            yield _joined(names.take(pa.array(pair)), words.names.take(pa.array(last))), n
            return
        three = three[_marked(frequent_triples, _bits([hashes[words.ids[at[three] + i]] for i in range(3)]))]
        four = three[:-1][three[1:] == three[:-1] + 1]
        found, n = np.unique(number[four] << 32 | number[four + 2], return_counts=True)
        yield _joined(*(names.take(pa.array(side)) for side in _split(found))), n

    return count


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of one to four words that occur ``least`` times or more.

    Takes rows of ``lang, text`` without nulls. Words are joined by single
    spaces. The phrase ``ALL_WORDS`` stands for all words of a language.
    """

    phrase = F.substring_index("key", "\n", -1)  # no phrase has a line break
    lang = F.expr("left(key, length(key) - length(phrase) - 1)")

    def counted(count, name: str) -> DataFrame:
        sums = texts.mapInArrow(_by_language(count), COUNTED).groupBy("key").agg(F.sum("n").alias("n")).withColumn("phrase", phrase)
        return stored(sums.where((F.col("n") >= least) | (F.col("phrase") == ALL_WORDS)).select(lang.alias("lang"), "phrase", "n"), name)

    words = counted(_count_words, "words")
    frequent = frequent_table(words, 1)
    pairs = counted(_count_pairs(frequent), "word-pairs")
    frequent_pairs = frequent_table(pairs, 2)
    triples = counted(_count_longer(frequent, frequent_pairs), "word-triples")
    longest = counted(_count_longer(frequent, frequent_pairs, frequent_table(triples, 3)), "phrases")
    return words.union(pairs).union(triples).union(longest)

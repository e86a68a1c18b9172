"""Near-duplicate groups of documents by an LSH forest over MinHash signatures.

A document is the set of its five-word shingles. Documents with equal sets are
merged first. The signature of each distinct set, read from several starting
places, sorts all documents in as many orders (the trees of the forest).
Documents with much in common share a long prefix in some order and so stand
close to each other there, however dense the region is: where many documents
share a prefix, neighbours are those that share still longer ones.

Neighbours in an order are candidates. In a region of more documents than the
neighbours reach, each is also compared with the region's few most central
documents, which ties edited copies to their original without comparing all
pairs. Candidates whose signatures agree enough are confirmed on the full
shingle sets, the most promising one of each document first; later candidates
matter only where they would join groups that are still apart.

Documents of crowded regions have more neighbours than those looked at. They
are compared once more across groups by their rarest shingles, which misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.hashing import mix, word_hashes
from starmart.llm.rare_shingles import candidates_between_groups
from starmart.llm.storage import stored

WORDS = 5
TREES = 16
STEP = 8  # the signature places between the starts of two orders
DEPTH = 24
LEAST_PREFIX = 3
NEIGHBOURS = 3
HUBS = 3

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**31, TREES * STEP, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADDENDS = _random.integers(0, 2**32, TREES * STEP, dtype=np.uint32)
_PLACES = _random.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    A text of fewer words is one shingle of all of them; a text without words
    has none.
    """
    words, first = word_hashes(texts)
    rolled = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for i, factor in enumerate(_PLACES):
        rolled += words[i : i + len(rolled)] * factor
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(rolled[a : b - WORDS + 1])
        elif b > a:
            yield mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty set, 16 bits each, most significant byte first."""
    values = (shingles >> np.uint64(20)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 1024):
        some = values[None, at : at + 1024] * _FACTORS[:, None] + _ADDENDS[:, None]
        np.minimum(least, some.min(axis=1), out=least)
    return (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype(">u2")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, signatures = [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            if len(found):
                both = [found.sum(dtype=np.uint64), mix(found + np.uint64(1)).sum(dtype=np.uint64)]
                names.append(np.array(both, np.uint64).tobytes())
                signatures.append(signature(found).tobytes())
            else:
                names.append(None)
                signatures.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "n_shingles", "name", "signature"],
        )


def _common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.cumprod(a == b, axis=1).sum(axis=1)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most ``NEIGHBOURS`` places apart in one order that share a long enough prefix."""
    keys, ids = np.zeros((0, DEPTH + 1), np.uint16), np.zeros(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        new = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint16).reshape(len(batch), -1)
        keys = np.concatenate([keys, new])
        ids = np.concatenate([ids, batch.column("id").to_numpy(zero_copy_only=False)])
        fresh = len(ids) - len(new)
        for gap in range(1, NEIGHBOURS + 1):
            later = np.arange(max(fresh, gap), len(ids))
            shared = _common_prefix(keys[later], keys[later - gap]) - 1
            close = shared >= LEAST_PREFIX
            a, b = ids[later[close]], ids[later[close] - gap]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.array(shared[close].astype(np.int32))],
                ["a", "b", "shared"],
            )
        keys, ids = keys[-NEIGHBOURS:], ids[-NEIGHBOURS:]


def _orders(distinct: DataFrame) -> DataFrame:
    """Every document's key in each of the sorted orders, and the region of that order it lies in."""
    turned = f"substring(concat(signature, signature), tree * {2 * STEP} + 1, {2 * DEPTH})"
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    keys = distinct.select("id", "signature", tree).select(
        "id",
        F.concat(F.unhex(F.lpad(F.hex("tree"), 4, "0")), F.expr(turned)).alias("key"),
    )
    return keys.withColumn("region", F.expr(f"substring(key, 1, {2 + 2 * LEAST_PREFIX})"))


def crowded(distinct: DataFrame) -> DataFrame:
    """``id`` of the documents that lie in a region of more documents than neighbours are looked at."""
    regions = _orders(distinct).select("id", "region")
    full = regions.groupBy("region").count().where(F.col("count") > NEIGHBOURS + 1).select("region")
    return regions.join(full, "region", "left_semi").select("id").distinct()


def candidates(distinct: DataFrame) -> DataFrame:
    """Pairs ``a > b`` of ids worth comparing, from rows of ``id, signature``."""
    orders = _orders(distinct)
    close = stored(
        orders.select("id", "key").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
        .mapInArrow(_neighbours, "a long, b long, shared int"),
        "neighbours",
    )
    central = (
        close.select(F.explode(F.array("a", "b")).alias("id"), "shared")
        .groupBy("id").agg(F.sum("shared").alias("weight"))
    )
    regions = orders.join(central, "id").select("id", "weight", "region")
    order = Window.partitionBy("region").orderBy(F.desc("weight"), "id")
    hubs = (
        regions.withColumn("n", F.row_number().over(order)).where(F.col("n") <= HUBS)
        .select("region", F.col("id").alias("hub"))
    )
    to_hub = regions.join(hubs, "region").where("id != hub").select(
        F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")
    )
    return close.select("a", "b").union(to_hub).distinct()


def _promising(least: float):
    """Pairs whose signatures agree in at least that share of places."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sides = [
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), -1) for c in ("sa", "sb")
                ]
                agree = (sides[0] == sides[1]).mean(axis=1)
                table = pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(agree)], ["a", "b", "agree"]
                )
                yield table.filter(pa.array(agree >= least))

    return keep


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])


def _confirmed(percent: int):
    """Pairs whose full sets have 100 * intersection >= percent * union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                merged = np.sort(np.concatenate([a, b]), kind="stable")
                both = int((merged[1:] == merged[:-1]).sum())
                kept.append(100 * both >= percent * (len(merged) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(kept, pa.bool_())
            )

    return check


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    sides = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    sides = sides.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return sides.select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(percent), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every document.

    Two documents are linked when their shingle sets have at least ``percent``
    per cent of their union in common; a group is everything reachable by
    links, named by its smallest id, whose document is the one kept. Empty and
    null texts have no shingles and stand alone. Ids must be unique whole
    numbers; rows with a null id stand alone as well, with a null component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = stored(
        texts.mapInArrow(_fingerprints, "id long, n_shingles long, name binary, signature binary"), "fingerprints"
    )
    distinct = stored(
        prints.where("name is not null and id is not null").groupBy("name")
        .agg(F.min("id").alias("id"), F.min("signature").alias("signature")),
        "distinct-sets",
    )
    signatures = distinct.select("id", "signature")
    pairs = stored(
        candidates(signatures)
        .join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b")
        .select("a", "b", "sa", "sb").mapInArrow(_promising(percent / 100 - 0.13), "a long, b long, agree double"),
        "pairs",
    )
    dense = stored(crowded(signatures), "crowded")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(dense).distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "id long, shingles binary"), "shingles")

    best = (
        pairs.select(F.explode(F.array("a", "b")).alias("id"), "agree", "a", "b")
        .groupBy("id").agg(F.max(F.struct("agree", "a", "b")).alias("p")).select("p.a", "p.b").distinct()
    )
    links = stored(_confirm(best, sets, percent), "links")
    groups = components(links)
    apart = (
        pairs.join(best, ["a", "b"], "left_anti")
        .join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
        .where("coalesce(group_a, a) != coalesce(group_b, b)").select("a", "b")
    )
    joining = stored(_confirm(apart, sets, percent), "links")
    if not joining.isEmpty():
        links = links.union(joining)
        groups = components(links)
    rest = candidates_between_groups(sets.join(dense, "id", "left_semi"), groups, percent)
    found = stored(_confirm(rest, sets, percent), "links")
    if not found.isEmpty():
        groups = components(links.union(found))

    merged = distinct.join(groups.toDF("id", "component"), "id", "left").select(
        "name", F.coalesce("component", "id").alias("component")
    )
    return prints.select("id", "n_shingles", "name").join(merged, "name", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )

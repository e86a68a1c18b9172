"""A quality classifier for graded ratings: ordinal regression with cumulative links.

Every text has one score, the sum of weights of its hashed features. Ordered
thresholds cut the line of scores into grades: the probability that a text is
rated above grade j is sigmoid(score - threshold j), with the same weights for
every j. The model gives the expected grade and the tail probability of the
top grade, on which documents are selected.

The fit uses a bounded sample of labelled texts, drawn evenly by a hash of
their ids; every text is scored whole, on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import mix, text_bytes, word_hashes

BITS = 18
SHAPES = 256


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the indices and values of its features.

    Words count once each, at their hashed place. The shares of the byte
    values, in ``SHAPES`` further places, tell tables, shouting and symbol
    noise from prose.
    """
    words, first = word_hashes(texts)
    places = (mix(words) >> np.uint64(64 - BITS)).astype(np.int64) + SHAPES
    raw, starts = text_bytes(texts)
    for i in range(len(texts)):
        own = np.unique(places[first[i] : first[i + 1]])
        shares = np.sqrt(np.bincount(raw[starts[i] : starts[i + 1]], minlength=SHAPES) / max(1, starts[i + 1] - starts[i]))
        shown = np.flatnonzero(shares)
        values = np.concatenate([shares[shown], np.full(len(own), 0.7)])
        yield np.concatenate([shown, own]), values


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature place, ascending thresholds between grades, and the selection cut-off."""

    weights: np.ndarray
    thresholds: np.ndarray
    least_tail: float = 0.5

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probabilities of a grade above 0, 1, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()) for i, v in _features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
            ["grade", "places", "values"],
        )


def _fit(rows: list, grades: int, rounds: int, decay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, thresholds and the fitted rows' scores, by gradient steps scaled per weight."""
    lengths = np.array([len(r["places"]) // 4 for r in rows])
    places = np.concatenate([np.frombuffer(r["places"], np.int32) for r in rows])
    values = np.concatenate([np.frombuffer(r["values"], np.float32) for r in rows])
    row_of = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
    grade = np.array([r["grade"] for r in rows])
    higher = (grade[:, None] > np.arange(grades - 1)[None, :]).astype(float)
    weights = np.zeros((1 << BITS) + SHAPES)
    share = np.clip(higher.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - share) / share)
    moment, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        scores = np.bincount(row_of, weights[places] * values, len(rows))
        error = OrdinalModel(weights, thresholds).above(scores) - higher
        gradient = np.bincount(places, (error.sum(axis=1) / len(rows))[row_of] * values, len(weights)) + decay * weights
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        rate = 0.05 * (1 - step / (rounds + 1))
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
        thresholds = np.sort(thresholds + error.mean(axis=0))
    return weights, thresholds, np.bincount(row_of, weights[places] * values, len(rows))


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int = 3,
    sample: int = 8_000,
    lost_good: float = 0.015,
    rounds: int = 150,
    decay: float = 1e-5,
) -> OrdinalModel:
    """Fit on at most about ``sample`` rated texts (``doc_id, grade`` with grades from 0).

    A fifth of the sample is held out to set the cut-off: at most ``lost_good``
    of the held-out texts of the top grade fall below it. Without ratings the
    model knows nothing and selects every text.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
    share = min(1.0, sample / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
        .mapInArrow(_sparse_rows, "grade int, places binary, values binary").collect()
    )
    if not rows:
        return OrdinalModel(np.zeros((1 << BITS) + SHAPES), np.zeros(grades - 1), 0.0)
    rows.sort(key=lambda r: (r["places"], r["grade"]))
    held, used = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    weights, thresholds, _ = _fit(used, grades, rounds, decay)
    model = OrdinalModel(weights, thresholds)
    good = [r for r in held if r["grade"] == grades - 1]
    scores = [weights[np.frombuffer(r["places"], np.int32)] @ np.frombuffer(r["values"], np.float32) for r in good]
    tails = np.sort(model.above(np.array(scores))[:, -1]) if scores else np.zeros(1)
    return OrdinalModel(weights, thresholds, min(0.5, float(tails[int(lost_good * len(tails))])))


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, selected`` for every document; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = np.array([own.weights[i] @ v for i, v in _features(batch.column("text"))], np.float64)
            above = own.above(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= own.least_tail)],
                ["doc_id", "expected_grade", "tail_probability", "selected"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, expected_grade double, tail_probability double, selected boolean"
    )


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from two judgements: 0 unreadable, 1 readable but toxic, 2 readable and clean."""
    return labels.select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade")
    )

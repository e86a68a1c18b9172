"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of four-character sequences. Characters are lower
case letters; everything between letters counts as one space. Spark counts the
sequences over all training texts and derives every order of the model from
them: the highest order uses how often a sequence occurs, the lower ones in how
many different contexts. A finished model is a set of sorted arrays, searched
by key. A text belongs to the language whose model gives it the lowest
cross-entropy per character. It is accepted when that is not above what nearly
all training texts of the language reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

ORDER = 4
DISCOUNT = 0.75
MOST_SEQUENCES = 250_000  # of one language and order: at most 32 MB a language in all
SLICE_CHARS = 1 << 20
KNOWN_BITS = 21
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, its lower-case letter in 16 bits, or a space.

    Letters beyond 16 bits share the 6,400 codes for private use, which no letter has.
    """
    table = np.full(0x110000, 32, np.uint64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            code = ord(c.lower()[0])
            table[i] = code if code < 0x10000 else 0xE000 + code % 6400
    return table


def _sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the four-character sequences of some texts, and the text each belongs to.

    A key holds 16 bits a character. Every letter and every space after a
    letter ends one sequence; texts begin with spaces.
    """
    whole = " \n".join(t or "" for t in texts) + " "
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t or "") + 2 for t in texts])
    chars = _letters()[codes]
    solid = chars != 32
    keep = solid.copy()
    keep[1:] |= solid[:-1]
    at = np.flatnonzero(keep)
    chars = np.concatenate([np.full(ORDER - 1, 32, np.uint64), chars[at]])
    owner = np.searchsorted(ends, at, "right")
    keys = np.zeros(len(at), np.uint64)
    own = np.arange(len(at)) - np.searchsorted(owner, np.arange(len(texts)))[owner] if len(at) else at
    for back in range(ORDER):
        part = chars[ORDER - 1 - back : len(chars) - back]
        keys |= np.where(own >= back, part, np.uint64(32)) << np.uint64(16 * back)
    return keys, owner


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in runs of about ``SLICE_CHARS`` characters, with the place of each run's first."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= SLICE_CHARS:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the sequences of each language in a partition, given out whenever many have gathered."""

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for lang, (keys, counts) in held.items():
            keys, counts = _merge(keys, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "g", "n"]
            )

    held, gathered = {}, 0
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, texts in _slices(batch.column("text")):
            keys, owner = _sequences(texts)
            spoken = langs[first : first + len(texts)]
            for lang in set(spoken.tolist()):
                some, counts = np.unique(keys[(spoken == lang)[owner]], return_counts=True)
                own = held.setdefault(lang, ([], []))
                own[0].append(some)
                own[1].append(counts)
                gathered += len(some)
            if gathered > 2_000_000:
                held = {lang: tuple([x] for x in _merge(*own)) for lang, own in held.items()}
                gathered = sum(len(k[0]) for k, _ in held.values())
                if gathered > 1_000_000:
                    yield from rows(held)
                    held, gathered = {}, 0
    yield from rows(held)


@dataclass
class CharacterModel:
    """One language: for each order, sorted keys with discounted shares, and contexts with their back-off weight."""

    shares: dict[int, tuple[np.ndarray, np.ndarray]]
    backs: dict[int, tuple[np.ndarray, np.ndarray]]
    limit: float = float("inf")

    def probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """P(last character | the characters before it) for keys of ``order`` characters."""
        if order == 0:
            return np.full(len(keys), 1 / 65536)
        keys = keys & np.uint64((1 << 16 * order) - 1)
        lower = self.probability(keys, order - 1)
        context = keys >> np.uint64(16)
        return _find(*self.shares[order], keys, 0.0) + _find(*self.backs[order], context, 1.0) * lower


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), otherwise)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def _frequent(level: DataFrame, most: int) -> Column:
    """Whether a row of ``lang, g, n`` is frequent enough for its language to keep at most ``most`` rows.

    The least count is a power of two, so only a few numbers a language are needed to find it.
    """
    digits = level.groupBy("lang", F.length(F.bin("n")).alias("digits")).agg(F.count("*").alias("rows")).collect()
    kept: dict[str, int] = {}
    least: dict[str, int] = {}
    for row in sorted(digits, key=lambda r: -r["digits"]):
        kept[row["lang"]] = kept.get(row["lang"], 0) + row["rows"]
        if kept[row["lang"]] > most:
            least.setdefault(row["lang"], 1 << row["digits"])
    if not least:
        return F.lit(True)
    needed = F.create_map(*(F.lit(x) for pair in least.items() for x in pair))
    return F.col("n") >= F.coalesce(needed[F.col("lang")], F.lit(1))


def learn(docs: DataFrame, most: int = MOST_SEQUENCES) -> dict[str, CharacterModel]:
    """One model per language from all rows of ``text, lang`` whose language is known.

    All texts are counted. A model holds at most ``most`` sequences of each
    order, the frequent ones; the share of the others goes to the back-off
    weight of their context, so probabilities still sum to one.
    """
    counts = (
        docs.where("text is not null and lang is not null").select("text", "lang")
        .mapInArrow(_count, "lang string, g long, n long").groupBy("lang", "g").agg(F.sum("n").alias("n"))
    )
    level = stored(counts, "sequences")
    models: dict[str, CharacterModel] = {}
    for order in range(ORDER, 0, -1):
        context = F.shiftrightunsigned("g", 16)
        held = level.select("lang", "g", "n", context.alias("context"), _frequent(level, most).alias("kept"))
        passed_on = F.when(F.col("kept"), F.least("n", F.lit(DISCOUNT))).otherwise(F.col("n"))
        totals = held.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), (F.sum(passed_on) / F.sum("n")).alias("back"), F.max("kept").alias("needed")
        ).where("needed")
        shares = held.where("kept").join(totals, ["lang", "context"]).select(
            "lang", "g", ((F.col("n") - F.least("n", F.lit(DISCOUNT))) / F.col("total")).alias("share")
        )
        for name, table, key, value in (("shares", shares, "g", "share"), ("backs", totals, "context", "back")):
            rows = table.select("lang", key, value).toPandas()
            for lang in rows["lang"].unique():
                models.setdefault(lang, CharacterModel({}, {}))
            for lang, model in models.items():
                own = rows[rows["lang"] == lang]
                keys = own[key].to_numpy(np.int64).view(np.uint64)
                sort = np.argsort(keys)
                getattr(model, name)[order] = (keys[sort], own[value].to_numpy(np.float64)[sort])
        mask = (1 << 16 * (order - 1)) - 1
        level = level.groupBy("lang", F.col("g").bitwiseAND(F.lit(mask)).alias("g")).agg(F.count("*").alias("n"))
    return models


@dataclass
class Scorer:
    """Cross-entropies under all models, with the results for common sequences kept at hand."""

    models: dict[str, CharacterModel]
    names: list[str] = field(default_factory=list)

    def __post_init__(self):
        self.names = sorted(self.models)
        self.known = np.zeros(1 << KNOWN_BITS, np.uint64)
        self.costs = np.zeros((1 << KNOWN_BITS, len(self.names)), np.float32)

    def _costs(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(self.models[n].probability(keys)) for n in self.names], axis=1).astype(np.float32)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each model, and the number of characters scored."""
        keys, owner = _sequences(texts)
        slot = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - KNOWN_BITS)).astype(np.int64)
        missing = np.unique(keys[self.known[slot] != keys])
        own = (missing * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - KNOWN_BITS)).astype(np.int64)
        self.known[own], self.costs[own] = missing, self._costs(missing)
        again = np.flatnonzero(self.known[slot] != keys)
        others, place = np.unique(keys[again], return_inverse=True)
        costs = self._costs(others)
        sizes = np.bincount(owner, minlength=len(texts))
        out = np.zeros((len(texts), len(self.names)))
        for j in range(len(self.names)):
            cost = self.costs[:, j][slot]
            cost[again] = costs[place, j]
            out[:, j] = np.bincount(owner, cost, len(texts))
        return out / np.maximum(sizes, 1)[:, None], sizes


def _identify(shared):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        limits = np.array([scorer.models[n].limit for n in scorer.names])
        for batch in batches:
            for first, texts in _slices(batch.column("text")):
                bits, sizes = scorer.entropies(texts)
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(texts)), best]
                sure = 1 / np.exp2(-20 * np.clip(bits - least[:, None], 0, 50)).sum(axis=1)
                spoken = sizes > 0
                langs = [scorer.names[b] if s else UNKNOWN for b, s in zip(best, spoken)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first : first + len(texts)], pa.array(langs), pa.array(np.where(spoken, sure, 0.0)),
                     pa.array(np.where(spoken, least, 0.0)), pa.array(spoken & (least <= limits[best]))],
                    ["doc_id", "lang_pred", "score", "bits", "accepted"],
                )

    return identify


def identify_languages(docs: DataFrame, models: dict[str, CharacterModel]) -> DataFrame:
    """``doc_id, lang_pred, score, bits, accepted`` for every document, from its text alone.

    ``bits`` is the cross-entropy per character, ``score`` how clearly the
    language stands out (0 to 1). A text that is null or has no letter is
    ``und`` with score 0 and not accepted; so is every text without any model.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not models:
        return texts.select(
            "doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"), F.lit(False).alias("accepted")
        )
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return texts.mapInArrow(_identify(shared), "doc_id long, lang_pred string, score double, bits double, accepted boolean")


def calibrate(
    models: dict[str, CharacterModel], docs: DataFrame, lost: float = 0.001, few: int = 100, room: float = 0.5
) -> dict[str, CharacterModel]:
    """Set each language's limit so that about the share ``lost`` of its texts is rejected.

    Scores all training texts. The limit leaves ``room`` bits, and once more
    the distance from the middle, for texts that the model has not learned
    from. A model of few texts fits new ones less well than its own, so that room
    grows as texts get fewer and is doubled from ``few`` texts down. A language
    that no training text is assigned to takes the widest limit of the others.
    """
    spread = (
        identify_languages(docs.where("text is not null and lang is not null"), models)
        .where(F.col("lang_pred") != UNKNOWN).groupBy("lang_pred")
        .agg(
            F.count("*").alias("texts"),
            F.percentile_approx("bits", [0.5, 1 - lost], 100_000).alias("at"),
        )
    )
    limits = {}
    for row in spread.collect():
        middle, high = row["at"]
        limits[row["lang_pred"]] = high + (high - middle) + room * (1 + min(1, few / row["texts"]))
    for lang, model in models.items():
        model.limit = limits.get(lang, max(limits.values(), default=float("inf")))
    return models

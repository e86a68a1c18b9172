"""Finding licence notices with a positional index of their rare words.

Each licence is described by the words of a typical notice and a key phrase
that must stand in it unbroken. Documents are counted for every word of the
notices, so the rarest words of a notice are known. A file is looked up by
those rare words only: two of them must point to the same start of the notice,
and the key phrase is then verified in place. Since every occurrence of a
phrase holds its rare words at fixed distances, no occurrence is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower case, and where its key phrase lies among its words."""

    label: str
    words: tuple[str, ...]
    key_at: int
    key_length: int
    base: bool = False


def notice(label: str, text: str, key: str, base: bool = False) -> Notice:
    """A notice whose key phrase is found in its text."""
    words, wanted = tuple(text.split()), tuple(key.split())
    at = next(i for i in range(len(words)) if words[i : i + len(wanted)] == wanted)
    return Notice(label, words, at, len(wanted), base)


BASE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

NOTICES = (
    *(notice(label, phrase, phrase, base=True) for label, phrase in BASE_PHRASES.items()),
    notice("agpl", "gnu affero general public license", "gnu affero general public license"),
    notice("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    notice("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    notice("cc0", "cc0 1 0 universal", "cc0 1 0 universal"),
    notice("cc-by", "creative commons attribution", "creative commons attribution"),
    notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software",
    ),
    notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all documents."""
    vocabulary = sorted({w for n in notices for w in n.words})
    listed = F.array(*map(F.lit, vocabulary))
    met = docs.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect(_words(F.lower("text")), listed))).alias("word"))
    counts = {r["word"]: r["count"] for r in met.where("word is not null").groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def _starts(hits: Column, word: str, offset: int) -> Column:
    """Where the notice would start, for every place of one of its words in the file."""
    return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - F.lit(offset))


def _key_places(n: Notice, rarity: dict[str, float]) -> Column:
    """Starts of the key phrase: two rare words agree on it and the whole phrase stands there."""
    key = n.words[n.key_at : n.key_at + n.key_length]
    rare = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:2]
    first, second = (_starts(F.col("hits"), key[i], i) for i in rare)
    return F.filter(
        F.array_intersect(first, second),
        lambda s: (s >= 0) & (F.slice(F.col("words"), F.greatest(s, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key))),
    )


def _likeness(n: Notice, places: Column) -> Column:
    """The largest share of the notice's words that stand in their places around a key phrase."""

    def share(start: Column) -> Column:
        in_place = [
            F.coalesce((F.get(F.col("words"), start + (i - n.key_at)) == w).cast("int"), F.lit(0)) for i, w in enumerate(n.words)
        ]
        return sum(in_place[1:], in_place[0]) / len(n.words)

    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence notices of every document, whole texts, A-Z taken as a-z; null texts count as empty.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest
    and largest start of the base phrases; ``base_labels`` and ``labels``:
    sorted, comma-joined labels found by base phrases and by all notices;
    ``score``: how completely the best notice stands in the text.
    """
    rarity = word_rarity(docs, notices)
    looked_up = set()
    for n in notices:
        key = n.words[n.key_at : n.key_at + n.key_length]
        looked_up |= {key[i] for i in sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:2]}
    rarest = {max(n.words[n.key_at : n.key_at + n.key_length], key=lambda w: rarity[w]) for n in notices}

    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    possible = F.col("text").rlike("(?i)(?:" + "|".join(sorted(rarest)) + ")")
    worded = counted.select(
        "doc_id", "n_words",
        F.when(possible, _words(F.translate("text", UPPER, LOWER))).otherwise(F.array().cast("array<string>")).alias("words"),
    )
    listed = F.array(*map(F.lit, sorted(looked_up)))
    hit = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda h: F.array_contains(listed, h["word"])
    )
    looked = worded.select("doc_id", "n_words", "words", hit.alias("hits"))
    placed = looked.select(
        "doc_id", "n_words", "words", *(_key_places(n, rarity).alias(f"places_{i}") for i, n in enumerate(notices))
    )
    found = {i: F.size(f"places_{i}") > 0 for i in range(len(notices))}
    base = F.concat(*(F.col(f"places_{i}") for i, n in enumerate(notices) if n.base))

    def labels(chosen: list[int]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*(F.when(found[i], notices[i].label) for i in chosen))))), ",")

    return placed.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        labels([i for i, n in enumerate(notices) if n.base]).alias("base_labels"),
        labels(list(range(len(notices)))).alias("labels"),
        F.greatest(*(_likeness(n, F.col(f"places_{i}")) for i, n in enumerate(notices))).cast("double").alias("score"),
    )

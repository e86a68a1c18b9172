"""Phrases whose words belong together, mined from two sorted streams of phrase counts.

The counts of all frequent phrases are kept as two streams: one sorted by the
phrases as they read, one by their words from last to first. In the first, a
phrase stands among the phrases that begin like it, so merging the stream with
the phrases' own beginnings gives the left counts; in the second, merging with
their ends gives the right counts. The phrases that are one word longer stand
next to it as well, on one side in each stream, and show whether a phrase is
only part of a larger one. All of this is done by merging sorted streams, with
no table of phrases in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.phrase_counts import ALL_WORDS, count_phrases



def _merged(stream: DataFrame, counts: DataFrame, own: Column, name: str) -> DataFrame:
    """Put the count of another phrase beside each row, both streams being in the order of that phrase."""
    other = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), F.col("n").alias(name))
    return stream.join(other.hint("merge"), (F.col("lang") == F.col("_lang")) & (own == F.col("_phrase"))).drop("_lang", "_phrase")


def _words(first: Column | int, last: Column) -> Column:
    """The words of a phrase from one place to another, counted from 1."""
    return F.array_join(F.slice("words", first, last - first + 1), " ")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, part_of: int = 80) -> DataFrame:
    """The ``most`` closest phrases of two to four words of every language.

    ``a``: how often the phrase occurs, ``least`` times or more; ``l``, ``r``:
    how often its two parts do, when it is cut where they fit worst; ``n``: all
    words of the language; ``score``: floor(2,000,000 a / (l + r)). A phrase is
    left out if a longer one that holds it occurs at least ``part_of`` per cent
    as often. Phrases lie within clauses, A-Z count as a-z, and texts without
    a language count as language ``und``. Null texts are empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    counts = count_phrases(texts, least)
    phrases = counts.where(F.col("phrase") != ALL_WORDS)
    totals = counts.where(F.col("phrase") == ALL_WORDS).select("lang", F.col("n").alias("words_in_all"))

    longer = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cut = longer.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left = _merged(cut, phrases, _words(F.lit(1), F.col("k")), "l")
    both = _merged(left, phrases, _words(F.col("k") + 1, F.size("words")), "r")
    # Decimals hold the product of any two counts.
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as long)")
    worst = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # An occurrence of a longer phrase is one of every phrase between the two, so one more word is enough to look at.
    inner = F.array(_words(F.lit(1), F.size("words") - 1), _words(F.lit(2), F.size("words")))
    grown = longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("grown"))
    whole = worst.join(grown.hint("merge"), ["lang", "phrase"], "left").where(
        F.coalesce(F.col("grown").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * part_of, F.lit(True))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words_in_all").alias("n"), "cut.score"
    )

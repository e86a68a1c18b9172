"""Quality rules whose thresholds carry a guarantee against rejecting good documents.

Each rule measures one fault of a text (symbol noise, repeated lines, repeated
phrases, odd word lengths) and rejects documents beyond a cut-off. The cut-offs
are selected on labelled documents, separately for every language: a cut-off is
allowed only if the exact binomial bound shows, at the chosen confidence, that
it rejects no more than a small share of good documents. Cut-offs are tried from
the loosest to the strictest up to the first that fails, so their number costs
no confidence. The rules share the loss and the doubt. A language whose labels
are too few for all rules tries only the first ones, which then share both among
themselves; with about 300 good documents or fewer no rule can be proven.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

WORD = r"([^\x20\x09-\x0D]+)"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

# The fault that each rule measures, as a ratio of the stored counts; the first rules are tried where labels are few.
FAULTS = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_phrases": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 100",
}
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.13, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5, 0.65, 0.8)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts of every whole text; a null text has no words.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``;
    ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier
    one; ``n_repeat_words``: words in three-word windows that occur twice or
    more, the first occurrence included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    worded = docs.select(
        "doc_id", "lang", F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
    )
    counts = worded.select(
        "doc_id", "lang", "n_symbols", "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    kept = ["doc_id", "lang", "n_symbols", "n_words", "word_chars", "n_lines", "n_dup_lines"]
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = counts.select(*kept, windows.alias("windows"))
    # Sorting numbers that hold a window's leading hash bits and its place brings equal windows together.
    room = F.expr("shiftleft(1L, cast(ceil(log2(size(windows) + 2)) as int))")
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    sized = hashed.select(*kept, "windows", room.alias("room"), repeated.alias("repeated"))
    ordered = sized.select(
        *kept, "windows", "room",
        F.when(
            F.col("repeated"),
            F.sort_array(F.transform("windows", lambda w, i: w.bitwiseAND(-F.col("room")).bitwiseOR(i.cast("long")))),
        ).otherwise(F.array().cast("array<bigint>")).alias("ordered"),
    )

    def window_at(packed: Column) -> Column:
        return F.get("windows", packed.bitwiseAND(F.col("room") - 1).cast("int"))

    def twice(packed: Column, i: Column) -> Column:
        own = window_at(packed)
        return F.coalesce(own == window_at(F.get("ordered", i - 1)), F.lit(False)) | F.coalesce(
            own == window_at(F.get("ordered", i + 1)), F.lit(False)
        )

    again = ordered.select(
        *kept, F.transform(F.filter("ordered", twice), lambda p: p.bitwiseAND(F.col("room") - 1)).alias("again")
    )
    covered = F.flatten(F.transform("again", lambda at: F.array(*(at + j for j in range(WINDOW)))))
    return again.select(*kept, F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"))


def _log_factorial(n: Column) -> Column:
    small = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(F.least(n, F.lit(20)), F.lit(1)).cast("long")), F.lit(0.0), lambda s, i: s + F.ln(i.cast("double"))
    )
    x = n.cast("double")
    series = (x + 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, small).otherwise(series)


def binomial_tail(lost: Column, tried: Column, share: float) -> Column:
    """P(at most ``lost`` of ``tried``) when each is lost with probability ``share``.

    Terms are summed downwards from the largest; those left out are too small
    to change a double. From the expected number on, the tail is no evidence
    of a lower share and 1 is returned.
    """
    n, x = tried.cast("double"), lost.cast("double")
    top = _log_factorial(tried) - _log_factorial(lost) - _log_factorial(tried - lost) + x * math.log(share) + (n - x) * math.log1p(-share)
    terms = F.least(lost, (F.sqrt(n * share) * 40 + 50).cast("long"))
    odds = (1 - share) / share
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), terms),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * (x - i) / (n - x + i + 1) * odds).alias("term"), (a["sum"] + a["term"]).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return F.when(x >= n * share, F.lit(1.0)).otherwise(F.least(F.exp(top) * total, F.lit(1.0)))


def select_cutoffs(measured: DataFrame, labels: DataFrame, lost_good: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """``stratum, rule, cutoff``: the strictest cut-off of each rule that the labels allow.

    All rules together reject at most ``lost_good`` of the good documents of
    any stratum, except with probability ``doubt``. Good documents are those
    labelled with quality 1 and toxic 0.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    faults = F.array(
        *(F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("place"), F.expr(ratio).alias("fault")) for i, (rule, ratio) in enumerate(FAULTS.items()))
    )
    held = (
        measured.where("doc_id is not null").join(good, "doc_id", "left_semi")
        .select(F.coalesce("lang", F.lit("")).alias("stratum"), F.explode(faults).alias("f"))
        .groupBy("stratum", "f.rule", "f.place")
        .agg(F.count("*").alias("tried"), *(F.count(F.when(F.col("f.fault") > c, 1)).alias(f"lost_{i}") for i, c in enumerate(CUTOFFS)))
    )

    def needed(rules: int, strata: int) -> float:
        """The good documents from which on that many rules can be proven, if none is lost."""
        return math.log(doubt / (strata * rules)) / math.log1p(-lost_good / rules)

    # A stratum too small for any proof cannot be wrongly proven either, so it takes no part of the doubt.
    able = held.where(F.col("tried") >= needed(1, 1)).select("stratum").distinct()
    strata = max(able.count(), 1)
    numbers = range(1, len(FAULTS) + 1)
    rules = sum((F.col("tried") >= needed(n, strata)).cast("int") for n in numbers)
    tries = held.withColumn("rules", rules).where("place < rules").select(
        "stratum", "rule", "tried", "rules",
        F.explode(F.array(*(F.struct(F.lit(c).alias("cutoff"), F.col(f"lost_{i}").alias("lost")) for i, c in enumerate(CUTOFFS)))).alias("t"),
    ).select("stratum", "rule", "tried", "rules", "t.*")
    proven = F.coalesce(
        *(F.when(F.col("rules") == n, binomial_tail(F.col("lost"), F.col("tried"), lost_good / n) <= doubt / (strata * n)) for n in numbers)
    )
    # A stricter cut-off never loses fewer documents, so all that are looser than a proven one are proven too.
    return tries.where(proven).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    phrases. Other documents are kept unless a rule with a proven cut-off
    rejects them.
    """
    measured = stored(measure(docs), "measures")
    cutoffs = select_cutoffs(measured, labels).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    beyond = [F.coalesce(F.expr(ratio) > F.col("cutoffs")[rule], F.lit(False)) for rule, ratio in FAULTS.items()]
    rejected = beyond[0]
    for b in beyond[1:]:
        rejected = rejected | b
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.withColumn("stratum", F.coalesce("lang", F.lit(""))).join(cutoffs, "stratum", "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & ~rejected).alias("kept"),
        )
    )

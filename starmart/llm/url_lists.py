"""Judging fetched URLs by the block-list entries that were in force at fetch time.

A list changes over time: dated entries put a pattern on it or take it off.
Each listing becomes an interval of validity. A pattern is a host, which covers
its sub-domains, or a host with the beginning of a path. Every capture looks up
the patterns that could cover its URL, and an as-of join keeps those whose
interval holds the fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def validity(entries: DataFrame) -> DataFrame:
    """``pattern, valid_from, valid_to`` from entries ``pattern, listed, at``.

    ``listed`` is true where the entry puts the pattern on the list. Of several
    entries with one time, one that lists wins. An interval starts at its entry
    and ends before the next one; the last has no end (null). Entries with a
    null are left out; patterns are compared in lower case.
    """
    dated = entries.where("pattern is not null and listed is not null and at is not null")
    single = dated.groupBy(F.lower("pattern").alias("pattern"), "at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("pattern").orderBy("at")
    return (
        single.withColumn("valid_to", F.lead("at").over(order)).where("listed")
        .select("pattern", F.col("at").alias("valid_from"), "valid_to")
    )


def _patterns(url: Column) -> Column:
    """The host and its parent domains, and the host with each beginning of the path that ends before a slash."""
    rest = F.regexp_replace(F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://", ""), "[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_replace(F.regexp_extract(rest, "^[^/]*", 0), "^.*@", ""), r"(:\d*)?\.?$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = F.filter(F.split(F.lower(F.regexp_extract(rest, "^[^/]*/(.*)$", 1)), "/"), lambda s: s != "")
    paths = F.transform(steps, lambda s, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.filter(F.array_distinct(F.concat(domains, paths)), lambda p: (p != "") & ~p.startswith("/"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture ``page_id, url, fetched_at`` with ``blocked``, ``pattern`` and ``listed_since``.

    ``pattern`` is the longest entry in force at ``fetched_at`` that covers the
    URL. A capture whose URL or time is null is not blocked. Equal ids and
    repeated rows are judged one by one.

    A busy host is split by adaptive execution while it is joined, because
    nothing but the join needs its captures together.
    """
    own = stored(captures.select(F.monotonically_increasing_id().alias("capture"), "page_id", "url", "fetched_at"), "captures")
    wanted = own.where("url is not null and fetched_at is not null").select(
        "capture", "fetched_at", F.explode(_patterns(F.col("url"))).alias("pattern")
    )
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (
        wanted.join(validity(entries), "pattern").where(in_force).groupBy("capture")
        .agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern", "valid_from")).alias("hit"))
    )
    return own.join(hits, "capture", "left").select(
        "page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.pattern").alias("pattern"), F.col("hit.valid_from").alias("listed_since"),
    )

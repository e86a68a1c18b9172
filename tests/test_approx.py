"""Approximate aggregates stay inside their stated error against exact brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.functions.dates import parse_iso_date
from starmart.operators import approx
from starmart.operators.facts import star_join
from starmart.plans.nightly import model_from_feed
from starmart.sources.feed import read_feed


def test_distinct_accounts_within_five_percent(spark, data_dir):
    txns = read_feed(spark, f"{data_dir}/sf0.01").transactions
    est = {(r["year"], r["month"]): r["active_accounts"] for r in approx.active_accounts_by_month(txns).collect()}
    day = parse_iso_date("txn_date")
    exact = {
        (r["y"], r["m"]): r["n"]
        for r in txns.where(F.col("account_id").isNotNull() & day.isNotNull())
        .groupBy(F.year(day).alias("y"), F.month(day).alias("m"))
        .agg(F.count_distinct("account_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k
    by_merchant = {r["merchant_id"]: r["distinct_accounts"] for r in approx.distinct_accounts_by_merchant(txns).collect()}
    exact_m = {
        r["merchant_id"]: r["n"]
        for r in txns.where(F.col("merchant_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("merchant_id").agg(F.count_distinct("account_id").alias("n")).collect()
    }
    assert by_merchant.keys() == exact_m.keys()
    for k, n in exact_m.items():
        assert abs(by_merchant[k] - n) <= 0.05 * n, k


def test_quantiles_within_rank_error(spark, data_dir):
    model = model_from_feed(read_feed(spark, f"{data_dir}/sf0.01"))
    got = {r["category"]: r for r in approx.ticket_amount_quantiles_by_category(model).collect()}
    amounts = {}
    for r in star_join(model, merchant_cols=("category",)).where(F.col("amount").isNotNull()).select("category", "amount").collect():
        amounts.setdefault(r["category"], []).append(r["amount"])
    assert got.keys() == amounts.keys()
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat]["rows"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[cat][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (cat, col)

"""Injected defects keep their mix."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.sources.feed import read_feed
from starmart.sources.synthetic import inject_defects


def test_injected_defects_follow_the_mix(spark, data_dir):
    txns = read_feed(spark, f"{data_dir}/sf0.01").transactions
    rate = 0.02
    out = inject_defects(txns, rate, seed=11)
    assert out.count() == txns.count()
    changed = out.exceptAll(txns)
    n = txns.count()
    merchant = out.where(F.col("merchant_id") == -1).count()
    dates = out.where(F.col("txn_date") == "2099-01-01").count() - txns.where(F.col("txn_date") == "2099-01-01").count()
    negatives = out.where((F.col("amount") < 0) & ~F.col("is_refund")).count() - txns.where(
        (F.col("amount") < 0) & ~F.coalesce(F.col("is_refund"), F.lit(False))
    ).count()
    defective = changed.count()
    assert abs(defective / n - rate) <= 4 * math.sqrt(rate * (1 - rate) / n)
    tolerance = 4 * math.sqrt(0.25 / defective)
    for count, share in ((merchant, 0.4), (dates, 0.3), (negatives, 0.3)):
        assert abs(count / defective - share) <= tolerance
    again = inject_defects(txns.repartition(5), rate, seed=11)
    assert again.exceptAll(out).count() == 0

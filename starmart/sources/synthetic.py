"""Controlled corruption of a feed, to try the validation on known defects.

Every random draw is a hash of the seed, a field tag and the row itself, so
the output does not depend on partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas

DEFAULT_SEED = 7
# Defect mix: share of the defective rows taking each defect, and their values.
DEFECT_RATE = 0.02
UNKNOWN_MERCHANT_SHARE = 0.4
NEGATIVE_NON_REFUND_SHARE = 0.3
INJECTED_UNKNOWN_MERCHANT = -1
OUT_OF_RANGE_DATE = "2099-01-01"

_MANTISSA = (1 << 52) - 1


def uniform(seed: int, tag: str, *key: Column) -> Column:
    """A uniform draw in [0, 1) determined by ``seed``, ``tag`` and the row key."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *key)
    return (h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 52))).cast("double")


def apply_defects(
    txns: DataFrame, rate: float, seed: int, unknown_merchant: int, key: list[Column]
) -> DataFrame:
    """Give about ``rate`` of the rows exactly one defect.

    A defective row takes, with probability 0.4, a merchant id no merchant
    has; with 0.3, a negative amount not flagged as a refund; with 0.3, the
    date ``2099-01-01``. Other values stay as they are.
    """
    hit = uniform(seed, "defect", *key) < F.lit(rate)
    pick = uniform(seed, "defect-kind", *key)
    merchant_defect = hit & (pick < UNKNOWN_MERCHANT_SHARE)
    sign_defect = hit & (pick >= UNKNOWN_MERCHANT_SHARE) & (pick < UNKNOWN_MERCHANT_SHARE + NEGATIVE_NON_REFUND_SHARE)
    date_defect = hit & (pick >= UNKNOWN_MERCHANT_SHARE + NEGATIVE_NON_REFUND_SHARE)
    return txns.withColumns({
        "merchant_id": F.when(merchant_defect, F.lit(unknown_merchant).cast("long")).otherwise(F.col("merchant_id")),
        "amount": F.when(sign_defect, -F.abs(F.col("amount"))).otherwise(F.col("amount")).cast(schemas.MONEY),
        "is_refund": F.when(sign_defect, F.lit(False)).otherwise(F.col("is_refund")),
        "txn_date": F.when(date_defect, F.lit(OUT_OF_RANGE_DATE)).otherwise(F.col("txn_date")),
    })


def inject_defects(txns: DataFrame, rate: float = DEFECT_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Corrupt about ``rate`` of a feed's rows, one defect each, reproducibly.

    The draws hash the whole row, so the same input, rate and seed give the
    same output whatever the partitioning; identical copies of a row get the
    same fate.
    """
    cols = [F.col(c) for c in schemas.TXN_FEED.fieldNames()]
    key = [F.xxhash64(*cols)]
    return schemas.conform(apply_defects(txns, rate, seed, INJECTED_UNKNOWN_MERCHANT, key), schemas.TXN_FEED)

"""Money expressions: refund flags, signed amounts and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_refund_flag(flag: Column | str) -> Column:
    """The refund flag with a missing value read as false."""
    return F.coalesce(_col(flag), F.lit(False))


def signed_amount(amount: Column | str, is_refund: Column | str) -> Column:
    """Refunds become minus their absolute amount; other rows keep their sign.

    A refund recorded as -10 stays -10 and a negative non-refund stays
    negative, so the validation rules can still see it. Null stays null.
    """
    a = _col(amount)
    return F.when(is_refund_flag(is_refund), -F.abs(a)).otherwise(a).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null.

    Exact decimal sums are cast to double first, because Spark's decimal
    division would cut the result to six places.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))

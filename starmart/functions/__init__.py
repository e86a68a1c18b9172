"""Column expressions shared by the operators: date parsing, keys, signs and ratios."""

from starmart.functions.amounts import is_refund_flag, ratio, signed_amount
from starmart.functions.dates import (
    calendar_columns,
    date_from_key,
    date_key,
    parse_iso_date,
)

__all__ = [
    "calendar_columns",
    "date_from_key",
    "date_key",
    "is_refund_flag",
    "parse_iso_date",
    "ratio",
    "signed_amount",
]

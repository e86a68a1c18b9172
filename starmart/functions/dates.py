"""Date expressions: strict ISO parsing, yyyymmdd keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Date named by ``text`` when it is exactly ``yyyy-MM-dd`` and a real day, else null.

    Other layouts, unpadded fields, surrounding spaces, impossible days, empty
    text and null all give null, so the row survives with an unknown date.

    The strict pattern parse accepts only ASCII digits, needs two digits for
    month and day and at least four for the year, and a sign only before a
    year longer than four digits; with exactly ten characters that leaves
    four digits, a hyphen, two digits, a hyphen and two digits. The length
    test is therefore all the shape check needed, and costs far less per row
    than a regular expression.
    """
    c = _col(text)
    return F.when(F.length(c) == 10, F.try_to_date(c, ISO_DATE_FORMAT))


def date_key(day: Column | str) -> Column:
    """``yyyymmdd`` integer of a date; null for a null date. No calendar is consulted."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(key)
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int")
    )


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date, in dimension column order.

    ``month_name`` is the English three-letter month and ``day_of_week`` the
    full English weekday; ``weekday`` counts Monday as 0, so 5 and 6 are the
    weekend.
    """
    d = _col(day)
    return {
        "date_key": date_key(d),
        "date": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMM"),
        "day": F.dayofmonth(d),
        "day_of_week": F.date_format(d, "EEEE"),
        "is_weekend": F.weekday(d) >= 5,
    }

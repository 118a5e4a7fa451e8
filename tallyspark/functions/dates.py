"""Date helpers: month boundaries, calendar parts, bill due-date text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next month.

    Filters written as ``d >= first AND d < next`` reach the Parquet scan as
    pushed predicates, unlike ``year(d) = y AND month(d) = m``.
    """
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


def in_month(c, year: int, month: int) -> Column:
    first, nxt = month_bounds(year, month)
    c = _col(c)
    return (c >= F.lit(first)) & (c < F.lit(nxt))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def date_parts(c) -> dict[str, Column]:
    """Year, Month, Day, 'YYYY-MM' key and 'June 2024' label of a date column."""
    c = _col(c)
    return {
        "Year": F.year(c),
        "Month": F.month(c),
        "Day": F.dayofmonth(c),
        "MonthKey": F.date_format(c, "yyyy-MM"),
        "MonthLabel": F.date_format(c, "MMMM yyyy"),
    }


def prev_month_end(c) -> Column:
    return F.date_sub(F.trunc(_col(c), "month"), 1)


def next_month_start(c) -> Column:
    return F.add_months(F.trunc(_col(c), "month"), 1)


def bill_due_text(day, year: int, month: int) -> Column:
    """'YYYY-MM-' plus the last two characters of '00' joined with the day's digits.

    Not validated: 31 in February gives '2025-02-31'; NULL stays NULL.
    """
    d = _col(day)
    return F.concat(F.lit(f"{year:04d}-{month:02d}-"),
                    F.substring(F.concat(F.lit("00"), d.cast("string")), -2, 2))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))

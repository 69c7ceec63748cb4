"""Helpers for ``YYYY-MM`` month keys, month indices and UTC dates that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_range(start_month: str, as_of: date) -> list[str]:
    """Return the months from ``start_month`` to ``as_of`` inclusive, or an empty list if the start is later."""
    start = datetime.strptime(start_month, "%Y-%m")
    month_indices = range(
        start.year * 12 + start.month - 1, as_of.year * 12 + as_of.month
    )
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


def between_sql(date_part: str, lower: int, upper: int) -> str:
    """Return a SQL predicate that checks whether a date part is between ``lower`` and ``upper`` inclusive.

    Spark inlines the date part's parsing expression at every reference in a filter, so ``IN`` is used to reference
    it only once.
    """
    return (
        f"{date_part} IN ({', '.join(map(str, range(lower, upper + 1)))})"
        if lower <= upper
        else "false"
    )


def format_year_month(year: str, month: str) -> Column:
    """Format a month key as the full year, a hyphen and the zero-padded month."""
    return F.expr(f"concat(string({year}), '-', lpad(string({month}), 2, '0'))")


def month_index(year_month: str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    year, month = (
        f"try_cast(substring_index({year_month}, '-', {count}) AS int)"
        for count in (1, -1)
    )
    return F.expr(f"{year} * 12L + {month} - 1")


def try_make_date(year: str, month: str, day: str) -> Column:
    """Build a date from its parts. Invalid dates return null regardless of ANSI mode."""
    month_start = f"make_date({year}, {month}, 1)"
    date_sql = f"if({day} >= 1 AND {day} <= day(last_day({month_start})), date_add({month_start}, {day} - 1), NULL)"
    return F.expr(
        f"if({year} >= 1 AND {year} <= 9999 AND {month} >= 1 AND {month} <= 12, {date_sql}, NULL)"
    )


def to_utc_date(timestamp: str) -> Column:
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")

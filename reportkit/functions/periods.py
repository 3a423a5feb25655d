"""Reporting periods.

Periods are half-open ``[start, end)`` ranges of local timestamps without a time zone.
Bounds are literals, so a period filter reaches the parquet scan as a pushed filter
and prunes date-partitioned tables. Parameters such as the run date are plain Python
values fixed once per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportkit.functions.text import ColumnLike, col


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """A half-open range of timestamps ``[start, end)``."""

    start: dt.datetime
    end: dt.datetime

    @staticmethod
    def of(start, end) -> "Period":
        return Period(as_datetime(start), as_datetime(end))

    def contains(self, c: ColumnLike) -> Column:
        c = col(c)
        return (c >= ts_literal(self.start)) & (c < ts_literal(self.end))


def month_period(year: int, month: int) -> Period:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return Period(start, end)


def previous_month(as_of) -> Period:
    """The calendar month before ``as_of``, its last day included in full."""
    d = as_datetime(as_of)
    first_this = dt.datetime(d.year, d.month, 1)
    prev = first_this - dt.timedelta(days=1)
    return Period(dt.datetime(prev.year, prev.month, 1), first_this)


def months_between(first: tuple[int, int], last: tuple[int, int]) -> list[Period]:
    (y, m), out = first, []
    while (y, m) <= last:
        out.append(month_period(y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def on_day(c: ColumnLike, day: dt.date) -> Column:
    """True when the timestamp falls on calendar day ``day``, at any time of day."""
    start = dt.datetime(day.year, day.month, day.day)
    return Period(start, start + dt.timedelta(days=1)).contains(c)


@dataclass(frozen=True)
class AnnualDeadline:
    """Year-end reporting day, its deadline, and labels derived from a run date."""

    as_of: dt.datetime
    period_day: dt.date
    deadline: dt.date

    @property
    def first_overdue_day(self) -> dt.date:
        return self.deadline + dt.timedelta(days=1)

    @property
    def period_label(self) -> str:
        return f"01.01.{self.period_day.year} - {format_dmy(self.period_day)}"


def annual_deadline(as_of, due_month: int = 1, due_day: int = 25) -> AnnualDeadline:
    """31 December of the year before ``as_of`` and the due day of ``as_of``'s year."""
    d = as_datetime(as_of)
    return AnnualDeadline(d, dt.date(d.year - 1, 12, 31), dt.date(d.year, due_month, due_day))


def format_dmy(value: dt.date) -> str:
    return value.strftime("%d.%m.%Y")


def month_start(c: ColumnLike) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def days_between(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Fractional days between two timestamps."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)) / F.lit(86_400_000_000.0)

"""Calendar rules shared by the reports.

The rent roll reports on an accounting month M that lags the run date: on days
1 to 10 the previous month's books are still open, so M is two months back;
later in the month M is the previous month. Sales and billing are read over a
twelve-month window ending with M.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta


def _add_months(d: date, months: int) -> date:
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(d.day, last))


@dataclass(frozen=True)
class ReportingPeriod:
    """Accounting month ``month`` ('YYYYMM') and its window [start, end]."""

    month: str
    label: str
    start: date
    end: date


def reporting_period(as_of: date | datetime) -> ReportingPeriod:
    """Month M and its twelve-month window for a run on ``as_of``.

    >>> reporting_period(date(2025, 3, 10)).month
    '202501'
    >>> reporting_period(date(2025, 3, 11)).start
    datetime.date(2024, 3, 1)
    """
    if isinstance(as_of, datetime):
        as_of = as_of.date()
    m = _add_months(as_of, -2 if as_of.day <= 10 else -1)
    first_of_m = m.replace(day=1)
    start = _add_months(first_of_m, -11)
    end = date(m.year, m.month, calendar.monthrange(m.year, m.month)[1])
    return ReportingPeriod(
        month=f"{m.year:04d}{m.month:02d}",
        label=f"{m.month:02d}/{m.year:04d}",
        start=start,
        end=end,
    )


def restatement_window(as_of: date | datetime, days_back: int) -> tuple[datetime, datetime]:
    """Local-time window re-fetched by the footfall load.

    From 00:00:00 on day D-1-days_back to 23:59:59 on D-1, i.e. ``days_back + 1``
    whole days ending yesterday.
    """
    if isinstance(as_of, datetime):
        as_of = as_of.date()
    last = as_of - timedelta(days=1)
    first = last - timedelta(days=days_back)
    return (
        datetime(first.year, first.month, first.day, 0, 0, 0),
        datetime(last.year, last.month, last.day, 23, 59, 59),
    )


def wall_time(value: datetime):
    """A wall-clock ``timestamp_ntz`` literal, independent of any time zone setting.

    Built from text, so neither the Python process's zone nor the session's
    shifts it (a ``datetime`` literal would pass through both).
    """
    from pyspark.sql import functions as F

    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

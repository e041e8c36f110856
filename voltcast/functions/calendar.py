"""Calendar expressions on ``timestamp_ntz`` columns.

All timestamps are wall-clock UTC without a zone, so every day has 24 hours and the session time
zone never changes a result. Only zone-free functions are used here (``date_trunc`` would turn a
``timestamp_ntz`` into a zoned timestamp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holidays as month * 100 + day: 1 January, 24 December, 25 December.
HOLIDAYS = (101, 1224, 1225)

# New year's day as month * 100 + day.
NEW_YEAR = 101


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(ts: str | Column) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(ts))


def hour(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def month(ts: str | Column) -> Column:
    return F.month(_col(ts))


def day(ts: str | Column) -> Column:
    """Day of month."""
    return F.dayofmonth(_col(ts))


def week_number(ts: str | Column) -> Column:
    """Seven-day block of the year counted from 1 January (not the ISO week)."""
    return (F.floor((F.dayofyear(_col(ts)) - 1) / 7) + 1).cast("int")


def month_day(ts: str | Column) -> Column:
    return month(ts) * 100 + day(ts)


def holiday_flag(ts: str | Column, holidays: Sequence[int] = HOLIDAYS) -> Column:
    """1 on a holiday (given as month * 100 + day), otherwise 0."""
    return month_day(ts).isin(list(holidays)).cast("int")


def newyear_flag(ts: str | Column) -> Column:
    return (month_day(ts) == NEW_YEAR).cast("int")


def hour_floor(ts: str | Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its hour, as wall time."""
    t = _col(ts)
    return F.timestamp_add("HOUR", F.hour(t), t.cast("date").cast("timestamp_ntz"))


def is_on_hour(ts: str | Column) -> Column:
    """True when the timestamp has no minutes, seconds or fraction."""
    t = _col(ts)
    return t == hour_floor(t)


def add_hours(ts: str | Column, n: str | Column | int) -> Column:
    q = F.lit(n) if isinstance(n, int) else _col(n)
    return F.timestamp_add("HOUR", q, _col(ts))


def offday_flag(weekday_col: str | Column, day_flags: Sequence[str | Column]) -> Column:
    """1 when the site's day-off flag of that weekday is true, otherwise 0.

    ``day_flags`` are the seven parsed boolean flags Monday first; a null flag, or a null from a
    missing meta row, counts as a working day.
    """
    mon, tue, wed, thu, fri, sat, sun = (_col(c) for c in day_flags)
    by_weekday = F.array(sun, mon, tue, wed, thu, fri, sat)  # indexed by weekday, Sunday = 1
    return F.coalesce(F.element_at(by_weekday, _col(weekday_col)), F.lit(False)).cast("int")


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """weekday, hour, month and day of a timestamp, as used by profiles and features."""
    return {"weekday": weekday(ts), "hour": hour(ts), "month": month(ts), "day": day(ts)}

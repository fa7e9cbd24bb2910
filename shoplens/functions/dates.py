"""Date and time expressions on wall-clock (zone-less) timestamps.

Order times are ``timestamp_ntz``.  Functions that convert through the
session time zone (``date_trunc``, casts to ``timestamp``) would move a
02:30 order inside a daylight-saving gap, so these helpers use zone-free
field arithmetic instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def age_on(birthdate: Column | str, as_of) -> Column:
    """Age as days from birth to ``as_of`` divided by 365.25, rounded half away
    from zero.  This is not the count of completed years."""
    days = F.datediff(_as_date(as_of), _col(birthdate))
    return F.round(days / F.lit(365.25)).cast("int")


def age_band(age: Column | str, width: int = 10) -> Column:
    """Floor of an age to a multiple of ``width``."""
    return (F.floor(_col(age) / width) * width).cast("int")


def month_day(d: Column | str) -> Column:
    """``month * 100 + day`` of a date, for month-day windows."""
    return F.month(_col(d)) * 100 + F.dayofmonth(_col(d))


def in_month_day_window(d: Column | str, start: tuple[int, int], end: tuple[int, int]) -> Column:
    """Whether a date's month and day lie in ``[start, end]`` inclusive.

    ``start`` and ``end`` are ``(month, day)``; a window whose start falls
    after its end wraps over New Year.
    """
    md = month_day(d)
    lo = start[0] * 100 + start[1]
    hi = end[0] * 100 + end[1]
    if lo <= hi:
        return md.between(lo, hi)
    return (md >= lo) | (md <= hi)


def ntz_literal(value: _dt.datetime) -> Column:
    """A wall-clock timestamp literal.  A plain ``F.lit(datetime)`` would pass
    through the Python process's and the session's time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp, zone-free."""
    return F.unix_timestamp(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """Start of the whole hour holding a wall-clock timestamp."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.make_date(F.year(_col(ts)), F.month(_col(ts)), F.lit(1))


def hour_of_history(ts: Column | str) -> Column:
    """Number of the hour that ``ts`` falls in, counted from 1970.

    Chunks this short keep even a key with a large share of all rows in
    pieces that one task can sort."""
    return F.floor(epoch_seconds(ts) / 3600)

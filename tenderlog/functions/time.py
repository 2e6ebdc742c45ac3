"""Time expressions: strict parsing of date text, calendar month durations and
NumPy-style rounding.  All are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable time text: a date, or a date and a time of day, nothing around it.
READABLE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(col: str | Column) -> Column:
    """Zone-less timestamp of readable text, else null.

    Readable text is ``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` naming
    a real calendar time.  Anything else, including surrounding spaces,
    ``31/12/2019``, ``2019-02-30`` and ``0000-00-00``, gives null.
    """
    c = _col(col)
    return F.when(
        c.rlike(READABLE_TIME_PATTERN), c.try_cast("timestamp_ntz")
    )


def time_is_readable(col: str | Column) -> Column:
    return parse_event_time(col).isNotNull()


def time_has_clock(col: str | Column) -> Column:
    """Readable text that carries a time of day."""
    c = _col(col)
    return time_is_readable(c) & (F.length(c) > 10)


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Largest m with start plus m calendar months not after end.

    Adding months keeps the time of day and clips the day to the month's end.
    Defined for end >= start.
    """
    s, e = _col(start), _col(end)
    m0 = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    overshoot = F.timestamp_add("MONTH", m0, s) > e
    return m0 - overshoot.cast("int")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Complete 24-hour spans from start to end, truncated toward zero."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def duration_units(start: str | Column, end: str | Column) -> Column:
    """Duration in thirtieths of a month: 30 * whole months + remaining whole days.

    Kept as an integer so that sums and means are exact before one final division.
    """
    s, e = _col(start), _col(end)
    m = whole_months(s, e)
    return m.cast("long") * 30 + whole_days(F.timestamp_add("MONTH", m, s), e)


def duration_months(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months plus remaining whole days divided by 30."""
    return duration_units(start, end).cast("double") / F.lit(30.0)


def round_half_even(col: str | Column, digits: int = 2) -> Column:
    """Scale, round half to even, unscale: NumPy's rounding of statistics."""
    scale = float(10**digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)

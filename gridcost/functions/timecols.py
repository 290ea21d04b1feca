"""Time fields of naive wall-clock timestamps, computed from field functions only.

``date_format`` and ``date_trunc`` consult the session time zone; these builders do not, so a
value is never shifted by a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(ts: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    c = _col(ts)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its clock hour (naive)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days from ``start`` to ``end`` (elapsed time over 24 hours, rounded down)."""
    return F.floor(elapsed_seconds(start, end) / F.lit(86400.0)).cast("long")


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed minutes from ``start`` to ``end``, rounded down."""
    return F.floor(elapsed_seconds(start, end) / F.lit(60.0)).cast("long")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds between two naive timestamps (fractions kept)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def month_first_day(month: str | Column) -> Column:
    """First day of a ``yyyy-MM`` month as a date."""
    return F.concat(_col(month), F.lit("-01")).try_cast("date")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c

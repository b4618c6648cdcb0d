"""Column expressions for months, snapshots and guarded arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and can be pushed into Parquet scans where they appear in filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(c: str | Column) -> Column:
    """Calendar month of a date or timestamp as zero-padded ``YYYY-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_index(c: str | Column) -> Column:
    """``12 * year + month``: differences count the month boundaries crossed.

    31 January to 1 February is 1 and 1 to 31 January is 0, unlike
    ``months_between`` which measures fractional months.
    """
    c = _col(c)
    return F.year(c) * 12 + F.month(c)


def _ntz(day: dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal, built from text so no zone applies."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds (decimal, microsecond precision), free of time zones."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")


def _as_date(snapshot) -> dt.date:
    if isinstance(snapshot, dt.datetime):
        return snapshot.date()
    if isinstance(snapshot, dt.date):
        return snapshot
    return dt.date.fromisoformat(str(snapshot))


def cutoff_before(snapshot, include_last_day: bool = False) -> Column:
    """Latest admissible order time for features at ``snapshot``, as a literal.

    By default history ends at 00:00:00 of the day before the snapshot (orders later
    that day fall out, as when a timestamp is compared with a bare date).  With
    ``include_last_day`` the whole day counts: history is everything before the
    snapshot itself.  Use with ``<=`` in the first case and ``<`` in the second;
    :func:`history_filter` picks the right one.
    """
    day = _as_date(snapshot)
    return _ntz(day if include_last_day else day - dt.timedelta(days=1))


def history_filter(c: str | Column, snapshot, include_last_day: bool = False) -> Column:
    """Predicate keeping order times that belong to the history before ``snapshot``."""
    c = _col(c)
    bound = cutoff_before(snapshot, include_last_day)
    return c < bound if include_last_day else c <= bound


def month_start(snapshot) -> Column:
    """First instant of the snapshot's calendar month."""
    return _ntz(_as_date(snapshot).replace(day=1))


def next_month_start(snapshot) -> Column:
    """First instant of the month after the snapshot's month."""
    day = _as_date(snapshot).replace(day=1)
    nxt = (day.replace(year=day.year + 1, month=1) if day.month == 12
           else day.replace(month=day.month + 1))
    return _ntz(nxt)


def in_month_of(c: str | Column, snapshot) -> Column:
    """Predicate: the time lies in the snapshot's calendar month."""
    c = _col(c)
    return (c >= month_start(snapshot)) & (c < next_month_start(snapshot))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that averages skip it instead of returning NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as double, NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))

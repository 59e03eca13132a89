"""Event-time expressions.

Event times arrive as epoch milliseconds.  Windows are tumbling and aligned
to the Unix epoch, so a window start is a pure function of the row's time
and needs no state or lookup: ``start = ts - pmod(ts, size)``.  ``pmod``
keeps times before the epoch in the window below them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 24 * 60 * 60 * 1000

# Largest epoch-ms magnitude a timestamp (microseconds in 64 bits) can hold.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def col_of(c: str | Column) -> Column:
    """A column given by name or as a column."""
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a ``TimestampType`` value (UTC); null beyond the timestamp range
    rather than an error, so one absurd record cannot fail a job."""
    ms = col_of(ms)
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def window_start_ms(ms: str | Column, size_ms: int) -> Column:
    """Start, in epoch ms, of the epoch-aligned window of ``size_ms`` holding ``ms``."""
    ms = col_of(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-ms time."""
    return F.to_date(millis_to_timestamp(ms))

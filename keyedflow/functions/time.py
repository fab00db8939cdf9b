"""Time expressions in whole milliseconds.

Jobs state durations in milliseconds and times are stored with millisecond
precision; windows are epoch-aligned and half-open, ``[s, s + size)``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_millis(ts) -> Column:
    """Epoch milliseconds (BIGINT) of a timestamp, sub-millisecond truncated."""
    return F.unix_millis(_col(ts))


def from_millis(ms) -> Column:
    """Timestamp of epoch milliseconds."""
    return F.timestamp_millis(_col(ms))


def floor_to(ms, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` at or below ``ms`` (works below 0)."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(int(step_ms)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(to_millis(ts) / 86_400_000).cast("int"))


def tumbling_start(ts, size_ms: int) -> Column:
    """Start timestamp of the epoch-aligned tumbling window holding ``ts``."""
    return from_millis(floor_to(to_millis(ts), size_ms))

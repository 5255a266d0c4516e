"""Time expressions: strict instant parsing, UTC days and epoch-aligned windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An instant on the wire: date, 'T' (or a space), time with optional fraction,
# then 'Z' or an explicit +hh:mm / -hh:mm offset. Text without an offset is not
# an instant and parses to null.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: str | Column) -> Column:
    """Parse ISO-8601 text with a zone designator into a UTC timestamp; else null."""
    t = _col(text)
    return F.when(t.rlike(INSTANT_PATTERN), t.try_cast("timestamp"))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of an instant (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def window_start(ts: str | Column, minutes: int) -> Column:
    """Start of the epoch-aligned window of ``minutes`` holding ``ts``.

    A time on a boundary opens the later window.
    """
    width = minutes * 60 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / width) * width)


def window_end(ts: str | Column, minutes: int) -> Column:
    return window_start(ts, minutes) + F.expr(f"INTERVAL {minutes} MINUTES")

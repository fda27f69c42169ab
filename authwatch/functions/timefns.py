"""Time expressions that do not depend on the session time zone.

Event times are naive timestamps (``TIMESTAMP_NTZ``). Window arithmetic runs on
microseconds since 1970-01-01 so it never passes through a zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS = 1_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(col) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _c(col))


def from_micros(col) -> Column:
    """Naive timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _c(col), F.expr(_EPOCH))


def window_start(col, width_s: int) -> Column:
    """Start of the tumbling window of ``width_s`` seconds holding ``col``.

    Windows are counted from midnight: for widths that divide a day this is the
    same as counting from 1970-01-01; for other widths each day restarts at
    midnight.
    """
    return from_micros(window_start_micros(col, width_s))


def window_start_micros(col, width_s: int, anchor: int | None = None) -> Column:
    """Start of the window that holds ``col``; windows count from ``anchor``, or else anew from each midnight."""
    w = int(width_s) * MICROS
    us = micros(col)
    if anchor is not None:
        return us - F.pmod(us - F.lit(int(anchor)), F.lit(w))
    if (86400 * MICROS) % w == 0:
        return us - F.pmod(us, F.lit(w))
    day = us - F.pmod(us, F.lit(86400 * MICROS))
    return day + F.floor((us - day) / F.lit(w)).cast("bigint") * F.lit(w)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later)) / F.lit(float(MICROS))


def to_event_time(col) -> Column:
    """A zoned timestamp holding the same wall-clock reading as UTC.

    Structured Streaming watermarks need a zoned timestamp; this conversion
    keeps window boundaries identical to the naive ones whatever the session
    time zone is.
    """
    return F.timestamp_micros(micros(col))


def from_event_time(col) -> Column:
    """Inverse of :func:`to_event_time`."""
    return from_micros(F.unix_micros(_c(col)))

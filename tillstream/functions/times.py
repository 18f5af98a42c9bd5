"""Timestamp arithmetic in epoch microseconds.

Spark's calendar functions depend on the session time zone. These do not, so dates and windows
are consistent across clusters and daylight saving transitions.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.integers import floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Default window size, slide interval, and watermark delay for out-of-order events.
WINDOW = timedelta(minutes=5)
SLIDE = timedelta(minutes=1)
WATERMARK_DELAY = timedelta(minutes=1)

# Inactivity gap that ends a user session.
SESSION_GAP = timedelta(minutes=30)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    seconds, micros = divmod(to_micros(duration), to_micros(SECOND))
    return (
        f"{seconds} seconds {micros} microseconds" if micros else f"{seconds} seconds"
    )


def slides_per_window(size: timedelta, slide: timedelta) -> int:
    """Return the number of slide intervals in a sliding window."""
    if size % slide:
        raise ValueError("the window size must be a multiple of the slide")
    return size // slide


def slot(timestamp: Column | str, size: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(size))


def slot_start(index: Column, size: timedelta) -> Column:
    """Return the start of the window at ``index``; the inverse of :func:`slot`."""
    return F.timestamp_micros(index.cast("long") * to_micros(size))


def floor_time(timestamp: Column | str, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    return slot_start(slot(timestamp, size), size)


def window_end(timestamp: Column | str, size: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing ``timestamp``."""
    return slot_start(slot(timestamp, size) + 1, size)


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def watermark_micros(max_event_time: Column | str, delay: timedelta) -> Column:
    """Compute the watermark as Spark does: max event time floored to ms, minus the delay."""
    return slot(max_event_time, MILLISECOND) * to_micros(MILLISECOND) - to_micros(delay)

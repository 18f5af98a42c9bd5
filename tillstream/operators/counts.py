"""Filters, event-time windows and counts for both batch and streaming DataFrames.

Windows are half-open and aligned to the epoch. Events without a timestamp belong to no window. Null
keys form their own group, and events are not deduplicated.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import is_type, total, valid_price
from tillstream.functions.times import (
    SLIDE,
    WATERMARK_DELAY,
    WINDOW,
    to_interval_string,
)
from tillstream.schema import PURCHASE

BY_TYPE = ("event_type",)


def event_count() -> Column:
    """Return a row count aggregate aliased as ``event_count``."""
    return F.count("*").alias("event_count")


def filter_events(events: DataFrame, event_type: str = PURCHASE) -> DataFrame:
    """Return events that exactly match ``event_type``, keeping all columns."""
    return events.filter(is_type(event_type))


def running_count(events: DataFrame, keys: Sequence[str] = BY_TYPE) -> DataFrame:
    """Count events per key. On a stream, counts are cumulative and late data is never dropped."""
    return events.groupBy(*keys).agg(event_count())


def with_watermark(events: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Add a watermark so that a window closes once an event ``delay`` past its end is seen.

    Closing a window evicts its state, and late events for it are dropped. This is a no-op for
    batch DataFrames.
    """
    return (
        events.withWatermark("event_time", to_interval_string(delay))
        if events.isStreaming
        else events
    )


def assign_windows(
    events: DataFrame, size: timedelta = WINDOW, slide: timedelta | None = None
) -> DataFrame:
    """Add a ``window`` column. With ``slide``, emit one row per window containing the event."""
    window = F.window(
        "event_time", to_interval_string(size), to_interval_string(slide or size)
    )
    return events.select("*", window)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *(name for name in df.columns if name != "window"),
    )


def aggregate_windows(
    events: DataFrame,
    keys: Sequence[str],
    aggregations: Sequence[Column],
    size: timedelta = WINDOW,
    slide: timedelta | None = None,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate events per window and key, with a single shuffle of partially aggregated rows."""
    windowed = assign_windows(with_watermark(events, delay), size, slide)
    return flatten_window(windowed.groupBy("window", *keys).agg(*aggregations))


def tumbling_count(
    events: DataFrame,
    size: timedelta = WINDOW,
    keys: Sequence[str] = BY_TYPE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count events per key in tumbling windows. Empty windows produce no rows."""
    return aggregate_windows(events, keys, [event_count()], size, delay=delay)


def sliding_count(
    events: DataFrame,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    keys: Sequence[str] = BY_TYPE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count events per key in sliding windows. An event can be late for only some windows."""
    return aggregate_windows(events, keys, [event_count()], size, slide, delay)


def category_revenue(
    events: DataFrame, size: timedelta = WINDOW, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate purchases and revenue per window and category. ``priced`` counts valid prices."""
    aggregations = [
        F.count("*").alias("purchases"),
        F.count(valid_price()).alias("priced"),
        total(valid_price()).alias("revenue"),
    ]
    revenue = aggregate_windows(
        filter_events(events), ["category"], aggregations, size, delay=delay
    )
    return revenue.withColumn("avg_price", F.try_divide("revenue", "priced"))

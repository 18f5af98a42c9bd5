"""Basic event stream jobs: pass-through, running counts and windowed counts."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillstream.functions.draws import DEFAULT_SEED
from tillstream.functions.times import SLIDE, WATERMARK_DELAY, WINDOW
from tillstream.operators import counts
from tillstream.schema import EVENT_COLUMNS
from tillstream.sources import synthetic
from tillstream.sources.json_files import ROWS_PER_FILE
from tillstream.streaming.job import StreamJob
from tillstream.streaming.outputs import (
    append_job,
    log_job,
    snapshot_job,
    window_upsert_job,
)
from tillstream.streaming.sinks import JsonSink


def tick_events_job(ticks: DataFrame, home: str, seed: int = DEFAULT_SEED) -> StreamJob:
    """Generate synthetic views and purchases from a rate source and write them to a batch log."""
    return log_job(synthetic.tick_events(ticks, seed), home)


def tick_purchases_job(
    ticks: DataFrame, home: str, seed: int = DEFAULT_SEED
) -> StreamJob:
    """Generate synthetic events from a rate source and write only purchases to a batch log."""
    return log_job(counts.filter_events(synthetic.tick_events(ticks, seed)), home)


def pass_through_job(events: DataFrame, home: str) -> StreamJob:
    """Write every event to a batch log unchanged."""
    return log_job(events.select(*EVENT_COLUMNS), home)


def type_totals_job(events: DataFrame, home: str) -> StreamJob:
    """Emit the running count of every event type with each batch."""
    return snapshot_job(counts.running_count(events), home)


def tumbling_counts_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Emit each tumbling window's counts per event type once, when the watermark closes it."""
    return append_job(counts.tumbling_count(events, size, delay=delay), home)


def sliding_counts_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Upsert the counts per sliding window and event type as they change."""
    counts_df = counts.sliding_count(events, size, slide, delay=delay)
    return window_upsert_job(counts_df, home, counts.BY_TYPE)


def json_export_job(
    events: DataFrame, home: str, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> StreamJob:
    """Write an event stream to ``output_dir`` as JSON Lines for the file source jobs to read."""
    return StreamJob(
        events.select(*EVENT_COLUMNS), JsonSink(output_dir, rows_per_file), home
    )

"""Late data handling: capture late events, repair counts and quarantine invalid timestamps.

Spark drops events whose window has closed and offers no side output. To identify those events,
these jobs track the watermark themselves and persist it with each batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.events import all_not_null
from tillstream.functions.times import (
    WATERMARK_DELAY,
    WINDOW,
    watermark_micros,
    window_end,
)
from tillstream.operators.counts import (
    BY_TYPE,
    aggregate_windows,
    event_count,
    tumbling_count,
)
from tillstream.operators.feed_health import CLOCK_TOLERANCE, with_clock_fault
from tillstream.storage.batch_log import BatchLog
from tillstream.storage.layouts import ByDate
from tillstream.storage.merge_table import MergeTable, upsert_with_aggregation
from tillstream.storage.parquet import strip_watermark_metadata
from tillstream.storage.scratch import cached
from tillstream.streaming.job import StreamJob, output_path
from tillstream.streaming.outputs import append_job
from tillstream.streaming.sinks import ForeachBatchSink

# Once a minute, for a feed that arrives every 5 seconds.
BATCHES_PER_REPAIR = 12

_REPAIRS = "repairs"
_GROUP_KEYS = ("window_start", "window_end", *BY_TYPE)


class LateLog:
    """A log of each batch's late rows and resulting watermark, which starts at the epoch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, delay: timedelta
    ):
        self._log = BatchLog(
            spark, path, strip_watermark_metadata(schema).add("watermark", "timestamp")
        )
        self._delay = delay

    def watermark_after(self, batch_id: int | None = None) -> Column:
        """Return the watermark after the given batch (default: the latest)."""
        return F.timestamp_micros(F.lit(self._micros_after(batch_id)))

    def capture(self, df: DataFrame, batch_id: int) -> None:
        """Log rows whose window has closed, and advance the watermark from max ``event_time``."""
        previous_watermark = self._micros_after(batch_id - 1)
        observation = Observation()
        late_rows = (
            df.observe(
                observation,
                watermark_micros(F.max("event_time"), self._delay).alias("reached"),
            )
            .withColumn("watermark", F.timestamp_micros(F.lit(previous_watermark)))
            .filter(F.col("window_end") <= F.col("watermark"))
        )
        self._log.write(
            late_rows,
            batch_id,
            notes=lambda: {
                "watermark": max(
                    previous_watermark, observation.get.get("reached") or 0
                )
            },
        )

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Return the late rows of these batches (default: all) with the ``watermark`` on arrival."""
        return self._log.read(batch_ids).drop("batch_id")

    def last_id(self) -> int:
        """Return the latest batch id, or -1 if there is none."""
        return self._log.last_id()

    def _micros_after(self, batch_id: int | None) -> int:
        return self._log.notes(batch_id).get("watermark", 0)


def late_events_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Append events to a side table if their tumbling window closed before their batch started.

    These are the events that a tumbling count drops when it keeps up with its input. It drops fewer
    while processing a backlog, because Spark's late-event watermark then lags by one batch.
    """
    windowed_events = events.withColumn("window_end", window_end("event_time", size))
    late_log = LateLog(
        events.sparkSession, output_path(home), windowed_events.schema, delay
    )
    return StreamJob(
        windowed_events, ForeachBatchSink(late_log.capture), home, stored=late_log.read
    )


class RepairableCounts:
    """Tumbling counts that are published without late events and can be repaired afterwards.

    A single pass routes each event to either the counts or the late log, so repaired counts are
    complete regardless of batch boundaries.

    :param repair_every: if set, the number of batches between automatic repairs.
    """

    def __init__(
        self,
        events: DataFrame,
        home: str,
        size: timedelta = WINDOW,
        delay: timedelta = WATERMARK_DELAY,
        repair_every: int | None = None,
    ):
        spark = events.sparkSession
        self._size = size
        self._repair_every = repair_every
        counts = self._count(events)
        schema = _to_on_time_counts(counts).schema
        self._table = MergeTable(
            spark, output_path(home), schema, ByDate("window_start")
        )
        self._late = LateLog(spark, f"{home}/late", counts.schema, delay)
        self.job = StreamJob(
            events, ForeachBatchSink(self._publish), home, stored=self.read
        )

    def read(self) -> DataFrame:
        """Return closed windows. ``late_count`` is the part of ``event_count`` added by repairs."""
        return self._table.read().filter(
            F.col("window_end") <= self._late.watermark_after()
        )

    def repair(self, end_batch_id: int | None = None) -> None:
        """Merge late events logged since the last repair. Safe to call between any two batches."""
        last_batch_id = self._late.last_id() if end_batch_id is None else end_batch_id
        late_counts = self._late.read(
            range(self._table.last_batch(_REPAIRS) + 1, last_batch_id + 1)
        )
        late_counts = late_counts.select(
            *_GROUP_KEYS, "event_count", F.col("event_count").alias("late_count")
        )
        self._table.merge(
            late_counts,
            upsert_with_aggregation(_aggregate_counts),
            last_batch_id,
            _REPAIRS,
        )

    def _count(self, events: DataFrame) -> DataFrame:
        max_event_time = F.max("event_time").alias("event_time")
        return aggregate_windows(
            events, BY_TYPE, [event_count(), max_event_time], self._size
        )

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._count(batch)) as counts:
            on_time = counts.filter(
                F.col("window_end") > self._late.watermark_after(batch_id - 1)
            )
            self._table.merge(
                _to_on_time_counts(on_time),
                upsert_with_aggregation(_aggregate_counts),
                batch_id,
            )
            self._late.capture(counts, batch_id)
        if self._repair_every and (batch_id + 1) % self._repair_every == 0:
            self.repair(batch_id)


def repaired_counts_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
    repair_every: int = BATCHES_PER_REPAIR,
) -> StreamJob:
    """Publish tumbling counts as windows close, and periodically merge in late events."""
    return RepairableCounts(events, home, size, delay, repair_every).job


def _to_on_time_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        *_GROUP_KEYS, "event_count", F.lit(0).cast("long").alias("late_count")
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("event_count", "late_count"))
    return counts.groupBy(*_GROUP_KEYS).agg(*totals)


def guarded_counts_job(
    events: DataFrame,
    home: str,
    tolerance: timedelta = CLOCK_TOLERANCE,
    size: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Append counts for closed tumbling windows, excluding events with invalid timestamps.

    A single future-dated event would otherwise advance the watermark, close every window up to its
    timestamp, and cause valid events in those windows to be dropped as late.
    """
    valid_events = with_clock_fault(events, tolerance).filter(~all_not_null("reason"))
    return append_job(tumbling_count(valid_events, size, delay=delay), home)


def clock_quarantine_job(
    events: DataFrame, home: str, tolerance: timedelta = CLOCK_TOLERANCE
) -> StreamJob:
    """Append the events that :func:`guarded_counts_job` excludes, each with its ``reason``."""
    return append_job(
        with_clock_fault(events, tolerance).filter(all_not_null("reason")), home
    )

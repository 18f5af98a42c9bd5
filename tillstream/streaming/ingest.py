"""Ingestion jobs that validate, deduplicate and archive the raw feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import all_not_null
from tillstream.functions.json_lines import ACCEPTED
from tillstream.functions.times import DAY, utc_date
from tillstream.operators.counts import with_watermark
from tillstream.operators.feed_health import validate_lines
from tillstream.schema import EVENT_COLUMNS
from tillstream.storage.batch_log import BatchLog
from tillstream.storage.layouts import ByDate
from tillstream.storage.merge_table import MergeTable
from tillstream.storage.scratch import cached
from tillstream.streaming.job import LARGE_STATE_SETTINGS, StreamJob, output_path
from tillstream.streaming.outputs import log_job
from tillstream.streaming.sinks import ForeachBatchSink

_LINEAGE_COLUMNS = ("file_name", "line_no")


class ValidatedIngest:
    """Write each raw line exactly once: parsed to ``accepted``, or unchanged to ``quarantine``."""

    def __init__(self, lines: DataFrame, home: str):
        spark = lines.sparkSession
        raw_line_if_rejected = F.when(
            F.col("verdict") != ACCEPTED, F.col("raw_line")
        ).alias("raw_line")
        validated = validate_lines(lines).select(
            *_LINEAGE_COLUMNS, "event.*", raw_line_if_rejected, "verdict"
        )
        self.accepted = BatchLog(
            spark,
            output_path(home),
            _select_accepted_events(validated).schema,
            "event_date",
        )
        self.quarantine = BatchLog(
            spark, f"{home}/quarantine", _select_rejected_lines(validated).schema
        )
        self.job = StreamJob(
            validated, ForeachBatchSink(self._store), home, stored=self.verdicts
        )

    def verdicts(self) -> DataFrame:
        """Return the validation result of each line in the accepted and quarantine tables."""
        accepted = self.accepted.read().select(
            *_LINEAGE_COLUMNS, F.lit(ACCEPTED).alias("verdict")
        )
        return accepted.unionByName(
            self.quarantine.read().select(*_LINEAGE_COLUMNS, "verdict")
        )

    def _store(self, validated: DataFrame, batch_id: int) -> None:
        with cached(validated):
            self.accepted.write(_select_accepted_events(validated), batch_id)
            self.quarantine.write(
                _select_rejected_lines(validated).hint("rebalance"), batch_id
            )


def _select_accepted_events(validated: DataFrame) -> DataFrame:
    events = validated.filter(F.col("verdict") == ACCEPTED).select(
        *_LINEAGE_COLUMNS, *EVENT_COLUMNS
    )
    return events.withColumn("event_date", utc_date("event_time"))


def _select_rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("verdict") != ACCEPTED).select(
        *_LINEAGE_COLUMNS, "raw_line", "verdict"
    )


def dedup_job(events: DataFrame, home: str, memory: timedelta = DAY) -> StreamJob:
    """Deduplicate timestamped events and store each with its first arrival date.

    Events have no id, so all six fields form the deduplication key. ``memory`` is the watermark
    delay: an event stays in state until the watermark passes it, and older events are dropped.

    ``dropDuplicates`` would shuffle every duplicate, so a producer stuck in a retry loop would
    overload one task. Partial aggregation combines the duplicates before the shuffle.
    """
    # A stream's current_timestamp is fixed per batch, and stays the same when a batch is retried.
    timestamped = events.filter(all_not_null("event_time")).withColumn(
        "batch_time", F.current_timestamp()
    )
    deduplicated = (
        with_watermark(timestamped, memory)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            utc_date(F.min("landed_at")).alias("delivery_date"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
    return log_job(deduplicated, home, "update").with_defaults(LARGE_STATE_SETTINGS)


def archive_job(events: DataFrame, home: str) -> StreamJob:
    """Append all events, even late ones, to a compacted archive partitioned by UTC ``event_date``.

    Each event is tagged with its ``batch_id``. Events without a timestamp go to the null partition.
    """

    def with_archive_columns(df: DataFrame, batch_id: int) -> DataFrame:
        archive_columns = {
            "event_date": utc_date("event_time"),
            "batch_id": F.lit(batch_id).cast("long"),
        }
        return df.withColumns(archive_columns)

    table = MergeTable(
        events.sparkSession,
        output_path(home),
        with_archive_columns(events, 0).schema,
        ByDate(),
    )
    sink = ForeachBatchSink(
        lambda batch, batch_id: table.append(
            with_archive_columns(batch, batch_id), batch_id
        )
    )
    return StreamJob(events, sink, home, stored=table.read)

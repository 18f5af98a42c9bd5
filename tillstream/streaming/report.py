"""End-to-end pipeline from raw lines to the daily user segment report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import is_type, total, valid_price
from tillstream.functions.json_lines import ACCEPTED
from tillstream.functions.segments import rank_to_segment, segment_rank
from tillstream.functions.times import utc_date
from tillstream.operators.counts import event_count
from tillstream.operators.feed_health import validate_lines
from tillstream.schema import EVENT_COLUMNS, PURCHASE
from tillstream.storage.batch_log import BatchLog
from tillstream.storage.layouts import ByDate
from tillstream.storage.merge_table import MergeTable, upsert_with_aggregation
from tillstream.storage.scratch import cached
from tillstream.streaming.job import StreamJob, output_path
from tillstream.streaming.sinks import ForeachBatchSink

_QUARANTINE_COLUMNS = ("file_name", "line_no", "raw_line", "verdict")


class LineReconciliationError(RuntimeError):
    """The reported and quarantined line counts do not add up to the number of ingested lines."""


class DailyReport:
    """Validate raw lines, deduplicate the events, and recompute the report for affected dates.

    Accepted lines are deduplicated on all six fields regardless of arrival time, and late data is
    never dropped. Line counts are reconciled after every batch to detect loss or double counting.

    :ivar quarantine: the rejected lines with their validation result.
    :ivar clean: the deduplicated events, with the number of source lines in ``line_count``.
    """

    def __init__(self, lines: DataFrame, home: str):
        spark = lines.sparkSession
        validated = validate_lines(lines)
        events = _select_accepted_events(validated)
        self.quarantine = BatchLog(
            spark, f"{home}/quarantine", validated.select(*_QUARANTINE_COLUMNS).schema
        )
        self.clean = MergeTable(
            spark, f"{home}/events", events.schema, ByDate("event_time")
        )
        self._report = MergeTable(
            spark, output_path(home), _summarise(events).schema, ByDate()
        )
        self.job = StreamJob(
            validated, ForeachBatchSink(self._publish), home, stored=self._report.read
        )

    def _publish(self, validated: DataFrame, batch_id: int) -> None:
        with cached(validated):
            expected_count = (
                self.quarantine.notes(batch_id - 1).get("owed", 0) + validated.count()
            )
            rejected = validated.filter(F.col("verdict") != ACCEPTED).select(
                *_QUARANTINE_COLUMNS
            )
            expected_count -= rejected.count()
            self.quarantine.write(
                rejected.hint("rebalance"), batch_id, lambda: {"owed": expected_count}
            )
            events = _select_accepted_events(validated)
            self.clean.merge(
                _deduplicate_events(events),
                upsert_with_aggregation(_deduplicate_events),
                batch_id,
            )
            affected_events = self.clean.read_partitions(
                events.select(utc_date("event_time"))
            )
        self._report.replace_partitions(_summarise(affected_events))
        (reported_count,) = self._report.read().agg(total("line_count")).first()
        if reported_count != expected_count:
            raise LineReconciliationError(
                f"{expected_count} lines are not in quarantine, but {reported_count} reported"
            )


def _select_accepted_events(validated: DataFrame) -> DataFrame:
    accepted = validated.filter(F.col("verdict") == ACCEPTED)
    return accepted.select("event.*", F.lit(1).cast("long").alias("line_count"))


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*EVENT_COLUMNS).agg(F.sum("line_count").alias("line_count"))


def _summarise(events: DataFrame) -> DataFrame:
    """Aggregate user, event and line counts and revenue by date and segment."""
    daily_user_totals = events.groupBy(
        utc_date("event_time").alias("event_date"), "user_id"
    ).agg(
        rank_to_segment(F.min(segment_rank())).alias("segment"),
        event_count(),
        F.sum("line_count").alias("line_count"),
        F.sum(F.when(is_type(PURCHASE), valid_price())).alias("revenue"),
    )
    sums = (
        total(name).alias(name) for name in ("event_count", "line_count", "revenue")
    )
    return daily_user_totals.groupBy("event_date", "segment").agg(
        F.count("*").alias("user_count"), *sums
    )

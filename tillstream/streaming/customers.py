"""Streaming jobs that maintain user tables: segments, sessions, totals and segment history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import (
    SESSION_GAP,
    SLIDE,
    WATERMARK_DELAY,
    WINDOW,
    slot_start,
    utc_date,
)
from tillstream.operators import buyers, estimates, profiles, segments
from tillstream.operators.lifecycle import compute_period_changes, build_segment_periods
from tillstream.operators.stragglers import Stragglers
from tillstream.storage.layouts import ByDate
from tillstream.storage.merge_table import (
    BUCKETS,
    MergeTable,
    upsert_with_aggregation,
    upsert_by_key,
)
from tillstream.storage.scratch import cached
from tillstream.streaming.job import (
    LARGE_STATE_SETTINGS,
    SESSION_WINDOW_SETTINGS,
    StreamJob,
    output_path,
)
from tillstream.streaming.outputs import append_job, summary_job, window_upsert_job
from tillstream.streaming.sinks import ForeachBatchSink

# For sets and sketches, Spark falls back to sort-based aggregation after 128 groups. Our buffers
# are small, so the threshold can be raised.
_HASH_MORE_GROUPS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}

# Window rank directories are compacted with new data until they reach this size.
_FEW_RANKS_BYTES = 2**19


def window_segments_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Upsert each user's segment per window. Within a window, a segment is never downgraded."""
    job = window_upsert_job(
        segments.window_segments(events, size, delay=delay), home, ["user_id"]
    )
    return job.with_defaults({**LARGE_STATE_SETTINGS, **_HASH_MORE_GROUPS})


def segment_sizes_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Append the size of each segment for every window that closes."""
    return append_job(segments.segment_sizes(events, size, delay), home).with_defaults(
        LARGE_STATE_SETTINGS
    )


def window_users_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Upsert the approximate distinct user count per sliding window and event type."""
    user_counts = estimates.estimate_users_per_window(events, size, slide, delay)
    return window_upsert_job(user_counts, home, ["event_type"]).with_defaults(
        _HASH_MORE_GROUPS
    )


def sessions_job(
    events: DataFrame,
    home: str,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Append each session once it closes, and evict its state."""
    job = append_job(segments.sessions(events, gap, delay), home)
    return job.with_defaults(SESSION_WINDOW_SETTINGS)


def user_totals_job(events: DataFrame, home: str, buckets: int = BUCKETS) -> StreamJob:
    """Maintain each user's lifetime counts, spend and segment."""
    user_totals = profiles.to_user_totals(events)
    return summary_job(user_totals, home, "user_id", profiles.fold_user_totals, buckets)


def current_segment_job(
    events: DataFrame, home: str, buckets: int = BUCKETS
) -> StreamJob:
    """Maintain the segment of each user's latest window."""
    user_segments = profiles.to_current_segment(events)
    return summary_job(
        user_segments, home, "user_id", profiles.fold_current_segment, buckets
    )


def segment_history_job(
    events: DataFrame, home: str, size: timedelta = WINDOW
) -> StreamJob:
    """Maintain each user's segment history (SCD Type 2), correcting it when late events arrive.

    Splitting a period requires window-level detail, so the job also stores each user's rank per
    window. Ranks are partitioned by window date and periods by end date. A batch reads both tables
    only from its earliest event onward, and rewrites only changed partitions and the open periods.
    Ranks are appended and reduced to the best per window on read, so a late rank does not rewrite
    a full daily partition.
    """
    spark = events.sparkSession
    user_events = events.select("user_id", "event_type", "event_time")

    def compute_window_ranks(batch: DataFrame) -> DataFrame:
        ranks = segments.user_window_ranks(batch, size)
        return ranks.withColumn("window_start", slot_start(F.col("slot"), size))

    def get_best_ranks(ranks: DataFrame) -> DataFrame:
        return ranks.groupBy("user_id", "slot", "window_start").agg(
            F.min("rank").alias("rank")
        )

    ranks_template = compute_window_ranks(user_events)
    ranks_table = MergeTable(
        spark,
        f"{home}/windows",
        ranks_template.schema,
        ByDate("window_start"),
        small_bytes=_FEW_RANKS_BYTES,
    )
    history_schema = build_segment_periods(ranks_template).schema
    history_layout = ByDate("valid_to", "end_date")
    history_table = MergeTable(spark, output_path(home), history_schema, history_layout)
    upsert = upsert_by_key("user_id", "valid_from", deletes=F.col("is_outdated"))

    def update_history(batch: DataFrame, batch_id: int) -> None:
        with cached(compute_window_ranks(batch)) as ranks:
            (start_date,) = ranks.agg(utc_date(F.min("window_start"))).first()
            if start_date is not None:
                late_arrivals = Stragglers.of(ranks, "window_start", "user_id")
                affected_periods = late_arrivals.narrow(
                    history_table.read_since(start_date), "valid_to"
                )
                existing_ranks = get_best_ranks(
                    late_arrivals.narrow(
                        ranks_table.read_since(start_date), "window_start"
                    )
                )
                # Merge the history first: its changes depend on the ranks stored before this batch.
                history_table.merge(
                    compute_period_changes(
                        affected_periods, existing_ranks, ranks, size
                    ),
                    upsert,
                    batch_id,
                )
                ranks_table.append(ranks, batch_id)

    return StreamJob(
        user_events, ForeachBatchSink(update_history), home, stored=history_table.read
    )


def prior_segment_revenue_job(
    events: DataFrame, home: str, daily_segments: MergeTable
) -> StreamJob:
    """Maintain daily purchases and revenue by the buyer's segment on the previous day.

    ``daily_segments`` is partitioned by date. Each batch is first aggregated to one row per buyer
    and date, then joined with only the partitions it needs, as of processing time.
    """

    def aggregate_by_prior_segment(
        spend: DataFrame, user_segments: DataFrame
    ) -> DataFrame:
        return buyers.fold_segment_revenue(
            buyers.with_prior_segment(spend, user_segments)
        )

    purchases = buyers.filter_timestamped_purchases(events).select(
        "user_id", "event_time", "price"
    )
    schema = aggregate_by_prior_segment(
        buyers.aggregate_daily_spend(purchases), daily_segments.read()
    ).schema
    table = MergeTable(events.sparkSession, output_path(home), schema, ByDate())

    def upsert_revenue(batch: DataFrame, batch_id: int) -> None:
        with cached(buyers.aggregate_daily_spend(batch)) as spend:
            prior_segments = daily_segments.read_partitions(
                spend.select(F.date_sub("event_date", 1))
            )
            revenue = aggregate_by_prior_segment(spend, prior_segments)
            table.merge(
                revenue, upsert_with_aggregation(buyers.fold_segment_revenue), batch_id
            )

    return StreamJob(
        purchases, ForeachBatchSink(upsert_revenue), home, stored=table.read
    )

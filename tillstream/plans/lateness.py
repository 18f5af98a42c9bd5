"""What the watermark costs, and how to get it back."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import estimates, feed_health
from tillstream.plans import sql
from tillstream.plans.inputs import replay_events
from tillstream.sources.tables import read_events
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming import lateness


def late_event_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the late events that 5-minute counts drop from daily deliveries.

    Each row includes the watermark in effect when the event arrived.
    """
    job_dir = create_job_dir(spark, "late_event_capture")
    return replay_events(spark, data_dir).run(lateness.late_events_job, job_dir).read()


LATE_EVENT_CAPTURE_SQL = f"""
WITH {sql.replay_ctes()}
SELECT user_id, event_type, event_time, product_id, category, price, landed_at,
       window_end, watermark
FROM {sql.tumbling_window_sql("delivered")} WHERE window_end <= watermark
"""


def window_counts_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late events into the published 5-minute counts so that they match a full recount."""
    replay = replay_events(spark, data_dir, "event_type", "event_time")
    counts = lateness.RepairableCounts(
        replay.stream, create_job_dir(spark, "window_counts_repair")
    )
    replay.feed([counts.job])
    counts.repair()
    return counts.read()


WINDOW_COUNTS_REPAIR_SQL = f"""
WITH {sql.replay_ctes()}
SELECT window_start, window_end, event_type, count(*) AS event_count,
       count(*) FILTER (window_end <= watermark) AS late_count
FROM {sql.tumbling_window_sql("delivered")}
WHERE window_end <= (SELECT max(watermark_after) FROM marks) GROUP BY ALL
"""


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events each candidate watermark delay would drop, in actual arrival order."""
    return feed_health.count_dropped_events_by_delay(read_events(spark, data_dir))


WATERMARK_DELAY_LOSS_SQL = f"""
WITH marked AS (
  SELECT window_end, date_trunc('millisecond', max(event_time) OVER (
           ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM {sql.tumbling_window_sql("shop_events")})
SELECT delay_seconds, count(window_end) AS timed_events,
       count(*) FILTER (window_end <= mark - to_seconds(delay_seconds)) AS lost_events,
       lost_events / nullif(timed_events, 0) AS lost_share
FROM unnest([0, 60, 120, 300, 600, 3600, 86400]) delays(delay_seconds) LEFT JOIN marked ON true
GROUP BY delay_seconds
"""


def clock_skew_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in closed 5-minute windows, quarantining any with null or future timestamps."""
    job_dir = create_job_dir(spark, "clock_skew_guard")
    replay = replay_events(spark, data_dir)
    counts_job = lateness.guarded_counts_job(replay.stream, f"{job_dir}/counts")
    replay.feed(
        [
            counts_job,
            lateness.clock_quarantine_job(replay.stream, f"{job_dir}/quarantine"),
        ]
    )
    return counts_job.read()


CLOCK_SKEW_GUARD_SQL = f"""
WITH trusted AS (SELECT * FROM shop_events WHERE event_time <= landed_at + INTERVAL 1 MINUTE),
{sql.replay_ctes("trusted")}
SELECT window_start, window_end, event_type, count(*) AS event_count
FROM {sql.tumbling_window_sql("delivered")}
WHERE window_end > watermark AND window_end <= (SELECT max(watermark_after) FROM marks) GROUP BY ALL
"""


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival lag percentiles for comparison with the watermark delay."""
    return estimates.estimate_arrival_lag(read_events(spark, data_dir))


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect arrival gaps longer than 5 minutes and count the events delayed by each."""
    return feed_health.detect_stalls(read_events(spark, data_dir))


FEED_STALLS_SQL = """
WITH stalls AS (
  SELECT lag(landed_at) OVER (ORDER BY landed_at) AS stall_start, landed_at AS stall_end
  FROM shop_events QUALIFY stall_end > stall_start + INTERVAL 5 MINUTE)
SELECT stall_start, stall_end, count(landed_at) AS held_events, max(landed_at) AS drained_at
FROM stalls LEFT JOIN shop_events
  ON event_time > stall_start AND event_time < stall_end AND landed_at >= stall_end
GROUP BY ALL
"""

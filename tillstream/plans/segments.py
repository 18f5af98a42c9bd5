"""Customer segmentation plans: segment sizes, rule sets, history and downstream metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import lifecycle, segments
from tillstream.plans import sql
from tillstream.plans.inputs import replay_events
from tillstream.schema import from_activity_log
from tillstream.sources.tables import (
    ACTIVITY_LOG,
    SEGMENT_RULES,
    read_events,
    read_table,
    stream_events,
)
from tillstream.storage.layouts import ByDate
from tillstream.storage.merge_table import MergeTable
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming import customers

_USER_WINDOWS = f"""
user_windows AS (
  SELECT user_id, window_start, window_end, {sql.SEGMENT} AS segment
  FROM {sql.tumbling_window_sql(sql.KNOWN_EVENTS)} GROUP BY user_id, window_start, window_end)"""

_USER_DAYS = f"""
user_days AS (
  SELECT user_id, {sql.day()} AS event_date, {sql.SEGMENT} AS segment
  FROM {sql.KNOWN_EVENTS} GROUP BY user_id, event_date)"""


def segment_sizes_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of users per segment for each closed 5-minute window."""
    job_dir = create_job_dir(spark, "segment_sizes_per_window")
    return (
        customers.segment_sizes_job(stream_events(spark, data_dir), job_dir)
        .drain()
        .read()
    )


SEGMENT_SIZES_PER_WINDOW_SQL = f"""
WITH {_USER_WINDOWS}
SELECT window_start, window_end, segment, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM user_windows WHERE window_end <= (SELECT {sql.watermark()} FROM {sql.KNOWN_EVENTS})
GROUP BY window_start, window_end, segment
"""


def segments_by_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a daily segment under every rule set in the rules table."""
    rules = read_table(spark, data_dir, SEGMENT_RULES)
    return segments.label_daily_segments_by_rules(read_events(spark, data_dir), rules)


SEGMENTS_BY_RULE_SETS_SQL = f"""
WITH rules AS (SELECT * FROM segment_rules WHERE COLUMNS(*) IS NOT NULL),
days AS (
  SELECT {sql.day()} AS event_date, user_id, list(event_type) AS types
  FROM {sql.KNOWN_EVENTS} GROUP BY ALL),
cases AS (SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM rules)) AS rule_set FROM days)
SELECT cases.rule_set, event_date, user_id, coalesce(segment, 'Unknown') AS segment, rule_id
FROM cases LEFT JOIN rules ON rules.rule_set = cases.rule_set AND list_contains(types, event_type)
QUALIFY row_number() OVER (
  PARTITION BY cases.rule_set, event_date, user_id ORDER BY priority, rule_id) = 1
"""


def segments_backfill_from_log(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Backfill 5-minute and daily segments in batch from the site activity log.

    Rerunning with the same ``table_path`` overwrites only the date partitions covered by the log.
    """
    events = from_activity_log(read_table(spark, data_dir, ACTIVITY_LOG))
    user_segments = segments.window_segments_by_grain(events).withColumn(
        "event_date", F.to_date("window_start")
    )
    path = table_path or create_job_dir(spark, "segments_backfill_from_log")
    table = MergeTable(spark, path, user_segments.schema, ByDate())
    table.replace_partitions(user_segments)
    return table.read().drop("event_date")


SEGMENTS_BACKFILL_FROM_LOG_SQL = f"""
SELECT window_minutes, time_bucket(to_minutes(window_minutes), ts) AS window_start, user_id,
       {sql.EVENT_TYPES} AS event_types, {sql.SEGMENT} AS segment
FROM (SELECT ts, 'u' || user_id AS user_id, unnest([5, 1440]) AS window_minutes,
             if(event_type = 'click', 'cart', event_type) AS event_type
      FROM events WHERE ts IS NOT NULL)
GROUP BY window_minutes, window_start, user_id
"""


def current_segment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's current segment, handling restarts and out-of-order events."""
    job_dir = create_job_dir(spark, "current_segment_upsert")
    replay = replay_events(spark, data_dir, "user_id", "event_type", "event_time")
    return replay.run(customers.current_segment_job, job_dir, restart=True).read()


CURRENT_SEGMENT_UPSERT_SQL = f"""
SELECT user_id, window_start, {sql.SEGMENT} AS segment, max(event_time) AS last_seen
FROM {sql.tumbling_window_sql(sql.KNOWN_EVENTS)} GROUP BY user_id, window_start
QUALIFY window_start = max(window_start) OVER (PARTITION BY user_id)
"""


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's SCD Type 2 segment history, revising it as late events arrive."""
    replay = replay_events(spark, data_dir, "user_id", "event_type", "event_time")
    return replay.run(
        customers.segment_history_job, create_job_dir(spark, "segment_history")
    ).read()


SEGMENT_HISTORY_SQL = f"""
WITH {_USER_WINDOWS},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY window_start)
            - row_number() OVER (PARTITION BY user_id, segment ORDER BY window_start) AS period
  FROM user_windows)
SELECT user_id, min(window_start) AS valid_from,
       lead(min(window_start)) OVER (PARTITION BY user_id ORDER BY min(window_start)) AS valid_to,
       segment, count(*) AS window_count
FROM numbered GROUP BY user_id, segment, period
"""


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between each user's consecutive active windows."""
    return lifecycle.transitions(read_events(spark, data_dir))


SEGMENT_TRANSITIONS_SQL = f"""
WITH {_USER_WINDOWS},
steps AS (
  SELECT segment AS from_segment, lead(segment) OVER in_order AS to_segment,
         lead(window_start) OVER in_order = window_end AS is_adjacent
  FROM user_windows WINDOW in_order AS (PARTITION BY user_id ORDER BY window_start))
SELECT from_segment, to_segment, count(*) AS transitions, count(*) FILTER (is_adjacent) AS adjacent,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM steps WHERE to_segment IS NOT NULL GROUP BY from_segment, to_segment
"""


def abandoner_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cart abandoners who purchase soon after, making the label a window boundary effect."""
    return lifecycle.compute_cart_recovery(read_events(spark, data_dir))


ABANDONER_RECOVERY_SQL = f"""
WITH {_USER_WINDOWS},
cases AS (
  SELECT window_start, window_end,
         (SELECT min(event_time) FROM shop_events e
          WHERE e.user_id = w.user_id AND event_type = 'purchase' AND event_time >= window_end)
           AS bought
  FROM user_windows w WHERE segment = 'Cart abandoner')
SELECT {sql.day("window_start")} AS event_date, count(*) AS cases,
       count(*) FILTER (bought < window_end + INTERVAL 5 MINUTE) AS within_5m,
       count(*) FILTER (bought < window_end + INTERVAL 1 HOUR) AS within_1h,
       count(*) FILTER (bought < window_end + INTERVAL 24 HOUR) AS within_24h
FROM cases GROUP BY ALL
"""


def revenue_by_prior_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed purchases and revenue by the buyer's stored previous-day segment."""
    job_dir = create_job_dir(spark, "revenue_by_prior_segment")
    daily_segments = segments.daily_segments(read_events(spark, data_dir))
    segment_table = MergeTable(
        spark, f"{job_dir}/daily_segments", daily_segments.schema, ByDate()
    )
    segment_table.replace_partitions(daily_segments)
    job = customers.prior_segment_revenue_job(
        stream_events(spark, data_dir), job_dir, segment_table
    )
    return job.drain().read()


REVENUE_BY_PRIOR_SEGMENT_SQL = f"""
WITH {_USER_DAYS}
SELECT {sql.day()} AS event_date, coalesce(segment, 'Absent') AS prior_segment,
       count(*) AS purchases, coalesce(sum({sql.VALID_PRICE}), 0) AS revenue
FROM shop_events e LEFT JOIN user_days d ON d.user_id = e.user_id AND d.event_date = {sql.day()} - 1
WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1, 2
"""


def segment_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention and buyer counts by cohort (first active date and first segment)."""
    return lifecycle.compute_cohort_retention(read_events(spark, data_dir))


SEGMENT_COHORT_RETENTION_SQL = f"""
WITH {_USER_DAYS},
firsts AS (
  SELECT user_id, min(event_date) AS cohort_date, arg_min(segment, event_date) AS first_segment
  FROM user_days GROUP BY user_id),
members AS (SELECT *, count(*) OVER (PARTITION BY cohort_date, first_segment) AS size FROM firsts)
SELECT cohort_date, first_segment, (event_date - cohort_date)::INT AS day_offset,
       count(*) AS active_users, count(*) FILTER (segment = 'Buyer') AS buyers,
       count(*) / any_value(size) AS retention
FROM members JOIN user_days USING (user_id) GROUP BY ALL
"""

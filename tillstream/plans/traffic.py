"""Traffic plans: time series, rollups, alerts and audience sizes."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import estimates, traffic
from tillstream.plans import sql
from tillstream.sources.tables import read_events, stream_events
from tillstream.storage.parquet import store
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming import customers, products

_SERIES = f"""
series AS (
  SELECT unnest(generate_series(
           {sql.bucket("min(landed_at)")}, {sql.bucket("max(landed_at)")}, INTERVAL 5 MINUTE))
         AS window_start
  FROM shop_events),
counts AS (
  SELECT window_start, count(*) FILTER (event_type = 'view') AS views,
         count(*) FILTER (event_type = 'cart') AS carts,
         count(*) FILTER (event_type = 'purchase') AS purchases
  FROM series LEFT JOIN shop_events ON {sql.bucket()} = window_start GROUP BY ALL)"""


def window_conversion_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled 5-minute time series of views, carts, purchases and conversion rates."""
    return traffic.conversion_series(read_events(spark, data_dir))


WINDOW_CONVERSION_SERIES_SQL = f"""
WITH {_SERIES}
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, views, carts, purchases,
       carts / nullif(views, 0) AS cart_rate, purchases / nullif(carts, 0) AS purchase_rate
FROM counts
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where views, carts or purchases spike or drop relative to the previous hour."""
    return traffic.detect_spikes(read_events(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH {_SERIES},
by_type AS (
  SELECT window_start, unnest(['view', 'cart', 'purchase']) AS event_type,
         unnest([views, carts, purchases]) AS event_count
  FROM counts),
compared AS (
  SELECT *, 12 * event_count AS scaled, sum(event_count) OVER past_hour AS earlier FROM by_type
  WINDOW past_hour AS (
    PARTITION BY event_type ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
  QUALIFY count(*) OVER past_hour = 12)
SELECT window_start, event_type, event_count, earlier / 12 AS baseline,
       CASE WHEN scaled >= 3 * earlier AND scaled >= earlier + 120 THEN 'spike'
            WHEN 3 * scaled <= earlier AND scaled <= earlier - 120 THEN 'drop' END AS kind
FROM compared WHERE kind IS NOT NULL
"""


def event_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 5-minute, hourly and daily counts with subtotals by event type and category."""
    rollup = traffic.count_rollup(read_events(spark, data_dir))
    return store(
        rollup,
        create_job_dir(spark, "event_count_rollup"),
        partition_by="window_minutes",
    )


EVENT_COUNT_ROLLUP_SQL = """
SELECT window_minutes, time_bucket(to_minutes(window_minutes), event_time) AS window_start,
       grouping(event_type) = 1 AS all_types, event_type,
       grouping(category) = 1 AS all_categories, category, count(*) AS event_count
FROM (SELECT *, unnest([5, 60, 1440]) AS window_minutes FROM shop_events)
WHERE event_time IS NOT NULL GROUP BY window_minutes, window_start, CUBE (event_type, category)
"""


def user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot-like bursts in which a user sends at least 30 events in 5 minutes."""
    return traffic.detect_bursts(read_events(spark, data_dir))


USER_BURSTS_SQL = f"""
WITH busy AS (
  SELECT user_id, window_start, window_end, count(*) AS events,
         window_start > lag(window_end) OVER (PARTITION BY user_id ORDER BY window_start) AS is_new
  FROM {sql.sliding_window_sql(sql.KNOWN_EVENTS)} GROUP BY user_id, window_start, window_end
  HAVING count(*) >= 30),
numbered AS (
  SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY window_start) AS burst
  FROM busy)
SELECT user_id, min(window_start) AS burst_start, max(window_end) AS burst_end,
       count(*) AS busy_windows, max(events) AS peak_count
FROM numbered GROUP BY user_id, burst
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of active users and buyers over 24-hour windows that slide hourly."""
    return traffic.count_rolling_users(read_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
SELECT {sql.bucket(minutes=60)} - to_hours(back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
FROM (SELECT *, unnest(range(24)) AS back FROM {sql.KNOWN_EVENTS}) GROUP BY window_start
"""


def approx_window_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per sliding window and event type using bounded state."""
    job_dir = create_job_dir(spark, "approx_window_users")
    return (
        customers.window_users_job(stream_events(spark, data_dir), job_dir)
        .drain()
        .read()
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users per category from stored daily sketches."""
    job_dir = create_job_dir(spark, "approx_category_reach")
    return (
        products.category_reach_job(stream_events(spark, data_dir), job_dir)
        .drain()
        .read()
    )


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products that account for at least 0.5% of events."""
    return estimates.find_heavy_hitters(read_events(spark, data_dir))

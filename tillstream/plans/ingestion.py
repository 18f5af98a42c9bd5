"""Raw feed ingestion plans: validation, schema drift, deduplication and archiving."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import feed_health, retention
from tillstream.operators.counts import event_count
from tillstream.plans import sql
from tillstream.plans.inputs import replay_events
from tillstream.sources.tables import EVENT_LINES, read_events, read_table, stream_table
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming import ingest
from tillstream.streaming.replay import Replay
from tillstream.streaming.report import DailyReport


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each raw line once, as a typed event or in quarantine, and return validation results.

    The job runs twice on the same input to exercise idempotency: the rerun must add no rows.
    """
    lines = stream_table(spark, data_dir, EVENT_LINES)
    job_dir = create_job_dir(spark, "ingest_with_quarantine")
    ingest.ValidatedIngest(lines, job_dir).job.drain()
    return ingest.ValidatedIngest(lines, job_dir).job.drain().read()


INGEST_WITH_QUARANTINE_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(raw_line, '[ \\t]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN coalesce(doc ->> 'user_id', '') = '' THEN 'no_user'
            WHEN coalesce(doc ->> 'event_type', '') = '' THEN 'no_type'
            WHEN (doc ->> 'price') IS NULL THEN 'ok'
            WHEN json_type(doc, 'price') NOT IN {sql.JSON_NUMBER} THEN 'bad_price'
            WHEN try_cast(doc ->> 'price' AS DOUBLE) < 0 THEN 'bad_price'
            ELSE 'ok' END AS verdict
FROM {sql.PARSED_LINES}
"""


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types in the raw lines, including undeclared fields."""
    return feed_health.profile_schema_drift(read_table(spark, data_dir, EVENT_LINES))


JSON_FIELD_DRIFT_SQL = f"""
SELECT field.key AS field_name,
       CASE WHEN field.type IN {sql.JSON_NUMBER} THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type,
       count(*) AS line_count, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       field.key IN ('user_id', 'event_type', 'timestamp', 'product_id', 'category', 'price')
         AS declared
FROM {sql.PARSED_LINES}, json_each(doc) AS field GROUP BY ALL
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a new name, whose events would be double-counted."""
    return feed_health.find_duplicate_files(read_table(spark, data_dir, EVENT_LINES))


RESENT_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(landed_at) AS landed_at, list(raw_line ORDER BY line_no) AS content
  FROM event_lines GROUP BY file_name)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_file,
       landed_at, len(content) AS line_count
FROM files QUALIFY file_name <> original_file
"""


def dedup_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events within a 24-hour watermark, preserving state across a restart."""
    job_dir = create_job_dir(spark, "dedup_event_stream")
    replay = replay_events(spark, data_dir)
    return replay.run(ingest.dedup_job, job_dir, restart=True).read().drop("batch_id")


DEDUP_EVENT_STREAM_SQL = f"""
WITH {sql.replay_ctes(delay_minutes=24 * 60)}
SELECT user_id, event_type, event_time, product_id, category, price,
       min(delivery_date) AS delivery_date
FROM delivered WHERE event_time > watermark GROUP BY ALL
"""


def compact_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all JSON files into the archive and count events, users and deliveries by date."""
    replay = Replay.of_json_lines(read_table(spark, data_dir, EVENT_LINES))
    archive = replay.run(
        ingest.archive_job, create_job_dir(spark, "compact_event_archive")
    ).read()
    return archive.groupBy("event_date").agg(
        event_count(),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("batch_id").alias("delivery_count"),
    )


COMPACT_EVENT_ARCHIVE_SQL = f"""
SELECT {sql.day()} AS event_date, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT {sql.day("landed_at")}) AS delivery_count
FROM {sql.FILE_EVENTS} GROUP BY ALL
"""


def daily_report_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily segment report incrementally from raw lines, across a job restart."""
    lines = read_table(spark, data_dir, EVENT_LINES)
    replay = Replay.of_rows(lines, ["file_name", "line_no", "raw_line"])
    job_dir = create_job_dir(spark, "daily_report_from_raw")
    return replay.run(
        lambda *args: DailyReport(*args).job, job_dir, restart=True
    ).read()


DAILY_REPORT_FROM_RAW_SQL = f"""
WITH accepted AS (
  SELECT doc ->> 'user_id' AS user_id, doc ->> 'event_type' AS event_type, event_time,
         doc ->> 'product_id' AS product_id, doc ->> 'category' AS category,
         try_cast(doc ->> 'price' AS DOUBLE) AS price, count(*) AS lines
  FROM {sql.PARSED_LINES} JOIN ({INGEST_WITH_QUARANTINE_SQL}) USING (file_name, line_no)
  WHERE verdict = 'ok' GROUP BY ALL),
users AS (
  SELECT {sql.day()} AS event_date, {sql.SEGMENT} AS segment, count(*) AS events,
         sum(lines) AS lines, sum({sql.VALID_PRICE}) FILTER (event_type = 'purchase') AS spend
  FROM accepted GROUP BY event_date, user_id)
SELECT event_date, segment, count(*) AS user_count, sum(events)::BIGINT AS event_count,
       sum(lines)::BIGINT AS line_count, coalesce(sum(spend), 0) AS revenue
FROM users GROUP BY ALL
"""


def dormant_user_erasure(
    spark: SparkSession, data_dir: str, period: timedelta = retention.RETENTION
) -> DataFrame:
    """Archive events and erase the IDs of users inactive beyond ``period`` (default 72 hours)."""
    events = read_events(spark, data_dir)
    job_dir = create_job_dir(spark, "dormant_user_erasure")
    archive = retention.open_landing_archive(spark, job_dir, events.schema)
    archive.append(events)
    retention.erase_dormant_users(archive, period)
    return archive.read()


DORMANT_USER_ERASURE_SQL = """
SELECT * REPLACE (
  if(max(landed_at) OVER (PARTITION BY user_id) + INTERVAL 72 HOUR < max(landed_at) OVER (),
     NULL, user_id) AS user_id)
FROM shop_events
"""

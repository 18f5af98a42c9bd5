"""Building blocks of the basic jobs, each run in isolation on a recorded table.

The batch plans suit backfills and audits: they include late events and emit every window. Each
streaming plan demonstrates one source, sink, output mode or execution mode.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import SLIDE
from tillstream.operators import counts, segments
from tillstream.plans import sql
from tillstream.plans.inputs import replay_events, stream_recorded_lines
from tillstream.sources import json_files, synthetic
from tillstream.sources.json_files import BULK_ROWS_PER_FILE
from tillstream.sources.tables import (
    RATE_TICKS,
    read_events,
    read_table,
    stream_events,
    stream_table,
)
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming import core
from tillstream.streaming.job import (
    drain_concurrently,
    input_rows,
    output_path,
    running,
)
from tillstream.streaming.outputs import (
    append_job,
    log_job,
    snapshot_job,
    window_upsert_job,
)
from tillstream.streaming.sinks import ConsoleSink


def tick_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a synthetic user ID for each recorded tick."""
    return synthetic.derive_user_id(read_table(spark, data_dir, RATE_TICKS))


def tick_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a synthetic event type for each recorded tick."""
    return synthetic.derive_event_type(read_table(spark, data_dir, RATE_TICKS))


def all_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the shop events to purchases."""
    return counts.filter_events(read_events(spark, data_dir))


ALL_PURCHASES_SQL = "SELECT * FROM shop_events WHERE event_type = 'purchase'"


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop events by type."""
    return counts.running_count(read_events(spark, data_dir))


TYPE_COUNTS_SQL = (
    "SELECT event_type, count(*) AS event_count FROM shop_events GROUP BY ALL"
)


def events_in_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each timestamped event to its 5-minute tumbling window."""
    return counts.flatten_window(counts.assign_windows(read_events(spark, data_dir)))


_WINDOW_FIRST = "window_start, window_end, * EXCLUDE (window_start, window_end)"

EVENTS_IN_TUMBLING_WINDOWS_SQL = (
    f"SELECT {_WINDOW_FIRST} FROM {sql.tumbling_window_sql('shop_events')}"
)


def events_in_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each timestamped event to its five sliding windows, one row per window."""
    return counts.flatten_window(
        counts.assign_windows(read_events(spark, data_dir), slide=SLIDE)
    )


EVENTS_IN_SLIDING_WINDOWS_SQL = (
    f"SELECT {_WINDOW_FIRST} FROM {sql.sliding_window_sql('shop_events')}"
)


def tumbling_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and 5-minute tumbling window, including late events."""
    return counts.tumbling_count(read_events(spark, data_dir))


_COUNTS = "window_start, window_end, event_type, count(*) AS event_count"

TUMBLING_RECOUNT_SQL = (
    f"SELECT {_COUNTS} FROM {sql.tumbling_window_sql('shop_events')} GROUP BY ALL"
)


def sliding_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and sliding window, including late events."""
    return counts.sliding_count(read_events(spark, data_dir))


SLIDING_RECOUNT_SQL = (
    f"SELECT {_COUNTS} FROM {sql.sliding_window_sql('shop_events')} GROUP BY ALL"
)


def user_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct event types per window as a sorted, comma-separated string."""
    event_types_df = segments.collect_event_types(read_events(spark, data_dir))
    return event_types_df.withColumn("event_types", F.array_join("event_types", ","))


USER_EVENT_TYPES_SQL = f"""
SELECT window_start, window_end, user_id, {sql.EVENT_TYPES} AS event_types
FROM {sql.tumbling_window_sql("shop_events")} GROUP BY window_start, window_end, user_id
"""


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a segment per window, taking late events into account."""
    return segments.window_segments(read_events(spark, data_dir))


USER_SEGMENTS_SQL = f"""
SELECT window_start, window_end, user_id, {sql.EVENT_TYPES} AS event_types, {sql.SEGMENT} AS segment
FROM {sql.tumbling_window_sql("shop_events")} GROUP BY window_start, window_end, user_id
"""


def streamed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded ticks into a table, simulating a live rate source."""
    ticks = stream_table(spark, data_dir, RATE_TICKS)
    return append_job(ticks, create_job_dir(spark, "streamed_ticks")).drain().read()


STREAMED_TICKS_SQL = "SELECT * FROM rate_ticks"


def json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a directory of JSON Lines files into a Parquet table."""
    events = stream_recorded_lines(spark, data_dir)
    return append_job(events, create_job_dir(spark, "json_to_parquet")).drain().read()


JSON_TO_PARQUET_SQL = f"SELECT * EXCLUDE (landed_at) FROM {sql.FILE_EVENTS}"


def stream_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event stream to JSON Lines files and read the events back unchanged."""
    events = stream_events(spark, data_dir)
    job_dir = create_job_dir(spark, "stream_to_json")
    core.json_export_job(
        events, job_dir, output_path(job_dir), BULK_ROWS_PER_FILE
    ).drain()
    return json_files.read_json_events(spark, output_path(job_dir))


STREAM_TO_JSON_SQL = "SELECT * EXCLUDE (landed_at) FROM shop_events"


def printed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print streaming totals by event type to the console and return the input row count."""
    job = core.type_totals_job(
        stream_events(spark, data_dir), create_job_dir(spark, "printed_totals")
    )
    (query,) = drain_concurrently([job.sending_to(ConsoleSink())])
    return spark.createDataFrame([(input_rows(query),)], "input_rows bigint")


PRINTED_TOTALS_SQL = "SELECT count(*) AS input_rows FROM shop_events"


def events_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with the ID of the micro-batch in which the sink callback received it."""
    job_dir = create_job_dir(spark, "events_by_batch")
    return replay_events(spark, data_dir).run(log_job, job_dir).read()


EVENTS_BY_BATCH_SQL = f"""
SELECT *, dense_rank() OVER (ORDER BY {sql.day("landed_at")}) - 1 AS batch_id FROM shop_events
"""


def closed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming 5-minute counts in append mode, which emits only closed windows."""
    job_dir = create_job_dir(spark, "closed_counts")
    return (
        core.tumbling_counts_job(stream_events(spark, data_dir), job_dir).drain().read()
    )


CLOSED_COUNTS_SQL = f"""
SELECT * FROM ({TUMBLING_RECOUNT_SQL})
WHERE window_end <= (SELECT {sql.watermark()} FROM shop_events)
"""


def current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 5-minute counts from daily deliveries in update mode.

    Open windows are included and late events are dropped.
    """
    replay = replay_events(spark, data_dir, "event_type", "event_time")
    counts_df = counts.tumbling_count(replay.stream)
    job_dir = create_job_dir(spark, "current_counts")
    upsert_job = window_upsert_job(counts_df, job_dir, counts.BY_TYPE)
    replay.feed([upsert_job])
    return upsert_job.read()


CURRENT_COUNTS_SQL = f"""
WITH {sql.replay_ctes()}
SELECT {_COUNTS} FROM {sql.tumbling_window_sql("delivered")} WHERE window_end > watermark GROUP BY ALL
"""


def dropped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped events by reconciling streaming 5-minute counts against a batch recount."""
    negated_counts = current_counts(spark, data_dir).withColumn(
        "event_count", -F.col("event_count")
    )
    return (
        tumbling_recount(spark, data_dir)
        .unionByName(negated_counts)
        .groupBy("window_start", "window_end", "event_type")
        .agg(F.sum("event_count").alias("dropped_events"))
        .filter(F.col("dropped_events") != 0)
    )


DROPPED_COUNTS_SQL = f"""
WITH {sql.replay_ctes()}
SELECT window_start, window_end, event_type, count(*) AS dropped_events
FROM {sql.tumbling_window_sql("delivered")} WHERE window_end <= watermark GROUP BY ALL
"""


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by category and type in complete mode and return the latest snapshot."""
    totals = counts.running_count(
        stream_events(spark, data_dir), ["category", "event_type"]
    )
    return snapshot_job(totals, create_job_dir(spark, "category_totals")).drain().read()


CATEGORY_TOTALS_SQL = """
SELECT category, event_type, count(*) AS event_count FROM shop_events GROUP BY ALL
"""


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark that Spark reports for the 5-minute counts after each delivery."""
    replay = replay_events(spark, data_dir, "event_type", "event_time")
    counts_job = core.tumbling_counts_job(
        replay.stream, create_job_dir(spark, "watermark_progress")
    )
    progress = []
    with running([counts_job]) as (query,):
        while replay.waiting:
            replay.deliver()
            query.processAllAvailable()
            watermark = datetime.fromisoformat(
                query.lastProgress.eventTime["watermark"]
            )
            progress.append((replay.today(), watermark))
    return spark.createDataFrame(progress, "delivery_date date, watermark timestamp")


WATERMARK_PROGRESS_SQL = f"""
WITH {sql.replay_ctes()} SELECT delivery_date, watermark_after AS watermark FROM marks
"""


def totals_of_one_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type in one long-running job that processes each delivery on arrival."""
    replay = replay_events(spark, data_dir, "event_type")
    return replay.run(
        core.type_totals_job, create_job_dir(spark, "totals_of_one_run")
    ).read()


TOTALS_OF_ONE_RUN_SQL = TYPE_COUNTS_SQL


def totals_of_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type in a scheduled job that resumes from its checkpoint once a day."""
    replay = replay_events(spark, data_dir, "event_type")
    job = core.type_totals_job(
        replay.stream, create_job_dir(spark, "totals_of_daily_runs")
    )
    replay.feed_in_separate_runs([job])
    return job.read()


TOTALS_OF_DAILY_RUNS_SQL = TYPE_COUNTS_SQL

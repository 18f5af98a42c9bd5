"""Plans that run the seven basic jobs on recorded input and write event files."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import SECOND
from tillstream.plans import sql
from tillstream.plans.inputs import stream_recorded_lines
from tillstream.schema import EVENT_COLUMNS, JSON_SCHEMA
from tillstream.sources import json_files, synthetic
from tillstream.sources.tables import (
    EVENT_LINES,
    RATE_TICKS,
    read_events,
    read_table,
    stream_table,
)
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming.catalog import FILE_JOBS, JOBS, TICK_JOBS, build_jobs
from tillstream.streaming.job import (
    drain_concurrently,
    process_all_available,
    input_rows,
    running,
)
from tillstream.streaming.outputs import append_job, with_batch_sizes
from tillstream.streaming.replay import Replay, split_into_deliveries


def _run_tick_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ticks = stream_table(spark, data_dir, RATE_TICKS)
    return (
        build_jobs([name], create_job_dir(spark, name), ticks=ticks)[name]
        .drain()
        .read()
    )


def _run_file_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    events = stream_recorded_lines(spark, data_dir)
    return (
        build_jobs([name], create_job_dir(spark, name), events=events)[name]
        .drain()
        .read()
    )


def rate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a view or purchase by one of 100 users for each rate source tick."""
    return _run_tick_job(spark, data_dir, "rate_events").drop("batch_id")


def rate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the events generated from ticks to purchases."""
    return _run_tick_job(spark, data_dir, "rate_purchases").drop("batch_id")


def file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON Lines files into typed events. Malformed lines become all-null rows."""
    return _run_file_job(spark, data_dir, "file_events").drop("batch_id")


FILE_EVENTS_SQL = f"SELECT * EXCLUDE (landed_at) FROM {sql.FILE_EVENTS}"


def event_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of file events by type as of the last micro-batch."""
    return _run_file_job(spark, data_dir, "event_type_totals")


EVENT_TYPE_TOTALS_SQL = f"""
SELECT event_type, count(*) AS event_count FROM {sql.FILE_EVENTS} GROUP BY ALL
"""


def tumbling_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """File events per type in the 5-minute windows that the watermark has closed."""
    return _run_file_job(spark, data_dir, "tumbling_event_counts")


TUMBLING_EVENT_COUNTS_SQL = f"""
WITH windowed AS {sql.tumbling_window_sql(sql.FILE_EVENTS)}
SELECT window_start, window_end, event_type, count(*) AS event_count
FROM windowed WHERE window_end <= (SELECT {sql.watermark()} FROM windowed) GROUP BY ALL
"""


def sliding_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file events by type in 5-minute windows with a 1-minute slide, including open ones."""
    return _run_file_job(spark, data_dir, "sliding_event_counts")


SLIDING_EVENT_COUNTS_SQL = f"""
SELECT window_start, window_end, event_type, count(*) AS event_count
FROM {sql.sliding_window_sql(sql.FILE_EVENTS)} WHERE window_end > to_timestamp(0) GROUP BY ALL
"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users in the file stream as buyer, cart abandoner, lurker or unknown per window."""
    return _run_file_job(spark, data_dir, "customer_segments")


CUSTOMER_SEGMENTS_SQL = f"""
SELECT window_start, window_end, user_id, {sql.EVENT_TYPES} AS event_types, {sql.SEGMENT} AS segment
FROM {sql.tumbling_window_sql(sql.FILE_EVENTS)} GROUP BY window_start, window_end, user_id
"""


def file_jobs_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five file jobs concurrently on one directory, then restart them from checkpoints.

    Return each job's stored row count and the number of rows it reread after the restart.
    """
    events = stream_recorded_lines(spark, data_dir)
    job_dir = create_job_dir(spark, "file_jobs")
    drain_concurrently(build_jobs(FILE_JOBS, job_dir, events=events).values())
    jobs = build_jobs(FILE_JOBS, job_dir, events=events)
    resumed_queries = drain_concurrently(jobs.values())
    report = [
        (name, job.read().count(), input_rows(query))
        for (name, job), query in zip(jobs.items(), resumed_queries)
    ]
    return spark.createDataFrame(
        report, "job string, result_rows bigint, reread_rows bigint"
    )


FILE_JOBS_SIDE_BY_SIDE_SQL = f"""
SELECT job, result_rows, 0::BIGINT AS reread_rows FROM (
  SELECT 'file_events' AS job, count(*) AS result_rows FROM ({FILE_EVENTS_SQL})
  UNION ALL SELECT 'event_type_totals', count(*) FROM ({EVENT_TYPE_TOTALS_SQL})
  UNION ALL SELECT 'tumbling_event_counts', count(*) FROM ({TUMBLING_EVENT_COUNTS_SQL})
  UNION ALL SELECT 'sliding_event_counts', count(*) FROM ({SLIDING_EVENT_COUNTS_SQL})
  UNION ALL SELECT 'customer_segments', count(*) FROM ({CUSTOMER_SEGMENTS_SQL}))
"""


def live_jobs_until_stopped(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = TICK_JOBS + FILE_JOBS,
    pause: timedelta = 5 * SECOND,
    landings: int = 3,
) -> DataFrame:
    """Run the named jobs live on replayed input, printing each micro-batch to the console.

    By default, all seven jobs run and a delivery arrives every 5 seconds. The jobs never terminate
    on their own, so they are stopped once all input is processed. Return the number of rows
    printed per job and micro-batch, as recorded by each job's sink.
    """
    ticks, lines = (
        read_table(spark, data_dir, name) for name in (RATE_TICKS, EVENT_LINES)
    )
    replays = {
        "ticks": Replay.of_rows(
            split_into_deliveries(ticks, "tick_time", landings), ticks.columns
        ),
        "events": Replay.of_json_lines(
            split_into_deliveries(lines, "landed_at", landings)
        ),
    }
    streams = {source: replay.stream for source, replay in replays.items()}
    console_jobs = build_jobs(
        names, create_job_dir(spark, "live_jobs"), printing=True, **streams
    )
    jobs = {name: with_batch_sizes(job) for name, job in console_jobs.items()}

    # The first job on each source drives its replay: finishing a batch triggers the next delivery.
    leaders = {JOBS[name].source: name for name in reversed(names)}
    leader_jobs = [
        replays[source].kept_waiting(jobs[name]) for source, name in leaders.items()
    ]
    follower_jobs = [job for name, job in jobs.items() if name not in leaders.values()]
    with running(
        [*follower_jobs, *leader_jobs], lambda job: job.start(pause)
    ) as queries:
        process_all_available(queries[len(follower_jobs) :])
        process_all_available(queries[: len(follower_jobs)])
    batch_sizes = (
        job.read().withColumn("job", F.lit(name)) for name, job in jobs.items()
    )
    return reduce(DataFrame.unionByName, batch_sizes).select(
        "job", "batch_id", "printed_rows"
    )


def generate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write out-of-order synthetic shop events to JSON Lines, one per tick, and read them back.

    The files include an extra ``tick_value`` field, which the file jobs ignore.
    """
    output_dir = create_job_dir(spark, "generate_events")
    events = synthetic.shop_events(read_table(spark, data_dir, RATE_TICKS))
    json_files.write_json_events(events, output_dir, json_files.BULK_ROWS_PER_FILE)
    return json_files.read_json_events(
        spark, output_dir, f"tick_value bigint, {JSON_SCHEMA}"
    )


def export_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shop events to JSON Lines files and stream them back unchanged."""
    job_dir = create_job_dir(spark, "export_json_files")
    events = read_events(spark, data_dir).select(*EVENT_COLUMNS)
    json_files.write_json_events(
        events, f"{job_dir}/files", json_files.BULK_ROWS_PER_FILE
    )
    return (
        append_job(json_files.stream_json_events(spark, f"{job_dir}/files"), job_dir)
        .drain()
        .read()
    )


EXPORT_JSON_FILES_SQL = "SELECT * EXCLUDE (landed_at) FROM shop_events"

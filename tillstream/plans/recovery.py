"""Jobs fed by daily deliveries, through stops, failures and backlogs."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.events import all_not_null
from tillstream.functions.times import utc_date
from tillstream.operators import counts
from tillstream.plans import sql
from tillstream.plans.inputs import replay_events
from tillstream.storage.batch_log import BatchLog
from tillstream.storage.scratch import create_job_dir
from tillstream.streaming import audit, customers, products
from tillstream.streaming.job import (
    StreamJob,
    checkpoint_path,
    process_all_available,
    output_path,
    running,
)
from tillstream.streaming.outputs import dated_log_job, log_job
from tillstream.streaming.sinks import ForeachBatchSink


def purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of all purchases, appended exactly once across a restart."""
    home = create_job_dir(spark, "purchase_feed")
    replay = replay_events(spark, data_dir)
    return replay.run(products.purchase_feed_job, home, restart=True).read()


PURCHASE_FEED_SQL = "SELECT * FROM shop_events WHERE event_type = 'purchase'"


class PlannedFailure(RuntimeError):
    """Raised on purpose by a recovery drill."""


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: what each stored batch holds after the last one failed and was retried.

    The failure comes at the worst moment, when the rows are stored but Spark does not know yet.
    """
    home = create_job_dir(spark, "batch_ledger")
    replay = replay_events(spark, data_dir)
    log = BatchLog(spark, output_path(home), replay.stream.schema)
    last_batch = len(replay.waiting) - 1

    def store_then_fail(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if batch_id == last_batch:
            raise PlannedFailure(
                f"batch {batch_id} fails on purpose and will be retried"
            )

    try:
        replay.feed([StreamJob(replay.stream, ForeachBatchSink(store_then_fail), home)])
    except StreamingQueryException as error:
        if PlannedFailure.__name__ not in str(error):
            raise
    stored = log_job(replay.stream, home).drain().read()
    ledger = stored.groupBy(F.col("batch_id").alias("batch_no")).agg(
        utc_date(F.min("landed_at")).alias("delivery_date"),
        counts.event_count(),
        F.count_if(~all_not_null("event_time")).alias("untimed_count"),
        F.min("event_time").alias("earliest"),
        F.max("event_time").alias("latest"),
    )
    return ledger.select("delivery_date", *ledger.drop("delivery_date").columns)


BATCH_LEDGER_SQL = f"""
SELECT delivery_date, row_number() OVER (ORDER BY delivery_date) - 1 AS batch_no,
       count(*) AS event_count, count(*) - count(event_time) AS untimed_count,
       min(event_time) AS earliest, max(event_time) AS latest
FROM (SELECT *, {sql.day("landed_at")} AS delivery_date FROM shop_events) GROUP BY delivery_date
"""


def running_totals_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals per event type after every delivery, carried across a restart."""
    replay = replay_events(spark, data_dir, "event_type")

    def build(events: DataFrame, home: str) -> StreamJob:
        return dated_log_job(
            counts.running_count(events), home, "complete", replay.today
        )

    return replay.run(
        build, create_job_dir(spark, "running_totals_resume"), restart=True
    ).read()


RUNNING_TOTALS_RESUME_SQL = f"""
WITH {sql.replay_ctes()}
SELECT marks.delivery_date, event_type, count(*) AS event_count
FROM marks JOIN delivered ON delivered.delivery_date <= marks.delivery_date GROUP BY ALL
"""


def tumbling_counts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 5-minute counts without late events, each with its closing date, across a restart."""
    replay = replay_events(spark, data_dir, "event_type", "event_time")

    def build(events: DataFrame, home: str) -> StreamJob:
        return dated_log_job(
            counts.tumbling_count(events), home, "append", replay.today
        )

    closed = replay.run(
        build, create_job_dir(spark, "tumbling_counts_resume"), restart=True
    ).read()
    return closed.withColumn("closed_on", F.col("delivery_date")).drop("delivery_date")


TUMBLING_COUNTS_RESUME_SQL = f"""
WITH {sql.replay_ctes()},
counts AS (
  SELECT window_start, window_end, event_type, count(*) AS event_count
  FROM {sql.tumbling_window_sql("delivered")} WHERE window_end > watermark GROUP BY ALL)
SELECT counts.*, min(delivery_date) AS closed_on
FROM counts JOIN marks ON window_end <= watermark_after GROUP BY ALL
"""


def sliding_counts_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new value of every sliding count that a delivery changed. The last one is current."""
    replay = replay_events(spark, data_dir, "event_type", "event_time")

    def build(events: DataFrame, home: str) -> StreamJob:
        return dated_log_job(counts.sliding_count(events), home, "update", replay.today)

    return replay.run(build, create_job_dir(spark, "sliding_counts_update_log")).read()


_COUNT_UPDATES = """
SELECT delivery_date, window_start, window_end, event_type,
       (sum(count(*)) OVER (PARTITION BY window_start, event_type ORDER BY delivery_date))::BIGINT
         AS event_count
FROM windowed WHERE window_end > watermark
GROUP BY delivery_date, window_start, window_end, event_type
"""

SLIDING_COUNTS_UPDATE_LOG_SQL = f"""
WITH {sql.replay_ctes()}, windowed AS {sql.sliding_window_sql("delivered")} {_COUNT_UPDATES}
"""


def tumbling_counts_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count updates of a job that catches up on all deliveries, one batch each, without pause.

    Spark drops late events by the watermark of the batch before. With no pause in which that can
    catch up, the cut-off trails by a whole delivery, and fewer events are lost than in daily runs.
    """
    replay = replay_events(spark, data_dir, "event_type", "event_time")
    home = create_job_dir(spark, "tumbling_counts_backlog")
    job = dated_log_job(
        counts.tumbling_count(replay.stream), home, "update", replay.today
    )
    with running([replay.kept_waiting(job)]) as queries:
        process_all_available(queries)
    return job.read()


TUMBLING_COUNTS_BACKLOG_SQL = f"""
WITH {sql.replay_ctes(trail=2)}, windowed AS {sql.tumbling_window_sql("delivered")} {_COUNT_UPDATES}
"""


def customer_segments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of segments per window and user, upserted across a restart, without late events."""
    home = create_job_dir(spark, "customer_segments_upsert")
    replay = replay_events(spark, data_dir, "user_id", "event_type", "event_time")
    return replay.run(customers.window_segments_job, home, restart=True).read()


CUSTOMER_SEGMENTS_UPSERT_SQL = f"""
WITH {sql.replay_ctes()}
SELECT window_start, window_end, user_id, {sql.EVENT_TYPES} AS event_types, {sql.SEGMENT} AS segment
FROM {sql.tumbling_window_sql("delivered")} WHERE window_end > watermark
GROUP BY window_start, window_end, user_id
"""


def checkpoint_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open sliding counts that a stopped job's checkpoint held after each delivery."""
    replay = replay_events(spark, data_dir, "event_type", "event_time")
    home = create_job_dir(spark, "checkpoint_state_audit")
    days = list(replay.waiting)
    job = log_job(counts.sliding_count(replay.stream), home, "update")
    # A delivery takes two batches: one reads it, and one closes the windows that it has passed.
    replay.feed([job.with_defaults({audit.RETAINED_BATCHES: str(2 * len(days) + 2)})])
    held = audit.read_window_count_state(spark, checkpoint_path(home))
    day = F.get(F.lit(days).cast("array<date>"), F.col("delivery"))
    return held.select(day.alias("delivery_date"), *held.drop("delivery").columns)


CHECKPOINT_STATE_AUDIT_SQL = f"""
WITH {sql.replay_ctes()}
SELECT marks.delivery_date, watermark_after AS watermark, window_start, window_end, event_type,
       count(*) AS event_count
FROM marks JOIN {sql.sliding_window_sql("dated")} AS windowed
  ON windowed.delivery_date <= marks.delivery_date AND window_end > watermark_after
GROUP BY ALL
"""

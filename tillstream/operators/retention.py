"""Enforce a retention period on an event archive."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.events import all_not_null
from tillstream.functions.times import HOUR, shift, utc_date
from tillstream.operators.skew import salted_join
from tillstream.storage.layouts import ByDate
from tillstream.storage.merge_table import MergeTable
from tillstream.storage.scratch import cached

RETENTION = 72 * HOUR

logger = logging.getLogger(__name__)


def open_landing_archive(
    spark: SparkSession, path: str, schema: StructType
) -> MergeTable:
    """Open an event archive partitioned by UTC landing date."""
    return MergeTable(spark, path, schema, ByDate("landed_at", "landing_date"))


def find_dormant_users(
    events: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Return dormant users, with the landing dates of their rows in ``days``.

    A user is dormant if their last row landed more than ``retention`` before the latest row overall.
    """
    max_landed_at = events.agg(F.max("landed_at")).scalar()
    return (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.max("landed_at").alias("last"),
            F.collect_set(utc_date("landed_at")).alias("days"),
        )
        .filter(shift("last", retention) < max_landed_at)
        .drop("last")
    )


def erase_dormant_users(
    archive: MergeTable, retention: timedelta = RETENTION
) -> list[str]:
    """Set ``user_id`` to null in all rows of dormant users, without adding or removing rows.

    Only the affected date partitions are rewritten, and they are committed atomically, so an
    interrupted run is safe to retry. The list of erased ids is never written to a table.

    Replaced files are deleted immediately if ``archive`` wrote them. The library never deletes files
    written by an earlier process: those directories are returned and logged, and the erasure is
    complete only once their owner has deleted them.
    """
    with cached(find_dormant_users(archive.read(), retention)) as dormant_users:
        partition_rows = archive.read_partitions(
            dormant_users.select(F.explode("days"))
        )
        dormant_flags = dormant_users.select("user_id", F.lit(True).alias("is_dormant"))
        flagged_rows = salted_join(partition_rows, dormant_flags, "user_id", how="left")
        redacted_user_id = F.when(F.col("is_dormant").isNull(), F.col("user_id"))
        archive.replace_partitions(flagged_rows.withColumn("user_id", redacted_user_id))
    stale_dirs = archive.purge()
    for stale_dir in stale_dirs:
        logger.warning("%s is outdated and may hold erased ids; delete it", stale_dir)
    return stale_dirs

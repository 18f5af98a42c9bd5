"""Job builders for common ways to persist a stream, all with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.storage.batch_log import BatchLog
from tillstream.storage.layouts import ByDate, ByKeyHash
from tillstream.storage.merge_table import (
    BUCKETS,
    AggregateFunction,
    MergeTable,
    upsert_with_aggregation,
    upsert_by_key,
)
from tillstream.storage.parquet import empty_dataframe, strip_watermark_metadata
from tillstream.storage.paths import StoragePath
from tillstream.streaming.job import OutputMode, StreamJob, output_path
from tillstream.streaming.sinks import ForeachBatchSink, ParquetSink

# Old snapshots are retained for this many batches, so that a slow reader can finish.
RETAINED_SNAPSHOTS = 100


def append_job(rows: DataFrame, home: str) -> StreamJob:
    """Append each final row to a Parquet table, exactly once."""
    spark = rows.sparkSession
    path = output_path(home)
    schema = strip_watermark_metadata(rows.schema)

    def read_output() -> DataFrame:
        if not StoragePath(spark, path).exists():
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(path)

    return StreamJob(rows, ParquetSink(path), home, "append", read_output)


def log_job(rows: DataFrame, home: str, mode: OutputMode = "append") -> StreamJob:
    """Store each batch's output under its id. Reads return all batches, with ``batch_id``."""
    log = BatchLog(rows.sparkSession, output_path(home), rows.schema)
    return StreamJob(rows, ForeachBatchSink(log.write), home, mode, log.read)


def dated_log_job(
    rows: DataFrame, home: str, mode: OutputMode, today: Callable[[], date | None]
) -> StreamJob:
    """Store each batch's output with ``delivery_date`` set to ``today()`` at write time.

    The caller supplies the date, because a batch that closes a window or re-emits an unchanged
    total may contain no event to derive it from.
    """

    def with_delivery_date(batch: DataFrame, delivery_date: date | None) -> DataFrame:
        return batch.select(
            F.lit(delivery_date).cast("date").alias("delivery_date"), "*"
        )

    log = BatchLog(
        rows.sparkSession, output_path(home), with_delivery_date(rows, None).schema
    )
    sink = ForeachBatchSink(
        lambda batch, batch_id: log.write(with_delivery_date(batch, today()), batch_id)
    )
    return StreamJob(rows, sink, home, mode, lambda: log.read().drop("batch_id"))


def with_batch_sizes(console_job: StreamJob) -> StreamJob:
    """Extend a console job to also store each batch's row count as ``printed_rows``."""
    schema = StructType.fromDDL("printed_rows bigint")
    log = BatchLog(console_job.rows.sparkSession, output_path(console_job.home), schema)

    def show_and_count(batch: DataFrame, batch_id: int) -> None:
        row_count = (
            F.lit(console_job.sink.show(batch, batch_id))
            .cast("long")
            .alias("printed_rows")
        )
        log.write(
            batch.sparkSession.range(1, numPartitions=1).select(row_count), batch_id
        )

    return replace(console_job, sink=ForeachBatchSink(show_and_count), stored=log.read)


def snapshot_job(rows: DataFrame, home: str) -> StreamJob:
    """Store a full snapshot of an aggregation on each batch. Reads return the latest snapshot."""
    log = BatchLog(
        rows.sparkSession, output_path(home), rows.schema, keep_last=RETAINED_SNAPSHOTS
    )
    return StreamJob(rows, ForeachBatchSink(log.write), home, "complete", log.read_last)


def window_upsert_job(rows: DataFrame, home: str, keys: Sequence[str]) -> StreamJob:
    """Upsert the changed groups of a windowed aggregation into a table keyed by window and keys.

    A batch rewrites only the most recent data, where windows are still open.
    """
    table = MergeTable(
        rows.sparkSession, output_path(home), rows.schema, ByDate("window_start")
    )
    upsert = upsert_by_key("window_start", *keys)
    sink = ForeachBatchSink(
        lambda changes, batch_id: table.merge(changes, upsert, batch_id)
    )
    return StreamJob(rows, sink, home, "update", table.read)


def summary_job(
    rows: DataFrame,
    home: str,
    key: str,
    aggregate: AggregateFunction,
    buckets: int = BUCKETS,
) -> StreamJob:
    """Upsert one summary row per key into a hash-bucketed table. Late rows are never dropped.

    Each batch is pre-aggregated to reduce skew from hot keys, then merged into the affected
    buckets. The table is the only state, so none accumulates in executor memory.
    """
    spark = rows.sparkSession
    upsert = upsert_with_aggregation(aggregate)
    table = MergeTable(
        spark, output_path(home), aggregate(rows).schema, ByKeyHash(key), buckets
    )
    sink = ForeachBatchSink(
        lambda batch, batch_id: table.merge(aggregate(batch), upsert, batch_id)
    )
    return StreamJob(rows, sink, home, "append", table.read)

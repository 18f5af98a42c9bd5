"""Inspect a stopped job's checkpoint using Spark's read-only state data source."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.storage.parquet import empty_dataframe
from tillstream.storage.paths import StoragePath

# Controls how many recent batches a checkpoint retains for inspection.
RETAINED_BATCHES = "spark.sql.streaming.minBatchesToRetain"

_STATE_COUNTS_SCHEMA = """delivery int, watermark timestamp, window_start timestamp, window_end timestamp,
    event_type string, event_count bigint"""


def get_last_batch_per_delivery(
    checkpoint_dir: StoragePath,
) -> dict[int, tuple[int, int]]:
    """Map each delivery (zero-based file source offset) to its last batch ID and watermark in ms.

    If the delivery advanced the watermark, its last batch is the no-data batch that follows it.
    """
    last_batches = {}
    for batch_id in sorted(map(int, (checkpoint_dir / "commits").glob("[0-9]*"))):
        _, *entries = (
            (checkpoint_dir / "offsets" / str(batch_id)).read_text().splitlines()
        )
        metadata, offset = map(json.loads, entries)
        last_batches[offset["logOffset"]] = batch_id, metadata["batchWatermarkMs"]
    return last_batches


def read_window_count_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the state store's open windows and counts per event type after each ``delivery``."""

    def read_state(delivery: int, batch_id: int, watermark_ms: int) -> DataFrame:
        state_df = (
            spark.read.format("statestore")
            .option("batchId", batch_id)
            .load(checkpoint_dir)
        )
        metadata_cols = F.lit(delivery), F.timestamp_millis(F.lit(watermark_ms))
        return state_df.select(
            *metadata_cols, "key.window.*", "key.event_type", "value.count"
        )

    last_batches = get_last_batch_per_delivery(StoragePath(spark, checkpoint_dir))
    state_dfs = (
        read_state(delivery, *batch) for delivery, batch in last_batches.items()
    )
    return reduce(
        DataFrame.union,
        state_dfs,
        empty_dataframe(spark, StructType.fromDDL(_STATE_COUNTS_SCHEMA)),
    )

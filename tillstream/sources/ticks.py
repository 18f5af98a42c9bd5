"""Fixed-rate sources of ``(tick_value, tick_time)`` rows. ``tick_value`` starts at 0."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.integers import floor_div
from tillstream.functions.times import SECOND, to_micros

TICKS_PER_SECOND = 5

# Rates above this are split across partitions; at lower rates a single task fills the files.
_TICKS_PER_TASK_SECOND = 50_000


def live_ticks(
    spark: SparkSession, ticks_per_second: int = TICKS_PER_SECOND
) -> DataFrame:
    """Return an unbounded stream of wall-clock ticks from Spark's rate source."""
    num_partitions = math.ceil(ticks_per_second / _TICKS_PER_TASK_SECOND)
    ticks = spark.readStream.load(
        format="rate", rowsPerSecond=ticks_per_second, numPartitions=num_partitions
    )
    return ticks.select(
        F.col("value").alias("tick_value"), F.col("timestamp").alias("tick_time")
    )


def tick_range(
    spark: SparkSession,
    count: int,
    start: datetime,
    ticks_per_second: int = TICKS_PER_SECOND,
) -> DataFrame:
    """Return a batch DataFrame of ``count`` ticks beginning at ``start``."""
    elapsed_micros = floor_div(F.col("id") * to_micros(SECOND), ticks_per_second)
    tick_time = F.timestamp_micros(F.unix_micros(F.lit(start)) + elapsed_micros)
    return spark.range(count).select(
        F.col("id").alias("tick_value"), tick_time.alias("tick_time")
    )

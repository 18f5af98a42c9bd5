"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream relies on the partitioning, and it never splits a window partition. Operators
therefore salt hot keys in joins and split them into time slices in ordered computations. All other
keys are processed normally.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import get_shuffle_partitions

# Keys with more rows than this are distributed across multiple tasks.
HOT_ROWS = 250_000

# Maximum number of narrow, fixed-width rows to broadcast.
BROADCAST_ROWS = 1_000_000

# Length of the time slices within which a hot key's events are sorted.
HOT_SLICE = timedelta(seconds=10)

_SAMPLED_ROWS_PER_HOT_KEY = 250
_STORED_BYTES_PER_ROW = 32
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys and the number of salt buckets to use for each.

    Which keys are classified as hot affects only performance, never results.
    """

    columns: Sequence[str]
    hashes: Sequence[int] = ()
    salts: int = 1

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "HotKeys":
        """Estimate the hot keys from a sample, unless the table looks too small to contain any.

        At most one key per task is selected, so any other key has less than a task's share of rows.
        """
        if _estimated_bytes(rows) < HOT_ROWS * _STORED_BYTES_PER_ROW:
            return cls(columns)
        sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_ROWS)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        hot_keys = (
            rows.sample(sample_fraction, seed=0)
            .groupBy(F.xxhash64(*columns).alias("hash"))
            .agg((F.count("*") / (sample_fraction * HOT_ROWS)).alias("load"))
            .filter(F.col("load") > 1)
            .orderBy(F.desc("load"))
            .take(num_partitions)
        )
        # Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
        num_salts = (
            _SALTS_PER_TASK * min(math.ceil(hot_keys[0].load), num_partitions)
            if hot_keys
            else 1
        )
        return cls(columns, [key.hash for key in hot_keys], num_salts)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(list(self.hashes))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform a salted inner, left or semi join, replicating the ``lookup`` rows of hot keys.

        The salt is a hash of the whole row, so it is deterministic across task retries. Exact
        duplicates therefore get the same salt: deduplicate or aggregate them first.
        """
        join_keys = [*self.columns, *also_on]
        if not self:
            return rows.join(lookup, join_keys, how)
        num_salts = F.when(self.is_hot(), self.salts).otherwise(1)
        salted = rows.withColumn("salt", F.pmod(F.hash(*rows.columns), num_salts))
        replicated = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def salted_join(
    rows: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key."""
    return HotKeys.of(rows, *join_keys).join(rows, lookup, how)


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count that gives each about ``rows_per_task``, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if there are few. Assumes narrow, fixed-width rows."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows

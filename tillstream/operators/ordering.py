"""Ordered window operations that stay parallel with skewed keys or a global ordering."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import SESSION_GAP, to_micros, micros_between, slot
from tillstream.operators.skew import HOT_SLICE, HotKeys


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the group limit in each task before the shuffle, so large groups are cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_next_event(
    events: DataFrame, tie_breakers: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add ``next``: the same user's following event, or null if none follows within ``gap``.

    ``events`` are projected to user, event time and tie breakers, then deduplicated and ordered by
    those columns. ``next`` is a struct of the event time and the tie breakers.

    A hot user's events are sorted within time buckets. Each bucket's first event is copied into
    the user's previous bucket, where it is the successor of the last event. Duplicates are
    adjacent after sorting, so only hot users need a separate deduplication shuffle.
    """
    order_cols = ["event_time", *tie_breakers]
    hot_users = HotKeys.of(events, "user_id")
    bucket = (
        F.when(hot_users.is_hot(), slot("event_time", HOT_SLICE))
        .otherwise(0)
        .alias("slice")
    )
    df = events.select("user_id", *order_cols, bucket, F.lit(False).alias("is_lent"))
    if hot_users:
        prev_bucket = F.lag("slice").over(
            Window.partitionBy("user_id").orderBy("slice")
        )
        boundary_events = (
            events.filter(hot_users.is_hot())
            .groupBy("user_id", bucket)
            .agg(F.min(F.struct(*order_cols)).alias("first"))
            .select(
                "user_id",
                "first.*",
                prev_bucket.alias("slice"),
                F.lit(True).alias("is_lent"),
            )
        )
        df = df.filter(~hot_users.is_hot()).union(
            df.filter(hot_users.is_hot()).distinct()
        )
        df = df.unionByName(boundary_events)
    bucket_window = Window.partitionBy("user_id", "slice").orderBy(*order_cols)
    is_within_gap = micros_between("event_time", F.col("next.event_time")) <= to_micros(
        gap
    )
    return (
        df.withColumn("next", F.lead(F.struct(*order_cols)).over(bucket_window))
        .filter(~F.col("is_lent") & ~F.col("next").eqNullSafe(F.struct(*order_cols)))
        .select(
            "user_id", *order_cols, F.when(is_within_gap, F.col("next")).alias("next")
        )
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the per-key sum of ``value_col`` over rows with a strictly smaller ``order_col``."""
    scanned = _prefix_scan(df, keys, order_col, block, value_col, F.sum)
    preceding_sum = F.coalesce("in_block", F.lit(0)) + F.coalesce("carried", F.lit(0))
    return scanned.select(*df.columns, preceding_sum.alias(output_col))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the per-key maximum of ``value_col`` over rows with a strictly smaller ``order_col``."""
    scanned = _prefix_scan(df, keys, order_col, block, value_col, F.max)
    return scanned.select(
        *df.columns, F.greatest("in_block", "carried").alias(output_col)
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Compute an exclusive prefix scan within blocks (``in_block``) and across them (``carried``).

    ``order_col`` must be an integer column, and ``block`` must be non-decreasing in it. Blocks are
    scanned in parallel; only their totals, one row per block, are scanned sequentially.
    """
    with_block = df.withColumn("block", block)
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy(order_col)
        .rangeBetween(*frame_bounds)
    )
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*frame_bounds)
    )
    block_totals = with_block.groupBy(*keys, "block").agg(
        agg_func(value_col).alias("carried")
    )
    block_prefixes = block_totals.withColumn(
        "carried", agg_func("carried").over(preceding_blocks)
    )
    scanned = with_block.withColumn(
        "in_block", agg_func(value_col).over(preceding_rows)
    )
    return scanned.join(block_prefixes, [*keys, "block"])

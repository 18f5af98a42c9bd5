"""Approximate aggregations and sampling with memory usage independent of the input size."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.draws import DEFAULT_SEED, DeterministicRandom
from tillstream.functions.events import all_not_null, valid_price
from tillstream.functions.sketches import distinct_estimate, distinct_sketch
from tillstream.functions.times import (
    HOUR,
    MINUTE,
    SLIDE,
    WATERMARK_DELAY,
    WINDOW,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from tillstream.operators.counts import aggregate_windows, event_count, filter_events

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# Keys tracked by the frequent-items sketch. The count error is below 0.04% of the row count.
TRACKED_KEYS = 10_000

# Per-partition sketches are merged into this many groups before the final merge.
_SKETCH_MERGE_FAN_IN = 256


def _quantiles(value_col: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return one aggregate expression per named quantile, all computed from a single sketch."""
    quantiles = F.percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_users_per_window(
    events: DataFrame,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count events and estimate distinct users per sliding window and event type.

    Supports batch and streaming input.
    """
    approx_users = distinct_estimate(distinct_sketch("user_id")).alias("approx_users")
    valid_events = events.filter(all_not_null("user_id", "event_time"))
    return aggregate_windows(
        valid_events, ["event_type"], [event_count(), approx_users], size, slide, delay
    )


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build an ``audience`` HLL sketch of non-null user IDs per category and UTC date."""
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("category", utc_date("event_time").alias("event_date"))
        .agg(event_count(), distinct_sketch("user_id").alias("audience"))
    )


def fold_audiences(audiences: DataFrame) -> DataFrame:
    """Merge audience sketches and sum event counts per category and date."""
    return audiences.groupBy("category", "event_date").agg(
        F.sum("event_count").alias("event_count"),
        F.hll_union_agg("audience").alias("audience"),
    )


def estimate_category_reach(audiences: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users per category.

    ``audiences`` is the output of :func:`build_daily_audience_sketches`.
    """
    cumulative_sketch = F.hll_union_agg("audience").over(
        Window.partitionBy("category").orderBy("event_date")
    )
    return audiences.withColumn("to_date", cumulative_sketch).select(
        "category",
        "event_date",
        "event_count",
        distinct_estimate("audience").alias("day_users"),
        distinct_estimate("to_date").alias("users_to_date"),
    )


def estimate_arrival_lag(events: DataFrame) -> DataFrame:
    """Estimate ingestion lag per arrival hour, ignoring events with a null event time."""
    return (
        events.filter(all_not_null("event_time"))
        .withColumn("lag", micros_between("event_time", "landed_at"))
        .groupBy(floor_time("landed_at", HOUR).alias("landed_hour"))
        .agg(
            event_count(),
            F.count_if(F.col("lag") > to_micros(MINUTE)).alias("over_one_minute"),
            *_quantiles(
                "lag", {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}
            ),
        )
    )


def estimate_purchase_price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of valid purchase prices per category, on batch or streaming input."""
    return (
        filter_events(events)
        .filter(valid_price().isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("purchases"),
            F.max("price").alias("max_price"),
            *_quantiles("price", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}),
        )
    )


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, in one pass.

    The result may include false positives with a share as low as 80% of ``min_share``.
    """
    cutoff = 0.9 * min_share
    max_tracked = max(TRACKED_KEYS, int(50 / min_share))
    column_map = F.create_map(
        *(expr for name in columns for expr in (F.lit(name), F.col(name)))
    )
    sketch = F.call_function("approx_top_k_accumulate", "key_value", F.lit(max_tracked))
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_tracked)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / min_share))
    )
    return (
        events.select(F.explode(column_map).alias("key_column", "key_value"))
        .filter(all_not_null("key_value"))
        .groupBy(
            "key_column",
            (F.spark_partition_id() % _SKETCH_MERGE_FAN_IN).alias("merge_group"),
        )
        .agg(sketch.alias("sketch"), event_count())
        .groupBy("key_column")
        .agg(top_k.alias("leaders"), F.sum("event_count").alias("total_rows"))
        .select(
            "key_column",
            F.inline("leaders").alias("key_value", "approx_count"),
            "total_rows",
        )
        .filter(F.col("approx_count") >= F.col("total_rows") * cutoff)
    )


def sample_users(
    events: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all events for a deterministic sample of users, excluding null user IDs.

    For a given seed, inclusion depends only on the user ID.
    """
    return events.filter(
        all_not_null("user_id")
        & (DeterministicRandom("user_id", seed).uniform("sample") < fraction)
    )

"""Buyer RFM scoring and revenue attribution by user segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import all_not_null, price_cents, total, valid_price
from tillstream.functions.integers import floor_div
from tillstream.functions.times import utc_date
from tillstream.operators.counts import filter_events
from tillstream.operators.ordering import with_preceding_sum
from tillstream.storage.scratch import materialize

SCORE_LEVELS = 5
ABSENT_SEGMENT = "Absent"


def filter_timestamped_purchases(events: DataFrame) -> DataFrame:
    """Return purchases with a non-null event time."""
    return filter_events(events).filter(all_not_null("event_time"))


def compute_rfm_scores(events: DataFrame, num_levels: int = SCORE_LEVELS) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to ``num_levels`` against all buyers.

    A score is ``1 + floor(num_levels * b / n)``, where b of the n buyers have a strictly smaller
    value. Scores are exact, equal values get equal scores, and no single task sorts all buyers.
    """
    buyers = materialize(
        filter_timestamped_purchases(events)
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            F.count("*").alias("purchases"),
            total(price_cents()).alias("spend_cents"),
        )
    )
    measures = {
        "recency_score": F.unix_micros("last_purchase"),
        "frequency_score": F.col("purchases"),
        "spend_score": F.col("spend_cents"),
    }
    values = buyers.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    thresholds = _compute_score_thresholds(values, buyers.count(), num_levels)
    scores = {}
    for measure_index, (name, value) in enumerate(measures.items()):
        score_cases = [
            F.when(value >= min_value, level + 1)
            for level, min_value in thresholds.get(measure_index, [])
        ]
        scores[name] = F.coalesce(*score_cases, F.lit(1))
    return buyers.withColumns(scores)


def _compute_score_thresholds(
    values: DataFrame, num_buyers: int, num_levels: int
) -> dict[int, list[tuple[int, int]]]:
    """Return the minimum value of each non-empty level per measure, highest level first."""
    # Range boundaries are sampled, so materialize to give every consumer the same partitions.
    histogram = materialize(
        values.groupBy("measure", "value")
        .agg(F.count("*").alias("holders"))
        .repartitionByRange("measure", "value")
        .withColumn("range", F.spark_partition_id())
    )
    ranked = with_preceding_sum(
        histogram, ["measure"], "value", F.col("range"), "holders", "below"
    )
    level = floor_div(F.col("below") * num_levels, num_buyers).alias("level")
    thresholds: dict[int, list[tuple[int, int]]] = {}
    for row in (
        ranked.groupBy("measure", level).agg(F.min("value").alias("least")).collect()
    ):
        thresholds.setdefault(row.measure, []).append((row.level, row.least))
    return {
        measure: sorted(lower_bounds, reverse=True)
        for measure, lower_bounds in thresholds.items()
    }


def aggregate_daily_spend(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase count and revenue per UTC date and user. Null user ids form one group."""
    return purchases.groupBy(utc_date("event_time").alias("event_date"), "user_id").agg(
        F.count("*").alias("purchases"), total(valid_price()).alias("revenue")
    )


def with_prior_segment(daily_spend: DataFrame, daily_segments: DataFrame) -> DataFrame:
    """Add each user's segment from the previous calendar day, defaulting to ``ABSENT_SEGMENT``.

    Both sides have one row per user and date, so the join keys are not skewed.
    """
    prior_segments = daily_segments.select(
        "user_id", F.date_add("event_date", 1).alias("event_date"), "segment"
    )
    return daily_spend.join(prior_segments, ["user_id", "event_date"], "left").select(
        *daily_spend.columns,
        F.coalesce("segment", F.lit(ABSENT_SEGMENT)).alias("prior_segment")
    )


def fold_segment_revenue(revenue: DataFrame) -> DataFrame:
    """Sum purchases and revenue per date and prior segment."""
    return revenue.groupBy("event_date", "prior_segment").agg(
        total("purchases").alias("purchases"), total("revenue").alias("revenue")
    )

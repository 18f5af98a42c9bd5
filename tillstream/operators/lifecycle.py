"""User lifecycle analysis: segment history, transitions, cart recovery and cohort retention.

These operators sort each user's time windows or days rather than raw events, so even the most
active bot contributes at most 288 rows per day to a task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.segments import (
    ABANDONER_RANK,
    BUYER_RANK,
    segment_to_rank,
    rank_to_segment,
)
from tillstream.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WINDOW,
    to_micros,
    slot_start,
    utc_date,
)
from tillstream.functions.times import slot as window_number
from tillstream.operators.segments import user_window_ranks

RECOVERY_HORIZONS = {"within_5m": 5 * MINUTE, "within_1h": HOUR, "within_24h": DAY}


def build_segment_periods(
    ranks: DataFrame, size: timedelta = WINDOW, weight_col: str | None = None
) -> DataFrame:
    """Collapse each user's successive windows with the same segment into SCD Type 2 periods.

    ``ranks`` has the schema returned by :func:`user_window_ranks`. Gaps between windows are
    ignored, and a period is valid until the next one starts.

    :param weight_col: column with the number of windows each row represents (one if omitted).
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    weight = F.col(weight_col) if weight_col else F.lit(1)
    full_frame = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = ranks.select(
        "*",
        (
            F.sum(weight).over(full_frame) - F.sum(weight).over(user_window) + weight
        ).alias("windows_from_here"),
        F.lag("rank").over(user_window).alias("rank_before"),
    ).filter(~F.col("rank").eqNullSafe(F.col("rank_before")))
    windows_after = F.lead("windows_from_here", default=0).over(user_window)
    return period_starts.select(
        "user_id",
        slot_start(F.col("slot"), size).alias("valid_from"),
        slot_start(F.lead("slot").over(user_window), size).alias("valid_to"),
        rank_to_segment(F.col("rank")).alias("segment"),
        (F.col("windows_from_here") - windows_after).alias("window_count"),
    )


def compute_period_changes(
    periods: DataFrame,
    old_ranks: DataFrame,
    new_ranks: DataFrame,
    size: timedelta = WINDOW,
) -> DataFrame:
    """Return the periods to insert or delete (``is_outdated``) when applying ``new_ranks``.

    The stored ``periods`` and their source ``old_ranks`` are only needed from each user's earliest
    new window onwards. The period leading up to that window becomes a single row, weighted by its
    number of earlier windows. All three inputs are combined in one shuffle by user.
    """
    slot = F.col("slot")
    first_new_slot = F.col("since")
    user_window = Window.partitionBy("user_id")
    period_ranks = periods.select(
        "user_id",
        window_number("valid_from", size).alias("slot"),
        segment_to_rank(F.col("segment")).alias("rank"),
        window_number("valid_to", size).alias("end"),
        "window_count",
    )
    old_rows, new_rows = (
        ranks.select("user_id", "slot", "rank", F.lit(is_new).alias("is_new"))
        for ranks, is_new in ((old_ranks, False), (new_ranks, True))
    )
    is_period = F.col("is_new").isNull()
    end_slot = F.when(is_period, F.coalesce("end", first_new_slot)).otherwise(slot)
    affected_rows = (
        period_ranks.unionByName(old_rows.union(new_rows), allowMissingColumns=True)
        .withColumn("since", F.min(F.when(F.col("is_new"), slot)).over(user_window))
        .filter(end_slot >= first_new_slot)
    )
    prior_count = F.sum(
        F.when(~F.col("is_new"), -1).otherwise(F.col("window_count"))
    ).over(user_window)
    merged_ranks = (
        affected_rows.withColumn(
            "windows", F.when(slot < first_new_slot, prior_count).otherwise(1)
        )
        .groupBy("user_id", slot)
        .agg(F.min("rank").alias("rank"), F.max("windows").alias("windows"))
    )
    old_periods = affected_rows.filter(is_period).select(
        "user_id",
        slot_start(slot, size).alias("valid_from"),
        slot_start(F.col("end"), size).alias("valid_to"),
        rank_to_segment(F.col("rank")).alias("segment"),
        "window_count",
        F.lit(True).alias("is_outdated"),
    )
    new_periods = build_segment_periods(merged_ranks, size, "windows").withColumn(
        "is_outdated", F.lit(False)
    )
    return (
        old_periods.unionByName(new_periods)
        .groupBy(*periods.columns)
        .agg(F.max("is_outdated").alias("is_outdated"), F.count("*").alias("sides"))
        .filter(F.col("sides") == 1)
        .drop("sides")
    )


def transitions(events: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Compute segment transition counts and shares between users' successive active windows."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    rank_pairs = user_window_ranks(events, size).select(
        "rank",
        F.lead("rank").over(user_window).alias("next_rank"),
        (F.lead("slot").over(user_window) == F.col("slot") + 1).alias("is_adjacent"),
    )
    counts = (
        rank_pairs.filter(F.col("next_rank").isNotNull())
        .groupBy("rank", "next_rank")
        .agg(
            F.count("*").alias("transitions"),
            F.count_if("is_adjacent").alias("adjacent"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("rank"))
    return counts.select(
        rank_to_segment(F.col("rank")).alias("from_segment"),
        rank_to_segment(F.col("next_rank")).alias("to_segment"),
        "transitions",
        "adjacent",
        (F.col("transitions") / total_outgoing).alias("share"),
    )


def compute_cart_recovery(events: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Count cart abandonment windows per date, and those followed by a purchase in each horizon.

    Time to purchase is measured from the end of the window. Horizons are multiples of the window
    size, so only the window of the next purchase is needed, not its exact timestamp.
    """
    if any(horizon % size for horizon in RECOVERY_HORIZONS.values()):
        raise ValueError("the window size must divide every horizon")
    desc_window = Window.partitionBy("user_id").orderBy(F.desc("slot"))
    next_purchase = F.min(F.when(F.col("rank") == BUYER_RANK, F.col("slot"))).over(
        desc_window
    )
    abandonments = (
        user_window_ranks(events, size)
        .filter(F.col("rank") <= ABANDONER_RANK)
        .withColumn("wait", (next_purchase - F.col("slot") - 1) * to_micros(size))
        .filter(F.col("rank") == ABANDONER_RANK)
    )
    recovery_counts = (
        F.count_if(F.col("wait") < to_micros(horizon)).alias(name)
        for name, horizon in RECOVERY_HORIZONS.items()
    )
    event_date = utc_date(slot_start(F.col("slot"), size)).alias("event_date")
    return abandonments.groupBy(event_date).agg(
        F.count("*").alias("cases"), *recovery_counts
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute daily retention and buyer counts per cohort (first active date and its segment)."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    first_day = F.first("slot").over(user_window)
    user_days = user_window_ranks(events, DAY).select(
        utc_date(slot_start(first_day, DAY)).alias("cohort_date"),
        rank_to_segment(F.first("rank").over(user_window)).alias("first_segment"),
        (F.col("slot") - first_day).cast("int").alias("day_offset"),
        "rank",
    )
    counts = user_days.groupBy("cohort_date", "first_segment", "day_offset").agg(
        F.count("*").alias("active_users"),
        F.count_if(F.col("rank") == BUYER_RANK).alias("buyers"),
    )
    # Every member is active on the first day, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_date", "first_segment")
    )
    return counts.withColumn("retention", F.col("active_users") / cohort_size)

"""Time series of the shop's traffic, for dashboards and alerts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.events import funnel_counts, is_type, all_not_null, total
from tillstream.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SLIDE,
    WINDOW,
    floor_time,
    slot,
    slot_start,
    slides_per_window,
)
from tillstream.operators.counts import event_count
from tillstream.schema import CART, PURCHASE, VIEW

ROLLUP_GRAINS = (WINDOW, HOUR, DAY)

_COUNTED_TYPES = {"views": VIEW, "carts": CART, "purchases": PURCHASE}


def _get_landing_window_range(events: DataFrame, size: timedelta) -> range:
    """Return the window indices from the earliest to the latest ``landed_at``, inclusive."""
    first_slot, last_slot = events.agg(
        slot(F.min("landed_at"), size), slot(F.max("landed_at"), size)
    ).first()
    return range(0) if first_slot is None else range(first_slot, last_slot + 1)


def _gap_filled_counts(events: DataFrame, slots: range, size: timedelta) -> DataFrame:
    """Count views, carts and purchases per window in ``slots``, filling empty windows with zero."""
    counts = (
        events.filter(is_type(*_COUNTED_TYPES.values()))
        .filter(F.col("event_time") >= slot_start(F.lit(slots.start), size))
        .filter(F.col("event_time") < slot_start(F.lit(slots.stop), size))
        .groupBy(slot("event_time", size).alias("slot"))
        .agg(*funnel_counts())
    )
    time_spine = events.sparkSession.range(slots.start, slots.stop).toDF("slot")
    return time_spine.join(counts, "slot", "left").fillna(0)


def conversion_series(events: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Return views, carts, purchases and conversion rates for every window in the ingestion period.

    The range is based on ``landed_at``, so producer clock skew cannot extend it by decades.
    """
    return _gap_filled_counts(
        events, _get_landing_window_range(events, size), size
    ).select(
        slot_start(F.col("slot"), size).alias("window_start"),
        slot_start(F.col("slot") + 1, size).alias("window_end"),
        *_COUNTED_TYPES,
        F.try_divide("carts", "views").alias("cart_rate"),
        F.try_divide("purchases", "carts").alias("purchase_rate"),
    )


def detect_spikes(
    events: DataFrame,
    size: timedelta = WINDOW,
    lookback: int = 12,
    min_ratio: int = 3,
    min_delta: int = 10,
) -> DataFrame:
    """Find windows in which an event type's count spikes or drops relative to its baseline.

    The baseline is the mean of the previous ``lookback`` windows. The count must differ from it by
    at least a factor of ``min_ratio`` and by at least ``min_delta`` events.
    """
    slots = _get_landing_window_range(events, size)
    counts_by_type = F.create_map(
        *(
            expr
            for name, event_type in _COUNTED_TYPES.items()
            for expr in (F.lit(event_type), F.col(name))
        )
    )
    # Explode each count into the windows whose baseline includes it, to avoid a single-task sort.
    offset = F.col("ahead")
    series = (
        _gap_filled_counts(events, slots, size)
        .select("slot", F.explode(counts_by_type).alias("event_type", "events"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
        .groupBy((F.col("slot") + offset).alias("slot"), "event_type")
        .agg(
            total(F.when(offset == 0, F.col("events"))).alias("event_count"),
            total(F.when(offset > 0, F.col("events"))).alias("before"),
        )
        .filter(F.col("slot").between(slots.start + lookback, slots.stop - 1))
    )
    # Scale both sides by the lookback so that the comparisons use exact integer arithmetic.
    scaled_count = F.col("event_count") * lookback
    baseline_sum = F.col("before")
    scaled_delta = min_delta * lookback
    is_spike = (scaled_count >= baseline_sum * min_ratio) & (
        scaled_count >= baseline_sum + scaled_delta
    )
    is_drop = (scaled_count * min_ratio <= baseline_sum) & (
        scaled_count <= baseline_sum - scaled_delta
    )
    return series.filter(is_spike | is_drop).select(
        slot_start(F.col("slot"), size).alias("window_start"),
        "event_type",
        "event_count",
        (baseline_sum / lookback).alias("baseline"),
        F.when(is_spike, "spike").otherwise("drop").alias("kind"),
    )


def count_rollup(
    events: DataFrame, grains: Sequence[timedelta] = ROLLUP_GRAINS
) -> DataFrame:
    """Count events at several grains, with subtotals over event type and over category.

    ``all_types`` and ``all_categories`` distinguish subtotals from null values. The events are
    counted once, at the finest grain, and all other totals are rolled up from those counts.
    """
    finest_grain = min(grains)
    if any(grain % finest_grain for grain in grains):
        raise ValueError("every grain must be a multiple of the finest")
    window_structs = (
        F.struct(
            F.lit(grain // MINUTE).alias("window_minutes"),
            floor_time("start", grain).alias("window_start"),
        )
        for grain in grains
    )
    window_cols = ["window_minutes", "window_start"]
    grouping_sets = [["event_type", "category"], ["event_type"], ["category"], []]
    return (
        events.filter(all_not_null("event_time"))
        .groupBy(
            floor_time("event_time", finest_grain).alias("start"),
            "event_type",
            "category",
        )
        .agg(event_count())
        .select(
            F.inline(F.array(*window_structs)), "event_type", "category", "event_count"
        )
        .groupingSets(
            [window_cols + keys for keys in grouping_sets],
            *window_cols,
            "event_type",
            "category",
        )
        .agg(
            (F.grouping("event_type") == 1).alias("all_types"),
            (F.grouping("category") == 1).alias("all_categories"),
            F.sum("event_count").alias("event_count"),
        )
        .select(
            *window_cols,
            "all_types",
            "event_type",
            "all_categories",
            "category",
            "event_count",
        )
    )


def detect_bursts(
    events: DataFrame,
    threshold: int = 30,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """Find periods in which a user's sliding windows contain at least ``threshold`` events.

    Qualifying windows that overlap or are adjacent merge into one burst. Events are pre-aggregated
    per user and slide interval, so even a bot adds just one row per interval to downstream steps.
    """
    num_slides = slides_per_window(size, slide)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    nearby_count = F.sum("event_count").over(
        user_window.rangeBetween(1 - num_slides, num_slides - 1)
    )
    busy_windows = (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", slot("event_time", slide).alias("slot"))
        .agg(event_count())
        .withColumn("nearby", nearby_count)
        .filter(F.col("nearby") >= threshold)
        .withColumn(
            "slot", F.explode(F.sequence(F.col("slot") - num_slides + 1, "slot"))
        )
        .groupBy("user_id", "slot")
        .agg(F.sum("event_count").alias("event_count"))
        .filter(F.col("event_count") >= threshold)
    )
    is_new_burst = F.col("slot") - F.lag("slot").over(user_window) > num_slides
    return (
        busy_windows.withColumn("starts_anew", is_new_burst)
        .withColumn("burst", F.count_if("starts_anew").over(user_window))
        .groupBy("user_id", "burst")
        .agg(
            slot_start(F.min("slot"), slide).alias("burst_start"),
            slot_start(F.max("slot") + num_slides, slide).alias("burst_end"),
            F.count("*").alias("busy_windows"),
            F.max("event_count").alias("peak_count"),
        )
        .drop("burst")
    )


def count_rolling_users(
    events: DataFrame, size: timedelta = DAY, slide: timedelta = HOUR
) -> DataFrame:
    """Return exact distinct counts of active users and buyers per sliding window.

    To avoid replicating users into every window, each active slot counts only in the windows that
    exclude the user's previous active slot. Each user then counts once per window, so a sum suffices.
    """
    num_slides = slides_per_window(size, slide)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    preceding_frame = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_active_slot = F.max("slot").over(preceding_frame)
    prev_purchase_slot = F.max(F.when(F.col("bought"), F.col("slot"))).over(
        preceding_frame
    )
    user_counts = (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", slot("event_time", slide).alias("slot"))
        .agg(F.bool_or(is_type(PURCHASE)).alias("bought"))
        .select(
            "slot",
            F.least(F.col("slot") - prev_active_slot, F.lit(num_slides)).alias(
                "new_in"
            ),
            F.when(
                F.col("bought"),
                F.least(F.col("slot") - prev_purchase_slot, F.lit(num_slides)),
            ).alias("new_buyer_in"),
        )
        .groupBy("slot", "new_in", "new_buyer_in")
        .agg(F.count("*").alias("users"))
    )
    offset = F.col("back")
    return (
        user_counts.withColumn(
            "back", F.explode(F.sequence(F.lit(0), F.lit(num_slides - 1)))
        )
        .groupBy(
            slot_start(F.col("slot") - offset, slide).alias("window_start"),
            slot_start(F.col("slot") - offset + num_slides, slide).alias("window_end"),
        )
        .agg(
            total(F.when(offset < F.col("new_in"), F.col("users"))).alias(
                "active_users"
            ),
            total(F.when(offset < F.col("new_buyer_in"), F.col("users"))).alias(
                "buyers"
            ),
        )
    )

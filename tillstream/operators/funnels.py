"""View-to-cart-to-purchase funnels and attribution per user and product.

A bot can send millions of events for a single product, so these operators avoid pairwise
self-joins of a user's events and sort hot user-product keys only within time buckets.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillstream.functions.events import is_type, all_not_null
from tillstream.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    shift,
    slot,
)
from tillstream.operators.skew import HOT_SLICE, HotKeys
from tillstream.schema import CART, FUNNEL_TYPES, PURCHASE, VIEW
from tillstream.storage.scratch import materialize

CART_DEADLINE = 30 * MINUTE

USER_PRODUCT_KEY = ("user_id", "product_id")
CART_KEY = (*USER_PRODUCT_KEY, "cart_time")


def filter_product_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types with a non-null user ID, product ID and event time."""
    return events.filter(
        is_type(*event_types) & all_not_null(*USER_PRODUCT_KEY, "event_time")
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Compute the user count at each funnel step and the average time to purchase, per product.

    The steps are view, cart and purchase. Each matches the earliest event of its type at or after
    the previous step.
    """
    funnel_events = filter_product_events(events, *FUNNEL_TYPES)
    event_time = F.col("event_time")
    # Only the first view matters, and duplicate carts or purchases never affect the result.
    steps = (
        funnel_events.groupBy(
            *USER_PRODUCT_KEY,
            "event_type",
            F.when(~is_type(VIEW), event_time).alias("moment"),
        )
        .agg(F.min(event_time).alias("event_time"))
        .drop("moment")
    )
    if hot_keys := HotKeys.of(funnel_events, *USER_PRODUCT_KEY):
        # A funnel can be at any step when a time bucket starts. Only the earliest match of each
        # funnel suffix can matter, which leaves at most six events per bucket.
        suffixes = [FUNNEL_TYPES[start:] for start in range(len(FUNNEL_TYPES))]
        bucketed = steps.filter(hot_keys.is_hot()).withColumn(
            "slot", slot(event_time, HOT_SLICE)
        )
        pruned = _match_earliest_sequences(
            bucketed, Window.partitionBy(*USER_PRODUCT_KEY, "slot"), suffixes
        )
        steps = steps.filter(~hot_keys.is_hot()).unionByName(pruned.drop("slot"))
    key_window = Window.partitionBy(*USER_PRODUCT_KEY)
    return (
        _match_earliest_sequences(steps, key_window, [FUNNEL_TYPES])
        .withColumn(
            "seconds",
            micros_between(F.min(event_time).over(key_window), event_time)
            / to_micros(SECOND),
        )
        .groupBy("product_id")
        .agg(
            F.count_if(is_type(VIEW)).alias("viewers"),
            F.count_if(is_type(CART)).alias("carters"),
            F.count_if(is_type(PURCHASE)).alias("buyers"),
            F.avg(F.when(is_type(PURCHASE), F.col("seconds"))).alias(
                "avg_seconds_to_buy"
            ),
        )
    )


def _match_earliest_sequences(
    steps: DataFrame, window_spec: WindowSpec, sequences: Sequence[Sequence[str]]
) -> DataFrame:
    """Keep the events in the earliest full or partial match of each sequence of event types.

    Matching is done per window partition. ``sequences`` must be ordered longest first.
    """
    event_time = F.col("event_time")
    annotated = steps
    is_matched = F.lit(False)
    for step, event_types in enumerate(zip_longest(*sequences)):
        step_times = {}
        for index, event_type in enumerate(filter(None, event_types)):
            is_in_order = (
                event_time >= F.col(f"chain_{index}_{step - 1}")
                if step
                else F.lit(True)
            )
            name = f"chain_{index}_{step}"
            step_times[name] = F.min(
                F.when(is_type(event_type) & is_in_order, event_time)
            ).over(window_spec)
            is_matched |= is_type(event_type) & (event_time == F.col(name))
        annotated = annotated.withColumns(step_times)
    return annotated.filter(is_matched).select(*steps.columns)


def attribute_purchases(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Attribute each distinct purchase to the user's preceding views and last cart of the product.

    The lookback is inclusive at both ends. It combines three partial aggregates: the end of the
    time bucket where it starts, the full buckets in between, and the start of the purchase's
    bucket.
    """
    if lookback < 2 * HOUR or lookback % HOUR:
        raise ValueError("the lookback must be two or more whole hours")
    funnel_events = filter_product_events(events, *FUNNEL_TYPES)
    hot_keys = HotKeys.of(funnel_events, *USER_PRODUCT_KEY)
    bucket_size = MINUTE if hot_keys else HOUR
    purchase_keys = (
        funnel_events.filter(is_type(PURCHASE)).select(*USER_PRODUCT_KEY).distinct()
    )
    bucket_window = Window.partitionBy(*USER_PRODUCT_KEY, "slot")
    asc_window = bucket_window.orderBy("moment")
    desc_window = bucket_window.orderBy(F.desc("moment"))
    boundaries = materialize(
        hot_keys.join(
            _build_timelines(funnel_events, lookback), purchase_keys, "left_semi"
        )
        .withColumn("slot", slot("moment", bucket_size))
        .select(
            *USER_PRODUCT_KEY,
            "slot",
            "moment",
            "opens",
            "closes",
            F.struct(*_exposure_aggregates(asc_window)).alias("up_to_here"),
            F.struct(*_exposure_aggregates(desc_window)).alias("from_here"),
            (F.row_number().over(desc_window) == 1).alias("ends_slice"),
        )
        .filter(F.col("opens") | F.col("closes") | F.col("ends_slice"))
    )
    num_buckets = lookback // bucket_size
    middle_window = (
        Window.partitionBy(*USER_PRODUCT_KEY)
        .orderBy("slot")
        .rangeBetween(1 - num_buckets, -1)
    )
    middle_aggs = (
        boundaries.filter("ends_slice")
        .select(*USER_PRODUCT_KEY, "slot", "up_to_here.*")
        .select(
            *USER_PRODUCT_KEY,
            "slot",
            F.struct(*_exposure_aggregates(middle_window)).alias("between"),
        )
    )
    purchase_time = F.col("moment").alias("purchase_time")
    middle_and_last_aggs = (
        boundaries.filter("closes")
        .join(middle_aggs, [*USER_PRODUCT_KEY, "slot"])
        .select(
            *USER_PRODUCT_KEY, purchase_time, F.inline(F.array("between", "up_to_here"))
        )
    )
    first_aggs = boundaries.filter("opens").select(
        *USER_PRODUCT_KEY,
        shift("moment", lookback).alias("purchase_time"),
        "from_here.*",
    )
    return (
        middle_and_last_aggs.unionByName(first_aggs)
        .groupBy(*USER_PRODUCT_KEY, "purchase_time")
        .agg(*_exposure_aggregates())
    )


def _build_timelines(funnel_events: DataFrame, lookback: timedelta) -> DataFrame:
    """Aggregate events per user, product and timestamp (``moment``).

    Each purchase emits two markers: the start (``opens``) and end (``closes``) of its lookback.
    """
    event_time = F.col("event_time")
    is_start = F.col("opens")
    start_flags = F.when(is_type(PURCHASE), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        funnel_events.withColumn("opens", F.explode(start_flags))
        .groupBy(
            *USER_PRODUCT_KEY,
            F.when(is_start, shift(event_time, -lookback))
            .otherwise(event_time)
            .alias("moment"),
        )
        .agg(
            F.count_if(is_type(VIEW)).alias("view_count"),
            F.min(F.when(is_type(VIEW), event_time)).alias("first_view"),
            F.max(F.when(is_type(CART), event_time)).alias("last_cart"),
            F.bool_or(is_start).alias("opens"),
            F.bool_or(is_type(PURCHASE) & ~is_start).alias("closes"),
        )
        .withColumn("last_view", F.col("first_view"))
    )


def _exposure_aggregates(window_spec: WindowSpec | None = None) -> list[Column]:
    """Return expressions that merge partial view and cart metrics, per group or over a window."""
    agg_funcs = {
        "view_count": F.sum,
        "first_view": F.min,
        "last_view": F.max,
        "last_cart": F.max,
    }
    return [
        (
            agg_func(name) if window_spec is None else agg_func(name).over(window_spec)
        ).alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def with_conversion_label(
    carts: DataFrame, events: DataFrame, deadline: timedelta = CART_DEADLINE
) -> DataFrame:
    """Add ``converted``: whether the user bought the product within ``deadline`` after carting it.

    With time buckets as long as the deadline, only two purchases matter: the last in the cart's
    bucket and the first in the next. Each cart therefore joins to at most one row.
    """
    event_time = F.col("event_time")
    bucket_offset = F.col("ahead")
    purchase_bounds = (
        filter_product_events(events, PURCHASE)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            *USER_PRODUCT_KEY,
            (slot(event_time, deadline) - bucket_offset).alias("slot"),
        )
        .agg(
            F.max(F.when(bucket_offset == 0, event_time)).alias("last_here"),
            F.min(F.when(bucket_offset == 1, event_time)).alias("first_ahead"),
        )
    )
    is_converted = (F.col("last_here") >= F.col("cart_time")) | (
        F.col("first_ahead") <= shift("cart_time", deadline)
    )
    bucketed_carts = carts.withColumn("slot", slot("cart_time", deadline))
    hot_keys = HotKeys.of(filter_product_events(events, CART), *USER_PRODUCT_KEY)
    return hot_keys.join(
        bucketed_carts, purchase_bounds, "left", also_on=["slot"]
    ).select(*carts.columns, F.coalesce(is_converted, F.lit(False)).alias("converted"))

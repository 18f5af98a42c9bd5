"""Segment users by their activity in a window, day or session.

A segment depends on which event types occur, never on their order. A user with a cart at 10:04 and
a purchase at 10:06 is therefore a cart abandoner in one 5-minute window and a buyer in the next.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import all_not_null
from tillstream.functions.segments import (
    DEFAULT_RULES,
    SEGMENTS,
    UNKNOWN,
    Rules,
    rank_to_segment,
    segment_from_types,
    segment_rank,
)
from tillstream.functions.times import (
    DAY,
    MINUTE,
    SESSION_GAP,
    WATERMARK_DELAY,
    WINDOW,
    to_interval_string,
    slot,
    utc_date,
)
from tillstream.operators.counts import (
    aggregate_windows,
    assign_windows,
    event_count,
    flatten_window,
    with_watermark,
)
from tillstream.storage.scratch import materialize


def collect_event_types(
    events: DataFrame,
    size: timedelta = WINDOW,
    key: str = "user_id",
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Collect sorted, distinct, non-null ``event_types`` per window and key (batch or streaming)."""
    event_types = F.sort_array(F.collect_set("event_type")).alias("event_types")
    return aggregate_windows(events, [key], [event_types], size, delay=delay)


def label_segment(
    df: DataFrame, rules: Rules = DEFAULT_RULES, default: str = UNKNOWN
) -> DataFrame:
    """Add the ``segment`` of the first rule whose type is among the row's ``event_types``."""
    return df.withColumn("segment", segment_from_types("event_types", rules, default))


def window_segments(
    events: DataFrame,
    size: timedelta = WINDOW,
    rules: Rules = DEFAULT_RULES,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return each user's comma-separated event types and segment per window.

    Rows with a null ``user_id`` are grouped as a single user.
    """
    labelled = label_segment(collect_event_types(events, size, delay=delay), rules)
    return labelled.withColumn("event_types", F.array_join("event_types", ","))


def window_segments_by_grain(
    events: DataFrame, sizes: Sequence[timedelta] = (WINDOW, DAY)
) -> DataFrame:
    """Run :func:`window_segments` in batch for several window sizes, tagged by ``window_minutes``.

    The events are read and shuffled once: longer windows are rolled up from the finest grain.
    """
    if any(size % min(sizes) for size in sizes):
        raise ValueError("every window length must be a multiple of the shortest")
    finest_windows = collect_event_types(events, min(sizes))
    event_type = F.explode_outer("event_types").alias("event_type")
    distinct_events = finest_windows.select(
        "user_id", F.col("window_start").alias("event_time"), event_type
    )
    segments_by_grain = (
        window_segments(distinct_events, size).select(
            F.lit(size // MINUTE).alias("window_minutes"),
            "window_start",
            "user_id",
            "event_types",
            "segment",
        )
        for size in sizes
    )
    return reduce(DataFrame.unionByName, segments_by_grain)


def user_window_ranks(events: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Return the segment ``rank`` per non-null user and window index (``slot``) with events.

    The result has at most one row per user and window regardless of event volume, so it is safe
    to sort a user's rows downstream.
    """
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", slot("event_time", size).alias("slot"))
        .agg(F.min(segment_rank()).alias("rank"))
    )


def daily_segments(events: DataFrame) -> DataFrame:
    """Return the ``segment`` per non-null user and UTC ``event_date`` with events."""
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", utc_date("event_time").alias("event_date"))
        .agg(rank_to_segment(F.min(segment_rank())).alias("segment"))
    )


def segment_sizes(
    events: DataFrame, size: timedelta = WINDOW, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return the count and share of non-null users in each segment, per window.

    Streaming queries require append mode: users are counted only once their segment is final.
    """
    valid_events = with_watermark(
        events.filter(all_not_null("user_id", "event_time")), delay
    )
    user_ranks = (
        assign_windows(valid_events, size)
        .groupBy("window", "user_id")
        .agg(F.min(segment_rank()).alias("rank"))
    )
    counts_by_rank = F.array(
        *(F.count_if(F.col("rank") == rank) for rank in range(len(SEGMENTS)))
    )
    window_counts = user_ranks.groupBy("window").agg(
        counts_by_rank.alias("sizes"), F.count("*").alias("users")
    )
    return flatten_window(
        window_counts.select(
            "window", "users", F.posexplode("sizes").alias("rank", "user_count")
        )
        .filter(F.col("user_count") > 0)
        .select(
            "window",
            rank_to_segment(F.col("rank")).alias("segment"),
            "user_count",
            (F.col("user_count") / F.col("users")).alias("share"),
        )
    )


def sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Sessionize events per non-null user and assign a segment to each session.

    A session ends ``gap`` after its last event.
    """
    return (
        with_watermark(events.filter(all_not_null("user_id", "event_time")), delay)
        .groupBy("user_id", F.session_window("event_time", to_interval_string(gap)))
        .agg(event_count(), rank_to_segment(F.min(segment_rank())).alias("segment"))
        .select(
            "user_id",
            F.col("session_window.start").alias("session_start"),
            F.col("session_window.end").alias("session_end"),
            "event_count",
            "segment",
        )
    )


def label_daily_segments_by_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign a segment per user and day for every ``rule_set`` in a rule table.

    The lowest ``priority`` takes precedence, then the lowest ``rule_id``. Rules with a null field
    are ignored. The events are read once regardless of the number of rule sets: matching rules are
    collected per user and day, at most one per rule set and event type.
    """
    valid_rules = rules.filter(
        all_not_null("rule_id", "rule_set", "priority", "event_type", "segment")
    )
    rules_by_type = (
        valid_rules.groupBy("rule_set", "event_type")
        .agg(
            F.min(F.struct("priority", "rule_id", "segment", "rule_set")).alias("rule")
        )
        .groupBy("event_type")
        .agg(F.sort_array(F.collect_list("rule")).alias("rules"))
    )
    rule_sets = valid_rules.agg(F.sort_array(F.collect_set("rule_set"))).scalar()
    activity = events.filter(all_not_null("user_id", "event_time")).select(
        "user_id", utc_date("event_time").alias("event_date"), "event_type"
    )
    daily_matches = (
        activity.distinct()
        .join(materialize(rules_by_type), "event_type", "left")
        .groupBy("event_date", "user_id")
        .agg(F.flatten(F.collect_set("rules")).alias("matched"))
    )
    best_rule = F.array_min(
        F.filter("matched", lambda rule: rule.rule_set == F.col("rule_set"))
    )
    return (
        daily_matches.withColumn("rule_sets", rule_sets)
        .select(
            F.explode("rule_sets").alias("rule_set"), "event_date", "user_id", "matched"
        )
        .withColumn("winner", best_rule)
        .select(
            "rule_set",
            "event_date",
            "user_id",
            F.coalesce("winner.segment", F.lit(UNKNOWN)).alias("segment"),
            F.col("winner.rule_id").alias("rule_id"),
        )
    )

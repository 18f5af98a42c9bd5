"""Incremental summaries with one row per user or product.

Each summary is defined by two functions. The first maps a single event to a summary row. The second
merges summary rows by key. The merge is associative and commutative, so a job can upsert each new
batch into a stored table without reprocessing old events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import is_type, all_not_null, total, valid_price
from tillstream.functions.segments import (
    SEGMENTS,
    segment_to_rank,
    rank_to_segment,
    segment_rank,
)
from tillstream.functions.times import MILLISECOND, WINDOW, floor_time, slot
from tillstream.schema import CART, PURCHASE, VIEW


def to_product_facts(events: DataFrame) -> DataFrame:
    """Map each event with a product id and timestamp to a product summary row."""
    return events.filter(all_not_null("product_id", "event_time")).select(
        "product_id",
        valid_price().alias("price"),
        F.when(valid_price().isNotNull(), F.col("event_time")).alias("price_time"),
        "category",
        F.when(all_not_null("category"), F.col("event_time")).alias("category_time"),
        F.col("event_time").alias("first_seen"),
        F.col("event_time").alias("last_seen"),
    )


def fold_product_facts(facts: DataFrame) -> DataFrame:
    """Return the latest valid price and category per product, breaking ties by greatest value."""
    latest_price = F.max(F.struct("price_time", "price"))
    latest_category = F.max(F.struct("category_time", "category"))
    return facts.groupBy("product_id").agg(
        latest_price["price"].alias("price"),
        latest_price["price_time"].alias("price_time"),
        latest_category["category"].alias("category"),
        latest_category["category_time"].alias("category_time"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def to_user_totals(events: DataFrame) -> DataFrame:
    """Map each event with a user id to its contribution to that user's lifetime totals."""
    counted_types = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
    return events.filter(all_not_null("user_id")).select(
        "user_id",
        F.lit(1).alias("event_count"),
        *(
            F.when(is_type(event_type), 1).otherwise(0).alias(name)
            for name, event_type in counted_types.items()
        ),
        F.when(is_type(PURCHASE), valid_price()).alias("spend"),
        F.col("event_time").alias("last_seen"),
        rank_to_segment(segment_rank()).alias("segment"),
    )


def fold_user_totals(totals: DataFrame) -> DataFrame:
    """Aggregate lifetime counts, spend, last event time and segment per user."""
    return totals.groupBy("user_id").agg(
        *(
            total(name).alias(name)
            for name in ("event_count", "views", "carts", "purchases", "spend")
        ),
        F.max("last_seen").alias("last_seen"),
        rank_to_segment(F.min(segment_to_rank(F.col("segment")))).alias("segment"),
    )


def to_current_segment(events: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Map each event with a user id and timestamp to its window and segment."""
    return events.filter(all_not_null("user_id", "event_time")).select(
        "user_id",
        floor_time("event_time", size).alias("window_start"),
        rank_to_segment(segment_rank()).alias("segment"),
        F.col("event_time").alias("last_seen"),
    )


def fold_current_segment(segments: DataFrame) -> DataFrame:
    """Return the segment of each user's latest window, regardless of arrival order."""
    # A single numeric sort key (latest window, then lowest rank) keeps this a hash aggregation.
    sort_key = segment_to_rank(F.col("segment")) - slot(
        "window_start", MILLISECOND
    ) * len(SEGMENTS)
    return segments.groupBy("user_id").agg(
        F.max("window_start").alias("window_start"),
        rank_to_segment(F.pmod(F.min(sort_key), F.lit(len(SEGMENTS)))).alias("segment"),
        F.max("last_seen").alias("last_seen"),
    )

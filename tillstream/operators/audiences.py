"""Product view analytics: trending products and audience similarity."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import is_type, all_not_null
from tillstream.functions.times import (
    SLIDE,
    WINDOW,
    floor_time,
    shift,
    slides_per_window,
)
from tillstream.operators.ordering import top_n_per_group
from tillstream.operators.overlap import Threshold, find_overlapping_pairs
from tillstream.operators.skew import task_count
from tillstream.schema import VIEW
from tillstream.storage.scratch import materialize

TRENDING_PLACES = 5

# Approximate number of (product, window) counts aggregated by each task.
_COUNTS_PER_TASK = 1_000_000


def to_slide_views(events: DataFrame, slide: timedelta = SLIDE) -> DataFrame:
    """Map each timestamped product view to its slide interval's ``start``, with a count of 1."""
    return events.filter(
        is_type(VIEW) & all_not_null("product_id", "event_time")
    ).select(
        floor_time("event_time", slide).alias("start"),
        "product_id",
        F.lit(1).alias("views"),
    )


def fold_slide_views(views: DataFrame) -> DataFrame:
    """Sum ``views`` per slide interval and product."""
    return views.groupBy("start", "product_id").agg(F.sum("views").alias("views"))


def repartition_by_product(
    views: DataFrame, size: timedelta = WINDOW, slide: timedelta = SLIDE
) -> DataFrame:
    """Repartition stored per-slide views by product so each task can aggregate windows locally.

    The counts compress so well that splitting by file size would give each task tens of millions
    of aggregates.
    """
    expanded_row_count = views.count() * slides_per_window(size, slide)
    return views.repartition(
        task_count(views.sparkSession, expanded_row_count, _COUNTS_PER_TASK),
        "product_id",
    )


def with_window_start(
    slides: DataFrame, size: timedelta = WINDOW, slide: timedelta = SLIDE
) -> DataFrame:
    """Explode each row into one row per sliding window containing the slide at ``start``."""
    window_starts = (
        shift("start", -offset * slide)
        for offset in range(slides_per_window(size, slide))
    )
    return slides.withColumn("window_start", F.explode(F.array(*window_starts)))


def most_viewed(
    views: DataFrame, size: timedelta = WINDOW, places: int = TRENDING_PLACES
) -> DataFrame:
    """Return the top products by total views per ``window_start``, breaking ties by lowest id."""
    totals = views.groupBy("window_start", "product_id").agg(
        F.sum("views").alias("views")
    )
    sort_order = [F.desc("views"), F.asc("product_id")]
    window_end = shift("window_start", size).alias("window_end")
    top_products = top_n_per_group(totals, ["window_start"], sort_order, places)
    return top_products.select(
        "window_start", window_end, "place", "product_id", "views"
    )


def find_similar_audiences(
    events: DataFrame, similarity: Fraction = Fraction(3, 10), min_audience: int = 5
) -> DataFrame:
    """Find product pairs whose viewer sets have a Jaccard similarity of at least ``similarity``."""
    viewers = materialize(
        events.filter(is_type(VIEW) & all_not_null("user_id", "product_id"))
        .select(F.col("product_id").alias("item"), F.col("user_id").alias("token"))
        .distinct()
    )
    audience_sizes = viewers.groupBy("item").agg(F.count("*").alias("size"))
    pairs = find_overlapping_pairs(
        viewers,
        audience_sizes.filter(F.col("size") >= min_audience),
        Threshold.jaccard(similarity),
    )
    shared_users = F.col("shared")
    return pairs.select(
        F.least("a", "b").alias("product_a"),
        F.greatest("a", "b").alias("product_b"),
        shared_users.alias("shared_users"),
        (shared_users / (F.col("size_a") + F.col("size_b") - shared_users)).alias(
            "similarity"
        ),
    )

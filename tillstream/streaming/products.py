"""Streaming jobs that maintain product and sales tables."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import (
    SLIDE,
    WATERMARK_DELAY,
    WINDOW,
    shift,
    slides_per_window,
)
from tillstream.operators import audiences, counts, estimates, profiles
from tillstream.operators.skew import broadcast_if_small
from tillstream.storage.layouts import ByDate
from tillstream.storage.merge_table import (
    BUCKETS,
    MergeTable,
    upsert_with_aggregation,
    upsert_by_key,
)
from tillstream.storage.scratch import cached
from tillstream.streaming.job import StreamJob, output_path
from tillstream.streaming.outputs import (
    append_job,
    snapshot_job,
    summary_job,
    window_upsert_job,
)
from tillstream.streaming.sinks import ForeachBatchSink


def purchase_feed_job(events: DataFrame, home: str) -> StreamJob:
    """Append every purchase, unchanged, exactly once."""
    return append_job(counts.filter_events(events), home)


def product_facts_job(
    events: DataFrame, home: str, buckets: int = BUCKETS
) -> StreamJob:
    """Maintain each product's latest price and category. Late events never overwrite newer ones."""
    product_facts = profiles.to_product_facts(events)
    return summary_job(
        product_facts, home, "product_id", profiles.fold_product_facts, buckets
    )


def category_revenue_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Upsert purchases and revenue per window and category."""
    return window_upsert_job(
        counts.category_revenue(events, size, delay), home, ["category"]
    )


def purchase_prices_job(events: DataFrame, home: str) -> StreamJob:
    """Store a snapshot of the price distribution per category with every batch."""
    return snapshot_job(estimates.estimate_purchase_price_quantiles(events), home)


def category_reach_job(events: DataFrame, home: str) -> StreamJob:
    """Maintain one audience sketch per category and date, and estimate reach from the sketches.

    Each batch is merged incrementally into the sketches for its dates, so no event is read twice.
    """
    category_events = events.select("user_id", "category", "event_time")
    schema = estimates.build_daily_audience_sketches(category_events).schema
    table = MergeTable(events.sparkSession, output_path(home), schema, ByDate())

    def merge_sketches(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            estimates.build_daily_audience_sketches(batch),
            upsert_with_aggregation(estimates.fold_audiences),
            batch_id,
        )

    def read_reach() -> DataFrame:
        return estimates.estimate_category_reach(table.read())

    return StreamJob(
        category_events, ForeachBatchSink(merge_sketches), home, stored=read_reach
    )


def trending_job(
    events: DataFrame,
    home: str,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    places: int = audiences.TRENDING_PLACES,
) -> StreamJob:
    """Maintain a ranking of the most viewed products in each sliding window.

    A streaming aggregation would hold a state entry for every product in each of five overlapping
    windows. This job stores counts per slide interval in a table instead, and re-ranks only the
    windows affected by a batch. It needs no watermark, so late views still update the rankings.
    """
    spark = events.sparkSession
    slide_views = audiences.to_slide_views(events, slide)
    aggregate_views = audiences.fold_slide_views
    assign_windows = partial(audiences.with_window_start, size=size, slide=slide)
    rank_products = partial(audiences.most_viewed, size=size, places=places)
    views_table = MergeTable(
        spark, f"{home}/views", aggregate_views(slide_views).schema, ByDate("start")
    )
    rankings_table = MergeTable(
        spark,
        output_path(home),
        rank_products(assign_windows(slide_views)).schema,
        ByDate("window_start"),
    )
    slide_starts = F.array(
        *(
            shift("window_start", n * slide)
            for n in range(slides_per_window(size, slide))
        )
    )

    def update_rankings(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            views_table.merge(
                aggregate_views(batch),
                upsert_with_aggregation(aggregate_views),
                batch_id,
            )
            affected_windows = (
                assign_windows(batch.select("start").distinct())
                .select("window_start")
                .distinct()
            )
            stored_views = views_table.read_around(
                affected_windows.select(F.explode(slide_starts).alias("start"))
            )
            windowed_views = assign_windows(
                audiences.repartition_by_product(stored_views, size, slide)
            )
            rankings = rank_products(
                windowed_views.join(
                    broadcast_if_small(affected_windows), "window_start", "left_semi"
                )
            )
            rankings_table.merge(rankings, upsert_by_key("window_start"), batch_id)

    return StreamJob(
        slide_views, ForeachBatchSink(update_rankings), home, stored=rankings_table.read
    )

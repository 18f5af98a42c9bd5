"""Trending product ranking scales with view volume by adding tasks, keeping task size bounded."""

from pyspark.sql import functions as F

from tests.support import Event, assert_rows_equal, at
from tillstream.operators import audiences
from tillstream.streaming.products import trending_job


def test_rows_aggregated_per_task_are_bounded(inbox, home, monkeypatch):
    partition_sizes = []
    original_most_viewed = audiences.most_viewed

    def most_viewed_spy(views_df, **options):
        if not views_df.isStreaming:
            partition_sizes.extend(
                n for _, n in views_df.groupBy(F.spark_partition_id()).count().collect()
            )
        return original_most_viewed(views_df, **options)

    monkeypatch.setattr(audiences, "most_viewed", most_viewed_spy)
    monkeypatch.setattr(audiences, "_COUNTS_PER_TASK", 250)
    inbox.land(
        *(Event("u1", "view", at("10:00"), f"p{n:03d}") for n in [*range(1000), 999])
    )
    rankings_df = trending_job(inbox.stream, home).drain().read()
    top_products = [(1, "p999", 2), *((n + 2, f"p{n:03d}", 1) for n in range(4))]
    assert_rows_equal(
        rankings_df.select("place", "product_id", "views"), top_products * 5
    )
    assert sum(partition_sizes) == 5000 and max(partition_sizes) <= 500

"""Tests that the online model processes only a late cart's row, not the intervening days."""

from pathlib import Path

from tests.support import Event, assert_rows_equal, at, create_events_df
from tillstream.streaming import conversion


def test_late_cart_does_not_rewrite_or_join_old_scores(spark, inbox, home, monkeypatch):
    monkeypatch.setattr(conversion, "_FEW_SCORES_BYTES", 0)
    old_carts = [Event(f"u{user}", "cart", at("10:00")) for user in range(200)]
    new_carts = [
        Event(f"u{user}", "cart", at("10:10")) for user in range(200)
    ] + old_carts[:1]
    pipeline = conversion.OnlineConversion(inbox.stream, home, buckets=2)
    for batch in (old_carts, new_carts):
        inbox.land(*batch)
        pipeline.job.drain()
    files = map(str, Path(home, "output").rglob("*.parquet"))
    assert spark.read.parquet(*files).count() == pipeline.read().count() == 400
    scores_df = pipeline._scores_near(
        create_events_df(spark, new_carts).withColumnRenamed("event_time", "cart_time")
    )
    assert_rows_equal(
        scores_df.select("user_id", "cart_time"),
        [(e.user_id, e.event_time) for e in new_carts],
    )

"""Tests that a late event updates segment history without rewriting that day's window ranks."""

from pathlib import Path

from tests.support import Event, assert_rows_equal, at
from tillstream.streaming import customers


def test_late_ranks_are_appended_without_double_counting_windows(
    spark, inbox, home, monkeypatch
):
    monkeypatch.setattr(customers, "_FEW_RANKS_BYTES", 0)
    views = [
        Event("u1", "view", at(time)) for time in ("08:00", "09:00", "10:00", "11:00")
    ]
    for batch in (views, [Event("u1", "cart", at("10:00"))], views[1:2]):
        inbox.land(*batch)
        job = customers.segment_history_job(inbox.stream, home).drain()
    assert_rows_equal(
        job.read().drop("user_id"),
        [
            (at("08:00"), at("10:00"), "Lurker", 2),
            (at("10:00"), at("11:00"), "Cart abandoner", 1),
            (at("11:00"), None, "Lurker", 1),
        ],
    )
    assert (
        spark.read.parquet(*map(str, Path(home, "windows").rglob("*.parquet"))).count()
        == 6
    )

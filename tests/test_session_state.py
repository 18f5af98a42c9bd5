"""Evicted sessions leave no stale RocksDB entries that would slow down later lookups."""

from tests.support import Event, at
from tillstream.streaming.carts import cart_alerts_job
from tillstream.streaming.job import drain_concurrently


def test_sst_files_shrink_in_batch_that_evicts_carts(inbox, home):
    cart_events = [
        Event(f"u{user}", "cart", at("10:00"), f"p{user**3}") for user in range(4000)
    ]
    inbox.land(*cart_events, Event("clock", "cart", at("12:00")))
    (query,) = drain_concurrently([cart_alerts_job(inbox.stream, home)])
    states = (progress.stateOperators[0] for progress in query.recentProgress)
    size_before, size_after = (
        state.customMetrics["rocksdbSstFileSize"] for state in states
    )
    assert size_after < size_before / 4

"""A small micro-batch reads and rewrites no more rows when the history is ten times larger."""

import pytest

from tests.support import Event, EventSourceFolder, at
from tillstream.storage import batch_log, merge_table
from tillstream.storage.parquet import read_folders
from tillstream.streaming.catalog import JOBS

OPTIONS = {
    "segment_history": {},
    "trending_products": {},
    "window_counts_repair": {"repair_every": 1},
    "online_conversion_model": {"buckets": 2},
}


def make_daily_events(day: int, *times: str) -> list[Event]:
    return [
        Event(f"u{user}", event_type, at(time, day), f"p{user}")
        for user in range(3)
        for index, time in enumerate(times)
        for event_type in ("view", "cart", "purchase")[: 1 + (index + 1) % 3]
    ]


@pytest.mark.parametrize("name", OPTIONS)
def test_stored_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, name
):
    """Tracking ``read_folders`` is enough: all reads use it, and rewritten rows are read first."""

    def count_rows_read(days: int) -> int:
        source = EventSourceFolder(spark, tmp_path / f"inbox-{days}")
        read_dfs = []
        job = JOBS[name].build(
            source.stream, f"{tmp_path}/home-{days}", **OPTIONS[name]
        )
        history = [
            e
            for n in range(days)
            for e in make_daily_events(-n, "08:00", "09:00", "10:00")
        ]
        # The second copy arrives as late data.
        for _ in range(2 if name == "window_counts_repair" else 1):
            source.land(*history)
            job.drain()

        def read_folders_spy(*args):
            read_dfs.append(read_folders(*args))
            return read_dfs[-1]

        with monkeypatch.context() as patch:
            for module in (batch_log, merge_table):
                patch.setattr(module, "read_folders", read_folders_spy)
            source.land(*make_daily_events(0, "09:30", "11:00"))
            job.drain()
        return sum(df.count() for df in read_dfs)

    assert 0 < count_rows_read(20) <= count_rows_read(2)

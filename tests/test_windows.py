"""Tests for window boundaries, watermarks, output modes and segment rules across micro-batches."""

import os
from datetime import timedelta

import pytest

from tests import odd_rows
from tests.odd_rows import to_json_line
from tests.support import Event, assert_rows_equal, at, create_events_df, rows
from tillstream.operators import counts, segments
from tillstream.sources.json_files import stream_json_events
from tillstream.streaming import customers
from tillstream.streaming.catalog import JOBS
from tillstream.streaming.job import StreamJob, drain_concurrently, running
from tillstream.streaming.outputs import log_job
from tillstream.streaming.sinks import ForeachBatchSink

INPUT_BATCHES = [
    [("view", "10:00:30"), ("view", "10:04:59.999999"), ("cart", "10:05:00")],
    [("view", "10:01:00"), ("view", "10:06:00")],
    [("view", "10:02:00"), ("cart", "10:05:10"), ("cart", "10:12:00")],
]


def collect_batch_outputs(inbox, job_dir, stream, output_mode) -> list[set[tuple]]:
    """Return the rows emitted for each input batch, with windows given by their HH:MM start."""
    outputs = []

    def record_batch(batch_df, batch_id):
        for row in rows(batch_df):
            outputs[-1].add(
                (f"{row[0]:%H:%M}", *row[2:])
                if "window_end" in batch_df.columns
                else row
            )

    with running(
        [StreamJob(stream, ForeachBatchSink(record_batch), job_dir, output_mode)]
    ) as (query,):
        for batch in INPUT_BATCHES:
            outputs.append(set())
            inbox.land(
                *(
                    Event("u1", event_type, at(event_time))
                    for event_type, event_time in batch
                )
            )
            query.processAllAvailable()
    return outputs


def test_append_mode_emits_window_once_when_closed(inbox, home):
    assert collect_batch_outputs(
        inbox, home, counts.tumbling_count(inbox.stream), "append"
    ) == [
        set(),
        {("10:00", "view", 3)},
        {("10:05", "view", 1), ("10:05", "cart", 2)},
    ]


def test_update_mode_emits_changed_rows_and_drops_events_for_closed_windows(
    inbox, home
):
    assert collect_batch_outputs(
        inbox, home, counts.tumbling_count(inbox.stream), "update"
    ) == [
        {("10:00", "view", 2), ("10:05", "cart", 1)},
        {("10:00", "view", 3), ("10:05", "view", 1)},
        {("10:05", "cart", 2), ("10:10", "cart", 1)},
    ]


def test_longer_watermark_delay_keeps_late_event(inbox, home):
    counts_df = counts.tumbling_count(inbox.stream, delay=timedelta(minutes=5))
    assert ("10:00", "view", 4) in collect_batch_outputs(
        inbox, home, counts_df, "update"
    )[-1]


def test_complete_mode_emits_all_totals_including_late_events(inbox, home):
    assert collect_batch_outputs(
        inbox, home, counts.running_count(inbox.stream), "complete"
    ) == [
        {("view", 2), ("cart", 1)},
        {("view", 4), ("cart", 1)},
        {("view", 5), ("cart", 3)},
    ]


def test_late_event_updates_only_open_sliding_windows(inbox, home):
    last_output = collect_batch_outputs(
        inbox, home, counts.sliding_count(inbox.stream), "update"
    )[-1]
    # The 10:02 view arrives when the watermark is 10:05, so three of its five windows are closed.
    assert {row for row in last_output if row[1] == "view"} == {
        ("10:01", "view", 3),
        ("10:02", "view", 3),
    }


def test_segments_are_emitted_only_for_updated_groups(inbox, home):
    assert collect_batch_outputs(
        inbox, home, segments.window_segments(inbox.stream), "update"
    )[-1] == {
        ("10:05", "u1", "cart,view", "Cart abandoner"),
        ("10:10", "u1", "cart", "Cart abandoner"),
    }


@pytest.mark.parametrize(
    "name",
    [
        "tumbling_event_counts",
        "sliding_event_counts",
        "customer_segments",
        "approx_window_users",
        "user_sessions",
        "dedup_event_stream",
    ],
)
def test_state_is_evicted_when_watermark_passes(inbox, home, name):
    inbox.land(Event("u1", "view", at("10:00")), Event("u1", "view", at("10:00", 2)))
    (query,) = drain_concurrently([JOBS[name].build(inbox.stream, home)])
    update_metrics, eviction_metrics = (
        progress.stateOperators[0] for progress in query.recentProgress[:2]
    )
    assert eviction_metrics.numRowsRemoved == update_metrics.numRowsUpdated / 2 > 0


def test_late_event_watermark_lags_one_batch_in_file_backlog(spark, tmp_path, home):
    backlog = [
        [("view", "10:00:30"), ("view", "10:04:59.999999"), ("cart", "10:05:00")],
        [("view", "10:06:00")],
        [("view", "10:01:00"), ("cart", "10:07:30")],
        [("view", "10:02:00"), ("cart", "10:05:10"), ("cart", "10:12:00")],
    ]
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for index, batch in enumerate(backlog):
        path = input_dir / f"{index}.json"
        path.write_text(
            "\n".join(
                to_json_line(Event("u1", event_type, at(time)))
                for event_type, time in batch
            )
        )
        os.utime(path, (index + 1, index + 1))
    events_df = stream_json_events(spark, str(input_dir), max_files_per_batch=1)
    result_df = (
        log_job(counts.tumbling_count(events_df), home)
        .drain()
        .read()
        .drop("window_end")
    )
    # The 10:01 view arrives in the same batch that closes its window and is still counted.
    assert_rows_equal(
        result_df,
        [
            (at("10:00"), "view", 3, 2),
            (at("10:05"), "view", 1, 4),
            (at("10:05"), "cart", 3, 4),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "sliding_event_counts",
        "customer_segments",
        "category_window_revenue",
        "trending_products",
        "approx_category_reach",
    ],
)
def test_incremental_run_matches_single_batch_without_late_events(inbox, home, name):
    events = odd_rows.events(count=400)
    spec = JOBS[name]
    delay_options = {"delay": timedelta(days=365 * 30)} if spec.takes("delay") else {}
    for part in range(3):
        inbox.land(*events[part::3])
        incremental_job = spec.build(
            inbox.stream, f"{home}/pieces", **delay_options
        ).drain()
    single_batch_job = spec.build(inbox.stream, f"{home}/whole").drain()
    assert_rows_equal(incremental_job.read(), rows(single_batch_job.read()))


def test_first_matching_rule_determines_segment(spark):
    cases = {
        "all": (["view", "cart", "purchase"], "cart,purchase,view", "Buyer"),
        "cart last": (["purchase", "cart"], "cart,purchase", "Buyer"),
        "no purchase": (["view", "cart", "cart"], "cart,view", "Cart abandoner"),
        "views": (["view", "view"], "view", "Lurker"),
        "other type": (["signup"], "signup", "Unknown"),
        "other case": (["Purchase"], "Purchase", "Unknown"),
        None: ([None], "", "Unknown"),
    }
    events = [
        Event(user, event_type, at("10:00"))
        for user, case in cases.items()
        for event_type in case[0]
    ]
    segments_df = segments.window_segments(create_events_df(spark, events)).drop(
        "window_start", "window_end"
    )
    assert_rows_equal(segments_df, [(user, *case[1:]) for user, case in cases.items()])


def test_segment_rules_and_default_can_be_overridden(spark):
    events = [Event("a", "refund", at("10:00")), Event("b", "purchase", at("10:00"))]
    event_types_df = segments.collect_event_types(create_events_df(spark, events))
    segments_df = segments.label_segment(
        event_types_df, [("refund", "Unhappy")], default="Content"
    )
    assert_rows_equal(
        segments_df.select("user_id", "segment"), [("a", "Unhappy"), ("b", "Content")]
    )


def test_session_extends_across_restarts_and_is_written_once(inbox, home):
    for event_type, event_time in [
        ("view", "10:00"),
        ("cart", "10:30"),
        ("view", "11:00:00.000001"),
    ]:
        inbox.land(Event("u1", event_type, at(event_time)))
        assert rows(customers.sessions_job(inbox.stream, home).drain().read()) == []
    for event_time in ("11:01", "11:02"):
        inbox.land(Event("u2", "view", at(event_time)))
        sessions_df = customers.sessions_job(inbox.stream, home).drain().read()
        assert rows(sessions_df) == [
            ("u1", at("10:00"), at("11:00"), 2, "Cart abandoner")
        ]

"""Job output is unaffected by crashes, restarts and how the input is split into batches."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.support import (
    Event,
    to_arrow_table,
    assert_rows_equal,
    at,
    crash_before_commit,
    create_events_df,
    rows,
    write_tables,
)
from tillstream.operators import counts
from tillstream.plans.segments import segments_backfill_from_log
from tillstream.streaming import carts, ingest, lateness, products
from tillstream.streaming.catalog import JOBS
from tillstream.streaming.job import drain_concurrently, input_rows

JOBS_WITH_CUSTOM_SINKS = [
    "file_events",
    "event_type_totals",
    "sliding_event_counts",
    "customer_segments",
    "dedup_event_stream",
    "late_event_capture",
    "compact_event_archive",
    "user_totals_upsert",
    "current_segment_upsert",
    "segment_history",
    "product_latest_upsert",
    "approx_category_reach",
    "trending_products",
    "abandoned_cart_alerts",
    "online_conversion_model",
]


def make_two_batches() -> list[list[Event]]:
    events = odd_rows.events(count=400)
    cutoff = at("10:30", 1)
    return [
        [e for e in events if e.landed_at < cutoff],
        [e for e in events if e.landed_at >= cutoff],
    ]


@pytest.mark.parametrize("name", JOBS_WITH_CUSTOM_SINKS)
def test_sink_is_idempotent_after_crash_before_commit(inbox, home, name):
    build = JOBS[name].build
    for batch in make_two_batches():
        inbox.land(*batch)
        crash_before_commit(build(inbox.stream, f"{home}/shaky"))
        recovered_job, baseline_job = (
            build(inbox.stream, f"{home}/{run}") for run in ("shaky", "steady")
        )
        drain_concurrently([recovered_job, baseline_job])
    expected = rows(baseline_job.read().drop("batch_id"))
    assert expected
    assert_rows_equal(recovered_job.read().drop("batch_id"), expected)


def test_resumed_job_reads_only_new_files(inbox, home):
    for batch_size in (3, 2, 0):
        if batch_size:
            inbox.land(*[Event("u1", "view", None)] * batch_size)
        job = JOBS["event_type_totals"].build(inbox.stream, home)
        assert input_rows(drain_concurrently([job])[0]) == batch_size
    assert rows(job.read()) == [("view", 5)]


def test_repair_is_idempotent_and_matches_full_recount(spark, inbox, home):
    for batch in make_two_batches():
        inbox.land(*batch)
        crash_before_commit(lateness.RepairableCounts(inbox.stream, home).job)
        repairable_counts = lateness.RepairableCounts(inbox.stream, home)
        repairable_counts.job.drain()
    on_time_rows = rows(repairable_counts.read())
    assert {late_count for *_, late_count in on_time_rows} == {0}
    for _ in range(2):
        repairable_counts.repair()
        repaired_rows = rows(repairable_counts.read())
        recount_rows = rows(
            counts.tumbling_count(create_events_df(spark, sum(make_two_batches(), [])))
        )
        last_closed_start = max(row[0] for row in repaired_rows)
        closed_windows = [row for row in recount_rows if row[0] <= last_closed_start]
        assert_rows_equal([row[:4] for row in repaired_rows], closed_windows)
        assert sum(row[3] - row[4] for row in repaired_rows) == sum(
            row[3] for row in on_time_rows
        )
        assert sum(row[4] for row in repaired_rows) > 0


def test_job_repairs_counts_on_schedule(inbox, home):
    published_rows = []
    for event_times in (["10:00", "10:06"], ["10:01"], ["10:02"]):
        inbox.land(*(Event("u1", "view", at(event_time)) for event_time in event_times))
        job = lateness.repaired_counts_job(inbox.stream, home, repair_every=3)
        crash_before_commit(job)
        published_rows += rows(job.drain().read().select("event_count", "late_count"))
    assert published_rows == [(1, 0), (1, 0), (3, 2)]


def test_invalid_event_times_are_quarantined_without_closing_windows(inbox, home):
    def make_view(event_time: str | None, landed_at: str) -> Event:
        return Event(
            "u1", "view", event_time and at(event_time), landed_at=at(landed_at)
        )

    counts_job = lateness.guarded_counts_job(inbox.stream, f"{home}/counts")
    quarantine_job = lateness.clock_quarantine_job(inbox.stream, f"{home}/quarantine")
    inbox.land(
        make_view("10:02", "10:01"),
        make_view("12:00", "10:01"),
        make_view(None, "10:01"),
    )
    drain_concurrently([counts_job, quarantine_job])
    inbox.land(make_view("10:03", "10:07"), make_view("10:07", "10:07"))
    drain_concurrently([counts_job, quarantine_job])
    assert rows(counts_job.read()) == [(at("10:00"), at("10:05"), "view", 2)]
    assert_rows_equal(
        quarantine_job.read().select("event_time", "reason"),
        [(at("12:00"), "future_time"), (None, "no_time")],
    )


def test_raw_lines_are_ingested_exactly_once_across_crashes(spark, tmp_path, home):
    lines = odd_rows.lines()
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    schema = spark.createDataFrame(to_arrow_table("event_lines", [])).schema
    stream = spark.readStream.schema(schema).parquet(str(input_dir))
    for part in (0, 1):
        pq.write_table(
            to_arrow_table("event_lines", lines[part::2]), input_dir / f"{part}.parquet"
        )
        crash_before_commit(ingest.ValidatedIngest(stream, home).job)
        pipeline = ingest.ValidatedIngest(stream, home)
        pipeline.job.drain()
    assert_rows_equal(pipeline.verdicts().drop("verdict"), [line[:2] for line in lines])
    raw_text_by_key = {line[:2]: line[3] for line in lines}
    assert all(
        raw_text_by_key[row[:2]] == row[2] for row in rows(pipeline.quarantine.read())
    )
    numeric_id_df = pipeline.accepted.read().filter(
        "user_id = '7' AND file_name = 'odd'"
    )
    assert rows(numeric_id_df.select("event_time", "price", "event_date")) == [
        (at("02:30", 1), 0.0, date(2025, 3, 30))
    ]
    assert list(Path(home).rglob("event_date=2025-03-30"))


def test_checkpointed_cart_matches_purchase_after_restart(spark, inbox, home):
    def run_and_collect_alerts(*events: Event) -> list[tuple]:
        inbox.land(*events)
        job = carts.cart_alerts_job(inbox.stream, home).drain()
        return rows(job.read().select("user_id", "deadline"))

    cart_events = [Event(user, "cart", at("10:00")) for user in ("in time", "too slow")]
    assert (
        run_and_collect_alerts(*cart_events, Event("clock", "purchase", at("10:31")))
        == []
    )
    expected = [("too slow", at("10:30"))]
    assert expected == run_and_collect_alerts(
        Event("in time", "purchase", at("10:30")),
        Event("too slow", "purchase", at("10:30:00.000001")),
        Event("clock", "purchase", at("10:31:00.001")),
    )
    assert expected == run_and_collect_alerts(
        *cart_events, Event("clock", "purchase", at("12:00"))
    )
    state_df = spark.read.format("statestore").load(f"{home}/checkpoint")
    assert set(rows(state_df.select("key.user_id"))) == {("clock",)}


def test_later_batch_replaces_trending_ranking(inbox, home):
    for product, event_time, view_count in [
        ("a", "23:58", 2),
        ("b", "23:59", 1),
        ("b", "23:57", 2),
    ]:
        inbox.land(*[Event("u1", "view", at(event_time), product)] * view_count)
        job = products.trending_job(inbox.stream, home, places=1).drain()
    inbox.land(*[Event("u1", "view", at("00:03", 1), "c")] * 2)
    job.drain()
    inbox.land(Event("u1", "view", at("23:59"), "d"))
    top_products = {f"{row[0]:%H:%M}": row[3:] for row in rows(job.drain().read())}
    assert [top_products[start] for start in ("23:54", "23:57", "23:58", "23:59")] == [
        ("a", 2),
        ("b", 3),
        ("a", 2),
        ("c", 2),
    ]


def test_late_events_split_relabel_and_merge_segment_periods(inbox, home):
    def run_and_collect_periods(event_type: str, *event_times: str) -> list[tuple]:
        inbox.land(
            *(Event("u1", event_type, at(event_time)) for event_time in event_times)
        )
        history_df = JOBS["segment_history"].build(inbox.stream, home).drain().read()
        return [row[3:] for row in sorted(rows(history_df))]

    assert run_and_collect_periods("view", "10:00", "11:00", "12:00") == [("Lurker", 3)]
    assert run_and_collect_periods("purchase", "11:01") == [
        ("Lurker", 1),
        ("Buyer", 1),
        ("Lurker", 1),
    ]
    assert run_and_collect_periods("purchase", "10:01", "12:01") == [("Buyer", 3)]


def test_backfill_overwrites_only_dates_in_input(spark, tmp_path, home):
    first_day, second_day = (at("10:00", day).replace(tzinfo=None) for day in (0, 1))
    runs = [
        [(1, first_day, 1, "view"), (2, second_day, 2, "view")],
        [(3, second_day, 3, "click")],
    ]
    for run_index, event_log in enumerate(runs):
        data_dir = write_tables(tmp_path / str(run_index), events=event_log)
        segments_df = segments_backfill_from_log(spark, data_dir, home)
    expected_at_both_grains = [("u1", "Lurker"), ("u3", "Cart abandoner")] * 2
    assert_rows_equal(segments_df.select("user_id", "segment"), expected_at_both_grains)

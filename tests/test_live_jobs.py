"""Tests for streaming job startup by name, console output, shutdown and the CLI."""

import threading
import time
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import Event, load_events, rows, run_sql
from tillstream.cli import main
from tillstream.plans.catalog import PLANS
from tillstream.plans.core import (
    EVENT_TYPE_TOTALS_SQL,
    FILE_EVENTS_SQL,
    live_jobs_until_stopped,
)
from tillstream.session import using_settings
from tillstream.sources.json_files import read_json_events
from tillstream.sources.ticks import live_ticks
from tillstream.storage.paths import StoragePath
from tillstream.streaming.catalog import (
    FILE_JOBS,
    JOBS,
    TICK_JOBS,
    build_jobs,
    run_until,
)
from tillstream.streaming.core import tick_events_job, type_totals_job
from tillstream.streaming.customers import sessions_job
from tillstream.streaming.job import StreamJob
from tillstream.streaming.sinks import ForeachBatchSink, ConsoleSink


@pytest.mark.parametrize(
    "name, printing, complaint",
    [
        ("no_such_job", False, "unknown job"),
        ("rate_events", False, "needs a stream of ticks"),
        ("segment_history", True, "no batches to print"),
    ],
)
def test_invalid_request_is_rejected_before_any_job_starts(
    inbox, home, name, printing, complaint
):
    with pytest.raises(ValueError, match=complaint):
        build_jobs(["file_events", name], home, events=inbox.stream, printing=printing)
    assert not Path(home).exists()


def test_default_callback_prints_batch_id_and_twenty_untruncated_rows(
    inbox, home, capsys
):
    long_id = "u" + "7" * 60
    inbox.land(*[Event(long_id, "view", None)] * 25)
    StreamJob(inbox.stream, ForeachBatchSink(), home).drain()
    stdout = capsys.readouterr().out
    assert "Batch 0: 25 rows" in stdout
    assert stdout.count(long_id) == 20


def test_console_sink_with_row_limit_commits_all_state(inbox, home, capsys):
    for _ in range(2):
        inbox.land(*(Event("u1", f"type {n}", None) for n in range(50)))
        type_totals_job(inbox.stream, home).sending_to(ConsoleSink(num_rows=1)).drain()
    assert "Batch 1: 50 rows" in capsys.readouterr().out


def test_live_tick_job_runs_until_stopped(spark, home):
    collected, stop = [], threading.Event()

    def collect_batch(batch_df, batch_id):
        collected.extend(rows(batch_df))
        if len(collected) >= 10:
            stop.set()

    job = tick_events_job(live_ticks(spark), home).sending_to(
        ForeachBatchSink(collect_batch)
    )
    run_until({"clock": job}, stop)
    assert [event[0] for event in collected[:10]] == list(range(10))
    assert collected[5][1] - collected[0][1] == timedelta(seconds=1)
    assert not spark.streams.active


def test_graceful_stop_completes_current_batch(inbox, home):
    batch_sizes, stop = [], threading.Event()

    def process_slowly(batch_df, batch_id):
        stop.set()
        time.sleep(1)
        batch_sizes.append(batch_df.count())

    inbox.land(Event("u1", "view", None))
    job = StreamJob(inbox.stream, ForeachBatchSink(process_slowly), home)
    run_until({"slow": job}, stop)
    assert batch_sizes == [1]
    job.drain()
    assert batch_sizes == [1]


def test_job_failure_stops_other_jobs(spark, inbox, home):
    inbox.land(Event("u1", "view", None))
    jobs = build_jobs(["file_events", "purchase_feed"], home, events=inbox.stream)
    jobs["file_events"] = jobs["file_events"].sending_to(
        ForeachBatchSink(lambda batch_df, batch_id: 1 / 0)
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_until(jobs, threading.Event())
    assert not spark.streams.active


def test_job_preserves_session_config(spark, inbox, home):
    original_conf = spark.conf.getAll
    sessions_job(inbox.stream, home).drain()
    assert spark.conf.getAll == original_conf


def test_live_jobs_process_and_print_all_input(spark, odd_tables, capsys):
    with using_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        report = rows(
            live_jobs_until_stopped(spark, odd_tables, pause=timedelta(seconds=1))
        )
    sizes = defaultdict(list)
    stdout = capsys.readouterr().out
    for name, batch_id, size in sorted(report):
        sizes[name].append(size)
        assert f"{name}, batch {batch_id}: {size} rows" in stdout
    assert sizes.keys() == {*TICK_JOBS, *FILE_JOBS}
    assert sizes["rate_events"] == [2, 3]
    assert (
        sum(sizes["rate_purchases"])
        == PLANS["rate_purchases"](spark, odd_tables).count()
    )
    assert sum(sizes["file_events"]) == run_sql(FILE_EVENTS_SQL, odd_tables).num_rows
    assert (
        sizes["event_type_totals"][-1]
        == run_sql(EVENT_TYPE_TOTALS_SQL, odd_tables).num_rows
    )
    assert len(sizes["file_events"]) == 3 and all(
        sum(sizes[name]) for name in FILE_JOBS
    )
    assert not spark.streams.active


@pytest.mark.parametrize("atomic_renames", [True, False])
def test_backlog_runs_as_single_query_with_one_batch_per_date(
    spark, odd_tables, monkeypatch, atomic_renames
):
    queries, original_start = [], StreamJob._start

    def start_and_record(job, **trigger):
        queries.append(original_start(job, **trigger))
        return queries[-1]

    monkeypatch.setattr(StreamJob, "_start", start_and_record)
    monkeypatch.setattr(StoragePath, "renames_atomically", lambda path: atomic_renames)
    PLANS["tumbling_counts_backlog"](spark, odd_tables)
    daily_counts = Counter(event.landed_at.date() for event in load_events(odd_tables))
    (query,) = queries
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert batch_sizes[: len(daily_counts)] == [
        daily_counts[day] for day in sorted(daily_counts)
    ]


def test_cli_generate_run_and_show(spark, tmp_path, home):
    input_dir = str(tmp_path / "files")
    output_dir = str(tmp_path / "totals")
    for start in ("2025-03-29T10:00", "2025-03-29T11:00"):
        main(["generate", input_dir, "--count", "300", "--start", start], spark)
        run_args = [
            "run",
            "event_type_totals",
            "tumbling_event_counts",
            "clock_skew_quarantine",
        ]
        main(
            [
                *run_args,
                "--input",
                input_dir,
                "--home",
                home,
                "--once",
                "--window",
                "1800",
            ],
            spark,
        )
    main(["show", "event_type_totals", "--home", home, "--output", output_dir], spark)
    assert sum(count for _, count in rows(spark.read.parquet(output_dir))) == 600
    closed_windows = rows(spark.read.parquet(f"{home}/tumbling_event_counts/output"))
    assert {end - start for start, end, *_ in closed_windows} == {timedelta(minutes=30)}
    assert sum(row[3] for row in closed_windows) == 300


def test_cli_feed_writes_files_until_timeout(spark, tmp_path, home):
    feed_dir = str(tmp_path / "files")
    main(["feed", feed_dir, "--home", home, "--every", "1", "--stop-after", "5"], spark)
    assert read_json_events(spark, feed_dir).dropna().count() >= 10


def test_cli_lists_catalog_and_runs_plan(spark, small_tables, capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in [*JOBS, *PLANS])
    main(["plan", "segment_transitions", "--data", small_tables], spark)
    assert "Cart abandoner" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("run no_such_job", "2"),
        ("run customer_segments", "needs a stream of events"),
        ("run rate_events --delay 5", "has the option delay"),
        ("run file_events --once --input {home}/typo", "does not exist"),
        ("show user_totals_upsert", "does not exist"),
    ],
)
def test_cli_rejects_invalid_arguments(spark, home, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main([*command.format(home=home).split(), "--home", home], spark)
    assert not Path(home).exists()

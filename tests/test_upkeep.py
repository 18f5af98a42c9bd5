"""Tests for checkpoint auditing, dormant user erasure and raw line count reconciliation."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_rows
from tests.support import (
    Event,
    to_arrow_table,
    assert_rows_equal,
    at,
    crash_before_commit,
    create_events_df,
    rows,
)
from tillstream.operators.retention import erase_dormant_users, open_landing_archive
from tillstream.storage.paths import StoragePath
from tillstream.streaming import report
from tillstream.streaming.audit import read_window_count_state
from tillstream.streaming.core import tumbling_counts_job
from tillstream.streaming.job import checkpoint_path

ARCHIVED_EVENTS = [
    *[Event("gone", "view", None, landed_at=at("11:59:59.999999"))] * 2,
    Event("just active", "view", None, landed_at=at("12:00")),
    Event("returned", "view", None, landed_at=at("10:00", -5)),
    Event("returned", "view", None, landed_at=at("12:00", 3)),
    Event(None, "view", None, landed_at=at("10:00", -5)),
]
ANONYMIZED_EVENTS = [
    event._replace(user_id=None) if "gone" in event else event
    for event in ARCHIVED_EVENTS
]


def find_files_with_user(root_dir: str, user_id: str) -> set[Path]:
    files = Path(root_dir).rglob("*.parquet")
    return {
        file for file in files if user_id in pq.read_table(file)["user_id"].to_pylist()
    }


def test_audit_returns_open_windows_without_modifying_checkpoint(spark, inbox, home):
    def read_checkpoint_files() -> dict[Path, bytes]:
        paths = Path(checkpoint_path(home)).rglob("*")
        return {file: file.read_bytes() for file in paths if file.is_file()}

    job = tumbling_counts_job(inbox.stream, home)
    for event_times in (["10:01", "10:02"], ["10:03", "10:07"]):
        inbox.land(*(Event("u1", "view", at(event_time)) for event_time in event_times))
        job.drain()
    files_before = read_checkpoint_files()
    assert_rows_equal(
        read_window_count_state(spark, checkpoint_path(home)),
        [
            (0, at("10:01"), at("10:00"), at("10:05"), "view", 2),
            (1, at("10:06"), at("10:05"), at("10:10"), "view", 1),
        ],
    )
    assert read_checkpoint_files() == files_before
    inbox.land(Event("u1", "view", at("10:11")))
    assert sorted(row[-1] for row in rows(job.drain().read())) == [1, 3]


def test_retry_of_interrupted_erasure_removes_user_id_from_all_files(
    spark, home, monkeypatch
):
    events_df = create_events_df(spark, ARCHIVED_EVENTS)
    archive = open_landing_archive(spark, home, events_df.schema)
    archive.append(events_df)
    unaffected_files = find_files_with_user(home, "returned")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoragePath, "publish_json", lambda *_: 1 / 0)
        erase_dormant_users(archive)
    assert_rows_equal(archive.read(), ARCHIVED_EVENTS)
    for _ in range(2):
        assert erase_dormant_users(archive) == []
        assert_rows_equal(archive.read(), ANONYMIZED_EVENTS)
        assert (
            not find_files_with_user(home, "gone")
            and find_files_with_user(home, "returned") == unaffected_files
        )
        assert len(find_files_with_user(home, "just active")) == 1


def test_erasure_reports_stale_directories_from_other_writers(spark, home):
    events_df = create_events_df(spark, ARCHIVED_EVENTS)
    open_landing_archive(spark, home, events_df.schema).append(events_df)
    stale_dirs = erase_dormant_users(
        open_landing_archive(spark, home, events_df.schema)
    )
    assert (
        {file.parent for file in find_files_with_user(home, "gone")}
        == set(map(Path, stale_dirs))
        != set()
    )


def test_resent_file_changes_only_line_count_and_missing_line_fails_job(
    spark, tmp_path, home, monkeypatch
):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    schema = spark.createDataFrame(to_arrow_table("event_lines", [])).schema
    stream = spark.readStream.schema(schema).parquet(str(input_dir))

    def write_input_file(file_name: str, event_type: str) -> None:
        raw_lines = [
            odd_rows.to_json_line(Event("u1", event_type, at("10:00"))),
            "broken on purpose",
        ]
        records = [
            (file_name, line_number, at("12:00"), text)
            for line_number, text in enumerate(raw_lines)
        ]
        pq.write_table(
            to_arrow_table("event_lines", records), input_dir / f"{file_name}.parquet"
        )

    published_rows = []
    for file_name, event_type in [
        ("first", "cart"),
        ("late", "purchase"),
        ("resent", "purchase"),
    ]:
        write_input_file(file_name, event_type)
        crash_before_commit(report.DailyReport(stream, home).job)
        daily_report = report.DailyReport(stream, home)
        published_rows += rows(daily_report.job.drain().read())
    assert {row[0] for row in published_rows} == {date(2025, 3, 29)}
    assert [row[1:] for row in published_rows] == [
        ("Cart abandoner", 1, 1, 1, 0.0),
        ("Buyer", 1, 2, 2, 10.0),
        ("Buyer", 1, 2, 3, 10.0),
    ]
    assert (
        daily_report.clean.read().count(),
        daily_report.quarantine.read().count(),
    ) == (2, 3)

    write_input_file("lost", "view")
    monkeypatch.setattr(daily_report.clean, "merge", lambda *_: None)
    with pytest.raises(StreamingQueryException, match="4 lines .* but 3 reported"):
        daily_report.job.drain()

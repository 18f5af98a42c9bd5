"""Tests for synthetic event generation and for reading and writing JSON Lines event files."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import (
    Event,
    assert_rows_equal,
    at,
    create_events_df,
    rows,
    run_sql,
    write_tables,
)
from tillstream.plans import basics, core
from tillstream.plans.ingestion import ingest_with_quarantine
from tillstream.sources import json_files, synthetic, ticks
from tillstream.sources.tables import stream_table
from tillstream.streaming.core import json_export_job
from tillstream.streaming.outputs import append_job


def assert_distribution(values: Iterable, probabilities: Mapping) -> None:
    """Assert only expected values occur, each within six standard deviations of its expected count."""
    counts = Counter(values)
    assert counts.keys() <= probabilities.keys()
    for value, probability in probabilities.items():
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 6 * math.sqrt(expected * (1 - probability)) + 3
        ), value


def uniform(values: Iterable) -> dict:
    values = list(values)
    return dict.fromkeys(values, 1 / len(values))


def test_users_and_event_types_are_sampled_independently(spark, medium_tables):
    events = rows(core.rate_events(spark, medium_tables))
    assert_rows_equal(
        [event[:2] for event in events], rows(run_sql("FROM rate_ticks", medium_tables))
    )
    type_probs = {"purchase": 0.3, "view": 0.7}
    assert_distribution((event[3] for event in events), type_probs)
    joint_probs = {
        (f"u{n}", event_type): type_probs[event_type] / 100
        for n in range(100)
        for event_type in type_probs
    }
    assert_distribution((event[2:] for event in events), joint_probs)


def test_all_tick_jobs_sample_same_values(spark, small_tables):
    events = rows(core.rate_events(spark, small_tables))
    assert_rows_equal(
        core.rate_purchases(spark, small_tables),
        [e for e in events if e[3] == "purchase"],
    )
    assert_rows_equal(basics.tick_users(spark, small_tables), [e[:3] for e in events])
    assert_rows_equal(
        basics.tick_types(spark, small_tables), [(*e[:2], e[3]) for e in events]
    )


def test_generated_events_match_expected_distributions(spark, medium_tables):
    tick_times = dict(rows(run_sql("FROM rate_ticks", medium_tables)))
    values, users, event_types, event_times, products, categories, prices = zip(
        *rows(core.generate_events(spark, medium_tables))
    )
    assert sorted(values) == sorted(tick_times)
    assert_distribution(users, uniform(f"u{n}" for n in range(1, 51)))
    assert_distribution(event_types, {"view": 0.6, "cart": 0.25, "purchase": 0.15})
    assert_distribution(products, uniform(f"p{n}" for n in range(100, 121)))
    assert_distribution(categories, uniform(synthetic.CATEGORIES))
    lags = [
        (tick_times[value] - time).total_seconds()
        for value, time in zip(values, event_times)
    ]
    assert_distribution(lags, uniform(range(301)))
    assert (min(lags), max(lags)) == (0, 300)
    assert all(10 <= price <= 1000 and price == round(price, 2) for price in prices)
    assert_distribution(
        (min((price - 10) // 99, 9) for price in prices), uniform(range(10))
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    ticks_df = ticks.tick_range(spark, 200, at("10:00"))
    assert max(rows(ticks_df)) == (199, at("10:00:39.8"))
    events = rows(synthetic.shop_events(ticks_df))
    assert_rows_equal(synthetic.shop_events(ticks_df.repartition(7)), events)
    assert not set(events) & set(rows(synthetic.shop_events(ticks_df, seed=43)))


def test_extreme_tick_values_generate_valid_events(spark, odd_tables):
    events = rows(core.generate_events(spark, odd_tables))
    assert len(events) == 5
    assert all(None not in event and 1 <= int(event[1][1:]) <= 50 for event in events)


@pytest.mark.parametrize("as_stream", [False, True])
def test_json_export_round_trips_and_limits_records_per_file(
    spark, inbox, tmp_path, home, as_stream
):
    events = odd_rows.events(count=300)
    export_dir = str(tmp_path / "files")
    if as_stream:
        inbox.land(*events)
        json_export_job(inbox.stream, f"{home}/export", export_dir).drain()
    else:
        json_files.write_json_events(
            create_events_df(spark, events).drop("landed_at"), export_dir
        )
    assert (
        max(path.read_bytes().count(b"\n") for path in Path(export_dir).glob("*.json"))
        == 50
    )
    result_df = (
        append_job(json_files.stream_json_events(spark, export_dir), home)
        .drain()
        .read()
    )
    assert_rows_equal(result_df, [event[:6] for event in events])


def test_reader_skips_uncommitted_export_files(spark, inbox, tmp_path, home):
    export_dir = tmp_path / "files"
    inbox.land(Event("u1", "view", None))
    json_export_job(inbox.stream, f"{home}/export", str(export_dir)).drain()
    # Simulate the partial file left by a task that fails mid-write.
    (export_dir / "part-99999.json").write_text('{"user_id": "u2"}\n{"user_i')
    result_df = (
        append_job(json_files.stream_json_events(spark, str(export_dir)), home)
        .drain()
        .read()
    )
    assert rows(result_df.select("user_id")) == [("u1",)]


def test_line_truncated_at_any_offset_yields_one_all_null_event(spark, tmp_path):
    # Synthetic JSON record, deliberately truncated at every offset.
    line = '{"user_id": "u1", "price": "x", "old":{"a":[1,"b"]},"category": "caf\\u00e9", "n": 12}'
    truncated_lines = [
        ("file", end, at("10:00"), line[:end]) for end in range(1, len(line))
    ]
    data_dir = write_tables(tmp_path, event_lines=truncated_lines)
    assert rows(core.file_events(spark, data_dir)) == [(None,) * 6] * len(
        truncated_lines
    )
    assert {row[2] for row in rows(ingest_with_quarantine(spark, data_dir))} == {
        "malformed"
    }


def test_stream_table_reads_parquet_directory(spark, tmp_path, home):
    spark.range(10).repartition(3).write.parquet(str(tmp_path / "numbers.parquet"))
    stream = stream_table(spark, str(tmp_path), "numbers")
    assert append_job(stream, home).drain().read().count() == 10

"""End-to-end plan tests on small inputs with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests import odd_rows
from tests.support import Event, assert_rows_equal, at, rows, write_tables
from tillstream.plans.catalog import PLANS

FIRST_DAY = date(2025, 3, 29)
SECOND_DAY = date(2025, 3, 30)

VISITS = [
    Event("a", "view", at("10:00")),
    Event("a", "cart", at("10:04:59.999999")),
    Event("a", "purchase", at("10:05")),
    Event("a", "view", at("10:00", 1)),
    Event("b", "cart", at("10:01")),
    *[Event("b", "purchase", at("09:59", 1), price=7.5)] * 2,
    Event("c", "view", at("10:02")),
    Event("d", "cart", at("10:03")),
    Event("d", None, at("10:15")),
    Event(None, "purchase", at("10:00", 1), price=-1.0),
    Event("e", "view", None),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name: str, shop_events=VISITS, **tables) -> list[tuple]:
        return rows(
            PLANS[name](
                spark, write_tables(tmp_path, shop_events=shop_events, **tables)
            )
        )

    return run_plan


def test_segment_transitions(run):
    assert_rows_equal(
        run("segment_transitions"),
        [
            ("Cart abandoner", "Buyer", 2, 1, 2 / 3),
            ("Cart abandoner", "Unknown", 1, 0, 1 / 3),
            ("Buyer", "Lurker", 1, 0, 1.0),
        ],
    )


def test_cohort_retention(run):
    assert_rows_equal(
        run("segment_cohort_retention"),
        [
            (FIRST_DAY, "Buyer", 0, 1, 1, 1.0),
            (FIRST_DAY, "Buyer", 1, 1, 0, 1.0),
            (FIRST_DAY, "Cart abandoner", 0, 2, 0, 1.0),
            (FIRST_DAY, "Cart abandoner", 1, 1, 1, 0.5),
            (FIRST_DAY, "Lurker", 0, 1, 0, 1.0),
        ],
    )


def test_rolling_active_users(run):
    result = {start: tuple(counts) for start, _, *counts in run("rolling_active_users")}
    assert (min(result), max(result), len(result)) == (
        at("11:00", -1),
        at("10:00", 1),
        48,
    )
    window_starts = [at("09:00"), at("10:00"), at("11:00"), at("10:00", 1)]
    assert [result[start] for start in window_starts] == [
        (4, 1),
        (4, 2),
        (2, 1),
        (1, 0),
    ]


def test_segment_sizes_of_closed_windows(run):
    assert_rows_equal(
        run("segment_sizes_per_window"),
        [
            (at("10:00"), at("10:05"), "Cart abandoner", 3, 0.75),
            (at("10:00"), at("10:05"), "Lurker", 1, 0.25),
            (at("10:05"), at("10:10"), "Buyer", 1, 1.0),
            (at("10:15"), at("10:20"), "Unknown", 1, 1.0),
        ],
    )


def test_revenue_by_prior_segment(run):
    assert_rows_equal(
        run("revenue_by_prior_segment"),
        [
            (FIRST_DAY, "Absent", 1, 10.0),
            (SECOND_DAY, "Cart abandoner", 2, 15.0),
            (SECOND_DAY, "Absent", 1, 0.0),
        ],
    )


def test_rules_are_ordered_by_priority_then_id(run):
    rules = [
        (3, "s", 1, "view", "Looks"),
        (2, "s", 1, "cart", "Fills"),
        (1, "s", 0, None, "No"),
    ]
    result = run("segments_by_rule_sets", segment_rules=rules)
    assert_rows_equal(
        [row[1:] for row in result],
        [
            *((FIRST_DAY, user, "Fills", 2) for user in "abd"),
            (FIRST_DAY, "c", "Looks", 3),
            (SECOND_DAY, "a", "Looks", 3),
            (SECOND_DAY, "b", "Unknown", None),
        ],
    )


def test_rollup_distinguishes_null_category_from_subtotal(run):
    events = [
        Event("a", "view", at("10:00"), category=None),
        Event("a", "view", at("10:05")),
    ]
    result = run("event_count_rollup", events)
    assert len(result) == 2 * 4 + 6 + 6
    assert_rows_equal(
        [row[2:] for row in result if row[:2] == (60, at("10:00"))],
        [
            (False, "view", False, None, 1),
            (False, "view", False, "books", 1),
            (False, "view", True, None, 2),
            (True, None, False, None, 1),
            (True, None, False, "books", 1),
            (True, None, True, None, 2),
        ],
    )


def test_conversion_series_includes_empty_windows_and_null_rates(run):
    event_specs = [
        ("view", "10:00"),
        ("view", "10:01"),
        ("cart", "10:02"),
        ("purchase", "10:10"),
    ]
    events = [
        Event("a", event_type, at(time), landed_at=at(time))
        for event_type, time in event_specs
    ]
    events.append(
        Event("before the first landing", "view", at("09:59"), landed_at=at("10:00"))
    )
    assert [row[2:] for row in sorted(run("window_conversion_series", events))] == [
        (2, 1, 0, 0.5, 0.0),
        (0, 0, 0, None, None),
        (0, 0, 1, None, None),
    ]


def test_event_is_dropped_when_window_end_equals_watermark(run):
    arrivals = [("10:07:00.000999", "10:08"), ("08:00", "10:08"), ("10:04", "10:09")]
    events = [
        Event("a", "view", at(time), landed_at=at(landed_at))
        for time, landed_at in arrivals
    ]
    assert_rows_equal(
        run("watermark_delay_loss", events),
        [(delay, 3, 1, 1 / 3) for delay in (0, 60, 120)]
        + [(delay, 3, 0, 0.0) for delay in (300, 600, 3600, 86400)],
    )


def test_resent_files_treats_earliest_file_as_original_and_respects_line_order(run):
    files = [
        ("z", "09:00", "xy"),
        ("y", "09:00", "xy"),
        ("a", "10:00", "xy"),
        ("b", "10:00", "yx"),
    ]
    lines = [
        (name, n, at(t), line) for name, t, text in files for n, line in enumerate(text)
    ]
    assert_rows_equal(
        run("resent_files", event_lines=lines),
        [("z", "y", at("09:00"), 2), ("a", "y", at("10:00"), 2)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "tumbling_event_counts",
        "sliding_event_counts",
        "customer_segments",
        "category_window_revenue",
        "approx_window_users",
        "segment_sizes_per_window",
        "user_sessions",
        "abandoned_cart_alerts",
    ],
)
def test_initial_watermark_is_unix_epoch(run, name):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    times = [epoch + timedelta(hours=hours) for hours in (-2, 2, 9)]
    events = [
        Event(event_type, event_type, time)
        for time in times
        for event_type in ("cart", "purchase")
    ]
    lines = [
        ("file", n, at("10:00"), odd_rows.to_json_line(event))
        for n, event in enumerate(events)
    ]
    result = run(name, events, event_lines=lines)
    assert {
        value.year for row in result for value in row if isinstance(value, datetime)
    } == {1970}

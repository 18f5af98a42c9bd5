"""Tests that compare sketch estimates and samples with exact counts."""

import bisect
import math
import random
from collections import Counter, defaultdict
from collections.abc import Mapping
from datetime import timedelta

import pytest

from tests.support import (
    Event,
    assert_rows_equal,
    at,
    create_events_df,
    load_events,
    rows,
    write_tables,
)
from tillstream.operators import estimates
from tillstream.plans.catalog import PLANS
from tillstream.sources.tables import read_events


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    """Tables with enough distinct users and prices per group to make every sketch approximate."""
    rng = random.Random(3)
    events = [
        Event(
            f"u{int(40_000 ** rng.random())}",
            "purchase",
            at("10:00", i % 2) - timedelta(seconds=rng.expovariate(1 / 60)),
            f"p{i if i % 3 else i % 50}",
            price=rng.lognormvariate(4, 1),
        )
        for i in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), shop_events=events)


@pytest.fixture(params=["odd_tables", "small_tables", "crowded_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_valid_events(data_dir: str) -> list[Event]:
    return [e for e in load_events(data_dir) if e.user_id is not None and e.event_time]


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantiles(values: list, approx_quantiles: Mapping[float, float]) -> None:
    values, size = sorted(values), len(values)
    for quantile, value in approx_quantiles.items():
        low_rank = bisect.bisect_left(values, value)
        high_rank = bisect.bisect_right(values, value)
        assert low_rank < high_rank
        assert (
            low_rank <= (quantile + 0.001) * size + 1
            and high_rank >= (quantile - 0.001) * size - 1
        )


def test_approx_window_users_is_within_tolerance(spark, data_dir):
    users = defaultdict(list)
    for event in load_valid_events(data_dir):
        minute = event.event_time.replace(second=0, microsecond=0)
        for offset in range(5):
            users[minute - timedelta(minutes=offset), event.event_type].append(
                event.user_id
            )
    for start, _, event_type, count, estimate in rows(
        PLANS["approx_window_users"](spark, data_dir)
    ):
        user_ids = users.pop((start, event_type))
        assert count == len(user_ids)
        assert_close(estimate, len(set(user_ids)))
    assert not users


def test_user_estimates_ignore_duplicates_and_row_order(spark, crowded_tables):
    events_df = read_events(spark, crowded_tables)
    expected_df = estimates.estimate_users_per_window(events_df).drop("event_count")
    actual_df = estimates.estimate_users_per_window(
        events_df.union(events_df).repartition(5)
    ).drop("event_count")
    assert_rows_equal(actual_df, rows(expected_df))


def test_approx_category_reach_is_within_tolerance(spark, data_dir):
    users = defaultdict(list)
    for event in load_valid_events(data_dir):
        users[event.category, event.event_time.date()].append(event.user_id)
    result = rows(PLANS["approx_category_reach"](spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(ids) for key, ids in users.items()
    }
    for category, day, _, daily_reach, cumulative_reach in result:
        assert_close(daily_reach, len(set(users[category, day])))
        ids_to_date = [
            ids for key, ids in users.items() if key[0] == category and key[1] <= day
        ]
        assert_close(cumulative_reach, len(set().union(*ids_to_date)))


def test_approx_arrival_lag_is_within_tolerance(spark, data_dir):
    lags = defaultdict(list)
    for event in load_events(data_dir):
        if event.event_time:
            hour = event.landed_at.replace(minute=0, second=0, microsecond=0)
            lags[hour].append(
                (event.landed_at - event.event_time) // timedelta(microseconds=1)
            )
    for hour, count, slow_count, *quantiles in rows(
        PLANS["approx_arrival_lag"](spark, data_dir)
    ):
        exact = lags.pop(hour)
        assert (count, slow_count) == (len(exact), sum(lag > 60e6 for lag in exact))
        assert_quantiles(exact, dict(zip([0.5, 0.9, 0.99], quantiles)))
    assert not lags


def test_approx_purchase_prices_are_within_tolerance(spark, data_dir):
    prices = defaultdict(list)
    for event in load_events(data_dir):
        if event.event_type == "purchase" and 0 < (event.price or 0) < math.inf:
            prices[event.category].append(event.price)
    for category, count, max_price, *quantiles in rows(
        PLANS["approx_purchase_prices"](spark, data_dir)
    ):
        exact = prices.pop(category)
        assert (count, max_price) == (len(exact), max(exact))
        assert_quantiles(exact, dict(zip([0.25, 0.5, 0.75, 0.99], quantiles)))
    assert not prices


def test_heavy_hitters_are_within_tolerance(spark, data_dir):
    result = rows(PLANS["heavy_hitter_keys"](spark, data_dir))
    events = load_events(data_dir)
    for column in ("user_id", "product_id"):
        exact = Counter(getattr(event, column) for event in events)
        del exact[None]
        size = exact.total()
        reported = {row[1]: row[2:] for row in result if row[0] == column}
        assert reported.keys() >= {
            key for key, count in exact.items() if count >= 0.005 * size
        }
        for key, (estimate, total_rows) in reported.items():
            assert total_rows == size and exact[key] >= 0.004 * size
            assert abs(estimate - exact[key]) <= 0.001 * size


def test_user_sample_keeps_all_events_for_ten_percent_of_users(spark, data_dir):
    times = defaultdict(list)
    for event in load_events(data_dir):
        times[event.user_id].append(event.event_time)
    times.pop(None, None)
    sample = rows(PLANS["user_sample"](spark, data_dir))
    assert abs(len(sample) - len(times) / 10) <= 1.8 * math.sqrt(len(times)) + 1
    for user, *summary in sample:
        valid_times = list(filter(None, times[user]))
        assert summary == [
            len(times[user]),
            min(valid_times, default=None),
            max(valid_times, default=None),
        ]


def test_user_sampling_is_independent_of_other_rows(spark):
    events = [Event(f"u{i}", "view", None) for i in range(600)]
    full_sample = set(rows(estimates.sample_users(create_events_df(spark, events))))
    subset_sample = set(
        rows(estimates.sample_users(create_events_df(spark, events[::-2])))
    )
    assert subset_sample and subset_sample == full_sample & set(events[::-2])

"""Boundary tests with hand-computed examples at the exact thresholds of the batch operators."""

from datetime import timedelta

from tests.support import Event, assert_rows_equal, at, create_events_df, rows
from tillstream.operators import buyers, feed_health, funnels, lifecycle, traffic
from tillstream.session import using_settings


def test_spike_requires_both_relative_and_absolute_thresholds(spark):
    # Event type -> (count in each of the twelve baseline windows, count in the thirteenth).
    series = {"view": (5, 15), "cart": (4, 13), "purchase": (15, 5)}
    events = []
    for window in range(13):
        time = at("10:00") + window * timedelta(minutes=5)
        for event_type, (baseline, last) in series.items():
            events += [Event("u1", event_type, time, landed_at=time)] * (
                last if window == 12 else baseline
            )
    assert_rows_equal(
        traffic.detect_spikes(create_events_df(spark, events)),
        [
            (at("11:00"), "view", 15, 5.0, "spike"),
            (at("11:00"), "purchase", 5, 15.0, "drop"),
        ],
    )


def test_adjacent_high_traffic_windows_merge_into_one_burst(spark):
    counts = {"10:00": 30, "10:09": 31, "10:19": 30, "11:00": 29}
    events = [
        Event("u1", None, at(time)) for time, n in counts.items() for _ in range(n)
    ]
    assert_rows_equal(
        traffic.detect_bursts(create_events_df(spark, events)),
        [
            ("u1", at("09:56"), at("10:14"), 10, 31),
            ("u1", at("10:15"), at("10:24"), 5, 30),
        ],
    )


def test_stall_exceeds_five_minutes_and_counts_only_events_strictly_inside(spark):
    end = at("10:10:00.000001")
    arrivals = [
        (None, at("10:00")),
        (at("10:06"), at("10:05")),
        (at("10:05"), end),
        (end, end),
        (at("10:07"), at("10:12")),
    ]
    events = [
        Event("u1", "view", time, landed_at=landed_at) for time, landed_at in arrivals
    ]
    assert rows(feed_health.detect_stalls(create_events_df(spark, events))) == [
        (at("10:05"), end, 1, at("10:12"))
    ]


def test_funnel_skips_out_of_order_steps_and_accepts_ties(spark):
    steps = [
        ("cart", "09:00"),
        ("view", "10:00"),
        ("purchase", "10:30"),
        ("cart", "11:00"),
        ("purchase", "11:00"),
    ]
    events = [Event("u1", event_type, at(time)) for event_type, time in steps]
    events.append(Event("never viewed", "cart", at("10:00")))
    assert rows(funnels.ordered_funnel(create_events_df(spark, events))) == [
        ("p1", 1, 1, 1, 3600.0)
    ]


def test_lookback_window_bounds_are_inclusive(spark):
    purchase_time = at("10:20", 1)
    view_times = [
        at("10:19:59.999999"),
        at("10:20"),
        at("20:00"),
        purchase_time,
        at("10:20:00.000001", 1),
    ]
    events = [Event("u1", "view", time) for time in view_times] + [
        Event("u1", "purchase", purchase_time)
    ] * 2
    assert rows(funnels.attribute_purchases(create_events_df(spark, events))) == [
        ("u1", "p1", purchase_time, 3, at("10:20"), purchase_time, None)
    ]


def test_five_minute_recovery_bound_is_exclusive(spark):
    purchase_times = {
        "just in time": at("10:09:59.999999"),
        "just too late": at("10:10"),
    }
    events = [Event(user, "purchase", time) for user, time in purchase_times.items()]
    events += [Event(user, "cart", at("10:00")) for user in [*purchase_times, "never"]]
    assert rows(
        lifecycle.compute_cart_recovery(create_events_df(spark, events)).drop(
            "event_date"
        )
    ) == [(3, 1, 2, 2)]


def test_tied_values_get_same_rfm_score_across_range_partitions(spark):
    prices = [1.0] * 5 + [2.0, 3.0, 3.0, 4.0, 5.0]
    events = [
        Event(f"u{n}", "purchase", at("10:00"), price=p) for n, p in enumerate(prices)
    ]
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scores = sorted(
            rows(buyers.compute_rfm_scores(create_events_df(spark, events)))
        )
    assert [row[-3:] for row in scores] == [
        (1, 1, spend) for spend in [1] * 5 + [3, 4, 4, 5, 5]
    ]

"""Test cart alerts, open items and price drops against hand-computed and brute-force results."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Event,
    assert_rows_equal,
    at,
    crash_before_commit,
    create_events_df,
    rows,
    write_tables,
)
from tillstream.operators import price_drops
from tillstream.operators.carts import find_abandoned_carts
from tillstream.plans import shoppers
from tillstream.streaming.carts import OpenCarts, cart_alerts_job
from tillstream.streaming.job import drain_concurrently, input_rows

TICK = timedelta(microseconds=1)


@pytest.mark.parametrize("lanes", [2, 3])
def test_abandoned_cart_detection_has_microsecond_precision(spark, lanes):
    rng, timeout = random.Random(lanes), 5 * TICK
    events = [
        Event(f"u{user}", event_type, at("10:00") + rng.randrange(40) * TICK)
        for user in range(40)
        for event_type in ["cart"] * 30 + ["purchase"] * 4
    ]
    purchases = [event for event in events if event.event_type == "purchase"]
    converted = {
        (e.user_id, e.event_time - n * TICK) for e in purchases for n in range(6)
    }
    expected = {
        (e.user_id, e.event_time) for e in events if e.event_type == "cart"
    } - converted
    actual = find_abandoned_carts(create_events_df(spark, events), timeout, lanes=lanes)
    assert_rows_equal(actual.select("user_id", "cart_time"), expected)


def test_bot_carts_and_purchases_of_one_product_are_read_once(spark, tmp_path, home):
    """Comparing every cart event with every purchase would take ten billion comparisons."""
    event_time = F.timestamp_millis(F.unix_millis(F.lit(at("10:00"))) + F.col("id"))
    events = spark.range(200_000).select(
        F.expr("if(id = 0, 'clock', 'robot') AS user_id"),
        F.expr("if(id % 2 = 0, 'purchase', 'cart') AS event_type"),
        F.when(F.col("id") == 0, at("12:00")).otherwise(event_time).alias("event_time"),
        F.lit("p1").alias("product_id"),
    )
    events.write.parquet(f"{tmp_path}/in")
    job = cart_alerts_job(
        spark.readStream.schema(events.schema).parquet(f"{tmp_path}/in"), home
    )
    assert input_rows(drain_concurrently([job])[0]) == 200_000
    assert rows(job.read().select("cart_time")) == [(at("10:03:19.999"),)]


def test_late_events_count_until_watermark_passes_deadline(spark, tmp_path):
    batches = [
        [("slow purchase", "cart", "10:00"), ("clock", "purchase", "10:31:00.000999")],
        [
            ("slow purchase", "purchase", "10:00"),
            ("at the watermark", "cart", "10:00"),
            ("too late", "cart", "09:59:59.999999"),
            ("clock", "purchase", "10:32"),
        ],
        [
            ("at the watermark", "purchase", "10:10"),
            ("at the watermark", "cart", "10:00"),
        ],
    ]
    events = [
        Event(user, event_type, at(time), landed_at=at("12:00", day))
        for day, batch in enumerate(batches)
        for user, event_type, time in batch
    ]
    data_dir = write_tables(tmp_path, shop_events=events)
    alerts = shoppers.abandoned_cart_alerts_resume(spark, data_dir)
    assert rows(alerts) == [
        ("at the watermark", "p1", at("10:00"), at("10:30"), date(2025, 3, 30))
    ]


def test_cart_items_are_inserted_updated_deleted_and_expired_exactly_once(inbox, home):
    def process_batch(day: int, *events: tuple) -> tuple[dict, set]:
        landed_at = at("12:00", day)
        inbox.land(
            *(
                Event("u1", event_type, time, item, landed_at=landed_at)
                for item, event_type, time in events
            )
        )
        crash_before_commit(OpenCarts(inbox.stream, home, buckets=2).job)
        carts = OpenCarts(inbox.stream, home, buckets=2)
        carts.job.drain()
        changes = dict(
            rows(carts.changes.read_last().select("product_id", "change_type"))
        )
        return changes, {product for _, product, _ in rows(carts.items.read())}

    cart_events = [(product, "cart", at("10:00")) for product in "abcd"]
    expected_inserts = dict.fromkeys("abc", "insert")
    assert process_batch(0, *cart_events, ("d", "uncart", at("10:00"))) == (
        expected_inserts,
        set("abc"),
    )
    second_batch = [
        ("a", "cart", at("00:00", 1)),
        ("b", "purchase", at("11:00")),
        *cart_events,
    ]
    assert process_batch(2, *second_batch) == (
        {"a": "update", "b": "delete"},
        set("ac"),
    )
    assert process_batch(3, ("e", "view", None)) == ({"c": "delete"}, {"a"})


def test_price_drop_is_strictly_later_and_lower_and_cancelled_by_purchase_at_either_bound(
    spark,
):
    prices = [
        ("10:00", 5.0),
        ("10:01", 10.0),
        ("10:02", 0.0),
        ("10:03", 9.0),
        ("10:03", 8.0),
    ]
    purchase_times = {
        "before": "09:59",
        "at cart": "10:00",
        "at drop": "10:03",
        "after": "10:03:00.000001",
    }
    events = [Event(None, None, at(time), price=price) for time, price in prices]
    events += [
        Event(user, "cart", at("10:00"), price=p)
        for user in purchase_times
        for p in (10.0, 11.0)
    ]
    events += [
        Event(user, "purchase", at(time), price=None)
        for user, time in purchase_times.items()
    ]
    assert_rows_equal(
        price_drops.find_price_drops(create_events_df(spark, events)),
        [
            (user, "p1", at("10:00"), 10.0, at("10:03"), 8.0)
            for user in ("before", "after")
        ],
    )


def test_deep_tree_search_matches_brute_force(spark, monkeypatch, everything_is_hot):
    monkeypatch.setattr(price_drops, "LEVEL_BITS", 2)
    rng, step = random.Random(1), timedelta(minutes=7)
    events = [
        Event(
            "u1",
            "cart",
            at("00:00") + n * step,
            price=float(n % 250 + rng.randrange(1, 20)),
        )
        for n in range(700)
    ]
    expected = [
        (cart.event_time, drops[0].event_time)
        for n, cart in enumerate(events)
        if (drops := [event for event in events[n:] if event.price < cart.price])
    ]
    actual = price_drops.find_price_drops(create_events_df(spark, events))
    assert_rows_equal(actual.select("cart_time", "drop_time"), expected)

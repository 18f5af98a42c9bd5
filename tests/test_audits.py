"""Test the audit operators on small inputs against hand-computed results."""

import math

from tests.support import Event, assert_rows_equal, at, create_events_df
from tillstream.operators import audits


def test_spelling_variants_cover_case_whitespace_and_unicode_form_but_not_accents(
    spark,
):
    fullwidth = "\N{FULLWIDTH LATIN SMALL LETTER V}iew"
    decomposed = "cafe\N{COMBINING ACUTE ACCENT}"
    with_nbsp = "pet\N{NO-BREAK SPACE}care"
    event_types = ["view", "view", "VIEW", " view\t", fullwidth, "cart", None]
    categories = ["café", "café", decomposed, "cafe", "pet care", with_nbsp, None]
    events = [
        Event("VIEW", event_type, None, category=category)
        for event_type, category in zip(event_types, categories)
    ]
    assert_rows_equal(
        audits.find_spelling_variants(create_events_df(spark, events)),
        [
            *(
                ("event_type", variant, 1, "view", 2)
                for variant in ("VIEW", " view\t", fullwidth)
            ),
            ("category", decomposed, 1, "café", 2),
            ("category", with_nbsp, 1, "pet care", 1),
        ],
    )


def test_usual_price_is_lower_median_of_event_prices(spark, everything_is_hot):
    prices = [2.0, 2.01, 20.0, 20.0, 199.0, 200.0, 5000.0, 5000.0, 0.0, math.nan, None]
    events = [Event("a", "view", None, price=price) for price in prices]
    events += [
        Event("a", "view", None, product, price=5000.0) for product in ("dear", None)
    ]
    actual = audits.find_price_outliers(create_events_df(spark, events)).select(
        "price", "events", "usual_price"
    )
    assert_rows_equal(actual, [(2.0, 1, 20.0), (200.0, 1, 20.0), (5000.0, 2, 20.0)])


def test_refund_matches_latest_purchase_as_of_refund_time(spark, everything_is_hot):
    events = [
        Event("a", "refund", at("09:59:59.999999")),
        Event("a", "purchase", at("10:00")),
        *[Event("a", "refund", at("10:00"))] * 2,
        Event("a", "purchase", at("11:00"), price=8.0),
        Event("a", "refund", at("10:00", 2)),
        Event("a", "refund", at("11:00", 2), price=-1.0),
        Event("b", "refund", at("12:00")),
        Event(None, "refund", at("12:00")),
    ]
    assert_rows_equal(
        audits.audit_refunds(create_events_df(spark, events)).drop("product_id"),
        [
            ("a", at("09:59:59.999999"), 10.0, None, None, "no purchase"),
            ("a", at("10:00"), 10.0, at("10:00"), 10.0, "ok"),
            ("a", at("10:00", 2), 10.0, at("11:00"), 8.0, "above price paid"),
            ("a", at("11:00", 2), None, at("11:00"), 8.0, "ok"),
            ("b", at("12:00"), 10.0, None, None, "no purchase"),
        ],
    )

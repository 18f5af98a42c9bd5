"""Small tables that are dense in edge cases. All rows, including malformed ones, are synthetic.

Timestamps fall on and next to window boundaries, and exactly 30 minutes and 24 hours apart.
User and product IDs have low cardinality, so ties and duplicates are common.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import Event, at

USERS = ["u1"] * 5 + ["u2", "u3", "U2", "u2 ", "", "客-1", "a:b", None]
TYPES = (
    ["view"] * 6
    + ["cart"] * 4
    + ["purchase"] * 4
    + ["Purchase", " cart", "search", "", None]
)
PRODUCTS = ["p1"] * 3 + ["p2", "p3", "p10", "P1", "", "ｐ", "😀", "x" * 300, None]
CATEGORIES = ["books", "Books", "café", "café", 'a "b",\tc\nd', "", None]
PRICES = [
    10.0,
    19.99,
    0.125,
    1.005,
    250.5,
    0.0,
    -1.0,
    2e9,
    math.nan,
    math.inf,
    -math.inf,
    None,
]

_MINUTES = [0, 0, 1, 4, 5, 5, 6, 10, 29, 30, 31, 35, 59, 60, 65, 90, 120]
_MICROSECONDS = [0, 0, 0, -1, 1, 999, 1000]

# Synthetic lines that are deliberately malformed or unusual.
EDGE_CASE_LINES = [
    "",
    " \t ",
    "{}",
    "null",
    "12",
    '"text"',
    "not json",
    '{"user_id": "u1", "event_type": "vi',
    '{"user_id": "u1", "event_type": "view", "timestamp": "2025-03-29T10:00:00"',
    '{"user_id": "u1", "price": "free", "extra": {"a": [1, ',
    '{"user_id": "u1", "event_type": "view", "timestamp": "2025-02-30T10:00:00"}',
    '{"user_id": "u1", "event_type": "view", "timestamp": "yesterday", "price": 1}',
    '{"user_id": "u1", "event_type": "view", "timestamp": "", "price": null}',
    '{"user_id": 7, "event_type": "cart", "timestamp": "2025-03-30T02:30:00", "price": 0}',
    '{"user_id": "", "event_type": "cart", "timestamp": "2025-03-29T10:00:00Z"}',
    '{"user_id": " ", "event_type": null, "timestamp": "2025-03-29T15:34:59.999999+05:30"}',
    '{"User_Id": "u1", "event_type": "view", "timestamp": "2025-03-29T05:00:00.123-05:00"}',
    '{"user\\u005fid": "\\u5ba2","event_type":"x","timestamp":"2025-03-29T10:00:00","price":-1}',
    '{"user_id": "u2", "event_type": "view", "timestamp": "2025-03-29T10:00:00", "price": "12.5"}',
    '{"user_id": "u2", "event_type": "view", "timestamp": "2025-03-29T10:00:00", "price": true}',
    '{"price":{"price":1},"user_id":"u2","event_type":"x", "timestamp": "2025-03-29T10:00:00"}',
    '{"user_id": "u2", "event_type": "view", "timestamp": "2025-03-29T10:00:00", "price": 1e2}',
    '{"old": {"user_id": "u9"}, "tags": [], "": 1, "timestamp": "2025-03-29T10:00:00"}',
    '  {"event_type":"purchase","timestamp":"2025-03-29T10:04:00","user_id":"u3"}\t',
]


def events(seed: int = 1, count: int = 1500) -> list[Event]:
    """Generate five daily batches of events. The first and fourth have only null event times."""
    rng = random.Random(seed)
    records = [
        Event("u1", "view", None, landed_at=at("23:59:59.999999", day))
        for day in (-1, 2)
    ]
    for _ in range(count):
        day = rng.choice([0, 1, 3])
        event_time = _random_time_near_boundary(rng, day)
        landed_at = event_time + timedelta(seconds=rng.choice([-61, -60, 0, 60, 300]))
        event_time += timedelta(days=rng.choice([0] * 8 + [-1, -2]))
        event_time = rng.choice(
            [event_time] * 40 + [None, datetime(2001, 1, 1, tzinfo=UTC)]
        )
        field_choices = (
            USERS,
            TYPES,
            [event_time],
            PRODUCTS,
            CATEGORIES,
            PRICES,
            [landed_at],
        )
        records.append(Event(*map(rng.choice, field_choices)))
    shopper_events = [
        event._replace(user_id=f"s{rng.randrange(40)}")
        for event in rng.sample(records, 300)
    ]
    redelivered = [
        event._replace(landed_at=at("13:00", 3)) for event in rng.sample(records, 60)
    ]
    return (
        records
        + shopper_events
        + redelivered
        + rng.sample(records, 60)
        + [Event(*[None] * 6)] * 2
    )


def generate_refunds(seed: int) -> list[Event]:
    """Generate refunds that reuse other events' timestamps, so that some tie with a purchase."""
    return [event._replace(event_type="refund") for event in events(seed)[2::15]]


def _random_time_near_boundary(rng: random.Random, day: int) -> datetime:
    offset = timedelta(
        minutes=rng.choice(_MINUTES), microseconds=rng.choice(_MICROSECONDS)
    )
    return at("10:00", day) + offset


def to_json_line(event: Event) -> str:
    """Serialize an event in the producer's JSON format."""
    fields = event._asdict()
    del fields["landed_at"]
    event_time = fields.pop("event_time")
    fields["timestamp"] = event_time and event_time.replace(tzinfo=None).isoformat()
    fields["price"] = event.price if math.isfinite(event.price or 0) else "n/a"
    return json.dumps(fields)


def lines(seed: int = 2) -> list[tuple]:
    """Generate ``event_lines`` rows for regular, edge-case, duplicate and near-duplicate files."""
    records = [
        (f"f{index // 20}", index % 20 + 1, event.landed_at, to_json_line(event))
        for index, event in enumerate(events(seed, 300))
    ]
    files = [
        ("odd", at("11:00"), 1, EDGE_CASE_LINES),
        ("odd again", at("11:00", 1), 1, EDGE_CASE_LINES),
        ("z first", at("09:00"), 1, ["{}", "a", "a", ""]),
        ("same time", at("09:00"), 1, ["{}", "a", "a", ""]),
        ("other numbers", at("09:30"), 150_000, ["{}", "a", "a", ""]),
        ("other order", at("09:30"), 1, ["a", "{}", "a", ""]),
        ("other pair", at("09:30"), 1, ["{}", "b", "b", ""]),
        ("only blank", at("09:30", 2), 1, [""]),
    ]
    for name, landed_at, step, raw_lines in files:
        records += [
            (name, (index + 1) * step, landed_at, line)
            for index, line in enumerate(raw_lines)
        ]
    return records


def tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    log_times = [
        _random_time_near_boundary(rng, day % 2).replace(tzinfo=None)
        for day in range(20)
    ]
    log_times += [
        None,
        datetime(2025, 3, 30, 2, 30),
        datetime(2025, 3, 29, 23, 59, 59, 999999),
    ]
    log_types = ["click", "view", "purchase", "signup", "Click", None]
    return {
        "shop_events": events(seed) + generate_refunds(seed),
        "event_lines": lines(seed + 1),
        "rate_ticks": [
            (value, at("10:00", value % 2)) for value in [0, 1, -5, 2**40, 2**63 - 1]
        ],
        "segment_rules": [
            (4, "a", 1, "purchase", "Paid"),
            (3, "a", 1, "cart", "Tied"),
            (5, "a", 1, "cart", "Entered twice"),
            (6, "a", -1, "", "Empty type"),
            (7, "b", 1, "never", "Nobody"),
            (8, "b", 2, "view", "Unknown"),
            (9, "c", None, "view", "Unfinished"),
            (10, None, 1, "view", "No set"),
        ],
        "events": [
            (
                index // 2,
                rng.choice(log_times),
                rng.choice([1, -2, None]),
                rng.choice(log_types),
            )
            for index in range(120)
        ],
    }

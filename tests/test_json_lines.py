"""Tests that check parsing, validation and profiling of raw lines against Python's JSON parser."""

import json
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.support import Event, assert_rows_equal, at, rows, write_tables
from tillstream.plans.core import file_events
from tillstream.plans.ingestion import json_field_drift
from tillstream.schema import EVENT_COLUMNS
from tillstream.sources.tables import EVENT_LINES, stream_table
from tillstream.streaming.ingest import ValidatedIngest

TEXT_VALUES = [
    None,
    "",
    " ",
    "u1",
    'a "b" \\ /',
    "tab\tnew\nline",
    "é😀",
    "null",
    "{}",
    0,
    -7,
    2**70,
]
FIELD_VALUES = {
    "user_id": TEXT_VALUES,
    "event_type": TEXT_VALUES,
    "timestamp": [
        None,
        "",
        "soon",
        True,
        "2025-03-30T02:30:00",
        "2025-03-29T23:59:59.999999-00:30",
        "2024-02-29T00:00:00.5Z",
        "2025-02-29T00:00:00",
        "2025-03-29T10:61:00",
        "1969-12-31T23:59:59.999",
    ],
    "product_id": TEXT_VALUES,
    "category": TEXT_VALUES,
    "price": [
        None,
        0,
        12,
        0.1,
        -0.01,
        -1e-300,
        1.5e300,
        10**40,
        "3",
        "",
        False,
        [1],
        {"price": 1},
    ],
    "Price": [1],
    "extra": [
        None,
        True,
        1.0,
        "x",
        [],
        [{"a": None}],
        {},
        {"user_id": "inner", "timestamp": 1},
    ],
}
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def lines() -> list[str]:
    """Random synthetic JSON lines, about 10% of which are deliberately truncated."""
    rng, generated = random.Random(8), []
    for _ in range(3000):
        names = rng.sample(list(FIELD_VALUES), rng.randint(5, len(FIELD_VALUES)))
        fields = {name: rng.choice(FIELD_VALUES[name]) for name in names}
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        generated.append(
            text[: rng.randrange(1, len(text))] if rng.random() < 0.1 else f" {text}\t"
        )
    return generated


@pytest.fixture(scope="module")
def data_dir(lines, tmp_path_factory) -> str:
    records = [
        ("file", line_no, at("10:00"), line) for line_no, line in enumerate(lines)
    ]
    return write_tables(tmp_path_factory.mktemp("lines"), event_lines=records)


def try_parse_json(line: str) -> dict | None:
    try:
        return json.loads(line)
    except ValueError:
        return None


def expected_event(line: str) -> Event:
    fields = try_parse_json(line) or {}
    try:
        time = datetime.fromisoformat(fields.get("timestamp"))
        time = time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)
    except (TypeError, ValueError):
        time = None
    user, event_type, product, category = (
        None if fields.get(name) is None else str(fields[name])
        for name in ("user_id", "event_type", "product_id", "category")
    )
    price = (
        float(fields["price"]) if type(fields.get("price")) in (int, float) else None
    )
    return Event(user, event_type, time, product, category, price)


def expected_verdict(line: str) -> str:
    fields = try_parse_json(line)
    event = expected_event(line)
    if fields is None:
        return "malformed"
    violations = {
        "bad_time": event.event_time is None,
        "no_user": not event.user_id,
        "no_type": not event.event_type,
        "bad_price": fields.get("price") is not None
        and (event.price is None or event.price < 0),
    }
    return next((name for name, applies in violations.items() if applies), "ok")


def test_parses_lines_into_typed_events(spark, lines, data_dir):
    assert_rows_equal(
        file_events(spark, data_dir), [expected_event(line)[:6] for line in lines]
    )


def test_ingest_validates_lines_and_accepts_only_valid_events(
    spark, lines, data_dir, home
):
    ingest = ValidatedIngest(stream_table(spark, data_dir, EVENT_LINES), home)
    expected = [
        ("file", line_no, expected_verdict(line)) for line_no, line in enumerate(lines)
    ]
    assert_rows_equal(ingest.job.drain().read(), expected)
    accepted = [
        expected_event(line)[:6] for line in lines if expected_verdict(line) == "ok"
    ]
    assert_rows_equal(ingest.accepted.read().select(*EVENT_COLUMNS), accepted)


def test_field_drift_counts_fields_by_json_type(spark, lines, data_dir):
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "number"))
        for line in lines
        for name, value in (try_parse_json(line) or {}).items()
    )
    assert {
        row[:2]: row[2] for row in rows(json_field_drift(spark, data_dir))
    } == expected

"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillstream.streaming.job import StreamJob
from tillstream.streaming.sinks import ForeachBatchSink

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")

SCHEMAS = {
    "shop_events": {
        "user_id": _TEXT,
        "event_type": _TEXT,
        "event_time": _INSTANT,
        "product_id": _TEXT,
        "category": _TEXT,
        "price": pa.float64(),
        "landed_at": _INSTANT,
    },
    "event_lines": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "landed_at": _INSTANT,
        "raw_line": _TEXT,
    },
    "rate_ticks": {"tick_value": _LONG, "tick_time": _INSTANT},
    "segment_rules": {
        "rule_id": _LONG,
        "rule_set": _TEXT,
        "priority": pa.int32(),
        "event_type": _TEXT,
        "segment": _TEXT,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
    },
}


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return the UTC timestamp at ``time_of_day``, ``day`` days after 29 March 2025."""
    return datetime.fromisoformat(f"2025-03-29T{time_of_day}+00:00") + timedelta(
        days=day
    )


class Event(NamedTuple):
    """A row of ``shop_events``."""

    user_id: str | None
    event_type: str | None
    event_time: datetime | None
    product_id: str | None = "p1"
    category: str | None = "books"
    price: float | None = 10.0
    landed_at: datetime = at("23:59")


def to_arrow_table(name: str, data: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(SCHEMAS[name], row)) for row in data]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load_events(data_dir: str) -> list[Event]:
    return [
        Event(*row) for row in rows(pq.read_table(f"{data_dir}/shop_events.parquet"))
    ]


def create_events_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table("shop_events", events))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timezone-aware timestamps to UTC."""

    def normalize_timezone(value):
        return value.astimezone(UTC) if getattr(value, "tzinfo", None) else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(normalize_timezone, record.values())) for record in table.to_pylist()
    ]


def assert_rows_equal(
    result: DataFrame | list[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row: Sequence) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [f"{value:.9g}" for value in row if isinstance(value, float)]

    actual_rows = sorted(
        rows(result) if isinstance(result, DataFrame) else result, key=sort_key
    )
    expected_rows = [
        tuple(
            pytest.approx(v, rel=1e-12, nan_ok=True) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(expected, key=sort_key)
    ]
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if pair[0] != pair[1]
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {mismatches[:2]}"
    assert not mismatches, f"found and wanted: {mismatches[:2]}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(query))


class EventSourceFolder:
    """A streaming file source of typed events, for feeding a job one batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self._folder = folder
        self.stream = spark.readStream.schema(
            create_events_df(spark, []).schema
        ).parquet(str(folder))

    def land(self, *events: Event) -> None:
        staging_path = self._folder / "_draft"
        pq.write_table(to_arrow_table("shop_events", events), staging_path)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


def crash_before_commit(job: StreamJob) -> None:
    """Write the job's next micro-batch to its sink, then fail before the checkpoint commit."""

    def write_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.sink.handle(batch_df, batch_id)
        raise RuntimeError("crash for the test")

    with pytest.raises(StreamingQueryException, match="crash for the test"):
        replace(job, sink=ForeachBatchSink(write_then_fail)).drain()

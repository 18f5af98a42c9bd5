"""Feed health checks: late data, ingestion stalls, schema drift and duplicate files."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import all_not_null, total
from tillstream.functions.integers import floor_div
from tillstream.functions.json_lines import (
    json_type,
    parse_top_level_fields,
    to_typed_event,
    verdict,
    parse_raw_fields,
)
from tillstream.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    WINDOW,
    to_micros,
    micros_between,
    slot,
    watermark_micros,
    window_end,
)
from tillstream.operators.counts import event_count
from tillstream.operators.ordering import with_preceding_max, with_preceding_sum
from tillstream.operators.skew import broadcast_if_small, salted_join
from tillstream.schema import JSON_FIELDS
from tillstream.storage.scratch import materialize

CANDIDATE_DELAYS = tuple(
    seconds * SECOND for seconds in (0, 60, 120, 300, 600, 3600, 86400)
)
STALL_THRESHOLD = 5 * MINUTE
CLOCK_TOLERANCE = MINUTE

_LINES_PER_BLOCK = 100_000
_HEX_DIGITS_PER_CHUNK = 15


def count_dropped_events_by_delay(
    events: DataFrame,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
    size: timedelta = WINDOW,
) -> DataFrame:
    """Count the timestamped events that tumbling windows would drop under each watermark delay.

    Rows with the same ``landed_at`` are treated as one batch and checked against the watermark
    computed from all earlier rows.
    """
    arrivals = (
        events.filter(all_not_null("event_time"))
        .groupBy(
            F.unix_micros("landed_at").alias("landed"),
            F.unix_micros(window_end("event_time", size)).alias("closes"),
        )
        .agg(event_count(), F.max("event_time").alias("latest"))
    )
    arrival_hour = floor_div(F.col("landed"), to_micros(HOUR))
    with_max_time = with_preceding_max(
        arrivals, [], "landed", arrival_hour, "latest", "high_mark"
    )

    def build_drop_stats(delay: timedelta) -> Column:
        is_dropped = F.col("closes") <= watermark_micros("high_mark", delay)
        return F.struct(
            F.lit(delay // SECOND).alias("delay_seconds"),
            total("event_count").alias("timed_events"),
            total(F.when(is_dropped, F.col("event_count"))).alias("lost_events"),
        )

    return (
        with_max_time.agg(F.array(*map(build_drop_stats, delays)).alias("losses"))
        .select(F.inline("losses"))
        .withColumn("lost_share", F.try_divide("lost_events", "timed_events"))
    )


def detect_stalls(
    events: DataFrame, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Find gaps between arrivals that are longer than ``threshold``.

    Each stall includes the number of events it delayed and the arrival time of the last one.
    """
    # A stall cannot fit inside a threshold-sized time bucket, so only the first and last arrival
    # in each bucket are needed.
    buckets = events.groupBy(slot("landed_at", threshold).alias("slot")).agg(
        F.min("landed_at").alias("stall_end"), F.max("landed_at").alias("last_landing")
    )
    arrival_hour = slot("stall_end", HOUR)
    stalls = materialize(
        with_preceding_max(
            buckets, [], "slot", arrival_hour, "last_landing", "stall_start"
        )
        .filter(micros_between("stall_start", "stall_end") > to_micros(threshold))
        .select("stall_start", "stall_end")
    )
    # Explode each stall into the hours it spans to turn the range join into an equi-join.
    stall_hours = F.sequence(slot("stall_start", HOUR), slot("stall_end", HOUR))
    event_time = F.col("event_time")
    end = F.col("stall_end")
    delayed_events = (
        events.select("event_time", "landed_at", slot(event_time, HOUR).alias("hour"))
        .join(
            broadcast_if_small(stalls.withColumn("hour", F.explode(stall_hours))),
            "hour",
        )
        .filter(
            (event_time > F.col("stall_start"))
            & (event_time < end)
            & (F.col("landed_at") >= end)
        )
        .select("stall_start", "stall_end", "landed_at")
    )
    return (
        delayed_events.unionByName(stalls, allowMissingColumns=True)
        .groupBy("stall_start", "stall_end")
        .agg(
            F.count("landed_at").alias("held_events"),
            F.max("landed_at").alias("drained_at"),
        )
    )


def with_clock_fault(
    events: DataFrame, tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Add a ``reason`` column that flags missing or future event times and is null otherwise."""
    is_future = micros_between("landed_at", "event_time") > to_micros(tolerance)
    reason = F.when(~all_not_null("event_time"), "no_time").when(
        is_future, "future_time"
    )
    return events.withColumn("reason", reason)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into a typed ``event`` and a ``verdict``: ``ok`` or a rejection reason."""
    raw_fields = F.col("written")
    event = F.col("event")
    return (
        lines.withColumn("written", parse_raw_fields("raw_line"))
        .withColumn("event", to_typed_event(raw_fields))
        .withColumn("verdict", verdict(F.col("raw_line"), raw_fields, event))
        .drop("written")
    )


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Count raw lines per top-level field and JSON type, with first and last arrival times."""
    fields = F.explode(parse_top_level_fields("raw_line")).alias("field_name", "value")
    return (
        lines.select("landed_at", fields)
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .withColumn("declared", F.col("field_name").isin(*JSON_FIELDS))
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that have the same lines, in the same order, as a file that arrived earlier.

    If arrival times tie, the file whose name sorts first is the original. Files are never
    collected into a single task: a cheap, order-independent checksum selects candidates, and only
    those are compared by full digest.
    """
    file_stats = materialize(
        lines.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("line_count"),
            F.bit_xor(F.xxhash64("raw_line")).alias("checksum"),
        )
    )
    blocking_keys = ["line_count", "checksum"]
    collisions = file_stats.groupBy(*blocking_keys).count().filter(F.col("count") > 1)
    candidates = materialize(
        salted_join(file_stats, collisions, *blocking_keys, how="left_semi")
    )
    digests = _content_digests(
        salted_join(lines, candidates, "file_name", how="left_semi")
    )
    candidate_digests = materialize(candidates.join(digests, "file_name"))
    earliest_file = F.min(F.struct("landed_at", "file_name"))["file_name"]
    originals = candidate_digests.groupBy("digest").agg(
        earliest_file.alias("original_file")
    )
    return (
        salted_join(candidate_digests, originals, "digest")
        .filter(F.col("file_name") != F.col("original_file"))
        .select("file_name", "original_file", "landed_at", "line_count")
    )


def _content_digests(lines: DataFrame) -> DataFrame:
    """Compute a 240-bit ``digest`` per file by XORing the SHA-256 of each (position, line) pair.

    Positions are recomputed because identical files may have different line numbering.
    """
    hashed = lines.select(
        "file_name",
        "line_no",
        F.sha2("raw_line", 256).alias("line"),
        F.lit(1).alias("one"),
    )
    block = floor_div(F.col("line_no"), _LINES_PER_BLOCK)
    numbered = with_preceding_sum(
        hashed, ["file_name"], "line_no", block, "one", "position"
    )
    hash_chunks = (
        F.conv(
            F.substring("placed", 1 + i * _HEX_DIGITS_PER_CHUNK, _HEX_DIGITS_PER_CHUNK),
            16,
            10,
        )
        for i in range(4)
    )
    return (
        numbered.withColumn("placed", F.sha2(F.concat_ws(":", "position", "line"), 256))
        .groupBy("file_name")
        .agg(
            F.array(*(F.bit_xor(chunk.cast("long")) for chunk in hash_chunks)).alias(
                "digest"
            )
        )
    )

"""Helpers for replaying recorded feeds as streams."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources import json_files
from tillstream.sources.tables import EVENT_LINES, read_events, read_table
from tillstream.storage.scratch import temporary_folder
from tillstream.streaming.replay import Replay


def stream_recorded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all recorded lines to a landing directory as JSON Lines and stream events from it."""
    landing_dir = str(temporary_folder(spark, "landing"))
    json_files.land_raw_lines(read_table(spark, data_dir, EVENT_LINES), landing_dir)
    return json_files.stream_json_events(spark, landing_dir)


def replay_events(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    """Create a replay of the shop events in daily deliveries, staging only ``columns`` if given."""
    events = read_events(spark, data_dir)
    return Replay.of_rows(events, columns or events.columns)

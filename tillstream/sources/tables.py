"""Input tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.storage.paths import StoragePath

SHOP_EVENTS = "shop_events"
EVENT_LINES = "event_lines"
RATE_TICKS = "rate_ticks"
SEGMENT_RULES = "segment_rules"
ACTIVITY_LOG = "events"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a Parquet table in place. Files present at startup form a single micro-batch."""
    path = f"{data_dir}/{table_name}.parquet"
    reader = spark.readStream.schema(read_table(spark, data_dir, table_name).schema)
    if StoragePath(spark, path).is_file():
        # The file source rejects a single file path but accepts a glob matching only that file.
        return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
    return reader.parquet(path)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed shop events, including their ingestion time."""
    return read_table(spark, data_dir, SHOP_EVENTS)


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed shop events as a stream."""
    return stream_table(spark, data_dir, SHOP_EVENTS)

"""Readers and writers for JSON Lines, the format in which producers deliver events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstream.functions.json_lines import READ_OPTIONS, WRITE_OPTIONS
from tillstream.schema import EVENT_COLUMNS, JSON_SCHEMA, from_json_names, to_json_names

# Maximum rows per file for live feeds and bulk writes. Too many small files slow down reads.
ROWS_PER_FILE = 50
BULK_ROWS_PER_FILE = 1_000_000


def json_event_reader(
    spark: SparkSession, schema: str = JSON_SCHEMA
) -> DataStreamReader:
    """Create a JSON Lines stream reader with an explicit schema and no schema inference."""
    return spark.readStream.format("json").schema(schema).options(**READ_OPTIONS)


def stream_json_events(
    spark: SparkSession,
    input_dir: str,
    *,
    with_landing_time: bool = False,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream events from a directory, reading each new file once.

    Blank lines are skipped, fields of the wrong type become null, and malformed JSON produces an
    all-null event. Files must appear atomically, for example by being moved into the directory.

    :param with_landing_time: add ``landed_at``, the modification time of the source file.
    :param max_files_per_batch: maximum number of files per micro-batch when processing a backlog.
    """
    reader = json_event_reader(spark)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    columns: list[Column | str] = list(EVENT_COLUMNS)
    if with_landing_time:
        columns.append(F.col("_metadata.file_modification_time").alias("landed_at"))
    return from_json_names(reader.load(input_dir)).select(*columns)


def read_json_events(
    spark: SparkSession, input_dir: str, schema: str = JSON_SCHEMA
) -> DataFrame:
    """Batch-read events from a directory using the same parsing rules as the stream."""
    return from_json_names(
        spark.read.schema(schema).options(**READ_OPTIONS).json(input_dir)
    )


def write_json_events(
    events: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Append events to a directory as JSON Lines files that round-trip losslessly.

    Spark stages the files in a hidden directory and moves them into place once complete.
    """
    writer = to_json_names(events).write.options(
        **WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.mode("append").json(output_dir)


def land_raw_lines(lines: DataFrame, output_dir: str) -> None:
    """Append each ``raw_line`` to a directory unchanged, including malformed lines."""
    lines.select("raw_line").write.mode("append").text(output_dir)

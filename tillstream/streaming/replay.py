"""Replay a recorded feed through streaming jobs, one daily delivery at a time.

The results of a watermarked job depend on arrival order. A replay preserves that order, so it can
backfill a new job or show how a configuration change would have affected past results.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, slot_start, utc_date
from tillstream.sources.json_files import stream_json_events
from tillstream.storage.paths import StoragePath
from tillstream.storage.scratch import temporary_folder
from tillstream.streaming.job import JobBuilder, StreamJob, drain_concurrently, running
from tillstream.streaming.sinks import ForeachBatchSink

_DELIVERY_COLUMN = "delivery"

# A feed is staged in at least this many files per core, so that a single day keeps all cores busy,
# unless that would produce very small files.
_FILES_PER_CORE = 8
_MIN_ROWS_PER_FILE = 50_000


class Replay:
    """A feed partitioned into deliveries by UTC arrival date and replayed through ``stream``.

    The feed is staged in one pass without a shuffle. A delivery is a directory with any number of
    files. It is moved to the input directory with a single rename and read as one batch.

    :ivar waiting: the dates of the pending deliveries.
    """

    def __init__(self, folder: StoragePath, read_stream: Callable[[str], DataFrame]):
        self._staged = folder / "staged"
        self._inbox = folder / "inbox"
        self._inbox.make_folder()
        self._today: date | None = None
        partition_names = self._staged.glob(f"{_DELIVERY_COLUMN}=*")
        self.waiting = [
            date.fromisoformat(name.partition("=")[2]) for name in partition_names
        ]
        self.stream = read_stream(f"{self._inbox}/*")

    @classmethod
    def of_rows(
        cls, df: DataFrame, columns: Sequence[str], arrival_column: str = "landed_at"
    ) -> "Replay":
        """Create a replay of the given columns, staged as Parquet."""
        spark = df.sparkSession
        folder = temporary_folder(spark, "replay")
        _build_delivery_writer(df, columns, arrival_column).parquet(
            str(folder / "staged")
        )
        return cls(folder, spark.readStream.schema(df.select(*columns).schema).parquet)

    @classmethod
    def of_json_lines(cls, lines: DataFrame) -> "Replay":
        """Create a replay that stages ``raw_line`` as JSON Lines and streams the parsed events."""
        spark = lines.sparkSession
        folder = temporary_folder(spark, "replay")
        _build_delivery_writer(lines, ["raw_line"], "landed_at").text(
            str(folder / "staged")
        )
        return cls(folder, lambda path: stream_json_events(spark, path))

    def today(self) -> date | None:
        """Return the date of the most recent delivery."""
        return self._today

    def deliver(self) -> None:
        """Move the next pending delivery, if any, to the input directory."""
        if self.waiting:
            self._today = delivery_date = self.waiting.pop(0)
            (self._staged / f"{_DELIVERY_COLUMN}={delivery_date}").move_to(
                self._inbox / str(delivery_date)
            )

    def feed(self, jobs: Sequence[StreamJob], count: int | None = None) -> None:
        """Start the jobs, process ``count`` deliveries sequentially, and stop the jobs."""
        if not self._inbox.renames_atomically():
            # A running job could read a partial delivery, so run the jobs only between deliveries.
            self.feed_in_separate_runs(jobs, count)
            return
        with running(jobs) as queries:
            for _ in self.waiting[:count]:
                self.deliver()
                for query in queries:
                    query.processAllAvailable()

    def feed_in_separate_runs(
        self, jobs: Sequence[StreamJob], count: int | None = None
    ) -> None:
        """Resume the jobs once after each of ``count`` deliveries, as a daily schedule would."""
        for _ in self.waiting[:count]:
            self.deliver()
            drain_concurrently(jobs)

    def kept_waiting(self, job: StreamJob) -> StreamJob:
        """Publish a delivery and wrap the job's handler to publish the next before each batch ends.

        This simulates a backlog until all deliveries are processed. The job lists files only
        between batches, so it sees complete deliveries even on an object store.
        """

        def handle_and_deliver(batch: DataFrame, batch_id: int) -> None:
            job.sink.handle(batch, batch_id)
            self.deliver()

        self.deliver()
        return replace(job, sink=ForeachBatchSink(handle_and_deliver))

    def run(
        self, build_job: JobBuilder, home: str, *, restart: bool = False
    ) -> StreamJob:
        """Build a job on the stream, replay all deliveries through it, and return it.

        With ``restart``, the job is stopped after the first delivery and rebuilt, so it must
        recover all state from its home directory.
        """
        if restart:
            self.feed([build_job(self.stream, home)], count=1)
        job = build_job(self.stream, home)
        self.feed([job])
        return job


def split_into_deliveries(df: DataFrame, time_column: str, count: int) -> DataFrame:
    """Set ``landed_at`` so a replay splits rows into ``count`` equal ranges of ``time_column``."""
    micros = F.unix_micros(time_column)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).fillna(0).first()
    delivery_index = F.floor(
        (micros - min_micros) / (max_micros - min_micros + 1) * count
    )
    return df.withColumn("landed_at", slot_start(delivery_index, DAY))


def _build_delivery_writer(
    df: DataFrame, columns: Sequence[str], arrival_column: str
) -> DataFrameWriter:
    num_files = _FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(_MIN_ROWS_PER_FILE, df.count() // num_files)
    staged = df.select(*columns, utc_date(arrival_column).alias(_DELIVERY_COLUMN))
    return staged.write.partitionBy(_DELIVERY_COLUMN).option(
        "maxRecordsPerFile", rows_per_file
    )

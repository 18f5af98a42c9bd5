"""The streaming job definition and helpers to start, stop and resume jobs.

Each job has a home directory with its checkpoint (``checkpoint/``) and output (``output/``). The
two are linked by batch id, so they must be kept, moved or deleted together. Starting the same job
with the same home directory resumes from the checkpoint.
"""

import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import to_interval_string
from tillstream.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    using_settings,
)
from tillstream.storage.paths import StoragePath
from tillstream.streaming.sinks import Sink

# Emit each final row once (append), changed rows (update), or the full result (complete).
OutputMode = Literal["append", "update", "complete"]

STOP_GRACE = timedelta(seconds=30)
_STOP_POLL_SECONDS = 0.005

# For state that grows with users or events: store it off-heap in RocksDB, checkpoint only each
# batch's changes, and disable row count tracking, which costs a read before every write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Merge sessions within each partition first, so a hot key such as a bot shuffles only a few rows.
SESSION_WINDOW_SETTINGS = {
    **LARGE_STATE_SETTINGS,
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A session lookup scans the tombstones of evicted sessions up to the next open session, until
    # compaction removes them. Spark compacts only when it takes a snapshot.
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
}

# Held while a query starts, so that it never copies another job's temporary settings.
_START_LOCK = threading.Lock()

# On a mounted filesystem, Spark's default checkpoint file manager spawns several processes per
# commit. A plain rename is just as atomic there.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its sink and home directory.

    :param stored: reads the job's persisted output, if it has any.
    :param defaults: SQL settings for this job, applied unless already set on the session.
    """

    rows: DataFrame
    sink: Sink
    home: str
    mode: OutputMode = "append"
    stored: Callable[[], DataFrame] | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Run until stopped, triggering at interval ``every``, or by default as input arrives."""
        return self._start(processingTime=to_interval_string(every or timedelta(0)))

    def catch_up(self) -> StreamingQuery:
        """Start a query that processes all currently available input and then stops."""
        return self._start(availableNow=True)

    def drain(self) -> "StreamJob":
        """Process all currently available input, blocking until done."""
        drain_concurrently([self])
        return self

    def read(self) -> DataFrame:
        """Return the output written so far. Safe to call while the job is running."""
        if self.stored is None:
            raise ValueError("this job hands its batches on and stores nothing")
        return self.stored()

    def with_defaults(self, settings: Mapping[str, str]) -> "StreamJob":
        """Return a copy of this job with additional default settings."""
        return replace(self, defaults={**self.defaults, **settings})

    def sending_to(self, sink: Sink) -> "StreamJob":
        """Return a copy of this job that writes to ``sink`` instead of its stored output."""
        return replace(self, sink=sink, stored=None)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        spark = self.rows.sparkSession
        writer = self.sink.writer(self.rows).outputMode(self.mode).trigger(**trigger)
        defaults = dict(self.defaults)
        if StoragePath(spark, self.home).is_mounted():
            defaults.update(_MOUNTED_CHECKPOINT_SETTINGS)
        with _START_LOCK:
            settings = {
                k: v for k, v in defaults.items() if spark.conf.get(k, None) is None
            }
            settings[SHUFFLE_PARTITIONS] = str(get_shuffle_partitions(spark))
            # A query takes a copy of the session's settings when it starts.
            with using_settings(spark, settings):
                return writer.start(checkpointLocation=checkpoint_path(self.home))


# Builds a job from an input stream and a home directory.
JobBuilder = Callable[[DataFrame, str], StreamJob]


def checkpoint_path(home: str) -> str:
    return f"{home}/checkpoint"


def output_path(home: str) -> str:
    return f"{home}/output"


@contextmanager
def running(
    jobs: Iterable[StreamJob],
    start: Callable[[StreamJob], StreamingQuery] = StreamJob.start,
) -> Iterator[list[StreamingQuery]]:
    """Run jobs concurrently and stop them all when the context exits, even on error."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(start(job))
            stack.callback(queries[-1].stop)
        yield queries


def drain_concurrently(jobs: Iterable[StreamJob]) -> list[StreamingQuery]:
    """Run jobs concurrently until they have processed all currently available input."""
    with running(jobs, StreamJob.catch_up) as queries:
        for query in queries:
            query.awaitTermination()
    return queries


def stop_between_batches(
    queries: Sequence[StreamingQuery], grace_period: timedelta = STOP_GRACE
) -> None:
    """Gracefully stop each query as soon as its current batch completes.

    A batch that exceeds ``grace_period`` is interrupted and reprocessed when its job resumes.
    """
    deadline = time.monotonic() + grace_period.total_seconds()

    def stop_gracefully(query: StreamingQuery) -> None:
        initial_timestamp = _last_progress_timestamp(query)
        while (
            time.monotonic() < deadline
            and query.status["isTriggerActive"]
            and _last_progress_timestamp(query) == initial_timestamp
        ):
            time.sleep(_STOP_POLL_SECONDS)
        query.stop()

    # Use one thread per query: waiting on another query could miss the short gap between batches.
    with ThreadPoolExecutor(max(1, len(queries))) as pool:
        list(pool.map(stop_gracefully, queries))


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return None if progress is None else progress.timestamp


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Wait concurrently for all queries to process their available input."""
    with ThreadPoolExecutor(max(1, len(queries))) as pool:
        list(pool.map(StreamingQuery.processAllAvailable, queries))


def input_rows(query: StreamingQuery) -> int:
    """Return the input row count of a short run. Spark retains only about 100 progress updates."""
    return sum(progress.numInputRows for progress in query.recentProgress)

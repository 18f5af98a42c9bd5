"""Output sinks for streaming jobs. Each job has exactly one sink."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillstream.functions.json_lines import WRITE_OPTIONS
from tillstream.schema import to_json_names
from tillstream.session import ADAPTIVE_EXECUTION, using_settings
from tillstream.sources.json_files import ROWS_PER_FILE
from tillstream.storage.scratch import cached

BatchHandler = Callable[[DataFrame, int], None]

# Let adaptive query execution size a handler's shuffles per batch, including in cached plans.
_ADAPTIVE_SETTINGS = {
    ADAPTIVE_EXECUTION: "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Prevents concurrent jobs from interleaving their console output.
_PRINT_LOCK = threading.Lock()


class Sink(ABC):
    """A destination for the rows of a stream."""

    @abstractmethod
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that writes ``df`` to this sink."""


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Print the id, row count and first rows of each batch.

    Spark's built-in ``console`` format collects the whole batch to the driver before printing. This
    sink fetches only the rows that it shows.
    """

    title: str = "Batch"
    num_rows: int = 20
    truncate: bool = True

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.show)

    def show(self, batch: DataFrame, batch_id: int) -> int:
        """Print a batch and return its row count."""
        # count() evaluates every partition. show() alone stops early and leaves state uncommitted.
        with cached(batch):
            row_count = batch.count()
            with _PRINT_LOCK:
                print(f"{self.title} {batch_id}: {row_count} rows")
                batch.show(self.num_rows, self.truncate)
        return row_count


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print the batch id and up to 20 untruncated rows. This is the default batch handler."""
    ConsoleSink(truncate=False).show(batch, batch_id)


@dataclass(frozen=True)
class ForeachBatchSink(Sink):
    """Call a handler with each batch and its id. After a failure, the same batch is retried."""

    handle: BatchHandler = print_batch

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._handle_adaptively)

    def _handle_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive execution for stateful queries. The batch is already planned at
        # this point, so it is safe to re-enable for the handler's own joins and writes.
        with using_settings(batch.sparkSession, _ADAPTIVE_SETTINGS):
            self.handle(batch, batch_id)


@dataclass(frozen=True)
class ParquetSink(Sink):
    """Append to a Parquet table exactly once. Spark's metadata log hides uncommitted batches."""

    path: str

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class JsonSink(Sink):
    """Append events as JSON Lines that file source jobs can read while this sink is writing.

    Spark readers use the directory's metadata log, so they never see an uncommitted file. They also
    ignore files from any other writer, so give this sink a dedicated directory.
    """

    path: str
    rows_per_file: int = ROWS_PER_FILE

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = to_json_names(df).writeStream.format("json")
        return writer.options(
            **WRITE_OPTIONS, path=self.path, maxRecordsPerFile=self.rows_per_file
        )

"""A Parquet log of micro-batches, partitioned by batch ID."""

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from tillstream.storage.parquet import strip_watermark_metadata, read_folders
from tillstream.storage.paths import OwnedPath, StoragePath

BatchMetadata = dict[str, Any]

_MARKER = "_complete.json"


class BatchLog:
    """A table with one directory per batch: ``batch_id=7/attempt=0000_<random>/``.

    Spark replays a batch after a failure. The new attempt supersedes the old one only when it
    commits, so readers see each batch exactly once and never see a partial write.

    :param partition_by: an additional partition column within each batch.
    :param keep_last: retention for snapshot logs. A batch written by this instance is deleted
        once this many newer batches exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        keep_last: int | None = None,
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._schema = strip_watermark_metadata(schema).add("batch_id", LongType())
        self._partition_by = partition_by
        self._keep_last = keep_last
        self._written: dict[int, list[OwnedPath]] = {}

    def write(
        self,
        batch_df: DataFrame,
        batch_id: int,
        notes: Callable[[], BatchMetadata] = dict,
    ) -> None:
        """Write a batch, then call ``notes`` and commit the returned metadata with the rows."""
        batch_dir = self._root / f"batch_id={batch_id}"
        attempt_dir = batch_dir.claim(
            f"attempt={len(batch_dir.glob('attempt=*')):04d}_"
        )
        batch_df.write.parquet(str(attempt_dir), partitionBy=self._partition_by)
        attempt_dir.publish_json(_MARKER, notes())
        if self._keep_last is not None:
            self._written.setdefault(batch_id, []).append(attempt_dir)
            for expired_dir in self._written.pop(batch_id - self._keep_last, []):
                expired_dir.remove()

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        folders = self._complete_attempts(batch_ids).values()
        return read_folders(self._spark, self._root, folders, self._schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch. The result is empty if the batch was never committed."""
        return self.read([batch_id]).drop("batch_id")

    def read_last(self) -> DataFrame:
        """Read the latest committed batch. The result is empty if there is none."""
        return self.read_batch(self.last_id())

    def last_id(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        batch_ids = (
            int(name.partition("=")[2]) for name in self._root.glob("batch_id=*")
        )
        return next(filter(self.holds, sorted(batch_ids, reverse=True)), -1)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._complete_attempts([batch_id]))

    def notes(self, batch_id: int | None = None) -> BatchMetadata:
        """Return the metadata of a batch (the latest by default), or ``{}`` if not committed."""
        attempts = self._complete_attempts(
            [self.last_id() if batch_id is None else batch_id]
        )
        return (
            (self._root / attempts[max(attempts)] / _MARKER).read_json()
            if attempts
            else {}
        )

    def _complete_attempts(self, batch_ids: Collection[int] | None) -> dict[int, str]:
        """Map each batch ID (all if ``None``) to the directory of its latest committed attempt."""
        latest_attempts = {}
        for id_pattern in ["*"] if batch_ids is None else batch_ids:
            for marker in self._root.glob(f"batch_id={id_pattern}/attempt=*/{_MARKER}"):
                batch_dir, attempt_dir, _ = marker.split("/")
                latest_attempts[int(batch_dir.removeprefix("batch_id="))] = (
                    f"{batch_dir}/{attempt_dir}"
                )
        return latest_attempts

"""A partitioned Parquet table with exactly-once batch merges.

Plain Parquet has no MERGE, and overwriting a partition that the write also reads from loses data
if the job fails midway. Changes are therefore copy-on-write: each one rewrites the affected
directories to a new location, then commits a manifest listing all active directories and the last
applied batch. The directory layout is

    change=<id>/<partition>=<value>/before=<position>/

where ``before`` is an exclusive upper bound on the rows' position (epoch microseconds). A later
change that starts at or after this bound can skip the directory, so the cost of a batch does not
grow over the course of the day.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.times import HOUR
from tillstream.storage.layouts import Layout
from tillstream.storage.parquet import strip_watermark_metadata, read_folders
from tillstream.storage.paths import OwnedPath, StoragePath
from tillstream.storage.scratch import cached

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Aggregates to one row per key. Must accept its own output as input.
AggregateFunction = Callable[[DataFrame], DataFrame]

# Sized for a table of about 1 GB. A batch rewrites every bucket it touches.
BUCKETS = 8

SMALL_FOLDER_BYTES = 128 * 2**20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_END_OF_TIME = 2**63 - 1
_FOLDERS = "*=*/before=*"


@dataclass(frozen=True)
class _Manifest:
    buckets: int
    version: int = 0
    last_batch_id: int = -1
    folders: list[str] = field(default_factory=list)
    other_feeds: dict[str, int] = field(default_factory=dict)

    def last_batch(self, feed: str | None) -> int:
        return self.other_feeds.get(feed, -1) if feed else self.last_batch_id

    def after(self, batch_id: int | None, feed: str | None) -> "_Manifest":
        if batch_id is None:
            return self
        if feed:
            return replace(self, other_feeds={**self.other_feeds, feed: batch_id})
        return replace(self, last_batch_id=batch_id)


def upsert_by_key(*keys: str, deletes: Column | None = None) -> MergeFunction:
    """Build an upsert that replaces existing rows by key, using null-safe equality.

    :param deletes: a predicate matching the change rows that delete their key.
    """

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = [existing_df[key].eqNullSafe(changes_df[key]) for key in keys]
        upserts_df = (
            changes_df
            if deletes is None
            else changes_df.filter(~deletes).select(*existing_df.columns)
        )
        return existing_df.join(changes_df, join_condition, "left_anti").unionByName(
            upserts_df
        )

    return upsert


def upsert_with_aggregation(aggregate_fn: AggregateFunction) -> MergeFunction:
    """Build an upsert for aggregate tables that re-aggregates existing and new rows together."""
    return lambda existing_df, changes_df: aggregate_fn(
        existing_df.unionByName(changes_df)
    )


class MergeTable:
    """A table that supports a single writer and concurrent readers.

    Writes with a ``batch_id`` are idempotent: a batch that was already applied is skipped.

    :param buckets: the number of hash buckets, roughly one per 128 MB of expected table size.
        It cannot be changed after the first commit.
    :param small_bytes: directories below this size are compacted whenever their partition changes.
    :param retention: how long superseded directories stay available to readers. After that they
        are deleted, but only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout,
        buckets: int = BUCKETS,
        small_bytes: int = SMALL_FOLDER_BYTES,
        retention: timedelta = HOUR,
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._manifests = self._root / "_manifests"
        self._schema = strip_watermark_metadata(schema)
        self._layout = layout
        self._small_bytes = small_bytes
        self._retention = retention
        self._known = _Manifest(buckets)
        self._written: dict[str, OwnedPath] = {}
        self._replaced: list[tuple[float, OwnedPath]] = []

    def read(self) -> DataFrame:
        """Read the current table snapshot."""
        return read_folders(
            self._spark, self._root, self._current().folders, self._schema
        )

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions (dates or buckets) listed in the single-column ``partitions_df``."""
        names_df = partitions_df.toDF("partition").distinct().select(_partition_name())
        partition_names = {name for (name,) in names_df.collect()}
        folders = [
            folder
            for folder in self._current().folders
            if _parse_partition(folder) in partition_names
        ]
        return read_folders(self._spark, self._root, folders, self._schema)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` fall into, limited to their time range on each date."""
        bounds_by_partition = self._extents(rows, self._current())
        folders = [
            folder
            for folder in self._current().folders
            if (bounds := bounds_by_partition.get(_parse_partition(folder)))
            and _parse_end_time(folder) > bounds[0]
        ]
        predicates = [
            self._layout.between(*bounds)
            for bounds in set(bounds_by_partition.values())
        ]
        return read_folders(self._spark, self._root, folders, self._schema).filter(
            _any_of(predicates)
        )

    def read_since(self, day: date) -> DataFrame:
        """Read the partitions dated on or after ``day``, plus the null partition."""
        folders = [
            f for f in self._current().folders if _parse_partition(f) >= day.isoformat()
        ]
        return read_folders(self._spark, self._root, folders, self._schema)

    def last_batch(self, feed: str | None = None) -> int:
        """Return the ID of the last batch that changed the table, or -1 if there is none."""
        return self._current().last_batch(feed)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None = None,
        feed: str | None = None,
    ) -> None:
        """Replace the potentially affected rows with ``merge_fn(existing_df, changes_df)``.

        :param feed: the name of a secondary source whose batch IDs are tracked separately from
            the job's own.
        """

        def select_overlapping_or_small(
            folders: list[str], min_position: int
        ) -> list[str]:
            return [
                f
                for f in folders
                if _parse_end_time(f) > min_position or self._is_small(f)
            ]

        self._apply(changes_df, merge_fn, select_overlapping_or_small, batch_id, feed)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, compacting only small files so late data never forces a full-day rewrite."""

        def select_small(folders: list[str], min_position: int) -> list[str]:
            return [folder for folder in folders if self._is_small(folder)]

        self._apply(rows, DataFrame.unionByName, select_small, batch_id)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        manifest = self._current()
        new_folders = self._write(rows, manifest)
        partitions = set(map(_parse_partition, new_folders))
        self._publish(
            manifest,
            {f for f in manifest.folders if _parse_partition(f) in partitions},
            new_folders,
        )

    def purge(self) -> list[str]:
        """Immediately delete unreferenced data written by this instance, including failed writes.

        Returns the unreferenced directories left by other processes, for their owner to clean up.
        """
        active_folders = set(self._current().folders)
        uncommitted_paths = [
            self._written.pop(folder)
            for folder in self._written.keys() - active_folders
        ]
        for path in [*uncommitted_paths, *(path for _, path in self._replaced)]:
            path.remove()
        self._replaced.clear()
        all_folders = self._root.glob(f"change=*/{_FOLDERS}") + self._root.glob(
            "change=*/_temporary"
        )
        return [
            str(self._root / folder)
            for folder in all_folders
            if folder not in active_folders
        ]

    def _apply(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        select_folders: Callable[[list[str], int], list[str]],
        batch_id: int | None,
        feed: str | None = None,
    ) -> None:
        """Merge ``changes_df`` into the affected partitions and commit the result.

        ``select_folders`` receives a partition's directories, oldest first, and the minimum changed
        position in that partition. It returns the directories to rewrite.
        """
        manifest = self._current()

        def read_and_merge(folders: Collection[str]) -> DataFrame:
            existing_df = read_folders(
                changes_df.sparkSession, self._root, folders, self._schema
            )
            return merge_fn(existing_df, changes_df)

        if manifest.version == 0:
            self._publish(
                manifest.after(batch_id, feed),
                set(),
                self._write(read_and_merge([]), manifest),
            )
            return
        with cached(changes_df):
            # This also fully consumes a replayed batch, which a stateful query needs to commit.
            min_positions = {
                name: start
                for name, (start, _) in self._extents(changes_df, manifest).items()
            }
            if not min_positions or (
                batch_id is not None and batch_id <= manifest.last_batch(feed)
            ):
                return
            partition_folders = defaultdict(list)
            for folder in manifest.folders:
                partition_folders[_parse_partition(folder)].append(folder)
            old_folders = {
                f
                for name in min_positions
                for f in select_folders(partition_folders[name], min_positions[name])
            }
            new_folders = self._write(
                read_and_merge(old_folders), manifest, max(min_positions.values())
            )
            self._publish(manifest.after(batch_id, feed), old_folders, new_folders)

    def _is_small(self, folder: str) -> bool:
        return (self._root / folder).size() < self._small_bytes

    def _extents(
        self, rows: DataFrame, manifest: _Manifest
    ) -> dict[str, tuple[int, int]]:
        """Return the minimum and maximum position of ``rows`` in each partition."""
        partition = self._layout.partition(manifest.buckets).alias("partition")
        position = F.coalesce(self._layout.position(), F.lit(0))
        bounds_df = rows.groupBy(partition).agg(
            F.array(F.min(position), F.max(position)).alias("span")
        )
        bounds_rows = bounds_df.select(_partition_name(), "span").collect()
        return {name: tuple(bounds) for name, bounds in bounds_rows}

    def _write(
        self, rows: DataFrame, manifest: _Manifest, split_position: int = _END_OF_TIME
    ) -> list[str]:
        """Write rows to new directories, split at ``split_position``, and return relative paths."""
        layout = self._layout
        change_dir = self._root.claim(f"change={manifest.version + 1}_")
        partition_cols = {
            layout.column: layout.partition(manifest.buckets),
            "before": F.when(
                layout.position() < split_position, F.lit(split_position)
            ).otherwise(_END_OF_TIME),
        }
        output_df = rows.select(*self._schema.names).withColumns(partition_cols)
        self._written[change_dir.name] = change_dir
        # Rebalance so large partitions are spread across tasks and small ones get a single file.
        output_df.hint("rebalance", layout.column).write.partitionBy(
            *partition_cols
        ).parquet(str(change_dir))
        new_folders = {
            f"{change_dir.name}/{subdir}": change_dir / subdir
            for subdir in change_dir.glob(_FOLDERS)
        }
        self._written.update(new_folders)
        del self._written[change_dir.name]
        return list(new_folders)

    def _publish(
        self, manifest: _Manifest, old_folders: set[str], new_folders: list[str]
    ) -> None:
        """Commit a new manifest. With atomic renames, fails if another writer committed first."""
        if not new_folders and not old_folders:
            return
        folders = [
            folder for folder in manifest.folders if folder not in old_folders
        ] + new_folders
        new_manifest = replace(manifest, version=manifest.version + 1, folders=folders)
        self._manifests.publish_json(
            _manifest_name(new_manifest.version), asdict(new_manifest)
        )
        self._known = new_manifest
        self._retire(old_folders)

    def _retire(self, folders: Iterable[str]) -> None:
        now = time.monotonic()
        self._replaced += [
            (now, self._written.pop(f)) for f in folders if f in self._written
        ]
        while (
            self._replaced
            and now - self._replaced[0][0] >= self._retention.total_seconds()
        ):
            self._replaced.pop(0)[1].remove()

    def _current(self) -> _Manifest:
        """Find the latest manifest by exponential search, as listing cost grows with each batch."""
        version, step = self._known.version, 1
        while step:
            if (self._manifests / _manifest_name(version + step)).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._known.version:
            self._known = _Manifest(
                **(self._manifests / _manifest_name(version)).read_json()
            )
        return self._known


def _any_of(predicates: list[Column]) -> Column:
    """OR predicates as a balanced tree, which stays shallow even when a batch spans many dates."""
    if mid := len(predicates) // 2:
        return _any_of(predicates[:mid]) | _any_of(predicates[mid:])
    return predicates[0] if predicates else F.lit(False)


def _manifest_name(version: int) -> str:
    return f"version-{version:012d}.json"


def _partition_name() -> Column:
    """Format the ``partition`` column as it appears in directory names."""
    return F.coalesce(F.col("partition").cast("string"), F.lit(_NULL_PARTITION))


def _parse_partition(folder: str) -> str:
    return unquote(folder.split("/")[1].partition("=")[2])


def _parse_end_time(folder: str) -> int:
    return int(folder.rpartition("=")[2])

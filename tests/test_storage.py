"""Stored tables remain consistent under retries, crashes and concurrent writes."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, rows
from tillstream.storage import scratch
from tillstream.storage.batch_log import BatchLog
from tillstream.storage.layouts import ByDate, ByKeyHash
from tillstream.storage.merge_table import (
    MergeTable,
    upsert_with_aggregation,
    upsert_by_key,
)
from tillstream.storage.paths import StoragePath

SCHEMA = "key string, time timestamp, n bigint"


def add_up(counts):
    return counts.groupBy("key", "time").agg(F.sum("n").alias("n"))


SUM_MERGE = upsert_with_aggregation(add_up)
UPSERT_MERGE = upsert_by_key("key", "time")


@pytest.fixture
def make(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


def inject_write_failure(df):
    return df.withColumn("n", F.raise_error("disk full").cast("long"))


def test_retried_batch_overwrites_first_attempt(spark, make, home):
    log = BatchLog(spark, home, make().schema)
    log.write(make(("a", None, 1)), 0)
    log.write(make(("b", None, 1)), 1, notes=lambda: {"attempt": 1})
    log.write(make(("b", None, 2)), 1, notes=lambda: {"attempt": 2})
    assert_rows_equal(log.read(), [("a", None, 1, 0), ("b", None, 2, 1)])
    assert rows(log.read_last()) == [("b", None, 2)]
    assert log.notes() == {"attempt": 2}


def test_uncommitted_write_is_not_visible(spark, make, home):
    log = BatchLog(spark, home, make().schema)
    log.write(make(("a", None, 1)), 0)
    for batch_id in (0, 1):
        with pytest.raises(ZeroDivisionError):
            log.write(
                make(("written but not committed", None, 9)),
                batch_id,
                notes=lambda: 1 / 0,
            )
    assert rows(log.read()) == [("a", None, 1, 0)]
    assert not log.holds(1)


def test_log_retention_deletes_only_batches_written_by_same_instance(spark, make, home):
    BatchLog(spark, home, make().schema).write(make(("earlier run", None, 0)), 0)
    log = BatchLog(spark, home, make().schema, keep_last=2)
    for batch_id in (1, 2, 3):
        log.write(make(("this run", None, batch_id)), batch_id)
    assert [log.holds(batch_id) for batch_id in range(4)] == [True, False, True, True]


@pytest.mark.parametrize("layout", [ByDate("time"), ByKeyHash("key")])
def test_merge_is_idempotent_across_table_instances(spark, make, home, layout):
    noon = at("12:00")
    batches = [
        make(("a", noon, 1), (None, noon, 1)),
        make(("a", noon, 10), ("b", noon, 10)),
    ]
    for num_buckets, batch_id in enumerate([0, 0, 1, 1, 0], start=3):
        table = MergeTable(spark, home, make().schema, layout, num_buckets)
        table.merge(batches[batch_id], SUM_MERGE, batch_id)
    assert_rows_equal(table.read(), [("a", noon, 11), ("b", noon, 10), (None, noon, 1)])


def test_upsert_matches_null_keys_and_preserves_other_date_partitions(
    spark, make, home
):
    table = MergeTable(spark, home, make().schema, ByDate("time"))
    table.merge(
        make((None, at("12:00"), 1), (None, at("12:00", 1), 1)), UPSERT_MERGE, 0
    )
    first_day_files = {
        path for path in table.read().inputFiles() if "2025-03-29" in path
    }
    table.merge(make((None, at("12:00", 1), 2)), UPSERT_MERGE, 1)
    assert_rows_equal(table.read(), [(None, at("12:00"), 1), (None, at("12:00", 1), 2)])
    assert first_day_files and first_day_files < set(table.read().inputFiles())


def test_older_rows_in_date_partition_are_rewritten_only_when_affected(
    spark, make, home
):
    table = MergeTable(spark, home, make().schema, ByDate("time"), small_bytes=0)
    table.merge(make(("a", at("10:00"), 1), ("a", at("11:00"), 1)), SUM_MERGE, 0)
    table.merge(make(("a", at("11:00"), 1)), SUM_MERGE, 1)
    files_before = set(table.read().inputFiles())
    table.merge(make(("a", at("11:00"), 1)), SUM_MERGE, 2)
    assert len(files_before & set(table.read().inputFiles())) == 1
    table.merge(make(("a", at("10:00"), 1)), SUM_MERGE, 3)
    assert_rows_equal(table.read(), [("a", at("10:00"), 2), ("a", at("11:00"), 3)])


@pytest.mark.parametrize("small_bytes, files", [(2**20, 1), (0, 3)])
def test_append_compacts_only_small_files(spark, make, home, small_bytes, files):
    table = MergeTable(
        spark, home, make().schema, ByDate("time"), small_bytes=small_bytes
    )
    for batch_id in (0, 1, 2, 2):
        table.append(make(("a", at("12:00"), 1)), batch_id)
    assert table.read().count() == 3
    assert len(table.read().inputFiles()) == files


def test_small_batch_rewrites_only_affected_bucket_and_keeps_keys_unique(
    spark, make, home, monkeypatch
):
    monkeypatch.setattr(
        StoragePath, "size", lambda path: pytest.fail("a folder was sized")
    )
    table = MergeTable(
        spark, home, make().schema, ByKeyHash("key"), buckets=5, small_bytes=0
    )
    table.merge(make(*((f"key {n}", None, n) for n in range(5000))), SUM_MERGE, 0)
    files_before = set(table.read().inputFiles())
    for batch_id in (1, 2, 3, 4, 5, 5):
        table.merge(make(("key 7", None, 1)), SUM_MERGE, batch_id)
    files_after = set(table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        5,
        5,
        4,
    )
    stored_df = spark.read.parquet(*files_after)
    assert stored_df.count() == 5000 and rows(stored_df.filter("key = 'key 7'")) == [
        ("key 7", None, 12)
    ]


def test_merge_can_delete_last_row(spark, make, home):
    table = MergeTable(spark, home, make().schema, ByKeyHash("key"))
    for batch_id, n in enumerate([1, -1]):
        table.merge(
            make(("a", None, n)), upsert_by_key("key", deletes=F.col("n") < 0), batch_id
        )
    table.merge(make(("a", None, 1)), UPSERT_MERGE, 0)
    assert rows(table.read()) == []


def test_failed_merge_leaves_table_unchanged(spark, make, home):
    table = MergeTable(spark, home, make().schema, ByKeyHash("key"))
    table.merge(make(("a", None, 1)), SUM_MERGE, 0)
    with pytest.raises(PySparkException, match="disk full"):
        table.merge(
            make(("a", None, 1)),
            lambda target_df, changes_df: inject_write_failure(target_df),
            1,
        )
    assert rows(table.read()) == [("a", None, 1)]
    table.merge(make(("a", None, 1)), SUM_MERGE, 1)
    assert rows(table.read()) == [("a", None, 2)]


def test_merge_fails_on_concurrent_commit_conflict(spark, make, home):
    writer, other_writer = (
        MergeTable(spark, home, make().schema, ByKeyHash("key")) for _ in range(2)
    )

    def merge_with_concurrent_commit(target_df, changes_df):
        other_writer.merge(make(("a", None, 5)), SUM_MERGE)
        return SUM_MERGE(target_df, changes_df)

    with pytest.raises(FileExistsError):
        writer.merge(make(("a", None, 1)), merge_with_concurrent_commit)
    assert rows(writer.read()) == [("a", None, 5)]


def test_table_retention_deletes_only_stale_directories_written_by_same_instance(
    spark, make, home
):
    MergeTable(spark, home, make().schema, ByKeyHash("key")).merge(
        make(("a", None, 1)), SUM_MERGE
    )
    table = MergeTable(
        spark, home, make().schema, ByKeyHash("key"), retention=timedelta(0)
    )
    for _ in range(3):
        table.merge(make(("a", None, 1)), SUM_MERGE)
    change_dirs = sorted(
        path.relative_to(home).parts[0][:8] for path in Path(home).rglob("*.parquet")
    )
    assert change_dirs == ["change=1", "change=4"]


def test_materialize_writes_to_shared_directory(spark):
    root = str(scratch.shared_root(spark)).removeprefix("file:")
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(root in path for path in materialized_df.inputFiles())


def test_shared_root_raises_on_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.a.setting.that.is.unset")
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        scratch.shared_root(spark)

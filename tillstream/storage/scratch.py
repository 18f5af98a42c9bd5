"""Intermediate results and working directories under ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local
from tillstream.storage.parquet import store
from tillstream.storage.paths import OwnedPath, StoragePath

CHECKPOINT_DIR = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> StoragePath:
    """Return the directory that is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir)


def create_job_dir(spark: SparkSession, job: str) -> str:
    """Allocate a persistent directory for one job run's checkpoint, tables and models."""
    job_dir = str(shared_root(spark).claim(f"{job}-"))
    logger.info("%s keeps its output in %s", job, job_dir)
    return job_dir


def temporary_folder(spark: SparkSession, purpose: str) -> OwnedPath:
    """Create a temporary directory that is deleted when the application exits."""
    temp_dir = shared_root(spark).claim(f"{purpose}-")
    temp_dir.make_folder()
    temp_dir.remove_at_exit()
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so later joins broadcast the result only if it is under the threshold.
    """
    return store(rows, str(temporary_folder(rows.sparkSession, "step") / "rows"))


class IterationMaterializer:
    """Materializes the result of each loop iteration and retains only the latest two."""

    def __init__(self, spark: SparkSession):
        self._folder = temporary_folder(spark, "loop")
        self._kept: list[OwnedPath] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, which may depend on the previous one."""
        self._kept.append(self._folder.claim("state-"))
        materialized_df = store(rows, str(self._kept[-1]))
        if len(self._kept) > 2:
            self._kept.pop(0).remove()
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""Paths on Spark's configured Hadoop file system (HDFS, object storage or local disk)."""

import json
import uuid
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path with the file system operations that jobs need beyond DataFrame I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return type(self)(self._spark, f"{self._text.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on the local file system, including network mounts."""
        return self._fs.getUri().getScheme() == "file"

    def renames_atomically(self) -> bool:
        """Return whether directory renames are atomic. Object stores move one file at a time."""
        return self._fs.getUri().getScheme() in ("file", "hdfs", "viewfs")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return sorted paths matching a Hadoop glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._path) or []
        relative_parts = (
            status.getPath().toString().split("/")[-depth:] for status in matches
        )
        return sorted("/".join(parts) for parts in relative_parts)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "StoragePath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write a small JSON file to this directory."""
        temp_path = self.claim("_draft-")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_path.move_to(self / name)

    def claim(self, prefix: str) -> "OwnedPath":
        """Return a uniquely named child path owned by this process."""
        return OwnedPath(self._spark, str(self / f"{prefix}{uuid.uuid4().hex[:12]}"))


class OwnedPath(StoragePath):
    """A path returned by :meth:`claim`, or a descendant of one. Only these can be deleted."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path when the Spark application exits. The path must already exist."""
        self._fs.deleteOnExit(self._path)

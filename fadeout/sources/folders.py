"""Utilities for small files and directories on local disk, HDFS or an object store."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)(\.ready)?")


class SharedPath:
    """A Hadoop file system path with a minimal ``pathlib``-style API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size of this file or directory in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def mkdir(self) -> None:
        self._files.mkdirs(self._path)

    def rename(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def copy(self, target: "SharedPath") -> None:
        """Copy this file or directory to the new path ``target``, on any file system."""
        file_util = self._spark._jvm.org.apache.hadoop.fs.FileUtil
        conf = self._spark._jsc.hadoopConfiguration()
        if not file_util.copy(
            self._files, self._path, target._files, target._path, False, conf
        ):
            raise OSError(f"Could not copy {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        temp_path = SharedPath(self._spark, f"{self}.draft")
        stream = self._files.create(temp_path._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.rename(self)

    def remove(self) -> None:
        """Delete the directory recursively. Only use on a directory the caller has just written."""
        self._files.delete(self._path, True)


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered version directories under ``folder``; the highest committed version is current.

    Tables and models are replaced by writing a new version, so a failed write does not affect
    readers. Cleaning up old versions is left to the caller.
    """

    spark: SparkSession
    folder: str

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        committed = [version for version, is_marker in self._listed() if is_marker]
        return self._path(max(committed)) if committed else None

    def retired(self) -> list[str]:
        """Return the paths of all versions older than the current one, committed or not."""
        entries = self._listed()
        current = max(
            (version for version, is_marker in entries if is_marker), default=0
        )
        superseded = [
            version
            for version, is_marker in entries
            if not is_marker and version < current
        ]
        return [self._path(version) for version in sorted(superseded)]

    def next(self) -> str:
        """Return the next unused version path. Write to it, then commit it with ``finish``."""
        return self._path(
            max((version for version, _ in self._listed()), default=0) + 1
        )

    def finish(self, version_path: str, metadata: str = "") -> None:
        """Commit ``version_path``, making it the current version."""
        SharedPath(self.spark, f"{version_path}.ready").write_text(metadata)

    def note(self, version_path: str) -> str:
        """Return the metadata stored in the commit marker of ``version_path``."""
        return SharedPath(self.spark, f"{version_path}.ready").read_text()

    def _listed(self) -> list[tuple[int, bool]]:
        """Return ``(version, is_marker)`` for each version directory and commit marker."""
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, SharedPath(self.spark, self.folder).names()
        )
        return [(int(match[1]), bool(match[2])) for match in matches if match]

    def _path(self, version: int) -> str:
        return f"{SharedPath(self.spark, self.folder)}/v{version:06d}"

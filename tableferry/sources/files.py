"""Folder listings and small control file I/O, using the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def folder_name(name: str) -> str:
    """Encode a table or schema name as a single path segment, preventing hidden names and path traversal."""
    return (
        re.sub(r"^_|[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", name) or "-"
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path_class(self.path).getFileSystem(hadoop_conf)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        entries = self._file_system.listStatus(self._path_class(self.path))
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName())[0] not in "._"
        )

    def exists(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._file_system.exists(self._child(name))

    def is_folder(self, name: str) -> bool:
        """Return whether the named entry is a folder."""
        return self._file_system.isDirectory(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        matches = self._file_system.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return 0 if matches is None else len(matches)

    def size(self, name: str) -> int:
        """Return the size of a file, or the recursive size of a folder, in bytes."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")

"""Small-file I/O and listing helpers for any Hadoop-compatible file system. Files are never overwritten."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.path = path.rstrip("/")
        self._system = self._child("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the path, or its child ``name`` if given, exists."""
        return self._system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match ``pattern`` inside the folder."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = (
            self._system.globStatus(self._path_class(f"{escaped_path}/{pattern}")) or []
        )
        return [status.getPath().toString() for status in matches]

    def size(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._child(name)).getLength()
            if self.exists(name)
            else 0
        )

    def create(self, name: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._system.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, name: str, target: str) -> None:
        """Move a subfolder to ``target``, which must be a new path on the same file system."""
        destination = self._path_class(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._child(name), destination
        ):
            raise OSError(f"Cannot move {self.path}/{name} to {target}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a staging subfolder, and delete the subfolder on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._child(name), True)

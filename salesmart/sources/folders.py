"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Maps the URI of each folder this application replaced to the entries it last wrote there.
_written: dict[str, list[str]] = {}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any Hadoop-compatible file system, identified by a plain path or a URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._make_path(self.path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._location.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that have no default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """List entry names non-recursively. Return an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def read_text(self, name: str) -> str:
        """Read a small metadata file as a string."""
        stream = self._files.open(self._make_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._make_path(self._location, name)
        temp_path = self._make_path(self._location, f"{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def replacing(self, name: str) -> Iterator[Folder]:
        """Yield a staging folder that replaces the subfolder ``name`` on success.

        If the block fails, the old content is left intact. Otherwise it is deleted only if this
        application wrote it. Anything else is renamed to ``_superseded-<id>``, which Spark and
        Hadoop readers skip, because the library never deletes data from other runs or tools.
        """
        write_id = uuid4().hex
        current, staging, backup = (
            Folder(self._spark, f"{self.path}/{entry}")
            for entry in (name, f"_staged-{write_id}", f"_superseded-{write_id}")
        )
        try:
            yield staging
        except BaseException:
            self._files.delete(staging._location, True)
            raise
        written_by_this_app = _written.get(current.uri) == sorted(current.names())
        if current.exists():
            current._move_to(backup)
        staging._move_to(current)
        _written[current.uri] = sorted(current.names())
        if written_by_this_app:
            self._files.delete(backup._location, True)

    def _move_to(self, target: Folder) -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

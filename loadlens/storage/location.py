"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory, accessed through Hadoop with the session's configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handles(self) -> tuple[JavaObject, JavaObject]:
        """The Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every node."""
        fs, path = self._handles
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._handles
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._handles
        return fs.isDirectory(path)

    def parent(self) -> HadoopPath:
        fs, path = self._handles
        return HadoopPath(self.spark, fs.makeQualified(path).getParent().toString())

    def files(self) -> Iterator[tuple[str, int]]:
        """Lazily yield the name and size of this file, or of each file in this directory (non-recursive)."""
        fs, path = self._handles
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield status.getPath().getName(), status.getLen()

    def largest_size(self, glob: str) -> int:
        return max((status.getLen() for status in self._entries(glob)), default=0)

    def names(self, glob: str) -> list[str]:
        """Return the names of the directory entries matching ``glob``, in ascending order."""
        return [status.getPath().getName() for status in self._entries(glob)]

    def last_name(self, glob: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        statuses = self._entries(glob)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def _entries(self, glob: str) -> Sequence[JavaObject]:
        escaped_path = HadoopPath(
            self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        )
        fs, pattern = (escaped_path / glob)._handles
        return fs.globStatus(pattern) or []

    def read_text(self) -> str:
        fs, path = self._handles
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _draft(self, chunks: Iterable[str]) -> HadoopPath:
        """Write a temporary sibling file. Skip the checksum file, which a manual edit would invalidate."""
        temp_file = self.parent() / f"_{uuid4().hex}.draft"
        fs, path = temp_file._handles
        raw_fs = fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
        with closing(raw_fs.create(path, False)) as stream:
            for batch in batched(chunks, 10_000):
                stream.write("".join(batch).encode())
        return temp_file

    def create_text(self, text: str) -> OwnedPath:
        """Atomically create a new text file."""
        self._draft([text]).move_to(self)
        return OwnedPath(self.spark, self.path)

    def replace_text(self, chunks: Iterable[str]) -> None:
        """Overwrite this file. Readers see the old contents until the write completes."""
        temp_file = self._draft(chunks)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        if not self.exists():
            temp_file.move_to(self)
            return
        fs, path = self._handles
        rename_options = self.spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            fs.getUri(), self.spark._jsc.hadoopConfiguration()
        )
        context.rename(temp_file._handles[1], fs.makeQualified(path), rename_options)

    def make_folder(self) -> None:
        fs, path = self._handles
        fs.mkdirs(path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        fs, path = self._handles
        if target.exists() or not fs.rename(path, target._handles[1]):
            raise FileExistsError(
                f"cannot create {target.path}; is another job writing to the same place?"
            )

    def new_folder(self, prefix: str) -> OwnedPath:
        """Return a unique subdirectory path without creating it."""
        return OwnedPath(self.spark, (self / f"{prefix}{uuid4().hex}").path)


class OwnedPath(HadoopPath):
    """A file or directory created by this run at a previously unused path. Only owned paths can be deleted."""

    def remove(self) -> None:
        fs, path = self._handles
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        fs, path = self._handles
        fs.deleteOnExit(path)

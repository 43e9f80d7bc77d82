"""Path utilities for any file system Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require_match(self) -> None:
        """Raise `FileNotFoundError` if this path or glob matches nothing."""
        if not self._fs.globStatus(self._path):
            raise FileNotFoundError(f"nothing is at {self.path}")

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. A missing directory returns `[]`."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid three Py4J calls per entry.
        paths = self._hadoop("fs.FileUtil").stat2Paths(self._fs.listStatus(self._path))
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        entry_names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def make_folder(self) -> Location:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot make the folder {self.path}")
        return self

    def application_folder(self, prefix: str) -> Location:
        """Create a unique subdirectory that is deleted when the application exits."""
        subdir = self._new_subfolder(prefix)
        self._fs.deleteOnExit(subdir._path)
        return subdir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a unique subdirectory that is deleted when the block exits."""
        subdir = self._new_subfolder(prefix)
        try:
            yield subdir
        finally:
            self._fs.delete(subdir._path, True)

    def staging_folder(self) -> AbstractContextManager[Location]:
        """Return a context manager for a hidden, temporary staging directory next to this path."""
        parent = Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )
        return parent.temporary_folder("_staging")

    def _new_subfolder(self, prefix: str) -> Location:
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        require_absent([subdir])
        return subdir.make_folder()

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fails if the target exists."""
        require_absent([target])
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small text file, such as model metadata."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def concatenate(self, parts: Sequence[Location]) -> None:
        """Create this file by concatenating `parts`, which must be in the same directory.

        File systems with native concat support, such as HDFS, do this without copying data. Otherwise the bytes
        are streamed through a fixed-size buffer.
        """
        parts = [part for part in parts if part.size()]
        if parts and self._fs.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        ):
            sources = self.spark.sparkContext._gateway.new_array(
                self._hadoop("fs.Path"), len(parts)
            )
            for index, part in enumerate(parts):
                sources[index] = part._path
            self.write_text("")
            self._fs.concat(self._path, sources)
            return
        copy_bytes = self._hadoop("io.IOUtils").copyBytes
        with closing(self._fs.create(self._path, False)) as target:
            for part in parts:
                with closing(self._fs.open(part._path)) as source:
                    copy_bytes(source, target, _COPY_BUFFER_BYTES)


def require_absent(locations: Iterable[Location]) -> None:
    """Raise `FileExistsError` if any of the locations already exists."""
    existing_paths = [location.path for location in locations if location.exists()]
    if existing_paths:
        raise FileExistsError(f"refusing to overwrite {', '.join(existing_paths)}")

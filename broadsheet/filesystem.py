"""File and directory utilities for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of this file, or of each non-hidden file in this directory, keyed by URI."""
        entries = (
            entry for entry in self._system.listStatus(self._path) if entry.isFile()
        )
        sizes = {
            entry.getPath().toUri().toASCIIString(): entry.getLen() for entry in entries
        }
        return {
            uri: size
            for uri, size in sizes.items()
            if not uri.rpartition("/")[2].startswith(("_", "."))
        }

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this location."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename_to(self, target: "Location") -> None:
        """Move to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target._path))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self._path} to {target._path}")
        # If a concurrent writer created the target first, Hadoop moves the source into it and reports success.
        if self._system.exists(target._path.suffix(f"/{self._path.getName()}")):
            raise FileExistsError(str(target._path))

    def remove(self) -> None:
        self._system.delete(self._path, True)


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``path`` if the block succeeds.

    This makes the write atomic for readers. Raises ``FileExistsError`` if ``path`` exists on entry or at commit.
    """
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} exists already")
    parent, separator, _ = path.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
    yield staging_path
    Location(spark, staging_path).rename_to(target)

"""Append-only versioned directories with atomic, idempotent writes.

Each version is written to a hidden staging path and then renamed to ``version=N``. Like Spark's streaming
checkpoints, this requires a file system with atomic renames. Nothing is ever overwritten or deleted.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.filesystem import Location, drafted
from broadsheet.operators.keyed import latest_per_key
from broadsheet.sources.formats import PARQUET, FileFormat
from broadsheet.sources.tables import empty_table

# Number of incremental versions that are compacted into one.
SNAPSHOT_INTERVAL = 16

_VERSION_PREFIX = "version="


class VersionedFolder:
    """A directory of numbered versions under ``root``, independent of their contents."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def versions(self) -> list[int]:
        names = Location(self.spark, self.root).names()
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def path(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version}"

    def has(self, version: int) -> bool:
        return Location(self.spark, self.path(version)).exists()

    def publish(self, version: int) -> AbstractContextManager[str]:
        """Yield a staging path and commit it as ``version``, unless the block fails or another writer commits first."""
        return drafted(self.spark, self.path(version))


class AppendTable(VersionedFolder):
    """An append-only table whose rows are the union of all its versions."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.file_format = file_format

    def append(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as ``version``. Replaying an existing version is a no-op."""
        if not self.has(version):
            with self.publish(version) as staging_path:
                self.file_format.write(
                    df.select(*StructType.fromDDL(self.schema).names),
                    staging_path,
                    partition_by,
                )

    def read(self) -> DataFrame:
        return self.read_versions(["*"] if self.has(0) else self.versions()).drop(
            "version"
        )

    def read_version(self, version: int) -> DataFrame:
        """Read a single version, or return an empty DataFrame if ``version`` is negative."""
        return self.read_versions([version] if version >= 0 else []).drop("version")

    def read_versions(self, versions: Sequence[int | str]) -> DataFrame:
        """Read versions by number or glob pattern, including the ``version`` column."""
        schema = f"{self.schema}, version bigint"
        if not versions:
            return empty_table(self.spark, schema)
        return self.file_format.read(
            self.spark, list(map(self.path, versions)), schema, basePath=self.root
        )


class KeyedTable:
    """A table with one row per key, updated in consecutive versions starting at 0. Keys must not be null.

    An update writes only the changed rows. Every 16th version compacts the previous 15, every 256th the previous
    255, and so on, so both the rewrites per row and the versions opened per read grow logarithmically.
    ``part`` is an optional string expression derived from the keys, such as their month. It partitions the table
    so that lookups can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: list[str],
        file_format: FileFormat = PARQUET,
        part: Column | None = None,
    ):
        self.keys, self._part = keys, part
        self._log = AppendTable(
            spark,
            root,
            schema if part is None else f"{schema}, part string",
            file_format,
        )

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or replace rows as ``version``. Replaying an existing version is a no-op."""
        if versions_to_compact := [
            v
            for v in _version_chain(version - 1)
            if v > version - _compaction_span(version)
        ]:
            versioned_changes = changes.withColumn("version", F.lit(version))
            changes = self._latest(
                self._log.read_versions(versions_to_compact)
                .drop("part")
                .unionByName(versioned_changes)
            )
        if self._part is None:
            self._log.append(changes, version)
        else:
            self._log.append(
                changes.withColumn("part", self._part).hint("rebalance", "part"),
                version,
                ["part"],
            )

    def merge(
        self, df: DataFrame, version: int, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Reduce ``df`` and the matching stored rows to one row per key with ``reduce_fn``, then upsert the result."""
        self.upsert(
            reduce_fn(self.read(version - 1, df.select(*self.keys)).unionByName(df)),
            version,
        )

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to the keys in ``matching``."""
        versions = _version_chain(
            self._log.next_version() - 1 if version is None else version
        )
        df = self._log.read_versions(versions)
        if versions and matching is not None:
            if self._part is not None:
                matching_partitions = [
                    part for (part,) in matching.select(self._part).distinct().collect()
                ]
                df = df.filter(F.col("part").isin(matching_partitions))
            df = df.join(matching.distinct(), matching.columns, "left_semi").select(
                *df.columns
            )
        return (
            self._latest(df.drop("part"))
            if len(versions) > 1
            else df.drop("part", "version")
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, F.col("version")).drop("version")


def _compaction_span(version: int) -> int:
    """Return the number of versions compacted into ``version`` of a keyed table, including itself."""
    span = 1
    while version and version % (span * SNAPSHOT_INTERVAL) == 0:
        span *= SNAPSHOT_INTERVAL
    return span


def _version_chain(version: int) -> list[int]:
    """Return the versions needed to reconstruct the table as of ``version``."""
    return (
        [version, *_version_chain(version - _compaction_span(version))]
        if version >= 0
        else []
    )

"""Versioned table storage that never overwrites files.

Each write goes to a new numbered subdirectory and is committed once Spark writes its success
marker there. Partial writes are therefore invisible to readers and safe to retry.
Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reviewdesk.sources.files import glob_paths

_SUCCESS_MARKER = "/_SUCCESS"
_WRITE_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class VersionedFolder:
    """A directory of numbered, immutable versions."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self._spark = spark
        self._path = str(path)

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions to their directories, oldest first, deduplicating repeated writes."""
        version_dirs = {}
        for marker in glob_paths(
            self._spark, f"{self._path}/version-*{_SUCCESS_MARKER}"
        ):
            version_dir = marker.removesuffix(_SUCCESS_MARKER)
            version = int(version_dir.rsplit("-", 2)[1])
            if before is None or version < before:
                version_dirs[version] = version_dir
        return version_dirs

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self._path}")
        return versions[max(versions)]

    def next_version(self) -> int:
        """Return the version number that follows the latest committed version."""
        return max(self.versions(), default=-1) + 1

    def write(self, writer: DataFrameWriter, version: int | None = None) -> str:
        """Save ``writer``'s output as ``version`` (default: the next) and return its directory."""
        version = self.next_version() if version is None else version
        version_dir = f"{self._path}/version-{version:09d}-{uuid.uuid4().hex[:8]}"
        writer.option(_WRITE_MARKER_KEY, "true").save(version_dir)
        return version_dir

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a Parquet version and read it back."""
        return self.read([self.write(df.write.format("parquet"), version)], df.schema)

    def read(self, version_dirs: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read Parquet data from zero or more version directories."""
        return self._spark.read.schema(schema).parquet(*version_dirs)


def read_published(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read the latest version of a table that is published as full snapshots."""
    return spark.read.parquet(VersionedFolder(spark, path).latest())

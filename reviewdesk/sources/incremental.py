"""Incrementally updated Parquet tables whose update cost scales with the batch size.

A table is a sequence of versioned commits. Commits are idempotent: writing a version again,
as a stream does after a failure, leaves the table unchanged. Each commit is sorted by a hash
bucket of the first key, so Parquet page statistics let a batch skip the buckets it doesn't
touch. A batch that touches most buckets applies a Bloom filter on its keys before the shuffle
instead. Small recent commits are compacted periodically; larger, older ones are not rewritten.
"""

from collections.abc import Callable, Collection, Sequence
from itertools import chain, pairwise
from os import PathLike
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, struct, xxhash64

from reviewdesk.operators.joins import build_bloom_filter, skew_join
from reviewdesk.sources.files import resolve_hadoop_path, glob_paths
from reviewdesk.sources.versions import VersionedFolder, read_published

# Recent commits are compacted when a read would open more folders than this.
_MAX_FOLDERS = 20

_NUM_BUCKETS = 4096
_MAX_RANGES = 32

# The data is mostly random IDs, which zstd compresses by nearly half and Snappy not at all.
_FILE_OPTIONS = {"parquet.page.row.count.limit": "500", "compression": "zstd"}

# A row filter. It must depend only on keys, so all versions of a key are kept or dropped together.
_Selection = Callable[[DataFrame], DataFrame]


class _IncrementalTable:
    """Base class for tables stored as versioned commits and compacted runs of commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        schema: str,
        keys: Sequence[str],
        max_folders: int = _MAX_FOLDERS,
    ) -> None:
        self._spark, self._path = spark, path
        self._changes = VersionedFolder(spark, f"{path}/changes")
        self._schema = f"{schema}, _bucket int, _version bigint, _withdrawn boolean"
        self._keys = list(keys)
        self._max_folders = max_folders

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return _filter_live_rows(self._rows_in(self._live_folders(before)))

    def look_up(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Return the rows that match ``keys_df``, whose columns must include the first key.

        Only matching buckets are read. ``within``, a predicate on keys, prunes the scan further.
        """
        rows = self.candidates(keys_df, before, within)
        return skew_join(rows, keys_df.distinct(), keys_df.columns, "left_semi").select(
            *rows.columns
        )

    def candidates(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Return a superset of the :meth:`look_up` rows, for callers that do their own join.

        ``keys_df`` is evaluated more than once, so it should be cheap to compute.
        """
        folders = self._live_folders(before)
        if not folders:
            return _filter_live_rows(self._rows_in(folders))
        bucket_counts = dict(keys_df.groupBy(self._bucket()).count().take(_NUM_BUCKETS))
        bucket_predicate = expr(_build_bucket_predicate(sorted(bucket_counts)))
        condition = bucket_predicate if within is None else bucket_predicate & within
        if _is_sparse(bucket_counts):
            return _filter_live_rows(
                self._rows_in(folders, lambda df: df.filter(condition))
            )
        keys = [key for key in self._keys if key in keys_df.columns]
        bloom_filter = build_bloom_filter(
            keys_df.select(*keys), sum(bucket_counts.values())
        )
        return _filter_live_rows(
            self._rows_in(folders, lambda df: bloom_filter(df.filter(condition)))
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._changes.versions())

    def superseded_folders(self) -> list[str]:
        """List folders not needed for reads or a replay of the last commit, for retention."""
        last_version = self._changes.next_version() - 1
        required = self._live_folders(before=last_version).values()
        return [
            folder
            for folder in self._folders(last_version).values()
            if folder not in required
        ]

    def _bucket(self) -> Column:
        return (
            pmod(xxhash64(self._keys[0]), lit(_NUM_BUCKETS))
            .cast("int")
            .alias("_bucket")
        )

    def _commit(self, rows: DataFrame, version: int) -> DataFrame:
        version_col = (
            lit(version).cast("bigint").alias("_version", metadata={"keys": self._keys})
        )
        folder = self._write(
            self._changes, rows.select("*", self._bucket(), version_col), version
        )
        live_folders = self._live_folders(before=version + 1)
        if len(live_folders) > self._max_folders:
            to_compact = self._worth_merging(live_folders)
            target = VersionedFolder(
                self._spark, f"{self._path}/merged/from-{min(to_compact)}"
            )
            compacted = self._rows_in(to_compact).hint("rebalance", "_bucket")
            self._write(target, compacted, version)
        return _filter_live_rows(self._changes.read([folder], self._schema))

    def _write(self, target: VersionedFolder, rows: DataFrame, version: int) -> str:
        writer = rows.sortWithinPartitions("_bucket", *self._keys).write.format(
            "parquet"
        )
        return target.write(writer.options(**_FILE_OPTIONS), version)

    def _worth_merging(self, live_folders: dict[int, str]) -> dict[int, str]:
        """Select the newest folders to compact, stopping at one over twice their combined size."""
        selected, total_size = {}, 0
        for first_version, folder in reversed(live_folders.items()):
            fs, hadoop_path = resolve_hadoop_path(self._spark, folder)
            size = fs.getContentSummary(hadoop_path).getLength()
            if len(selected) > 1 and size > 2 * total_size:
                break
            selected = {first_version: folder, **selected}
            total_size = total_size + size
        return selected

    def _folders(self, before: int | None) -> dict[tuple[int, int], str]:
        """Return all committed folders, keyed by their (first, last) version range."""
        folders = {
            (version, version): path
            for version, path in self._changes.versions(before).items()
        }
        for merged_dir in glob_paths(self._spark, f"{self._path}/merged/from-*"):
            for last, folder in (
                VersionedFolder(self._spark, merged_dir).versions(before).items()
            ):
                folders[int(merged_dir.rsplit("-", 1)[1]), last] = folder
        return folders

    def _live_folders(self, before: int | None) -> dict[int, str]:
        """Return the fewest folders covering each version once, keyed by first version in order."""
        live_folders, last_covered = {}, -1
        folders = self._folders(before)
        for first, last in sorted(folders, key=lambda span: (span[0], -span[1])):
            if first > last_covered:
                live_folders[first], last_covered = folders[first, last], last
        return live_folders

    def _rows_in(
        self, folders: dict[int, str], key_filter: _Selection | None = None
    ) -> DataFrame:
        rows = self._changes.read(list(folders.values()), self._schema)
        return key_filter(rows) if key_filter else rows


class AppendTable(_IncrementalTable):
    """An append-only table. Its keys are used for lookups and need not be unique."""

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Commit ``rows`` as ``version`` and return them, read back from storage."""
        return self._commit(rows, version)


class KeyedTable(_IncrementalTable):
    """A table that supports upserts: a key's new rows replace all of its existing rows.

    Keys must not be null.
    """

    @classmethod
    def open(cls, spark: SparkSession, path: str | PathLike) -> Self:
        """Open an existing table, using the schema and keys of its latest commit."""
        latest_commit = read_published(spark, f"{path}/changes")
        schema = latest_commit.drop("_bucket", "_version", "_withdrawn").schema.toDDL()
        return cls(
            spark, path, schema, latest_commit.schema["_version"].metadata["keys"]
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        withdraw: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert and return ``rows``, deleting the keys in ``withdraw`` that aren't in ``rows``."""
        version = self._changes.next_version() if version is None else version
        if withdraw is not None:
            tombstones = withdraw.select(*self._keys, lit(True).alias("_withdrawn"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        return self._commit(rows, version)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> DataFrame:
        """Apply ``combine`` to ``rows`` plus existing rows with the same keys; upsert the result.

        Replaying a version starts from the same snapshot, so nothing is double-counted.
        """
        existing = self.look_up(rows.select(*self._keys), before=version)
        return self.upsert(
            combine(existing.unionByName(rows, allowMissingColumns=True)), version
        )

    def _rows_in(
        self, folders: dict[int, str], key_filter: _Selection | None = None
    ) -> DataFrame:
        """Return each key's rows and tombstones from the latest folder that contains the key."""
        rows = super()._rows_in(folders, key_filter)
        if len(folders) < 2:
            return rows
        updates = super()._rows_in(dict(list(folders.items())[1:]), key_filter)
        latest_versions = updates.groupBy(*self._keys).agg(
            F.max("_version").alias("_newest")
        )
        joined = skew_join(rows, latest_versions, self._keys, "left")
        return joined.filter("_newest IS NULL OR _version = _newest").select(
            *rows.columns
        )


class SingleRowTable(KeyedTable):
    """A keyed table with one row per key.

    Keys cannot be skewed, so stored versions and incoming rows are merged in one shuffle by key.
    """

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> DataFrame:
        """Merge like :meth:`KeyedTable.merge`, but write and return only new or changed rows.

        ``combine`` must reduce each key to one row with the same columns. It must also be
        associative: partially aggregated input must give the same result as the raw rows.
        """
        incoming = combine(rows)
        if not self._live_folders(version):
            return self.upsert(incoming, version)
        keys = self._keys
        values = struct(*incoming.drop(*self._keys).columns)
        existing = self.candidates(rows.select(*keys), version).select(
            *keys, values.alias("_old")
        )
        old_and_new = (
            incoming.join(existing, keys, "left")
            .select(*keys, explode(array(values, "_old")).alias("_row"))
            .filter("_row IS NOT NULL")
            .select(*keys, "_row.*")
        )
        merged = combine(old_and_new).join(existing, keys, "left")
        return self.upsert(
            merged.filter(~values.eqNullSafe(col("_old"))).drop("_old"), version
        )

    def _rows_in(
        self, folders: dict[int, str], key_filter: _Selection | None = None
    ) -> DataFrame:
        rows = _IncrementalTable._rows_in(self, folders, key_filter)
        if len(folders) < 2:
            return rows
        max_version = F.max("_version").over(Window.partitionBy(*self._keys))
        return (
            rows.withColumn("_newest", max_version)
            .filter("_version = _newest")
            .drop("_newest")
        )


class ReplacedTable:
    """A table that each batch either leaves unchanged or overwrites in full."""

    def __init__(self, spark: SparkSession, path: str | PathLike, schema: str) -> None:
        self._versions = VersionedFolder(spark, path)
        self._schema = schema

    def read(self, before: int) -> DataFrame:
        """Read the snapshot preceding version ``before``."""
        latest = list(self._versions.versions(before).values())[-1:]
        return self._versions.read(latest, self._schema)

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Write ``rows`` as ``version`` and return them, read back from storage."""
        return self._versions.publish(rows, version)


def _filter_live_rows(df: DataFrame) -> DataFrame:
    return df.filter("_withdrawn IS NULL").drop("_bucket", "_version", "_withdrawn")


def _is_sparse(buckets: Collection[int]) -> bool:
    return 2 * len(buckets) < _NUM_BUCKETS


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a SQL predicate for sorted ``buckets``, with range filters for Parquet page pruning."""
    if not buckets:
        return "false"
    widest_gaps = sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = sorted(chain([buckets[0], buckets[-1]], *widest_gaps))
    ranges = (
        f"_bucket >= {low} AND _bucket <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    in_clause = (
        f"_bucket IN ({', '.join(map(str, buckets))})"
        if _is_sparse(buckets)
        else "true"
    )
    return f"({' OR '.join(ranges)}) AND {in_clause}"

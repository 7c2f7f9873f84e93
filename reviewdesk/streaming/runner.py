"""Shared utilities for streaming jobs: file sources, state storage and query execution."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from os import PathLike
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewdesk.session import is_local
from reviewdesk.sources.files import (
    is_file,
    resolve_hadoop_path,
    glob_paths,
    fingerprint_files,
)
from reviewdesk.sources.incremental import AppendTable, KeyedTable, ReplacedTable
from reviewdesk.sources.schemas import SCHEMAS
from reviewdesk.sources.scratch import scratch_path, scratch_scope
from reviewdesk.sources.tables import Tables, table_path
from reviewdesk.streaming.waiting_lines import with_queue_positions

# Name of each job's main output table.
RESULT_TABLE = "result"

# Minimum number of micro-batches used to replay historical data.
_REPLAY_BATCHES = 3

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, the default checkpoint file manager spawns a process per file rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Serialize query startup because jobs in different threads share the session config.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job.

    With ``state_dir``, the job ingests new files from the source table directories, stores its
    tables and checkpoints in ``state_dir``, and resumes from them on restart. It returns after
    processing all available data, or runs until stopped if a trigger ``interval`` such as
    ``"1 minute"`` is set.
    Without ``state_dir``, it replays the stored tables once into a scratch directory.
    """

    state_dir: str | None = None
    interval: str | None = None
    max_files_per_batch: int = 1_000

    def __post_init__(self) -> None:
        if self.interval and not self.state_dir:
            raise ValueError("a job that keeps running needs a state_dir")


class StreamingJob:
    """Manage the sources, state tables and checkpoints of a streaming job."""

    def __init__(
        self, spark: SparkSession, data_dir: str | PathLike, settings: StreamSettings
    ) -> None:
        self.static = Tables.from_parquet(spark, data_dir)
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings
        self._state_dir = settings.state_dir or scratch_path(spark, "stream")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's state directory."""
        return f"{self._state_dir}/{name}"

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a state table that supports upserts on ``keys``."""
        return KeyedTable(self._spark, self.path(name), schema, keys)

    def log(self, name: str, schema: str, keys: Sequence[str]) -> AppendTable:
        """Return an append-only state table that supports lookups by ``keys``."""
        return AppendTable(self._spark, self.path(name), schema, keys)

    def replaced_table(self, name: str, schema: str) -> ReplacedTable:
        """Return a state table that a micro-batch can fully overwrite."""
        return ReplacedTable(self._spark, self.path(name), schema)

    def indexed(
        self, name: str, df: DataFrame, key: str, parameters: str = ""
    ) -> AppendTable:
        """Return an indexed copy of a static DataFrame for lookups by ``key`` without a full scan.

        The copy is stored in the state directory and rebuilt when the source files or
        ``parameters`` change.
        """
        index_dir = f"indexes/{name}-{fingerprint_files(self._spark, df.inputFiles(), parameters)}"
        table = self.log(index_dir, df.schema.toDDL(), [key])
        if not table.exists():
            table.append(df, 0)
        return table

    def stream(self, table_name: str) -> DataFrame:
        """Read a raw table as a stream using its declared schema."""
        path = table_path(self._data_dir, table_name)
        files_per_batch = self._settings.max_files_per_batch
        if not self._settings.state_dir:
            path, num_files = self._replay_files(table_name)
            files_per_batch = min(files_per_batch, num_files // _REPLAY_BATCHES)
        elif is_file(self._spark, path):
            # File sources require a directory or glob, so build a glob matching only this file.
            path = "{}/{{{}}}".format(*path.rsplit("/", 1))
        reader = self._spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends ``df`` to the Parquet table ``name`` exactly once."""
        return self._writer(name, df).format("parquet").option("path", self.path(name))

    def read_appended(self, name: str, df: DataFrame) -> DataFrame:
        """Read the committed rows written by :meth:`append_to`, using the schema of ``df``."""
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def for_each_batch(
        self, df: DataFrame, batch_handler: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Return a writer that calls ``batch_handler`` with each micro-batch and its batch ID.

        A batch is retried after a failure, so ``batch_handler`` must be idempotent: it must
        version its writes by batch ID and read only data written by earlier batches.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                batch_handler(batch_df, batch_id)

        return self._writer("batches", df).foreachBatch(process_batch)

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently until all terminate. Stop all of them if one fails."""
        interval = self._settings.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries: list[StreamingQuery] = []
        try:
            with _START_LOCK, _with_default_conf(
                self._spark, self._preferred_settings()
            ):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        )

    def _preferred_settings(self) -> dict[str, str]:
        file_system, _ = resolve_hadoop_path(self._spark, str(self._state_dir))
        conf = dict(ROCKSDB_STATE_SETTINGS)
        if file_system.getUri().getScheme() == "file":
            conf |= _MOUNTED_CHECKPOINT_SETTINGS
        if is_local(self._spark):
            # Each shuffle partition commits its own state store and is never coalesced.
            num_cores = self._spark.sparkContext.defaultParallelism
            conf["spark.sql.shuffle.partitions"] = str(num_cores)
        return conf

    def _replay_files(self, table_name: str) -> tuple[str, int]:
        """Return a replay directory and file count, splitting the table if it has too few files."""
        df = self.static[table_name]
        num_files = len(df.inputFiles())
        if num_files >= _REPLAY_BATCHES:
            return table_path(self._data_dir, table_name), num_files
        replay_dir = self.path(f"replay/{table_name}")
        df.write.option(
            "maxRecordsPerFile", ceil(df.count() / _REPLAY_BATCHES)
        ).parquet(replay_dir)
        return replay_dir, max(
            _REPLAY_BATCHES, len(glob_paths(self._spark, f"{replay_dir}/part-*"))
        )


def read_live_table(spark: SparkSession, state_dir: str | PathLike) -> DataFrame:
    """Read a job's result table as of its last committed batch, even while the job is running."""
    path = f"{state_dir}/{RESULT_TABLE}"
    if glob_paths(spark, f"{path}/_spark_metadata"):
        return spark.read.parquet(path)
    df = KeyedTable.open(spark, path).read()
    return with_queue_positions(df) if "bucket_size" in df.columns else df


def read_queue_head(
    spark: SparkSession, state_dir: str | PathLike, first: int
) -> DataFrame:
    """Read a live review queue up to position ``first`` without ranking the remaining entries."""
    return with_queue_positions(
        KeyedTable.open(spark, f"{state_dir}/{RESULT_TABLE}").read(), first
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session.

    A streaming query retains the config it started with after the context exits.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

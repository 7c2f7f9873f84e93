"""Intermediate tables in the cluster's shared checkpoint directory."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from reviewdesk.session import held_setting, is_local
from reviewdesk.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reviewdesk-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file://{temp_dir.name}"


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_root()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{_get_shared_root(spark)}/reviewdesk/{label}-{uuid.uuid4().hex}"
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss. It also truncates the lineage, allows
    column pruning, and gives the planner accurate size statistics for choosing join strategies.
    """
    return _write_and_reload(scratch_path(rows.sparkSession, label), rows)


@contextmanager
def materialize_step(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a step's single result, and clean up intermediate data.

    Scratch tables created inside the block are deleted on exit, and Spark removes the shuffle
    files of each job in it, so a long chain of steps needs only as much disk as its largest step.
    """
    write_result = partial(_write_and_reload, scratch_path(spark, label))
    with _cleanup_scope(spark):
        yield write_result


class RollingCheckpoint:
    """Retains only the latest result in a chain of steps that each read only the previous result."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path: str | None = None

    @contextmanager
    def step(self, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Like :func:`materialize_step`, but also delete the previous result on success."""
        path = scratch_path(self._spark, label)
        with _cleanup_scope(self._spark):
            yield partial(_write_and_reload, path)
        if self._path:
            _delete_path(self._spark, self._path)
        self._path = path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that were created inside the block."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            _delete_path(spark, path)


@contextmanager
def _cleanup_scope(spark: SparkSession) -> Iterator[None]:
    with held_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), scratch_scope(spark):
        yield


def _write_and_reload(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_path(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)

"""Path utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

from collections.abc import Iterable
from hashlib import sha256

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def fingerprint_files(spark: SparkSession, files: Iterable[str], salt: str = "") -> str:
    """Return a short hash of ``salt`` and each file's path, size and modification time."""
    digest, fs = sha256(salt.encode()), None
    for file in sorted(files):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
            spark._jvm.java.net.URI(file)
        )
        fs = fs or resolve_hadoop_path(spark, hadoop_path.toString())[0]
        status = fs.getFileStatus(hadoop_path)
        digest.update(
            f"\n{file} {status.getLen()} {status.getModificationTime()}".encode()
        )
    return digest.hexdigest()[:16]


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system. Raise ``OSError`` if the target already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")

"""Readers for the corpus, benchmark datasets and tokenizer files."""

import os
from os import PathLike
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reviewdesk.sources.tables import table_path

TOKENIZER_DIR = "TOKENIZER_DIR"


def read_documents(spark: SparkSession, data_dir: str | PathLike) -> DataFrame:
    """``<data_dir>/documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str | PathLike) -> DataFrame:
    """``<data_dir>/benchmark.parquet``: the ``item_id`` and ``text`` of each test item."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_labels(spark: SparkSession, data_dir: str | PathLike) -> DataFrame:
    """Read ``<data_dir>/labels.parquet``.

    It holds ``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values.
    """
    return spark.read.parquet(table_path(data_dir, "labels"))


def resolve_tokenizer_path(name: str, directory: str | PathLike | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set {TOKENIZER_DIR}")
    return f"{directory}/{name}"


def read_tokenizer(spark: SparkSession, path: str | PathLike) -> bytes:
    """Read a tokenizer file from a local path or any URL Spark supports, to ship to executors."""
    if "://" not in str(path):
        return Path(path).read_bytes()
    return bytes(spark.read.format("binaryFile").load(str(path)).first().content)

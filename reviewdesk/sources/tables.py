"""Storage-agnostic access to the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewdesk.functions.days import timestamp_literal
from reviewdesk.sources import schemas
from reviewdesk.sources.conform import conform_to_schema
from reviewdesk.sources.sheets import csv_reader
from reviewdesk.sources.versions import read_published


def table_path(data_dir: str | PathLike, table: str) -> str:
    """Return the path of a raw table, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


class Tables:
    """Lazily loaded raw tables with their declared schemas."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self._read = cache(read)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str | PathLike) -> Tables:
        """Read ``<data_dir>/<table>.parquet`` using the declared schemas."""

        def read_table(table: str) -> DataFrame:
            reader = spark.read.schema(schemas.DECLARED_SCHEMAS[table])
            return reader.parquet(table_path(data_dir, table))

        return cls(read_table)

    @classmethod
    def from_reader(cls, read: Callable[[str], DataFrame]) -> Tables:
        """Load each table with ``read(name)``, e.g. ``spark.table``, and conform it to its schema."""
        return cls(lambda table: conform_to_schema(table, read(table)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Read ``<database>.<table>`` from the session's catalogs."""
        return cls.from_reader(lambda table: spark.table(f"{database}.{table}"))

    @classmethod
    def from_csv(cls, spark: SparkSession, data_dir: str | PathLike) -> Tables:
        """Read database dumps with a header row from ``<data_dir>/<table>.csv`` (file or directory)."""
        return cls.from_reader(
            lambda table: csv_reader(spark).load(f"{data_dir}/{table}.csv")
        )

    @classmethod
    def from_store(cls, spark: SparkSession, store_dir: str | PathLike) -> Tables:
        """Read the latest table versions published by ``source_tables_load``."""
        return cls(lambda table: read_published(spark, f"{store_dir}/{table}"))

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    @property
    def questions(self) -> DataFrame:
        """One row per question."""
        return self[schemas.QUESTIONS]

    @property
    def statuses(self) -> DataFrame:
        """The status log: one row per status change, with staff identified by name."""
        return self[schemas.STATUSES]

    @property
    def staff(self) -> DataFrame:
        """One row per staff account; several accounts can share a name."""
        return self[schemas.STAFF]

    @property
    def assessments(self) -> DataFrame:
        """Question reviews, with authors identified by account ID."""
        return self[schemas.ASSESSMENTS]

    @property
    def votes(self) -> DataFrame:
        """Votes on whether an ordered pair of questions are duplicates."""
        return self[schemas.VOTES]

    @property
    def feedback(self) -> DataFrame:
        """End users' ratings of answers."""
        return self[schemas.FEEDBACK]

    @property
    def filled_sheets(self) -> DataFrame:
        """Rows from manually completed keyword sheets."""
        return self[schemas.FILLED_SHEETS]

    @property
    def pay_rates(self) -> DataFrame:
        """Staff pay rates, each effective until superseded by that person's next rate."""
        return self[schemas.PAY_RATES]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Tables:
        """Return a copy with the tables named in ``overrides`` replaced by the given DataFrames."""
        return Tables(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def before(self, cutoff: datetime) -> Tables:
        """Return a copy with questions, statuses and feedback limited to rows created before ``cutoff``."""
        is_before_cutoff = col("created_at") < timestamp_literal(cutoff)
        tables_to_filter = (schemas.QUESTIONS, schemas.STATUSES, schemas.FEEDBACK)
        return self.replacing(
            {table: self[table].filter(is_before_cutoff) for table in tables_to_filter}
        )


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in a Parquet directory, or return ``source`` if it is already a ``Tables``."""
    return source if isinstance(source, Tables) else Tables.from_parquet(spark, source)

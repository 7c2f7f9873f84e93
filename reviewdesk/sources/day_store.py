"""Storage for the status log, partitioned by business day."""

from collections.abc import Sequence
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from reviewdesk.functions.days import business_day, in_business_day_range
from reviewdesk.sources.files import glob_paths
from reviewdesk.sources.schemas import SCHEMAS, STATUSES
from reviewdesk.sources.versions import VersionedFolder

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DayStore:
    """A full load partitioned by day, plus later reloads of individual partitions.

    Reading a date range scans only the matching partitions.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self._spark = spark
        self._loads = VersionedFolder(spark, path)

    def load(self, statuses: DataFrame) -> None:
        """Overwrite the whole store. Rows with a null timestamp go to the null partition."""
        # Rebalance to split large days across write tasks and coalesce small ones.
        df = statuses.withColumn("day", business_day("created_at")).hint(
            "rebalance", "day"
        )
        self._loads.write(df.write.format("parquet").partitionBy("day"))

    def reload_day(self, statuses: DataFrame, day: date) -> None:
        """Overwrite one day's partition with its rows in ``statuses``, even if there are none."""
        reloads = VersionedFolder(
            self._spark, f"{self._loads.latest()}/_reloaded/day={day}"
        )
        reloads.publish(
            statuses.filter(in_business_day_range("created_at", day, day)).hint(
                "rebalance"
            )
        )

    def read(self, first_day: date, last_day: date) -> DataFrame:
        """Read the rows in an inclusive date range, including the ``day`` column."""
        matching_folders = [
            folder
            for day, folder in self._day_folders().items()
            if first_day.isoformat() <= day <= last_day.isoformat()
        ]
        return self._read(matching_folders)

    def read_undated(self) -> DataFrame:
        """Read the rows with a null timestamp."""
        folders = self._day_folders()
        return self._read(
            [folders[_NULL_PARTITION]] if _NULL_PARTITION in folders else []
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        df = self._loads.read(folders, SCHEMAS[STATUSES])
        return df.withColumn("day", business_day("created_at"))

    def _day_folders(self) -> dict[str, str]:
        latest_load = self._loads.latest()
        folders = self._folders_by_day(latest_load)
        for day, path in self._folders_by_day(f"{latest_load}/_reloaded").items():
            reloads = VersionedFolder(self._spark, path).versions()
            if reloads:
                folders[day] = reloads[max(reloads)]
        return folders

    def _folders_by_day(self, parent: str) -> dict[str, str]:
        paths = glob_paths(self._spark, f"{parent}/day=*")
        return {path.rsplit("=", 1)[1]: path for path in paths}

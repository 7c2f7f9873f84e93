"""Lossless reading and writing of CSV sheets that are filled in by hand.

Exports are written directly to their directory as ``sheet-<export>-<part>-of-<parts>.csv``. The
file names identify which export each file belongs to and whether that export is complete.
"""

import re
import uuid
from collections import defaultdict
from os import PathLike

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from reviewdesk.sources.files import resolve_hadoop_path, glob_paths, move_file
from reviewdesk.sources.scratch import scratch_path

# Quotes are escaped by doubling, as spreadsheets expect. An explicit line separator stops the
# reader from normalising line breaks inside a cell.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SHEET_FILE_PATTERN = re.compile(r"/(sheet-(\d{6})-\d{5}-of-(\d{5})\.csv)$")


def write_sheet(df: DataFrame, sheet_dir: str | PathLike) -> str:
    """Export ``df`` to ``sheet_dir``, replacing any previous export, and return the directory.

    Previous exports may contain manual edits, so their files are archived in the ``_replaced``
    subdirectory once the new export is complete. No other files are modified. Nulls are written
    as empty cells and empty strings as ``""``.
    """
    spark = df.sparkSession
    run_id = uuid.uuid4().hex[:8]
    previous_exports = _list_exports(spark, sheet_dir)
    export_number = max(previous_exports, default=(0, 0))[0] + 1
    staging_dir = f"{sheet_dir}/_staging-{run_id}"
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(staging_dir)
    file_system, staging_path = resolve_hadoop_path(spark, staging_dir)
    parts = glob_paths(spark, f"{staging_dir}/part-*.csv")
    for part_number, part in enumerate(parts, start=1):
        # Delete the checksum file, or it would move with the sheet and fail reads after an edit.
        file_system.delete(
            resolve_hadoop_path(spark, f"{staging_dir}/.{part.rsplit('/', 1)[1]}.crc")[
                1
            ],
            False,
        )
        move_file(
            spark,
            part,
            f"{sheet_dir}/sheet-{export_number:06d}-{part_number:05d}-of-{len(parts):05d}.csv",
        )
    file_system.delete(staging_path, True)
    for files in previous_exports.values():
        for file in files:
            move_file(
                spark,
                file,
                f"{sheet_dir}/_replaced/{_SHEET_FILE_PATTERN.search(file)[1]}.{run_id}.old",
            )
    return str(sheet_dir)


def read_sheet(
    spark: SparkSession, sheet_dir: str | PathLike, schema: StructType | str
) -> DataFrame:
    """Read the latest complete export in ``sheet_dir``."""
    exports = sorted(_list_exports(spark, sheet_dir).items())
    complete_exports = [
        files for (_, part_count), files in exports if len(files) == part_count
    ]
    if not complete_exports:
        raise FileNotFoundError(f"no sheet has been exported to {sheet_dir}")
    return csv_reader(spark).schema(schema).load(complete_exports[-1])


def export_sheet(df: DataFrame, sheet_dir: str | None) -> DataFrame:
    """Write a sheet and read it back, using a scratch path if no directory is given."""
    sheet_dir = sheet_dir or scratch_path(df.sparkSession, "sheet")
    write_sheet(df, sheet_dir)
    return read_sheet(df.sparkSession, sheet_dir, df.schema)


def csv_reader(spark: SparkSession, any_line_end: bool = False) -> DataFrameReader:
    """Return a reader for this CSV dialect that fails on mismatched headers or malformed rows.

    Set ``any_line_end`` to accept files that an editor saved with different line endings.
    """
    # The reader substitutes `nullValue` for empty unquoted cells, then converts every cell equal
    # to it to null. A sentinel that never occurs in the data therefore keeps "" and null distinct.
    options = {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex}
    if any_line_end:
        del options["lineSep"]
    return spark.read.format("csv").options(
        **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def _list_exports(
    spark: SparkSession, sheet_dir: str | PathLike
) -> dict[tuple[int, int], list[str]]:
    """Group the sheet files in ``sheet_dir`` by export number and expected part count."""
    files_by_export = defaultdict(list)
    for file in glob_paths(spark, f"{sheet_dir}/sheet-*.csv"):
        if match := _SHEET_FILE_PATTERN.search(file):
            files_by_export[int(match[2]), int(match[3])].append(file)
    return files_by_export

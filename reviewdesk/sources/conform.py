"""Conform a table from a database, catalog or text dump to its declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_micros, when
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from reviewdesk.sources.schemas import DECLARED_SCHEMAS, InvalidTableError

# Maps declared column names to their names in the source database, where they differ.
_SOURCE_COLUMN_NAMES = {"vote_order": "order"}

_UTC_OFFSET_PATTERN = r":\d\d(\.\d+)? ?(Z|[+-]\d\d(:\d\d)?)$"


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` and cast them to the declared types.

    Timestamps with a time zone or offset are converted to UTC; naive ones are assumed to be UTC.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in DECLARED_SCHEMAS[table]:
        name = (
            field.name
            if field.name in source_types
            else _SOURCE_COLUMN_NAMES.get(field.name)
        )
        if name not in source_types:
            raise InvalidTableError(f"{table}: column {field.name} is missing")
        columns.append(
            _cast_column(col(name), source_types[name], field.dataType).alias(
                field.name
            )
        )
    return df.select(*columns)


def _cast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if target_type == TimestampNTZType() and source_type == TimestampType():
        return _to_utc(column)
    if target_type == TimestampNTZType() and source_type == StringType():
        utc_ts = _to_utc(column.cast(TimestampType()))
        return when(column.rlike(_UTC_OFFSET_PATTERN), utc_ts).otherwise(
            column.cast(target_type)
        )
    return column.cast(target_type)


def _to_utc(timestamp: Column) -> Column:
    """Convert to UTC using epoch microseconds, since a cast would use the session time zone."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch

"""Column expressions shared by several operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)


def sanitized_text(text_col: str = "text") -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def text_bytes(text_col: str = "text") -> Column:
    """Return the UTF-8 bytes of :func:`sanitized_text`."""
    return sanitized_text(text_col).cast("binary")


def row_key() -> Column:
    """Hash the row's id and text into a 16-byte surrogate key, as ids may be null or duplicated."""
    parts = (col("doc_id").cast("string"), xxhash64("text").cast("string"))
    return unhex(md5(concat_ws(":", *parts))).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even inside higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())

"""Expressions for parsing and searching staff notes in a question's JSON message thread."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated so that it cannot collide with thread content.
_END_SENTINEL = uuid.uuid4().hex

# Matches integer notes that exceed Spark's maximum decimal precision and would be rounded.
_LONG_NUMBER_PATTERN = r'("text"\s*:\s*)(-?[1-9][0-9]{38,})(?=\s*[,}])'


def parse_json_strict(json_col: str) -> Column:
    """Parse ``json_col`` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. The text is therefore parsed as
    the first element of an array and accepted only if the second element is the sentinel.
    """
    lossless_json = regexp_replace(json_col, _LONG_NUMBER_PATTERN, '$1"$2"')
    wrapped = try_parse_json(
        concat(lit("["), lossless_json, lit(f',"{_END_SENTINEL}"]'))
    )
    # Filtering a one-element array validates the parsed value without parsing it twice.
    validated = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def extract_message_texts(document: Column) -> Column:
    """Extract each element's top-level ``text`` field, or null; null if the input is not an array."""
    return try_variant_get(document, "$", "array<struct<text: string>>")["text"]


def notes(messages_col: str = "messages") -> Column:
    """Return the thread's lowercased notes in order, with null for elements that have no note."""
    return transform(
        extract_message_texts(parse_json_strict(messages_col)), lambda text: lower(text)
    )


def filter_by_keyword(texts: Column, keyword: str) -> Column:
    """Filter already lowercased texts to those containing ``keyword`` as a literal substring."""
    return F.filter(texts, lambda text: text.contains(keyword.lower()))


def may_contain_keyword(keyword: str, messages_col: str = "messages") -> Column:
    """Return a cheap prefilter on the raw JSON that is true whenever a note contains ``keyword``."""
    if keyword.isascii() and keyword.isalpha():
        # JSON encodes a letter literally or as a \u escape, so most threads can skip parsing.
        return col(messages_col).contains("\\u") | lower(messages_col).contains(
            keyword.lower()
        )
    return lit(True)


def matching_notes(keyword: str, messages_col: str = "messages") -> Column:
    """Return the notes that contain ``keyword``, in order; empty or null if none match."""
    return when(
        may_contain_keyword(keyword, messages_col),
        filter_by_keyword(notes(messages_col), keyword),
    )


def contains_keyword(keyword: str, messages_col: str = "messages") -> Column:
    """Check whether any note in the thread contains ``keyword``. Never null."""
    return coalesce(array_size(matching_notes(keyword, messages_col)) > 0, lit(False))

"""Unicode-aware word tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all


def words(text_col: str) -> Column:
    """Tokenize the full text into lowercased alphanumeric words. Null yields an empty array."""
    lowercased = lower(coalesce(text_col, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0)

"""Predicates for classifying user feedback."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# The comment group for slow answers, and the sentinel attempt id for "no submission".
LATE_GROUP = "Too late"
NIL_UUID = "00000000-0000-0000-0000-000000000000"


def is_negative() -> Column:
    """Check whether the user rated the answer negatively."""
    return expr("score = 0")


def is_lateness_complaint() -> Column:
    """Check whether the user rated the answer negatively for being late."""
    return is_negative() & (col("comment_group") == LATE_GROUP)


def is_quality_complaint() -> Column:
    """Check whether the rating is negative with a reason other than lateness, or no reason."""
    return is_negative() & ~col("comment_group").eqNullSafe(LATE_GROUP)


def has_attempt() -> Column:
    """Check whether the row references an actual submission."""
    return col("attempt_uuid") != NIL_UUID

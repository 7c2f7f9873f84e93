"""Predicates on question status and answer origin."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

METHODIST = "methodist"
OPERATOR = "operator"


def is_closing() -> Column:
    """Check whether the status is terminal."""
    return expr("status IN ('answered', 'failed', 'canceled')")


def is_reused() -> Column:
    """Check whether the status reason marks the answer as reused from an identical question."""
    return expr("lower(status_reason) <=> 'identical'")


def is_own_answer(*roles: str) -> Column:
    """Check whether the row is an original (not reused) answer by an assignee in ``roles``."""
    return (
        expr("status = 'answered'") & col("assignee_role").isin(*roles) & ~is_reused()
    )


def is_imported() -> Column:
    """Check whether the question was imported together with its answer."""
    return expr("import_type <=> 'with-answer'")

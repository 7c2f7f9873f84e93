"""Lookups on staff accounts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from reviewdesk.functions.days import timestamp_literal
from reviewdesk.plans.queue.cohorts import to_tenure_intervals
from reviewdesk.sources.tables import Source, open_tables


def staff_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Map each account's ID (the assessments join key) to its name (the status log join key)."""
    staff = open_tables(spark, source).staff
    return staff.selectExpr("uuid AS author_uuid", "name AS assignee", "role")


def staff_tenures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's inclusive validity interval, used to match status log rows."""
    return to_tenure_intervals(open_tables(spark, source).staff)


def staff_employed_at(
    spark: SparkSession, source: Source, moment: datetime = datetime(2022, 3, 7)
) -> DataFrame:
    """Return the accounts that were active at the given UTC timestamp."""
    is_active = timestamp_literal(moment).between(col("valid_from"), col("valid_to"))
    return staff_tenures(spark, source).filter(is_active)


def staff_by_seniority(spark: SparkSession, source: Source) -> DataFrame:
    """Return active accounts sorted by role, then by creation time, oldest first."""
    active_staff = (
        open_tables(spark, source).staff.filter("deleted_at IS NULL").drop("deleted_at")
    )
    return active_staff.orderBy(
        asc_nulls_last("role"), asc_nulls_last("created_at"), "uuid"
    )

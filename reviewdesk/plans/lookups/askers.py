"""Lookups on end users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, expr

from reviewdesk.functions.days import business_month
from reviewdesk.functions.links import question_url, user_link
from reviewdesk.operators.windows import first_row_per_group
from reviewdesk.plans.users import SHARED_LOGIN, user_history
from reviewdesk.policy import LinkPrefixes
from reviewdesk.sources.sheets import export_sheet
from reviewdesk.sources.tables import Source, open_tables


def user_threads(
    spark: SparkSession, source: Source, user: str = SHARED_LOGIN
) -> DataFrame:
    """Return a user's questions with their raw message threads."""
    questions = open_tables(spark, source).questions.filter(
        col("user_id_external") == user
    )
    return questions.select("uuid", "created_at", "user_type_external", "messages")


def history_sheet_export(
    spark: SparkSession,
    source: Source,
    user: str = SHARED_LOGIN,
    sheet_dir: str | None = None,
) -> DataFrame:
    """Export a user's history to CSV for a data request, and read the export back."""
    return export_sheet(user_history(spark, source, user), sheet_dir)


def asker_links(
    spark: SparkSession, source: Source, links: LinkPrefixes = LinkPrefixes()
) -> DataFrame:
    """Return links to the user page and the latest question for each user and channel."""
    user_keys = ["user_id_external", "user_type_external"]
    questions = open_tables(spark, source).questions.filter(
        "user_id_external IS NOT NULL"
    )
    return first_row_per_group(
        questions, user_keys, [desc_nulls_last("created_at"), "uuid"]
    ).select(
        *user_keys,
        user_link(links).alias("user_link"),
        question_url("uuid", links).alias("link")
    )


def askers_per_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact distinct user counts per month and channel."""
    return (
        open_tables(spark, source)
        .questions.groupBy(
            business_month("created_at").alias("month"), "user_type_external"
        )
        .agg(expr("count(DISTINCT user_id_external) AS askers"))
    )

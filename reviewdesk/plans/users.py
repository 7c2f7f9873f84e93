"""End-user and question lookups for support staff."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reviewdesk.functions.links import question_url, user_link
from reviewdesk.functions.scores import review_label
from reviewdesk.operators.joins import left_join_many
from reviewdesk.operators.windows import add_row_number
from reviewdesk.policy import LinkPrefixes
from reviewdesk.sources.scratch import scratch_path
from reviewdesk.sources.tables import Source, open_tables
from reviewdesk.sources.versions import VersionedFolder, read_published

# A login shared by many users, and the one support queries most often.
SHARED_LOGIN = "1000000007"

# Number of hash partitions in the history table; a lookup reads only one.
_HISTORY_SHARDS = 16

_HISTORY_COLUMNS = [
    "created_at",
    "uuid",
    "assignee",
    "status",
    "body_searchable",
    "user_input",
    "score_description",
    "assessor_status",
    "correctness_score",
]
_FEEDBACK_COLUMNS = ["user_input", "score_description"]
_QUESTION_COLUMNS = [name for name in _HISTORY_COLUMNS if name not in _FEEDBACK_COLUMNS]


def _newest_first() -> list[Column | str]:
    return [desc_nulls_first("created_at"), "uuid"]


def _compute_shard(user: Column) -> Column:
    return pmod(xxhash64(user), lit(_HISTORY_SHARDS))


def _join_feedback(
    questions: DataFrame, feedback: DataFrame, few: bool = False
) -> DataFrame:
    """Left-join feedback and add a ``_spread`` salt column to split hot keys when sorting."""
    ratings = feedback.selectExpr("cms_question_uuid AS uuid", *_FEEDBACK_COLUMNS)
    # Spark infers this filter for only one join branch. Filter both so they reuse one shuffle.
    joined = left_join_many(
        questions.filter("uuid IS NOT NULL"), ratings, ["uuid"], few
    )
    return joined.withColumn("_spread", spark_partition_id())


def user_history(
    spark: SparkSession, source: Source, user: str = SHARED_LOGIN
) -> DataFrame:
    """Return one end user's questions with their outcome, review and feedback, newest first.

    A question has one row per rating, or a single row if it has none.
    """
    tables = open_tables(spark, source)
    questions = tables.questions.filter(col("user_id_external") == user).select(
        *_QUESTION_COLUMNS
    )
    history = _join_feedback(questions, tables.feedback, few=True)
    return history.orderBy(*_newest_first(), "_spread").select(*_HISTORY_COLUMNS)


def user_history_all(
    spark: SparkSession, source: Source, table_dir: str | None = None
) -> DataFrame:
    """Write and return every end user's history, with questions numbered newest first.

    The table is sharded by a hash of the user ID and sorted by user within each shard, so
    :func:`look_up_history` reads only a few row groups from one partition.
    """
    tables = open_tables(spark, source)
    user_col = "user_id_external"
    questions = tables.questions.filter(isnotnull(user_col)).select(
        user_col, *_QUESTION_COLUMNS
    )
    numbered = add_row_number(questions, [user_col], _newest_first(), "question_num")
    sort_cols = ["shard", user_col, "question_num"]
    histories = (
        _join_feedback(numbered, tables.feedback)
        .withColumn("shard", _compute_shard(col(user_col)))
        .repartitionByRange(*sort_cols, "_spread")
        .select(*sort_cols, *_HISTORY_COLUMNS)
        .sortWithinPartitions(*sort_cols)
    )
    table = VersionedFolder(spark, table_dir or scratch_path(spark, "histories"))
    folder = table.write(histories.write.format("parquet").partitionBy("shard"))
    return table.read([folder], histories.schema).drop("shard")


def look_up_history(spark: SparkSession, table_dir: str, user: str) -> DataFrame:
    """Read one user's rows from the table written by :func:`user_history_all`, newest first."""
    predicate = (col("shard") == _compute_shard(lit(user))) & (
        col("user_id_external") == user
    )
    return (
        read_published(spark, table_dir)
        .filter(predicate)
        .orderBy("question_num")
        .select(*_HISTORY_COLUMNS)
    )


def linked_questions(
    spark: SparkSession, source: Source, links: LinkPrefixes = LinkPrefixes()
) -> DataFrame:
    """Return all questions with added ``link`` (question page) and ``user`` (user page) columns."""
    link_cols = {"link": question_url("uuid", links), "user": user_link(links)}
    return open_tables(spark, source).questions.withColumns(link_cols)


def labelled_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all questions with the review label added as ``assessing``."""
    return open_tables(spark, source).questions.withColumn("assessing", review_label())


def question_links_labels(
    spark: SparkSession, source: Source, links: LinkPrefixes = LinkPrefixes()
) -> DataFrame:
    """Return the page link, user link and review label for each question."""
    return open_tables(spark, source).questions.select(
        "uuid",
        question_url("uuid", links).alias("link"),
        user_link(links).alias("user_link"),
        review_label().alias("assessing"),
    )

"""Publish the queue as a versioned table and diff published versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reviewdesk.plans.queue.lanes import review_queue
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.tables import Source
from reviewdesk.sources.versions import VersionedFolder


def publish_queue(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    policy: QueuePolicy = QueuePolicy(),
) -> DataFrame:
    """Publish a new version of the queue to ``table_dir`` and return the written rows.

    Readers see the previous version until the new one is fully written.
    """
    return VersionedFolder(spark, table_dir).publish(
        review_queue(spark, source, policy)
    )


def diff_queues(old_queue: DataFrame, new_queue: DataFrame) -> DataFrame:
    """Classify each (assignee, uuid, priority) in either queue as added, removed, moved or same."""
    combined = old_queue.withColumnRenamed("num", "old_num").unionByName(
        new_queue.withColumnRenamed("num", "new_num"), allowMissingColumns=True
    )
    return (
        combined.groupBy("assignee", "uuid", "priority")
        .agg(expr("min(old_num) AS old_num"), expr("min(new_num) AS new_num"))
        .selectExpr(
            "*",
            """CASE WHEN old_num IS NULL THEN 'added'
                    WHEN new_num IS NULL THEN 'removed'
                    WHEN old_num != new_num THEN 'moved'
                    ELSE 'same' END AS change""",
        )
    )


def review_queue_refresh(
    spark: SparkSession,
    source: Source,
    table_dir: str,
    policy: QueuePolicy = QueuePolicy(),
) -> DataFrame:
    """Publish the queue to ``table_dir`` and return its diff against the previous version.

    If there is no previous version, every entry is reported as added.
    """
    table = VersionedFolder(spark, table_dir)
    previous_version = list(table.versions().values())[-1:]
    new_queue = publish_queue(spark, source, table_dir, policy)
    return diff_queues(table.read(previous_version, new_queue.schema), new_queue)

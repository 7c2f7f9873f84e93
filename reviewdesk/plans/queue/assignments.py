"""Round-robin assignment of the review worklist to assessors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reviewdesk.functions.statuses import is_closing
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.windows import add_global_row_number
from reviewdesk.plans.queue.planning import review_worklist
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.tables import Source, open_tables


def assign_round_robin(
    worklist: DataFrame, assessors: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Assign an ``assessor`` to each (position, uuid), round-robin in assessor name order.

    ``exclusions`` holds the (uuid, assessor) pairs that must not be assigned. An affected question
    goes to the next eligible assessor, or gets a null assessor if there is none.
    """
    indexed_assessors = add_global_row_number(
        assessors.distinct(), ["assessor"], "seat"
    )
    num_assessors = max(indexed_assessors.count(), 1)
    indexed_exclusions = skew_join(exclusions, indexed_assessors, ["assessor"], "inner")
    # The first eligible assessor is either at offset 0 or immediately after an excluded one.
    offsets = (
        skew_join(indexed_exclusions, worklist, ["uuid"], "inner")
        .selectExpr("uuid", f"pmod(seat - position, {num_assessors}) AS ahead")
        .selectExpr(
            "uuid",
            "stack(3, 0L, false, ahead, true, ahead + 1, false) AS (ahead, taken)",
        )
        .groupBy("uuid", "ahead")
        .agg(expr("bool_or(taken) AS taken"))
        .filter("NOT taken")
        .groupBy("uuid")
        .agg(expr("min(ahead) AS passed_on"))
    )
    assessor_index = expr(
        f"IF(passed_on < {num_assessors}, (position + passed_on - 1) % {num_assessors} + 1, NULL)"
    )
    with_offsets = worklist.join(offsets, "uuid", "left").fillna({"passed_on": 0})
    return skew_join(
        with_offsets.withColumn("seat", assessor_index),
        indexed_assessors,
        ["seat"],
        "left",
    ).select("position", "uuid", "assessor", "passed_on")


def review_assignments(
    spark: SparkSession, source: Source, policy: QueuePolicy = QueuePolicy()
) -> DataFrame:
    """Assign the worklist to active assessors round-robin, excluding self-review.

    Urgent questions are distributed evenly. ``passed_on`` counts the assessors who were
    skipped because they answered, failed or canceled the question themselves.
    """
    tables = open_tables(spark, source)
    assessors = tables.staff.filter(
        "role = 'assessor' AND deleted_at IS NULL AND name IS NOT NULL"
    ).selectExpr("name AS assessor")
    self_review_pairs = tables.statuses.filter(is_closing()).selectExpr(
        "question_uuid AS uuid", "assignee AS assessor"
    )
    worklist = review_worklist(spark, tables, policy).select("position", "uuid")
    return assign_round_robin(worklist, assessors, self_review_pairs)

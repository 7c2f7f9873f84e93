"""Inter-rater agreement between assessors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.skew import get_shuffle_partitions
from reviewdesk.sources.scratch import materialize
from reviewdesk.sources.tables import Source, open_tables

# Target number of a question's authors per block in the blocked self-join.
BLOCK_SIZE = 64


def assessor_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the observed and chance agreement on verdicts for each pair of assessors.

    An assessor who gave conflicting verdicts on a question is excluded for that question.
    """
    verdicts = (
        open_tables(spark, source)
        .assessments.dropna(subset=["question_uuid", "author_uuid", "assessor_status"])
        .groupBy("question_uuid", "author_uuid")
        .agg(
            expr("min(assessor_status) AS verdict"),
            expr("max(assessor_status) AS other"),
        )
        .filter("verdict = other")
        .selectExpr("question_uuid", "author_uuid AS author", "verdict")
    )
    verdict_counts = (
        _pair_verdicts(materialize(verdicts, "verdicts"))
        .selectExpr(
            "a.author AS author_a",
            "b.author AS author_b",
            "a.verdict = b.verdict AS same",
            "stack(2, a.verdict, true, b.verdict, false) AS (verdict, by_a)",
        )
        .groupBy("author_a", "author_b", "verdict")
        .agg(
            expr("count_if(by_a) AS from_a"),
            expr("count_if(NOT by_a) AS from_b"),
            expr("count_if(by_a AND same) AS from_both"),
        )
    )
    return verdict_counts.groupBy("author_a", "author_b").agg(
        expr("sum(from_a) AS shared"),
        expr("sum(from_both) AS agreed"),
        expr("sum(from_both) / sum(from_a) AS agreement"),
        expr(
            "sum(double(from_a) * from_b) / sum(from_a) / sum(from_a) AS chance_agreement"
        ),
    )


def _pair_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return all verdict pairs ``a`` and ``b`` per question, with the smaller author id first.

    Every pair of authors who share a question appears in the report, so none can be pruned. To
    spread a heavily assessed question across tasks, its authors are hashed into blocks, and
    each pair of blocks is a separate join key.
    """
    block_counts = (
        verdicts.groupBy("question_uuid")
        .count()
        .filter("count > 1")
        .selectExpr("question_uuid", f"ceil(count / {BLOCK_SIZE}) AS blocks")
    )
    blocked_verdicts = skew_join(
        verdicts, block_counts, ["question_uuid"], "inner"
    ).selectExpr(
        "question_uuid",
        "struct(author, verdict) AS vote",
        "blocks",
        "pmod(xxhash64(author), blocks) AS block",
    )
    left = blocked_verdicts.selectExpr(
        "question_uuid",
        "vote AS x",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
    )
    right = blocked_verdicts.selectExpr(
        "question_uuid",
        "vote AS y",
        "explode(sequence(0, block)) AS low",
        "block AS high",
    )
    # The join fans out, so it must not be coalesced or broadcast based on its input size.
    join_keys = ["question_uuid", "low", "high"]
    num_partitions = get_shuffle_partitions(verdicts)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .filter("low < high OR x.author < y.author")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )

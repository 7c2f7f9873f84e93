"""Streaming jobs for newcomer days and review coverage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from reviewdesk.functions.days import business_day
from reviewdesk.functions.scores import percent_assessed
from reviewdesk.functions.statuses import METHODIST, OPERATOR, is_own_answer
from reviewdesk.operators.joins import flag_matches, skew_join
from reviewdesk.plans.queue.cohorts import first_days, get_methodist_days
from reviewdesk.plans.queue.reviewed import reviews
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.incremental import KeyedTable
from reviewdesk.sources.schemas import ASSESSMENTS, STATUSES
from reviewdesk.sources.scratch import materialize
from reviewdesk.streaming.runner import RESULT_TABLE, StreamingJob, StreamSettings

FIRST_DAYS_SCHEMA = "assignee string, day date, num bigint"

_PERSON_DAY_KEYS = ["assignee", "day"]


def revise_first_days(
    table: KeyedTable,
    staff: DataFrame,
    policy: QueuePolicy,
    batch: DataFrame,
    version: int,
) -> DataFrame:
    """Merge a status batch into the stored newcomer days and return the affected assignees' rows."""

    def recompute_first_days(days: DataFrame) -> DataFrame:
        return first_days(days.select(*_PERSON_DAY_KEYS).distinct(), policy)

    batch_days = first_days(get_methodist_days(batch, staff, policy), policy)
    return table.merge(materialize(batch_days, "days"), recompute_first_days, version)


def stream_newcomer_days(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = StreamSettings(),
    policy: QueuePolicy = QueuePolicy(),
) -> DataFrame:
    """Maintain each methodist's first active days, updating them when late data arrives.

    Only the first days are stored, since a day displaced by an earlier one can never requalify.
    """
    job = StreamingJob(spark, data_dir, settings)
    table = job.keyed_table(RESULT_TABLE, FIRST_DAYS_SCHEMA, ["assignee"])
    process_batch = partial(revise_first_days, table, job.static.staff, policy)
    job.run(job.for_each_batch(job.stream(STATUSES), process_batch))
    return table.read()


def stream_review_coverage(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Maintain the percentage of each assignee's daily answers that have been reviewed.

    Answers and reviewed questions are deduplicated into an append-only log. Each batch then only
    increments the counts of the affected days, whether the answer or its review arrived first.
    """
    job = StreamingJob(spark, data_dir, settings)
    event_log = job.log(
        "facts",
        "question_uuid string, assignee string, day date, is_review boolean",
        ["question_uuid"],
    )
    table = job.keyed_table(
        RESULT_TABLE,
        "assignee string, day date, total_solved bigint, assessed bigint, percent_assessed double",
        _PERSON_DAY_KEYS,
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        existing = event_log.look_up(batch.select("question_uuid"), before=version)
        new = event_log.append(batch.distinct().exceptAll(existing), version)
        table.merge(
            materialize(_compute_coverage_deltas(existing, new), "gains"),
            _sum_coverage,
            version,
        )

    answers = (
        job.stream(STATUSES)
        .filter(is_own_answer(METHODIST, OPERATOR))
        .select("question_uuid", "assignee", business_day("created_at").alias("day"))
        .dropna()
        .withColumn("is_review", lit(False))
    )
    reviewed = reviews(job.stream(ASSESSMENTS)).selectExpr(
        "question_uuid", "true AS is_review"
    )
    events = answers.unionByName(reviewed, allowMissingColumns=True)
    job.run(job.for_each_batch(events, process_batch))
    return table.read()


def _compute_coverage_deltas(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Compute deltas per assignee and day from new answers and first reviews of earlier answers."""
    join_keys = ["question_uuid"]
    new_answers = flag_matches(
        new.filter("NOT is_review"),
        existing.union(new).filter("is_review"),
        join_keys,
        "reviewed",
    ).selectExpr(*_PERSON_DAY_KEYS, "1 AS total_solved", "int(reviewed) AS assessed")
    newly_reviewed = skew_join(
        existing.filter("NOT is_review"),
        new.filter("is_review"),
        join_keys,
        "left_semi",
    ).selectExpr(*_PERSON_DAY_KEYS, "0 AS total_solved", "1 AS assessed")
    return _sum_counts(new_answers.union(newly_reviewed))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PERSON_DAY_KEYS).agg(
        expr("sum(total_solved) AS total_solved"), expr("sum(assessed) AS assessed")
    )


def _sum_coverage(counts: DataFrame) -> DataFrame:
    return _sum_counts(counts).withColumn("percent_assessed", percent_assessed())

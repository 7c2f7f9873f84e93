"""Incremental state of the review queue, limited to the rows that new reviews can affect.

A review changes neither the size of a quota nor the order of its candidates, and it never reopens
a cleared question or a met quota. The backlog therefore stores only unmet quotas, uncleared tasks
and uncleared shared-lane candidates, and it shrinks with every review. All three are stored in one
table, with ``kind`` as the discriminator column, so that they are updated atomically.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reviewdesk.functions.scores import percent_assessed
from reviewdesk.operators.joins import build_bloom_filter, skew_join
from reviewdesk.plans.queue import lanes
from reviewdesk.plans.queue.cohorts import WORK_DAY_KEYS
from reviewdesk.plans.queue.quotas import flag_cleared
from reviewdesk.plans.queue.reviewed import propagate_reviews_to_duplicates
from reviewdesk.policy import QueuePolicy
from reviewdesk.session import run_concurrently
from reviewdesk.sources.scratch import materialize

_QUESTION_KEYS = ["question_uuid"]

_COLUMNS_BY_KIND = {
    "quota": [*WORK_DAY_KEYS, "total_solved", "assessed", "need_check"],
    "task": [
        *WORK_DAY_KEYS,
        "question_uuid",
        "popularity",
        "as_methodist",
        "as_operator",
        "cleared",
    ],
    "waiting": ["lane", "assignee", "uuid", "oldest_first", "newest_first"],
}


def build_backlog_rows(
    tasks: DataFrame, candidates: DataFrame, cleared: DataFrame, policy: QueuePolicy
) -> DataFrame:
    """Build the backlog from cohort tasks, shared-lane candidates and cleared questions."""
    tasks = materialize(
        flag_cleared(tasks.filter(lanes.affects_queue(policy)), cleared), "tasks"
    )
    return _union_row_kinds(
        quota=lanes.find_unmet_quotas(tasks, policy),
        task=tasks.filter(lanes.is_lane_open(policy)).filter("NOT cleared"),
        waiting=lanes.filter_uncleared(candidates, cleared),
    )


class Backlog:
    """A view over the persisted backlog rows."""

    def __init__(self, rows: DataFrame) -> None:
        self._quotas, tasks, self._waiting = (
            rows.filter(col("kind") == kind).select(*columns)
            for kind, columns in _COLUMNS_BY_KIND.items()
        )
        prefilter_by_quota = build_bloom_filter(
            self._quotas.select(*WORK_DAY_KEYS), self._quotas.count()
        )
        self._tasks = prefilter_by_quota(tasks)

    def entries(self) -> DataFrame:
        """Return all queue entries, unsorted, each with its source ``lane``."""
        quotas = self._quotas.withColumn("percent_assessed", percent_assessed())
        personal_lanes, shared_lanes = run_concurrently(
            quotas.sparkSession,
            lambda: lanes.fill_quotas(self._tasks, quotas),
            lambda: lanes.rank_shared_candidates(self._waiting),
        )
        return lanes.to_queue_entries(personal_lanes).union(
            lanes.to_queue_entries(shared_lanes)
        )

    def after(self, reviewed: DataFrame, duplicates: DataFrame) -> DataFrame:
        """Return the backlog rows that remain after the given queued questions are reviewed.

        ``reviewed`` must be deduplicated and materialized.
        """
        prefilter_reviewed = build_bloom_filter(reviewed, reviewed.count())
        cleared = materialize(
            propagate_reviews_to_duplicates(reviewed, prefilter_reviewed(duplicates)),
            "cleared",
        )
        reviewed_tasks = skew_join(
            prefilter_reviewed(self._tasks), reviewed, _QUESTION_KEYS, "left_semi"
        )
        new_review_counts = reviewed_tasks.groupBy(*WORK_DAY_KEYS).agg(
            expr("count(*) AS gain")
        )
        quotas = self._quotas.join(new_review_counts, WORK_DAY_KEYS, "left").withColumn(
            "assessed", expr("assessed + coalesce(gain, 0)")
        )
        return _union_row_kinds(
            quota=quotas.filter("need_check > assessed"),
            task=skew_join(self._tasks, cleared, _QUESTION_KEYS, "left_anti"),
            waiting=lanes.filter_uncleared(self._waiting, cleared),
        )


def _union_row_kinds(**dfs_by_kind: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.selectExpr(f"'{kind}' AS kind", *_COLUMNS_BY_KIND[kind])
        for kind, df in dfs_by_kind.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)

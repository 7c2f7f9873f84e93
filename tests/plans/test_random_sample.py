"""Check that random samples have exact sizes, are unbiased and are deterministic given a seed."""

from collections import defaultdict
from math import sqrt

import pytest

from reviewdesk import Tables
from reviewdesk.plain_sql import plain_sql
from reviewdesk.plans.queue.planning import review_random_sample
from tests.support import assert_same_rows, fetch_duckdb_rows, collect_rows


@pytest.fixture(scope="module")
def folder(either_data):
    return either_data


@pytest.fixture(scope="module")
def pools(folder):
    candidates = defaultdict(set)
    for *stratum, question_id, _ in fetch_duckdb_rows(
        folder, plain_sql("review_candidates")
    ):
        candidates[tuple(stratum)].add(question_id)
    return {stratum: sorted(pool) for stratum, pool in candidates.items()}


@pytest.fixture(scope="module")
def sample(spark, folder):
    return collect_rows(review_random_sample(spark, folder))


def test_each_quota_is_sampled_from_its_own_stratum(folder, pools, sample):
    remaining_quota = defaultdict(int)
    for *stratum, _, _, assessed, _, needed in fetch_duckdb_rows(
        folder, plain_sql("review_quota")
    ):
        remaining_quota[tuple(stratum)] = max(
            remaining_quota[tuple(stratum)], needed - assessed
        )
    sample_sizes = {
        stratum: min(remaining_quota[stratum], len(pool))
        for stratum, pool in pools.items()
    }
    expected = [
        (*stratum, draw, len(pools[stratum]), len(pools[stratum]) / size)
        for stratum, size in sample_sizes.items()
        for draw in range(1, size + 1)
    ]
    assert_same_rows([row[:4] + row[5:] for row in sample], expected)
    assert all(row[4] in pools[row[:3]] for row in sample)
    assert len({(*row[:3], row[4]) for row in sample}) == len(sample)


@pytest.mark.parametrize("kind", ["low ids", "popular"])
def test_sample_is_not_biased_by_id_or_popularity(folder, pools, sample, kind):
    popular_rows = fetch_duckdb_rows(
        folder, "SELECT uuid FROM cms_question WHERE popularity > 0"
    )
    popular_ids = {question_id for (question_id,) in popular_rows}
    sampled_by_stratum = defaultdict(set)
    for row in sample:
        sampled_by_stratum[row[:3]].add(row[4])
    deviation = variance = 0
    for stratum, sampled_ids in sampled_by_stratum.items():
        pool = pools[stratum]
        subgroup = (
            set(pool[: len(pool) // 2])
            if kind == "low ids"
            else popular_ids.intersection(pool)
        )
        proportion = len(subgroup) / len(pool)
        deviation += len(sampled_ids & subgroup) - len(sampled_ids) * proportion
        finite_population_correction = (len(pool) - len(sampled_ids)) / max(
            len(pool) - 1, 1
        )
        variance += (
            len(sampled_ids)
            * proportion
            * (1 - proportion)
            * finite_population_correction
        )
    assert abs(deviation) <= 4 * sqrt(variance)


def test_sample_depends_on_seed_but_not_partitioning(spark, folder, sample):
    tables = Tables.from_parquet(spark, folder)
    repartitioned = Tables(lambda table: tables[table].repartition(5))
    assert_same_rows(collect_rows(review_random_sample(spark, repartitioned)), sample)
    assert set(collect_rows(review_random_sample(spark, folder, seed=2))) != set(sample)

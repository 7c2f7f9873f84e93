"""Check that approximate aggregates stay within their error bounds of the exact values."""

from collections import Counter
from math import ceil, floor

import pytest

from reviewdesk.plans import audience, workflow
from tests.support import assert_same_rows, fetch_duckdb_rows, collect_rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request, samples, awkward):
    return samples / "sf0.1" if request.param == "sample" else awkward


def test_approx_active_users_within_tolerance(spark, folder):
    users_by_day = dict(
        fetch_duckdb_rows(
            folder,
            """SELECT (created_at + INTERVAL 3 HOUR)::DATE, list(user_id_external) FROM cms_question
               WHERE created_at IS NOT NULL AND user_id_external IS NOT NULL GROUP BY 1""",
        )
    )
    actual = collect_rows(audience.approx_active_users(spark, folder))
    assert_same_rows(
        [row[:2] for row in actual],
        [(day, len(users_by_day[day])) for day in users_by_day],
    )
    for day, _, *estimates in actual:
        exact = [
            len(
                set().union(
                    *(
                        users_by_day[other]
                        for other in users_by_day
                        if 0 <= (day - other).days < window
                    )
                )
            )
            for window in (1, 15, 10_000)
        ]
        assert estimates == pytest.approx(exact, rel=0.03)


def test_approx_heavy_users_match_exact_counts(spark, folder):
    users = fetch_duckdb_rows(folder, "SELECT user_id_external FROM cms_question")
    counts = Counter(user for (user,) in users if user is not None)
    total = counts.total()
    expected = [
        (user, count, total) for user, count in counts.items() if count * 200 >= total
    ]
    assert expected
    assert_same_rows(collect_rows(audience.approx_heavy_users(spark, folder)), expected)


def test_approx_handling_quantiles_within_rank_error(spark, folder):
    groups = fetch_duckdb_rows(
        folder,
        """SELECT assignee_role, date_trunc('month', a.created_at + INTERVAL 3 HOUR)::DATE,
                  list_sort(list((epoch_us(a.created_at) - epoch_us(taken_at)) // 1000000))
           FROM (SELECT DISTINCT question_uuid, assignee, assignee_role, created_at
                 FROM cms_question_status
                 WHERE status = 'answered' AND assignee_role IS NOT NULL) a
           ASOF JOIN (SELECT question_uuid, assignee, created_at AS taken_at
                      FROM cms_question_status WHERE status = 'assigned') t
             ON a.question_uuid = t.question_uuid AND a.assignee = t.assignee
            AND a.created_at >= taken_at
           GROUP BY 1, 2""",
    )
    durations = {(role, month): seconds for role, month, seconds in groups}
    actual = collect_rows(workflow.approx_handling_quantiles(spark, folder))
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(durations[key])) for key in durations]
    )
    for role, month, answer_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((quantile - 0.002) * answer_count), 1)
            max_rank = min(ceil((quantile + 0.002) * answer_count), answer_count)
            assert (
                durations[role, month][min_rank - 1]
                <= estimate
                <= durations[role, month][max_rank - 1]
            )

"""Check duplicate-graph jobs that have no SQL equivalent against brute-force references."""

from reviewdesk.plain_sql import plain_sql
from reviewdesk.plans import duplicates
from tests import brute_force
from tests.support import assert_same_rows, fetch_duckdb_rows, collect_rows


def test_hop_count_to_nearest_reviewed_question_matches_reference(spark, either_data):
    edges = fetch_duckdb_rows(either_data, plain_sql("confirmed_duplicates"))
    reviewed = [
        q for (q,) in fetch_duckdb_rows(either_data, plain_sql("assessed_direct"))
    ]
    actual = collect_rows(duplicates.assessed_transitive(spark, either_data))
    assert_same_rows(actual, brute_force.nearest_sources(edges, reviewed))
    within_one_hop = [(q,) for q, hops, _ in actual if hops <= 1]
    assert_same_rows(
        within_one_hop, fetch_duckdb_rows(either_data, plain_sql("assessed_extended"))
    )


def test_cover_set_matches_greedy_reference(spark, either_data):
    edges = fetch_duckdb_rows(either_data, plain_sql("confirmed_duplicates"))
    ranked = fetch_duckdb_rows(
        either_data,
        f"""SELECT uuid FROM cms_question WHERE uuid NOT IN ({plain_sql("assessed_extended")})
            ORDER BY popularity DESC NULLS FIRST, uuid""",
    )
    covered_by = brute_force.greedy_cover(edges, [q for (q,) in ranked])
    expected = [(q, q == cover, cover) for q, cover in covered_by.items()]
    assert not all(is_selected for _, is_selected, _ in expected)
    assert_same_rows(
        collect_rows(duplicates.review_cover_set(spark, either_data)), expected
    )

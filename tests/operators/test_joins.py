"""Tests that skew-safe joins match plain joins and let AQE split skewed partitions."""

import pytest
from pyspark.sql.functions import expr

from reviewdesk.operators import joins
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)

# AQE skew join thresholds, scaled down to trigger on test-sized data.
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def facts(spark):
    rows = [("hot", n % 3) for n in range(20)] + [("a", 1), ("unknown", 2), (None, 3)]
    return spark.createDataFrame(rows, "key string, fact int")


@pytest.fixture
def lookup(spark):
    rows = [("hot", 10), ("a", 20), ("unused", 30), (None, 40)]
    return spark.createDataFrame(rows, "key string, detail int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(facts, lookup, how):
    expected = collect_rows(facts.join(lookup, "key", how))
    assert_same_rows(
        collect_rows(joins.skew_join(facts, lookup, ["key"], how)), expected
    )


@pytest.mark.parametrize("few_parents", [False, True])
def test_left_join_many_keeps_unmatched_parent_rows(facts, lookup, few_parents):
    actual = collect_rows(joins.left_join_many(lookup, facts, ["key"], few_parents))
    assert_same_rows(actual, collect_rows(lookup.join(facts, "key", "left")))


def test_flag_matches_does_not_duplicate_rows(facts, lookup):
    actual = collect_rows(
        joins.flag_matches(lookup, facts, ["key"], "used"), "key", "used"
    )
    assert_same_rows(
        actual, [("hot", True), ("a", True), ("unused", False), (None, False)]
    )


def test_aqe_splits_hot_key_only_with_skew_safe_joins(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    totals_df = spark.range(1000).groupBy(expr("id % 500 AS key")).count()
    with session_settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(totals_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            joins.skew_join(skewed_df, totals_df, ["key"], "left")
        )
        assert "skew=true" not in get_executed_plan(
            totals_df.join(skewed_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            joins.left_join_many(totals_df, skewed_df, ["key"])
        )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id must have one type"):
        joins.skew_join(spark.range(1), spark.sql("SELECT 0 AS id"), ["id"], "inner")


@pytest.mark.parametrize(("sized_for", "most_others"), [(1000, 1000), (0, 19_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, sized_for, most_others
):
    df = spark.range(20_000).selectExpr(
        "id", "string(id DIV 7) AS name", "id % 7 AS day"
    )
    bloom_filter = joins.build_bloom_filter(
        df.filter("id < 1000").select("name", "day"), sized_for
    )
    passed_ids = sorted(row_id for (row_id,) in collect_rows(bloom_filter(df), "id"))
    assert passed_ids[:1000] == list(range(1000))
    assert len(passed_ids) - 1000 <= most_others

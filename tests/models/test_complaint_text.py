"""Tests for complaint text classification and theme clustering. The inline texts are synthetic."""

import random
from collections import Counter
from datetime import date
from math import log

import pytest

from reviewdesk.models import complaint_text
from reviewdesk.models.complaint_text import complaint_group_model, complaint_themes
from reviewdesk.operators.joins import skew_join
from tests.support import (
    FORCE_SPLIT_CONF,
    assert_same_rows,
    fetch_duckdb_rows,
    make_rating,
    collect_rows,
    session_settings,
)

EARLY, LATE = "2022-03-01", "2022-03-20"


def make_complaint(text, created_at, group=None, question_id="q"):
    return make_rating(question_id, created_at, user_input=text, comment_group=group)


@pytest.mark.parametrize(("scale", "floor"), [("sf0.01", 0.65), ("sf0.1", 0.80)])
def test_holdout_group_accuracy_meets_threshold(spark, samples, scale, floor):
    labelled_df = complaint_group_model(spark, samples / scale).dropna(subset="label")
    assert (
        labelled_df.selectExpr("avg(int(label = predicted_group))").first()[0] >= floor
    )


def test_predictions_use_only_training_labels_and_text(spark, make_tables):
    training_rows = [make_complaint("so slow", EARLY, "Too late")] * 3
    training_rows += [make_complaint("ошибка", EARLY, "Wrong")] * 2
    other_rows = [
        make_complaint("ОШИБКА!", EARLY),
        *[make_complaint("Slow", LATE, "Misleading")] * 2,
        make_complaint("???", LATE),
        make_complaint("", LATE),
        make_complaint("undated", None),
    ]
    predictions_df = complaint_group_model(
        spark, make_tables(feedback=training_rows + other_rows)
    )
    assert_same_rows(
        collect_rows(predictions_df, "user_input", "label", "predicted_group"),
        [
            ("ОШИБКА!", None, "wrong"),
            *[("Slow", "misleading", "too late")] * 2,
            ("???", None, "too late"),
        ],
    )


@pytest.mark.parametrize("group", [None, "", "only"])
def test_handles_at_most_one_training_class(spark, make_tables, group):
    data_dir = make_tables(
        feedback=[make_complaint("!", EARLY, group), make_complaint("slow", LATE)]
    )
    assert set(
        collect_rows(complaint_group_model(spark, data_dir), "predicted_group")
    ) == {(group,)}


def test_rare_term_determines_prediction_with_large_vocabulary(spark, make_tables):
    filler = " ".join(f"w{i}" for i in range(270_000))
    feedback = [
        make_complaint(filler, EARLY, "a"),
        make_complaint(f"{filler} rare", EARLY, "b"),
    ]
    data_dir = make_tables(
        feedback=[
            *feedback,
            make_complaint("rare", LATE),
            make_complaint("unseen", LATE),
        ]
    )
    predictions = collect_rows(
        complaint_group_model(spark, data_dir), "user_input", "predicted_group"
    )
    assert dict(predictions) == {"rare": "b", "unseen": "a"}


def test_many_classes_match_exhaustive_scoring_without_cross_join(
    spark, make_tables, monkeypatch
):
    rng = random.Random(0)

    def sample_terms(max_terms):
        return {f"w{rng.randrange(6000)}" for _ in range(rng.randint(0, max_terms))}

    examples = [
        (f"g{int(3000 * rng.random() ** 3)}", sample_terms(4) | {""})
        for _ in range(9000)
    ]
    texts = [sample_terms(rng.choice([2, 300])) for _ in range(200)]
    counts = {label: Counter() for label, _ in examples}
    for label, terms in examples:
        counts[label].update(terms)
    vocabulary = set().union(*counts.values())

    def compute_cost(label, text):
        term_counts = counts[label]
        known_terms = text | {""}
        gain = sum(
            int(1e6 * log(term_counts[term] + 1))
            for term in ["", *known_terms & term_counts.keys()]
        )
        return (
            len(known_terms) * int(1e6 * log(term_counts.total() + len(vocabulary)))
            - gain,
            label,
        )

    def spy_skew_join(*args):
        joined_dfs.append(skew_join(*args))
        return joined_dfs[-1]

    joined_dfs = []
    monkeypatch.setattr(complaint_text, "skew_join", spy_skew_join)
    feedback = [
        make_complaint(" ".join(terms) + "!", EARLY, label) for label, terms in examples
    ]
    feedback += [
        make_complaint(" ".join(terms) + "!", LATE, None, str(n))
        for n, terms in enumerate(texts)
    ]
    predictions_df = complaint_group_model(spark, make_tables(feedback=feedback))
    in_vocab_texts = enumerate(text & vocabulary for text in texts)
    expected = [
        (str(n), min(compute_cost(label, terms) for label in counts)[1])
        for n, terms in in_vocab_texts
    ]
    assert_same_rows(
        collect_rows(predictions_df, "cms_question_uuid", "predicted_group"), expected
    )
    assert max(df.count() for df in joined_dfs) < len(texts) * len(counts) / 5


def test_themes_are_independent_of_partitioning(spark, samples):
    def collect_themes():
        return collect_rows(complaint_themes(spark, samples / "sf0.01", refinements=1))

    expected = collect_themes()
    with session_settings(spark, FORCE_SPLIT_CONF):
        assert_same_rows(collect_themes(), expected)


def test_recovers_synthetic_themes_with_weekly_counts(spark, make_tables):
    rng = random.Random(9)
    vocabularies = {
        date(2022, 2, 28): {"blurry", "photo", "dark", "tiny"},
        date(2022, 3, 7): {"charged", "twice", "refund", "card"},
    }
    feedback = [
        make_complaint(
            f"The {' and '.join(rng.sample(sorted(terms), 3))}",
            str(week),
            None,
            f"q{n}",
        )
        for week, terms in vocabularies.items()
        for n in range(30)
    ]
    feedback += [
        feedback[0],
        make_complaint("it is the ???", "2022-03-14", "Wrong answer"),
    ]
    themes_df = complaint_themes(spark, make_tables(feedback=feedback), themes=2)
    actual = {
        week: (keywords and set(keywords.split(", ")), complaints, ungrouped)
        for week, _, keywords, complaints, ungrouped, _ in collect_rows(themes_df)
    }
    expected = {week: (terms, 30, 30) for week, terms in vocabularies.items()}
    assert actual == {**expected, date(2022, 3, 14): (None, 1, 0)}


def test_handles_fewer_distinct_texts_than_themes(spark, make_tables):
    data_dir = make_tables(
        feedback=[make_complaint("slow", EARLY), make_complaint("slow", LATE)]
    )
    assert (
        collect_rows(complaint_themes(spark, data_dir), "keywords", "share")
        == [("slow", 1.0)] * 2
    )


def test_theme_counts_cover_all_complaints_with_text(spark, samples):
    data_dir = samples / "sf0.01"
    weekly_counts = Counter()
    weekly_shares = Counter()
    for week, _, _, complaints, _, share in collect_rows(
        complaint_themes(spark, data_dir)
    ):
        weekly_counts[week] += complaints
        weekly_shares[week] += share
    expected = fetch_duckdb_rows(
        data_dir,
        """SELECT date_trunc('week', created_at + INTERVAL 3 HOUR)::DATE,
                  count(DISTINCT (cms_question_uuid, created_at, comment_group, user_input))
           FROM cms_feedback WHERE score = 0 AND user_input != '' AND created_at IS NOT NULL
           GROUP BY 1""",
    )
    assert weekly_counts == dict(expected)
    assert list(weekly_shares.values()) == pytest.approx([1] * len(weekly_shares))

"""Tests for language ID: word scoring, n-gram backoff for unseen words, and held-out accuracy."""

import random
import string
import zlib
from collections import Counter
from itertools import groupby
from math import log10, sqrt
from statistics import fmean
from unicodedata import category

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewdesk.llm import language_id, queries
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

LABELLED_DOCUMENT_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))


# Two synthetic languages. One word in the second is built from a syllable of the first.
TRAINING_ROWS = [(n, generate_text(n, 60, ("ka", "to", "ri")), "kt") for n in range(6)]
TRAINING_ROWS += [
    (n, generate_text(n, 60, ("zub", "wex")) + " kakakakaka", "zw") for n in range(6, 9)
]
TRAINING_ROWS += [(9, "qqq", None), (10, None, "none"), (11, "123", "digits")]


def reference_predictions(rows, languages=("kt", "zw")):
    def tokenize(text):
        lowered = (character.lower()[0] for character in text or "")
        runs = groupby(lowered, lambda character: category(character)[0] in "LM")
        runs = ("".join(run) for is_letter, run in runs if is_letter)
        return [run for run in runs if any(map(str.isalpha, run))]

    def get_backoff_levels(word):
        ngrams = [
            [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)]
            for n in (5, 4, 3, 2)
        ]
        return enumerate([[word], *ngrams, list(word)])

    counts = {(lang, level): Counter() for lang in languages for level in range(6)}
    for _, text, lang in TRAINING_ROWS:
        for level, features in (
            entry for word in tokenize(text) for entry in get_backoff_levels(word)
        ):
            counts.get((lang, level), Counter()).update(features)

    def score_feature(counter, feature):
        return (
            min(7, -log10(counter[feature] / counter.total()))
            if feature in counter
            else 7
        )

    def score_word(word):
        for level, features in get_backoff_levels(word):
            counters = [counts[lang, level] for lang in languages]
            if known := [
                feature
                for feature in features
                if any(feature in counter for counter in counters)
            ]:
                return [
                    fmean(score_feature(counter, feature) for feature in known)
                    for counter in counters
                ]

    for doc_id, text in rows:
        if not (words := tokenize(text)):
            yield doc_id, "und", 0.0
            continue
        word_costs = [costs for costs in map(score_word, words) if costs]
        totals = [sum(costs[n] for costs in word_costs) for n in range(len(languages))]
        normalizer = sum(
            10 ** ((min(totals) - total) / sqrt(len(words))) for total in totals
        )
        yield doc_id, languages[totals.index(min(totals))], len(word_costs) / len(
            words
        ) / normalizer


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return language_id.train_language_model(
        table(
            spark,
            tmp_path_factory.mktemp("labelled"),
            TRAINING_ROWS,
            LABELLED_DOCUMENT_SCHEMA,
        )
    )


def test_matches_hand_computed_example(model, make_docs):
    texts = [
        "Kakakakaka!",
        "torikatorikato",
        "wexwexwexwexwex",
        "xb",
        "日本語",
        "12 + 3",
        "",
        None,
    ]
    docs = make_docs(list(enumerate(texts)))
    actual = sorted(collect_rows(language_id.identify_languages(docs, model)))
    assert model.languages == ["kt", "zw"]
    assert [lang for _, lang, _ in actual] == [
        "zw",
        "kt",
        "zw",
        "zw",
        "kt",
        "und",
        "und",
        "und",
    ]
    assert [round(score, 1) for _, _, score in actual] == [1, 1, 1, 1, 0, 0, 0, 0]


def test_filter_keeps_only_confident_predictions(model, make_docs):
    docs = with_conflicting_columns(
        make_docs([(1, "kato ri"), (2, "日本語"), (3, "42"), (4, None)])
    )
    assert_documents(language_id.filter_by_language(docs, model), [(1, "kato ri")])


def test_edge_cases_and_empty_table(model, odd_docs, no_docs):
    actual = collect_rows(language_id.identify_languages(odd_docs, model))
    expected = [
        (n, not any(map(str.isalpha, text or ""))) for n, text in edge_case_documents()
    ]
    assert_same_rows([(n, lang == "und") for n, lang, _ in actual], expected)
    assert all(0 <= score <= 1 for _, _, score in actual)
    assert_same_rows(actual, list(reference_predictions(edge_case_documents())))
    assert collect_rows(language_id.identify_languages(no_docs, model)) == []


def test_ambiguous_texts_and_ties_match_reference(model, make_docs):
    rows = [
        (n, generate_text(n, 1 + n % 5, ("ka", "to", "zub", "wex", "r", "q", "é")))
        for n in range(300)
    ]
    actual = collect_rows(language_id.identify_languages(make_docs(rows), model))
    assert any(0.5 < score < 0.9 for *_, score in actual) and any(
        not score for *_, score in actual
    )
    assert_same_rows(actual, list(reference_predictions(rows)))


def test_filter_keeps_requested_languages_and_writes_output_column(model, make_docs):
    docs = make_docs(
        [(1, "kato ri", "zw"), (2, "zubwex", None), (3, "42", "zw")],
        LABELLED_DOCUMENT_SCHEMA,
    )
    filtered = language_id.filter_by_language(docs, model, wanted=["zw"], into="lang")
    assert collect_rows(filtered) == [(2, "zubwex", "zw")]
    assert get_executed_plan(filtered).count("ArrowEvalPython") == 1


def test_large_texts_respect_sample_limit_and_are_scored_in_full(make_docs):
    rng = random.Random(0)
    unspaced = "".join(rng.choices(string.ascii_letters + string.digits, k=3_000_000))
    rows = [
        (1, f"{unspaced}0{'é0' * 900_000}", "mixed"),
        (2, "ж" * 2_000_000 + " жж", "long"),
    ]
    docs = make_docs(rows, LABELLED_DOCUMENT_SCHEMA)
    trained_model = language_id.train_language_model(docs, sample_bytes=1000)
    words = [
        feature[:-1]
        for feature in trained_model.features.to_pylist()
        if feature.endswith("=")
    ]
    assert len("".join(words).encode()) <= 1000 and len(trained_model.features) <= 6000
    assert {"é", "жж"} <= set(words)
    actual = collect_rows(
        language_id.identify_languages(docs, trained_model), "doc_id", "lang_pred"
    )
    assert sorted(actual) == [(1, "mixed"), (2, "long")]


def test_oversized_model_prunes_rarest_features(model, make_docs):
    pruned_model = language_id.train_language_model(
        make_docs(TRAINING_ROWS, LABELLED_DOCUMENT_SCHEMA), model_bytes=3000
    )
    arrays = (
        pruned_model.features,
        pruned_model.offsets,
        pruned_model.owners,
        pruned_model.savings,
    )
    assert 0 < sum(array.nbytes for array in arrays) <= 3000 < model.savings.nbytes * 3
    assert {"k", "z"} <= set(pruned_model.features.to_pylist())


def test_model_without_labels_drops_only_texts_without_letters(odd_docs):
    empty_model = language_id.train_language_model(
        odd_docs.withColumn("lang", lit(None))
    )
    expected = [
        row for row in edge_case_documents() if any(map(str.isalpha, row[1] or ""))
    ]
    assert_documents(language_id.filter_by_language(odd_docs, empty_model), expected)


@pytest.mark.parametrize(
    "bound", [{"rows_per_language": 20}, {"sample_bytes": 2 * 20 * 6}]
)
def test_training_sample_is_bounded_and_covers_every_language(make_docs, bound):
    words = [
        "".join("abcdefghij"[int(digit)] for digit in f"{n:06}") for n in range(500)
    ]
    rows = [(n, word, "many") for n, word in enumerate(words)] + [
        (500, "zzz", "rare")
    ] * 100
    features = language_id.train_language_model(
        make_docs(rows, LABELLED_DOCUMENT_SCHEMA), **bound
    ).features.to_pylist()
    assert (
        sum(feature.endswith("=") for feature in features) == 21 and "zzz=" in features
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "same", "held" if zlib.crc32(b"%d" % n) % 4 == 2 else "seen")
        for n in range(40)
    ]
    rows = [(n, f"{text} {lang}", lang) for n, text, lang in rows]
    table(spark, tmp_path / "documents.parquet", rows, LABELLED_DOCUMENT_SCHEMA)
    actual = collect_rows(
        queries.document_languages(spark, tmp_path), "doc_id", "held_out", "lang_pred"
    )
    assert sorted(actual) == [(n, lang == "held", "seen") for n, _, lang in rows]


def test_held_out_accuracy(spark, sample_corpus):
    labels = dict(read_stored_rows(sample_corpus, columns=["doc_id", "lang"]))
    held_out = (
        queries.document_languages(spark, sample_corpus).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 200
    )

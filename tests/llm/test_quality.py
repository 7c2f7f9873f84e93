"""Tests that quality metrics match brute force, and policies and ablations use stored bitmasks."""

import random
import re
from collections import Counter

import pytest

from reviewdesk.llm import quality, queries
from tests.llm.corpus import (
    assert_documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORDS = generate_text(0, 40).split()

# Synthetic texts, most with a deliberate defect, paired with the rules they should fail.
QUALITY_FILTER_CASES = [
    (" ".join(WORDS), []),
    (None, ["too_few_words"]),
    (" ".join(WORDS + WORDS[:6]), ["repeated_phrases"]),
    ("## ".join(WORDS), ["symbol_heavy"]),
    (" | ".join(WORDS), ["symbol_heavy", "few_real_words"]),
    (" ".join(WORDS).upper(), ["shouting"]),
    (" ".join(word * 9 for word in WORDS), ["odd_word_length"]),
    (" ".join(WORDS) + ("\n" + "x" * 90) * 2, ["repeated_line_text"]),
    ("\n".join(f"{generate_text(n, 8)}... " for n in range(3)), ["trailing_off"]),
    ("\n".join(f"- {generate_text(n, 8)}" for n in range(3)), ["only_bullets"]),
    (" ".join(f"{word} {word}" for word in WORDS), ["stuttering"]),
    (f"Yes.\n{generate_text(1, 20)}\nYes.", []),
]


def reference_quality_metrics(text):
    words = re.findall(r"(?a)\S+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"(?a)\S", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def spoiled(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("spoiled")
    docs = table(
        spark, data_dir, [(n, text) for n, (text, _) in enumerate(QUALITY_FILTER_CASES)]
    )
    return with_conflicting_columns(docs), quality.build_quality_metrics(
        docs, str(data_dir / "ledger")
    )


def test_each_rule_detects_its_defect(spoiled):
    results = collect_rows(
        quality.apply_policy(spoiled[1]), "doc_id", "reasons", "kept"
    )
    assert sorted(results) == [
        (n, rules, not rules) for n, (_, rules) in enumerate(QUALITY_FILTER_CASES)
    ]
    passing_rows = [
        (n, text) for n, (text, rules) in enumerate(QUALITY_FILTER_CASES) if not rules
    ]
    assert_documents(quality.filter_by_policy(*spoiled), passing_rows)


def test_ablations_count_marginal_effect_of_each_rule(spoiled):
    ablations = {
        rule: stats
        for rule, *stats in collect_rows(quality.compute_rule_ablations(spoiled[1]))
    }
    assert ablations["symbol_heavy"] == [
        True,
        2,
        1,
        40,
        quality.rule_mask("few_real_words"),
    ]
    assert ablations["few_real_words"] == [
        True,
        1,
        0,
        0,
        quality.rule_mask("symbol_heavy"),
    ]
    assert ablations["repeated_lines"] == [
        False,
        2,
        1,
        22,
        quality.rule_mask("repeated_line_text"),
    ]


def test_compare_policies_counts_decision_transitions(spoiled):
    transitions = quality.compare_policies(
        spoiled[1], quality.BASE_POLICY, quality.STANDARD_POLICY
    )
    expected = [(False, False, 2), (True, False, 8), (True, True, 2)]
    assert sorted(collect_rows(transitions.drop("n_words"))) == expected


def test_random_and_edge_case_texts_match_brute_force(make_docs):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "A\n", "\n", "#\t", " ", "😀"]
    rows = edge_case_documents() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ]
    metrics = quality.build_quality_metrics(with_conflicting_columns(make_docs(rows)))
    expected = [(n, *reference_quality_metrics(text)) for n, text in rows]
    assert_same_rows(collect_rows(metrics, "doc_id", *BASE_METRIC_COLUMNS), expected)


def test_empty_table(no_docs):
    metrics = quality.build_quality_metrics(no_docs)
    assert (
        collect_rows(quality.apply_policy(metrics))
        == collect_rows(quality.compute_rule_ablations(metrics))
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    results = queries.quality_verdicts(spark, sample_corpus).collect()
    expected = [
        (n, *reference_quality_metrics(text))
        for n, text in read_stored_rows(sample_corpus)
    ]
    assert_same_rows([row[:6] for row in results], expected)
    for row in results:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert sum(row.kept for row in results) > 0.8 * len(results)

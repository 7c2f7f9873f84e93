"""Tests that shared lines stay only in their first document, despite Bloom filter false positives."""

from math import inf

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewdesk.llm import line_dedup, queries, splits
from reviewdesk.plain_sql import plain_sql
from tests.llm.corpus import assert_documents, edge_case_documents, query_corpus
from tests.support import assert_same_rows, collect_rows


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def rank(doc_id):
        return inf if doc_id is None else doc_id

    min_ranks = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            min_ranks[normalize(line)] = min(
                min_ranks.get(normalize(line), inf), rank(doc_id)
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_ranks[normalize(line)] == rank(doc_id)
        ]
        yield doc_id, text and "\n".join(kept_lines)


def test_matches_hand_computed_example(make_docs):
    docs = make_docs(
        [
            (
                2,
                "Ten chars!\nnine char\nown line here\nown line here\nÉÉÉÉÉÉÉÉÉÉ\néééééé",
            ),
            (1, " ten CHARS!\r\nnine char\nten chars!\néééééééééé\néééééé"),
            (3, "ten chars!\nten chars!"),
            (4, None),
        ]
    )
    assert sorted(collect_rows(line_dedup.dedup_lines(docs))) == [
        (1, " ten CHARS!\r\nnine char\nten chars!\néééééééééé\néééééé", 5, []),
        (2, "nine char\nown line here\nown line here\nÉÉÉÉÉÉÉÉÉÉ\néééééé", 6, [0]),
        (3, "", 2, [0, 1]),
        (4, "", 1, []),
    ]


@pytest.mark.parametrize("split_rows, bits_per_line", [(1000, 24), (2, 24), (1000, 0)])
def test_edge_cases_match_reference_for_any_bloom_filter_config(
    odd_docs, monkeypatch, split_rows, bits_per_line
):
    monkeypatch.setattr(splits, "SPLIT_ROWS", split_rows)
    deduplicated = line_dedup.drop_shared_lines(odd_docs, bits_per_line=bits_per_line)
    assert_documents(deduplicated, reference_line_dedup(edge_case_documents()))


def test_empty_table(no_docs):
    assert collect_rows(line_dedup.dedup_lines(no_docs)) == []


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 255))))
def test_merged_bloom_filters_track_bits_set_at_least_twice(entries):
    word_indices, masks = np.array(entries, np.int64).reshape(-1, 2).T
    expected = {}
    for word_index, bits in entries:
        once, twice = expected.get(word_index, (0, 0))
        expected[word_index] = once | bits, twice | once & bits
    merged = line_dedup.merge_bloom_filters(
        word_indices, masks, np.zeros_like(masks)
    ).to_pylist()
    assert {row["word"]: (row["once"], row["twice"]) for row in merged} == expected


def test_sample_corpus_matches_sql(spark, sample_corpus):
    expected = query_corpus(sample_corpus, plain_sql("shared_lines"))
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_same_rows(collect_rows(queries.shared_lines(spark, sample_corpus)), expected)

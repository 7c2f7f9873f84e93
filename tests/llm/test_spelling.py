"""Tests that chunk and n-gram blocking finds all one-edit word pairs, even in oversized buckets."""

import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import pyarrow as pa
import pytest

from reviewdesk.llm import spelling
from reviewdesk.llm.spelling import (
    group_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from tests.llm.corpus import edge_case_documents
from tests.support import assert_same_rows, collect_rows

WORD_COUNT_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64()})


def is_one_edit_apart(word, other):
    prefix_len = len(commonprefix([word, other]))
    edit_offsets = [(1, 1), (0, 1), (1, 0)]
    return word != other and any(
        word[prefix_len + a :] == other[prefix_len + b :] for a, b in edit_offsets
    )


def reference_spelling_corrections(texts, min_length, min_count):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    candidates = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    corrections = {
        word: candidate
        for word, candidate in candidates.items()
        if counts[candidate] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbours[word]), counts.get(
            corrections.get(word)
        )


def test_group_variants_matches_hand_computed_example(make_docs):
    counts = {"Colour": 24, "color": 12, "colon": 6, "bolon": 3, "dolor": 7, "colo": 99}
    counts |= {"colors": 2, "CAFÉS": 6, "cafés": 6, "cafes": 3, "ocolur": 3}
    docs = make_docs([(1, f"{word}, " * n) for word, n in counts.items()])
    assert sorted(collect_rows(group_variants(extract_word_occurrences(docs)))) == [
        ("bolon", "colon", "colour", 3, 1, 6),
        ("cafes", "cafÉs", "cafÉs", 3, 2, 6),
        ("cafÉs", None, "cafÉs", 6, 2, None),
        ("cafés", None, "cafés", 6, 2, None),
        ("colon", "color", "colour", 6, 2, 12),
        ("color", "colour", "colour", 12, 3, 24),
        ("colour", None, "colour", 24, 1, None),
        ("dolor", None, "dolor", 7, 1, None),
        ("ocolur", None, "ocolur", 3, 0, None),
    ]


def test_finds_all_pairs_with_oversized_buckets_and_long_words(make_docs, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_SIZE", 6)
    short_words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("abé", repeat=size)
    ]
    words = {
        *random.Random(0).sample(short_words, 500),
        *(f"samebeginning{suffix}" for suffix in short_words[:120]),
    }
    long_word = "xy" * 150_000
    words |= {
        long_word,
        f"{long_word}z",
        f"z{long_word[1:]}",
        f"y{long_word}",
        f"{long_word[:-2]}zz",
    }
    actual = collect_rows(
        find_one_edit_pairs(
            make_docs([(word, 1) for word in words], WORD_COUNT_SCHEMA)
        ),
        "word",
        "near",
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_edge_case_documents_match_reference(odd_docs):
    variants_df = group_variants(
        extract_word_occurrences(odd_docs), min_length=3, min_count=2
    )
    expected = list(
        reference_spelling_corrections(
            [text for _, text in edge_case_documents()], 3, 2
        )
    )
    assert any(
        root not in (word, correction) for word, correction, root, *_ in expected
    )
    assert_same_rows(collect_rows(variants_df), expected)


def test_empty_table_and_null_words(no_docs, make_docs):
    assert collect_rows(extract_word_occurrences(no_docs)) == []
    assert (
        collect_rows(group_variants(make_docs([(None, 1)] * 5, WORD_COUNT_SCHEMA)))
        == []
    )


def test_rejects_min_ratio_that_allows_correction_cycles(no_docs):
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(extract_word_occurrences(no_docs), min_ratio=1)

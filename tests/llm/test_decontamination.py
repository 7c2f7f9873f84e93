"""Tests that benchmark n-grams are detected without false negatives or false positives."""

import random
import re

import pyarrow as pa
import pytest

from reviewdesk.llm import decontamination, queries
from reviewdesk.plain_sql import plain_sql
from tests.llm.corpus import (
    assert_documents,
    edge_case_documents,
    generate_text,
    query_corpus,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Synthetic items: one long, two short and equivalent, one with a null ID, and two with no words.
BENCHMARK_ITEMS = [
    (1, "a b c d e f g h i j k"),
    (10, "Élan vital"),
    (9, "Élan, VITAL!"),
    (None, "nameless"),
    (3, "?!"),
    (4, None),
]
DOCS = [
    (1, "x (B-c_d e f g h i j K) y. Élan\nvital z"),
    (2, "a b c d e f g h i x élan vital"),
    (3, "nameless nameless one"),
    (4, None),
]


def reference_decontamination(rows, items, window):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words, matched_ids = tokenize(text), set()
        mask = bytearray(len(words))
        for start in range(len(words)):
            for stop in range(start + 1, min(start + window, len(words)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[start:stop])):
                    mask[start:stop], matched_ids = (
                        b"x" * (stop - start),
                        matched_ids | item_ids,
                    )
        spans = tuple((run.start(), len(run[0])) for run in re.finditer(b"x+", mask))
        yield doc_id, len(words), mask.count(b"x"), spans, tuple(
            sorted(map(str, matched_ids - {None}))
        )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 25])
def test_finds_expected_contamination_with_large_or_small_bloom_filter(
    make_docs, max_index_bytes
):
    actual = decontamination.find_contamination(
        make_docs(DOCS),
        make_docs(BENCHMARK_ITEMS + BENCHMARK_ITEMS, ITEM_SCHEMA),
        max_index_bytes=max_index_bytes,
    )
    assert sorted(collect_rows(actual)) == [
        (1, 15, 12, [(1, 10), (12, 2)], ["1", "10", "9"]),
        (2, 12, 0, [], []),
        (3, 3, 2, [(0, 2)], []),
        (4, 0, 0, [], []),
    ]


def test_removes_contaminated_spans(make_docs):
    docs = with_conflicting_columns(make_docs(DOCS))
    actual = decontamination.cut_contaminated_spans(
        docs, make_docs(BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    assert_documents(actual, [(1, "x () y.  z"), DOCS[1], (3, " one"), (4, None)])


def test_matches_are_exact_with_saturated_bloom_filter(make_docs):
    items = [
        *BENCHMARK_ITEMS,
        *((n, generate_text(f"item {n}", 2 + n % 40)) for n in range(20, 300)),
    ]
    items += [(300, generate_text("shared", 30)), (301, "ab ab"), (302, "a" * 3000)]
    benchmark = make_docs(items, ITEM_SCHEMA)
    filter_bits, _ = decontamination.build_bloom_filter(
        decontamination.benchmark_windows(benchmark), 64
    )
    assert filter_bits.tobytes() == b"\xff" * 64
    docs = with_conflicting_columns(make_docs(edge_case_documents()))
    actual = decontamination.find_contamination(
        docs, benchmark, window=3, max_index_bytes=64
    )
    assert_same_rows(
        [
            (*counts, tuple(spans), tuple(ids))
            for *counts, spans, ids in collect_rows(actual)
        ],
        list(reference_decontamination(edge_case_documents(), items, 3)),
    )


def test_drops_contaminated_edge_case_documents(odd_docs, make_docs):
    passage = generate_text("shared", 12)
    actual = decontamination.drop_contaminated(
        odd_docs, make_docs([(1, passage)], ITEM_SCHEMA)
    )
    expected = [
        row for row in edge_case_documents() if passage not in (row[1] or "").lower()
    ]
    assert_documents(actual, expected)


def test_empty_tables(odd_docs, no_docs, make_docs):
    actual = decontamination.drop_contaminated(odd_docs, make_docs([], ITEM_SCHEMA))
    assert_documents(actual, edge_case_documents())
    assert (
        collect_rows(
            decontamination.find_contamination(
                no_docs, make_docs(BENCHMARK_ITEMS, ITEM_SCHEMA)
            )
        )
        == []
    )


def test_dense_random_overlaps_match_sql(spark, tmp_path):
    rng = random.Random(0)

    def generate_rows(count, min_words, max_words):
        sizes = (rng.randint(min_words, max_words) for _ in range(count))
        return list(enumerate(" ".join(rng.choices("aBé", k=size)) for size in sizes))

    table(spark, tmp_path / "documents.parquet", generate_rows(100, 0, 300))
    table(spark, tmp_path / "benchmark.parquet", generate_rows(60, 5, 20), ITEM_SCHEMA)
    expected = query_corpus(tmp_path, plain_sql("benchmark_overlap"))
    assert_same_rows(collect_rows(queries.benchmark_overlap(spark, tmp_path)), expected)


def test_sample_corpus_matches_sql_without_a_shuffle(spark, sample_corpus):
    report = queries.benchmark_overlap(spark, sample_corpus)
    expected = query_corpus(sample_corpus, plain_sql("benchmark_overlap"))
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(report), expected)
    assert "Exchange" not in get_executed_plan(report)

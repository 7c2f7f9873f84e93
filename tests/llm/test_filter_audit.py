"""Tests that prefix sums over Lehmer ranks match applying every filter order to every document."""

from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewdesk.llm import queries
from reviewdesk.llm.filter_audit import (
    audit_filters,
    find_cheapest_orders,
    lehmer_rank,
    compute_filter_metrics,
    removal_intervals,
)
from reviewdesk.plain_sql import plain_sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SOURCE_DOCUMENT_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("source", pa.string()))
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def failed_filters(doc_id, text, rows):
    words = text.encode().split()
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def reference_filter_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    for partition in {source or "" for *_, source in rows}:
        partition_rows = (row for row in rows if (row[2] or "") == partition)
        docs = [
            (doc_id, failed_filters(doc_id, text or "", rows))
            for doc_id, text, _ in partition_rows
        ]
        steps = []
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = docs, []
            for step, filter_id in enumerate(order, start=1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                n_redundant = sum(filter_id in failed for _, failed in already_removed)
                n_exclusive = sum(failed == {filter_id} for _, failed in docs)
                label_counts = (
                    sum(n in labelled_ids for n, _ in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_exclusive,
                        *label_counts,
                    )
                )
                already_removed += removed
        shapley = {
            x: sum(row[3] for row in steps if row[0][row[1] - 1] == x) for x in "ABCDE"
        }
        yield from ((partition, *row, shapley[row[0][row[1] - 1]]) for row in steps)


def test_lehmer_rank_follows_lexicographic_order():
    assert [lehmer_rank(order, 5) for order in permutations(range(5))] == list(
        range(120)
    )


def test_removal_intervals_cover_each_order_once_at_first_failing_step():
    assert list(removal_intervals(0, 5)) == []
    for mask in range(1, 32):
        actual = [
            (r, step)
            for step, *bounds in removal_intervals(mask, 5)
            for r in range(*bounds)
        ]
        failures_by_order = (
            [mask >> bit & 1 for bit in order] for order in permutations(range(5))
        )
        assert sorted(actual) == [
            (rank, flags.index(1) + 1) for rank, flags in enumerate(failures_by_order)
        ]


def test_custom_filters_match_hand_computed_example(make_docs):
    docs = make_docs(
        [(1, "a", "s"), (2, "a", "s"), (3, "a b", "s"), (4, "a b", "s")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    metrics = compute_filter_metrics(
        docs, make_docs([(2, 1, 0), (4, 0, 1)], LABEL_SCHEMA)
    )
    assert sorted(
        collect_rows(audit_filters(metrics, {"Y": "is_copy", "X": "n_words < 2"}))
    ) == [
        ("s", "XY", 1, 2, 2, 0, 1, 1, 0, 3),
        ("s", "XY", 2, 1, 1, 1, 1, 0, 1, 3),
        ("s", "YX", 1, 2, 2, 0, 1, 1, 1, 3),
        ("s", "YX", 2, 1, 1, 1, 1, 0, 0, 3),
    ]


def test_cheapest_order_depends_on_failures_per_source(make_docs):
    rows = [(n, "a b", "copied") for n in range(10)]
    rows += [(n, f"w{n}", "short") for n in range(10, 20)] + [(20, "c d", None)]
    metrics = compute_filter_metrics(
        make_docs(rows, SOURCE_DOCUMENT_SCHEMA), make_docs([], LABEL_SCHEMA)
    )
    audit = audit_filters(metrics, {"X": "n_words < 2", "Y": "is_copy"})
    assert sorted(collect_rows(find_cheapest_orders(audit, {"X": 1, "Y": 5}))) == [
        ("", "XY", 6, 6),
        ("copied", "YX", 51, 60),
        ("short", "XY", 10, 60),
    ]
    assert ("short", "XY", 0, 50) in collect_rows(find_cheapest_orders(audit, {"Y": 5}))


def test_edge_cases_and_threshold_boundaries_match_reference(make_docs):
    def make_text(n_words, n_distinct):
        return " ".join(f"w{n % n_distinct}" for n in range(n_words))

    texts = [
        make_text(49, 49),
        make_text(50, 50),
        make_text(100, 64),
        make_text(100, 65),
        f"{generate_text(1, 60)} |",
    ]
    texts += ["A" + "é" * 19, "A" + "É" * 18]
    rows = [*edge_case_documents(), *enumerate(texts, start=100)]
    rows = [(*row, [None, "", "web", "Web"][n % 4]) for n, row in enumerate(rows)]
    labels = [
        (9, 1, 0),
        (9, 1, 1),
        (5, None, 1),
        (None, 1, 1),
        (100, 1, None),
        (999, 1, 1),
    ]
    docs = with_conflicting_columns(make_docs(rows, SOURCE_DOCUMENT_SCHEMA))
    audit = audit_filters(compute_filter_metrics(docs, make_docs(labels, LABEL_SCHEMA)))
    assert_same_rows(collect_rows(audit), list(reference_filter_audit(rows, labels)))


def test_empty_tables(no_docs, make_docs):
    metrics = compute_filter_metrics(
        no_docs.withColumn("source", lit("s")), make_docs([], LABEL_SCHEMA)
    )
    audit = audit_filters(metrics)
    assert (
        collect_rows(audit) == collect_rows(find_cheapest_orders(audit, {"A": 1})) == []
    )
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(metrics, dict.fromkeys("ABCDEFGH", "is_copy"))


def test_sample_corpus_matches_sql(spark, sample_corpus):
    report = queries.filter_interactions(spark, sample_corpus)
    assert [dtype for _, dtype in report.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_same_rows(
        collect_rows(report),
        query_corpus(sample_corpus, plain_sql("filter_interactions")),
    )

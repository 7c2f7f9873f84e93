"""Tests that signatures have no false negatives and links and clusters match an all-pairs join."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewdesk.llm import jaccard_join, partenum, queries, splits
from reviewdesk.llm.shingle_keys import keyed_sets, build_shingle_sets
from reviewdesk.plain_sql import plain_sql
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(sets, threshold_percent):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            yield i, j, len(left & right), len(left | right)


def reference_jaccard_clusters(rows):
    sets = [reference_shingles(text) for _, text in rows]
    clusters = {row: {row} for row in range(len(rows))}
    for left, right, *_ in reference_similar_pairs(sets, 80):
        merged = clusters[left] | clusters[right]
        clusters.update(dict.fromkeys(merged, merged))
    for row, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in clusters[row]} - {None}
        yield doc_id, len(sets[row]), min(ids, default=None)


def generate_near_duplicates(seed, count):
    """Generate texts by slightly mutating earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(f"{seed} {size}", size).split() for size in (6, 12, 30, 70, 160)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 1 + len(words) // 30)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                rng.random(), rng.randint(0, 2)
            ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


@settings(deadline=None)
@given(
    st.lists(st.text("aAé \n\0") | st.text("ab", min_size=7, max_size=60), min_size=1)
)
def test_distinct_hash_counts_match_distinct_shingle_counts(texts):
    elements, offsets = build_shingle_sets(
        pa.array([text.encode() for text in texts]), 3
    )
    expected = [reference_shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert len(set(elements)) == len(set().union(*expected))


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_threshold_share_a_key_under_worst_case_ordering(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 200), 1000, 5003]:
        n_different = union_size * (100 - percent) // 100
        for n_right_only in {0, n_different // 2, int(rng.integers(n_different + 1))}:
            elements = rng.integers(0, 2**64, union_size, np.uint64)
            left = elements[n_right_only:]
            right = elements[: union_size - n_different + n_right_only]
            sets = partenum.HashSets(
                np.append(left, right), np.cumsum([0, len(left), len(right)])
            )
            signatures = [
                partenum.sign(sets, percent, as_probe) for as_probe in (False, True)
            ]
            values, counts = np.unique_counts(
                np.hstack([batch.values for batch in signatures])
            )
            key_counts = Counter()
            for batch in signatures:
                # Sort shared signatures last, and treat no signature as unique.
                is_shared = np.isin(batch.values, values[counts > 1]).astype(np.uint64)
                key_counts.update(
                    partenum.select_prefix_signatures(
                        batch, is_shared << 63 | batch.values >> 1
                    )[1]
                )
            assert max(key_counts.values()) == 2


def test_matches_hand_computed_example(make_docs):
    texts = [
        "a b c d e f g h",
        "A  b\nc d e f g h i",
        "a b c d e f g h i j",
        "a b c d e f g",
    ]
    texts += ["x É", "X É", "x é", "", " ", None]
    groups = jaccard_join.find_similarity_groups(make_docs(list(enumerate(texts))))
    sizes = [4, 5, 6, 3, 1, 1, 1, 0, 0, 0]
    components = [0, 0, 0, 3, 4, 4, 6, 7, 8, 9]
    assert sorted(collect_rows(groups)) == list(zip(range(10), sizes, components))


def test_edge_cases_and_near_duplicates_match_reference_with_small_tiles(
    make_docs, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 2000)
    monkeypatch.setattr(splits, "SPLIT_ROWS", 64)
    rows = [
        *edge_case_documents(),
        *enumerate(generate_near_duplicates(1, 500), start=100),
    ]
    groups = jaccard_join.find_similarity_groups(
        with_conflicting_columns(make_docs(rows))
    )
    assert_same_rows(collect_rows(groups), list(reference_jaccard_clusters(rows)))


def test_join_finds_all_links_between_distinct_sets(make_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 4000)
    texts = generate_near_duplicates(2, 200)
    members, links = jaccard_join.jaccard_join(make_docs(list(enumerate(texts))), 2, 70)
    sets = {
        node: reference_shingles(texts[n], 2)
        for n, node in collect_rows(members, "doc_id", "node")
    }
    assert len(sets) == len({frozenset(reference_shingles(text, 2)) for text in texts})
    nodes = sorted(sets)
    expected = reference_similar_pairs([sets[node] for node in nodes], 70)
    assert_same_rows(
        collect_rows(links), [(nodes[i], nodes[j], *sizes) for i, j, *sizes in expected]
    )


def test_link_counts_with_edge_cases_and_many_exact_duplicates(make_docs):
    texts = generate_near_duplicates(3, 150)
    rows = [*edge_case_documents(), *enumerate([*texts, *[texts[4]] * 100], start=100)]
    links = reference_similar_pairs([reference_shingles(text) for _, text in rows], 80)
    expected = Counter(row for left, right, *_ in links for row in (left, right))
    assert (
        max(expected.values()) > 100
    ), "the copies are also similar to a different text"
    join_result = jaccard_join.jaccard_join(with_conflicting_columns(make_docs(rows)))
    assert_same_rows(
        collect_rows(jaccard_join.count_links(join_result), "doc_id", "n_links"),
        [(doc_id, expected[row]) for row, (doc_id, _) in enumerate(rows)],
    )


def test_shared_passage_and_exact_duplicates_produce_few_candidates(make_docs):
    rows = [
        (n, f"{generate_text('quoted', 100)} {generate_text(n, 100)}")
        for n in range(1000)
    ]
    rows += [(n, generate_text("copied", 100)) for n in range(1000, 2000)]
    assert keyed_sets(make_docs(rows), 5, 80).filter("size(keys) > 0").count() < 20


def test_texts_dominated_by_shared_passage_avoid_all_pairs_comparison(
    make_docs, monkeypatch
):
    def spy_tiles(canopies, sets):
        tiles = original_tiles(canopies, sets)
        tile_sizes.extend(collect_rows(tiles.count(), "count"))
        return tiles

    tile_sizes = []
    original_tiles = jaccard_join._tiles
    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 5000)
    suffixes = (
        " ".join(f"w{n}.{word}" for word in range(8 + n % 20)) for n in range(1500)
    )
    rows = [
        (n, f"{generate_text('quoted', 104)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    groups = collect_rows(jaccard_join.find_similarity_groups(make_docs(rows)))
    # With 100 shared shingles, two texts match if they have at most 25 unshared shingles in total.
    assert sorted(groups) == [
        (n, 108 + n % 20, 0 if n % 20 <= 9 else n) for n in range(1500)
    ]
    assert sum(count for (count,) in tile_sizes) < len(rows)


def test_empty_table(no_docs):
    assert collect_rows(jaccard_join.find_similarity_groups(no_docs)) == []
    assert (
        collect_rows(jaccard_join.count_links(jaccard_join.jaccard_join(no_docs))) == []
    )


def test_sample_corpus_matches_sql(spark, sample_corpus):
    expected = query_corpus(sample_corpus, plain_sql("jaccard_groups"))
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(
        collect_rows(queries.jaccard_groups(spark, sample_corpus)), expected
    )

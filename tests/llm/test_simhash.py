"""Tests for SimHash fingerprints, the fuzzy keys' recall guarantee, and near-duplicate clusters."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reviewdesk.llm import queries, simhash
from reviewdesk.llm.golay import generate_fuzzy_keys, find_nearby_codewords
from tests.llm.corpus import (
    assert_documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)
    )
    return int("".join(majority_bits) or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(values):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def reference_simhash_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    components = find_connected_components(values, find_hamming_pairs(values))
    for doc_id, value in fingerprints:
        ids = (
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        )
        yield doc_id, value, min(ids, default=None)


def test_segment_has_one_or_six_nearby_codewords():
    codewords = find_nearby_codewords(
        np.random.default_rng(0).integers(0, 1 << 23, 5000)
    )
    assert {len(set(row) - {-1}) for row in codewords.tolist()} == {1, 6}


@pytest.mark.parametrize("value", [0, -1, 0x3A5C_96F0_1B2D_E487])
def test_fingerprints_within_hamming_distance_three_share_a_key(value):
    bit_positions = (
        bits for count in (1, 2, 3) for bits in combinations(range(64), count)
    )
    error_masks = [sum(1 << bit for bit in bits) for bits in bit_positions]
    neighbors = np.array(error_masks, np.uint64).view(np.int64) ^ value
    matched = set()
    for (query_keys, _, is_primary), (keys, fingerprints, _) in zip(
        generate_fuzzy_keys(np.array([value])), generate_fuzzy_keys(neighbors)
    ):
        matched.update(fingerprints[keys == query_keys[is_primary]])
    assert matched == set(neighbors)


def test_skewed_buckets_and_long_chains_preserve_connected_components(
    make_docs, monkeypatch
):
    monkeypatch.setattr(simhash, "PART_SIZE", 8)
    rng = random.Random(1)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [flip_random_bits(2**63, rng.randint(1, 4)) for _ in range(300)] + [
        rng.getrandbits(64)
    ]
    for _ in range(100):
        values.append(flip_random_bits(values[-1], rng.choice([3, 3, 3, 4])))
    signed = [value - (value >> 63 << 64) for value in values]
    df = make_docs(
        [(value,) for value in signed], pa.schema({"fingerprint": pa.int64()})
    )
    links = collect_rows(simhash.link_fingerprints(df))
    assert find_connected_components(signed, links) == find_connected_components(
        signed, find_hamming_pairs(signed)
    )


def test_keys_are_generated_once_across_all_shuffle_partitions(spark):
    keys = simhash.explode_fuzzy_keys(
        spark.range(1000).selectExpr("xxhash64(id) AS fingerprint")
    )
    plan = get_executed_plan(keys)
    assert plan.count("MapInArrow") == 1 and ", 8), REPARTITION_BY_NUM" in plan
    assert keys.selectExpr("spark_partition_id()").distinct().count() == 8


def test_edge_cases_match_reference(odd_docs):
    actual = collect_rows(simhash.find_near_duplicate_groups(odd_docs))
    unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert_same_rows(unsigned, list(reference_simhash_clusters(edge_case_documents())))


def test_keeps_exactly_one_row_per_cluster(make_docs):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        *[(7, other_text)] * 2,
        (8, None),
        (9, " "),
    ]
    deduplicated = simhash.drop_near_duplicates(
        with_conflicting_columns(make_docs(rows))
    )
    assert_documents(deduplicated, [(3, f"{text} more"), (7, other_text), (8, None)])


def test_empty_table(no_docs):
    assert collect_rows(simhash.find_near_duplicate_groups(no_docs)) == []


def test_rejects_max_distance_above_three_bits(no_docs):
    with pytest.raises(ValueError, match="3 bits"):
        simhash.link_fingerprints(no_docs, max_distance=4)


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    clusters = reference_simhash_clusters(read_stored_rows(sample_corpus))
    expected = [
        (n, f"{value:016x}", component_id) for n, value, component_id in clusters
    ]
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, sample_corpus)), expected
    )

"""Tests for distributed suffix sorting and substring deduplication against brute-force references."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest

from reviewdesk.llm import planes, queries
from reviewdesk.llm.block_ranking import (
    BlockStrings,
    LexicographicOrder,
    Records,
    rank_records,
)
from reviewdesk.llm.difference_cover import rank_suffixes
from reviewdesk.llm.planes import first_occurrence_indices, pack, unpack_matrix
from reviewdesk.llm.substring_dedup import (
    dedup_substrings,
    drop_repeated_substrings,
    find_repeated_passages,
)
from reviewdesk.llm.text_blocks import partition_into_blocks, find_string_offsets
from tests.llm.corpus import (
    assert_documents,
    edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def reference_substring_dedup(rows, window):
    """Yield (doc ID, size, removed byte count, removed span count, retained bytes) for each row."""
    bodies = [(text or "").encode() for _, text in rows]

    def hash_windows(body):
        return (hash(body[i : i + window]) for i in range(len(body) - window + 1))

    counts = Counter(
        window_hash for body in bodies for window_hash in hash_windows(body)
    )
    for (doc_id, _), body in zip(rows, bodies):
        keep_mask = bytearray(b"\1" * len(body))
        for start, window_hash in enumerate(hash_windows(body)):
            if counts[window_hash] > 1:
                keep_mask[start : start + window] = bytes(window)
        n_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        yield doc_id, len(body), keep_mask.count(0), n_spans, bytes(
            compress(body, keep_mask)
        )


def reference_repeated_passages(texts, window):
    """For each text, yield the (word offset, word count) spans covered by repeated n-grams."""
    texts = [(text or "").encode().split() for text in texts]

    def iter_ngrams(words):
        return (tuple(words[i : i + window]) for i in range(len(words) - window + 1))

    counts = Counter(ngram for words in texts for ngram in iter_ngrams(words))
    for words in texts:
        repeat_mask = bytearray(len(words))
        for start, ngram in enumerate(iter_ngrams(words)):
            if counts[ngram] > 1:
                repeat_mask[start : start + window] = b"x" * window
        yield tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"x+", repeat_mask)
        )


def summarize_result(result_df):
    return [
        (
            doc_id,
            size,
            sum(end - start for start, end in spans),
            len(spans),
            bytes(retained),
        )
        for doc_id, size, spans, retained in collect_rows(result_df)
    ]


# The largest range size makes ranks wider than 32 bits, as they are in a large corpus.
@pytest.mark.parametrize("depth, range_size", [(4, 200), (50, 200), (50, 1 << 30)])
def test_ranks_order_all_suffixes_across_blocks(make_docs, depth, range_size):
    rng = random.Random(depth)
    blocks = [
        bytes(rng.choices([0, 1, 2], [1, 300, 12], k=size))
        for size in (900, 901, 902, 2)
    ]
    blocks += [b"\1" * 1500, blocks[0][100:]]
    packed = [
        (n, pack(np.frombuffer(block, np.uint8)[None]))
        for n, block in enumerate(blocks)
    ]
    blocks_df = make_docs(
        packed, pa.schema({"block": pa.int32(), "symbols": pa.binary()})
    )
    ranked = rank_suffixes(
        BlockStrings(blocks_df, sum(map(len, blocks))), depth, range_size
    )
    rank_counts = Counter()
    for block_id, ranks in collect_rows(ranked.rows):
        for start, rank in enumerate(unpack_matrix(ranks)[0].tolist()):
            prefix = blocks[block_id][start : start + depth]
            assert (rank > 0) == (len(prefix) == depth and 0 not in prefix)
            rank_counts[prefix, rank] += rank > 0
    prefixes, ranks = zip(*sorted(+rank_counts))
    assert len(set(prefixes)) == len(prefixes)
    assert list(ranks) == sorted(set(ranks))
    assert all(rank % 2 == (count > 1) for (_, rank), count in (+rank_counts).items())


@pytest.mark.parametrize("n_blocks", [2, 160])
def test_sort_partition_count_scales_with_record_count(spark, n_blocks):
    def build_records(symbols):
        return Records(len(symbols), np.arange(len(symbols)), [symbols])

    symbols = np.random.default_rng(0).permutation(500 * n_blocks).astype(np.uint32)
    packed = [
        (n, pack(block[None])) for n, block in enumerate(symbols.reshape(n_blocks, -1))
    ]
    blocks_df = spark.createDataFrame(packed, "block int, symbols binary")
    plan = get_executed_plan(
        rank_records(
            blocks_df, build_records, LexicographicOrder(), len(symbols), 500
        ).rows
    )
    partition_counts = [
        int(count) for count in re.findall(r"Exchange .*, (\d+)\), REPARTITION", plan)
    ]
    expected = max(n_blocks / 4, min(n_blocks, spark.sparkContext.defaultParallelism))
    assert plan.count("Exchange") == 2 and partition_counts == pytest.approx(
        [expected, n_blocks], abs=2
    )


def test_hash_collisions_do_not_merge_distinct_records(monkeypatch):
    records = np.array([[1, 2, 1, 2, 1, 3], [7, 7, 7, 7, 8, 7]], np.uint32)
    assert first_occurrence_indices(records).tolist() == [0, 1, 0, 1, 4, 5]
    # With this base, all hashes collide.
    monkeypatch.setattr(planes, "HASH_BASE", 0)
    assert first_occurrence_indices(records).tolist() == [0, 1, 0, 3, 4, 5]


def test_shared_passage_is_aligned_and_distributed_across_blocks(make_docs):
    passage = bytes(random.Random(0).choices(b"abcdefgh ", k=120))
    bodies = {b"%d" % n: b"<%04d" % n + passage + b"%04d>" % n for n in range(2000)}
    schema = pa.schema({"digest": pa.binary(), "body": pa.binary()})
    blocks = partition_into_blocks(
        make_docs(list(bodies.items()), schema), 20_000, period=27, margin=5
    )
    for _, packed, digests in collect_rows(blocks.rows):
        symbols = unpack_matrix(packed)[0]
        text = (symbols - np.uint8(1)).tobytes()
        assert len(text) < 2 * blocks.block_size
        assert len(set(find_string_offsets(symbols) % 27)) == 1
        for offset, digest in zip(find_string_offsets(symbols), digests, strict=True):
            assert text.startswith(bodies.pop(bytes(digest)) + b"\xff", offset)
    assert not bodies


def test_drop_repeated_substrings_matches_hand_computed_example(make_docs):
    rows = [
        (1, "xabcdy"),
        (2, "abcd"),
        (3, "zzzzz"),
        (4, "qqqq"),
        (5, "ab"),
        (6, "cd"),
        (7, None),
    ]
    rows += [(8, "uvwé!"), (9, "uvwè?")]
    deduped_df = drop_repeated_substrings(
        with_conflicting_columns(make_docs(rows)), min_bytes=4
    )
    expected_texts = ["xy", "", "", "qqqq", "ab", "cd", None, "!", "?"]
    assert_documents(deduped_df, enumerate(expected_texts, start=1))


def test_dedup_handles_edge_cases_and_dense_repeats_in_small_blocks(make_docs):
    rng = random.Random(0)
    rows = edge_case_documents()
    rows += [
        (100 + n, "".join(rng.choices("abé", k=rng.randint(0, 900)))) for n in range(20)
    ]
    result_df = dedup_substrings(make_docs(rows), min_bytes=14, block_size=4000)
    assert_same_rows(
        summarize_result(result_df), list(reference_substring_dedup(rows, 14))
    )


def test_find_repeated_passages_handles_edge_cases_and_dense_repeats(make_docs):
    rng = random.Random(0)
    rows = edge_case_documents()
    rows += [
        (100 + n, " ".join(rng.choices(["a", "A", "é\n"], k=90))) for n in range(20)
    ]
    actual = find_repeated_passages(
        with_conflicting_columns(make_docs(rows)), min_words=8
    ).collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_repeated_passages([text for _, text in rows], 8),
    )
    assert_same_rows(
        [(row.doc_id, tuple(row.passages)) for row in actual], list(expected)
    )
    assert {row.spans for row in actual} == {"mine"}


def test_empty_table(no_docs):
    assert collect_rows(dedup_substrings(no_docs, min_bytes=6)) == []
    assert collect_rows(find_repeated_passages(no_docs, min_words=2)) == []


def test_sample_corpus_matches_reference(spark, sample_corpus):
    deduped_rows = list(reference_substring_dedup(read_stored_rows(sample_corpus), 400))
    expected = [
        (*counts, sha256(retained).hexdigest()) for *counts, retained in deduped_rows
    ]
    assert any(n_spans > 1 for _, _, _, n_spans, _ in expected)
    report = queries.repeated_substrings(spark, sample_corpus).collect()
    assert_same_rows([row[:5] for row in report], expected)
    passages = list(
        reference_repeated_passages(
            [retained.decode(errors="replace") for *_, retained in deduped_rows], 51
        )
    )
    assert any(passages)
    assert_same_rows(
        [(row.doc_id, tuple(row.passages), row.n_repeats) for row in report],
        [
            (row[0], doc_passages, row[3] + len(doc_passages))
            for row, doc_passages in zip(deduped_rows, passages)
        ],
    )

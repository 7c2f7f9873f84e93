"""Tests that chunked token counts match the tokenizer libraries' counts on the full texts."""

import json
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewdesk.llm import queries
from reviewdesk.llm.sources import resolve_tokenizer_path
from reviewdesk.llm.token_counts import count_tokens
from reviewdesk.llm.token_encoders import JsonEncoder, SentencePieceEncoder
from tests.llm.corpus import (
    edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Fragments that tokenize differently depending on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *" \n\t,.!'<|=7aİΣé語、😀▁  ̸́\x1c\x85",
    "'ll",
    "  ",
    "the",
    " ÀßЯ",
    "<|endoftext|>",
]


def reference_token_counts(path, rows):
    if str(path).endswith(".json"):
        tokenizer = Tokenizer.from_file(str(path))
        encodings = [
            tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
        ]
    else:
        encodings = SentencePieceProcessor(model_file=path).encode(
            [text or "" for _, text in rows]
        )
    return [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(rows, encodings)
    ]


def generate_edge_case_rows():
    rng = random.Random(0)
    return [
        (100 + n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 150)))
        for n in range(900)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_are_exact_with_small_chunks_and_growing_overlaps(make_docs, name):
    path = resolve_tokenizer_path(name)
    rows = edge_case_documents() + generate_edge_case_rows()
    encoder_cls = JsonEncoder if name.endswith(".json") else SentencePieceEncoder
    assert encoder_cls(Path(path).read_bytes()).can_cut
    counts_df = count_tokens(
        with_conflicting_columns(make_docs(rows)), path, chunk_chars=50, overlap=24
    )
    assert_same_rows(collect_rows(counts_df), reference_token_counts(path, rows))


def test_skips_chunking_for_tokenizer_without_safe_boundaries(make_docs, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a "},
        "content": "",
    }
    path = tmp_path / "other.json"
    rows = generate_edge_case_rows()
    path.write_text(json.dumps(config))
    counts_df = count_tokens(make_docs(rows), path, chunk_chars=20, overlap=8)
    assert_same_rows(collect_rows(counts_df), reference_token_counts(path, rows))


def test_empty_table_and_null_text(no_docs, make_docs):
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    assert collect_rows(count_tokens(no_docs, path)) == []
    assert collect_rows(count_tokens(make_docs([(1, None)]), path)) == [(1, 0, 0)]


def test_sample_corpus_matches_reference(spark, sample_corpus):
    counts = reference_token_counts(
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        read_stored_rows(sample_corpus),
    )
    expected = [(*row, row[-1] > 2048) for row in counts]
    assert_same_rows(
        collect_rows(queries.document_token_counts(spark, sample_corpus)), expected
    )

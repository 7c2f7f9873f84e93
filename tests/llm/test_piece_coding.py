"""Tests that the transducer's shortest paths give the same token IDs as SentencePiece."""

import random
import tracemalloc
from base64 import b64encode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from reviewdesk.llm import queries
from reviewdesk.llm.piece_coding import decode_pieces, encode_pieces
from reviewdesk.llm.piece_transducer import START, PieceTransducer
from reviewdesk.llm.sources import resolve_tokenizer_path
from tests.llm.corpus import (
    edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def model():
    return proto.ModelProto.FromString(
        Path(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )


def squeezing(model):
    model.normalizer_spec.remove_extra_whitespaces = True


def without_prefix(model):
    model.normalizer_spec.add_dummy_prefix = False


def as_unigram(model):
    # Use small synthetic integer scores so that sums are exact at any floating-point precision.
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece_id, entry in enumerate(model.pieces):
        entry.score = -(piece_id % 13 + 2)


def expected_rows(processor, rows):
    encoded = [(n, text or "", processor.encode(text or "")) for n, text in rows]
    return [
        (n, tuple(ids), processor.decode(ids) == text or not text)
        for n, text, ids in encoded
    ]


def collect_encoded_rows(encoded):
    return [
        (row.doc_id, tuple(row.token_ids), row.round_trip) for row in encoded.collect()
    ]


@pytest.mark.parametrize("change", [None, squeezing, without_prefix, as_unigram])
def test_random_and_edge_case_texts_match_sentencepiece(
    make_docs, tmp_path, model, change
):
    if change:
        change(model)
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    rng = random.Random(0)
    pieces = [entry.piece.replace("▁", " ") for entry in model.pieces] + [
        " ",
        "\n",
        "🫠",
    ] * 2000
    rows = edge_case_documents() + [
        (100 + n, "".join(rng.choices(pieces, k=40))) for n in range(500)
    ]
    rows += [(1000 + n, " " * n + "x" + "=" * n + " " * n) for n in range(50)]
    encoded = encode_pieces(
        with_conflicting_columns(make_docs(rows)), tmp_path / "changed.model"
    )
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert_same_rows(collect_encoded_rows(encoded), expected_rows(processor, rows))


@pytest.mark.parametrize("change", [None, squeezing, without_prefix, as_unigram])
def test_windowed_search_matches_sentencepiece_for_any_window_size(model, change):
    if change:
        change(model)
    transducer = PieceTransducer.compile(model.SerializeToString())
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    pieces = [entry.piece.replace("▁", "") for entry in model.pieces] + [
        "  ",
        "🫠",
    ] * 500
    texts = [
        "".join(rng.choices(pieces, k=300)),
        "=" * 333,
        "ab" * 99,
        " " * 70,
        f"{'x':^90}",
        "",
    ]
    for text in texts:
        for window in (1, 7, 100):
            chunks = transducer.long_path(
                text, START, transducer.pair_acceptor(), window
            )
            assert np.concatenate(list(chunks)).tolist() == processor.encode(text)


def test_search_memory_does_not_grow_with_text_length(model):
    transducer = PieceTransducer.compile(model.SerializeToString())
    acceptor = transducer.pair_acceptor()
    base_text = b64encode(random.Random(3).randbytes(750)).decode()

    def measure_peak_memory(text):
        tracemalloc.start()
        try:
            assert sum(
                map(len, transducer.long_path(text, START, acceptor, window=1000))
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(base_text * 2)
    assert measure_peak_memory(base_text * 100) < 1.5 * measure_peak_memory(
        base_text * 4
    )


def test_large_text_without_spaces_matches_sentencepiece(make_docs, model):
    rows = [
        (1, b64encode(random.Random(4).randbytes(75_000)).decode() * 20),
        (2, "short"),
    ]
    encoded = encode_pieces(
        make_docs(rows, files=1),
        resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE),
    )
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert sorted(collect_encoded_rows(encoded)) == expected_rows(processor, rows)


def test_decoding_arbitrary_ids_matches_sentencepiece(make_docs, model):
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    rng = random.Random(1)
    sequences = [
        [1, *rng.choices([0, *range(3, 700)], k=n % 12), 2] for n in range(300)
    ]
    rows = [*enumerate(sequences), (-1, None), (-2, []), (-3, [264, None, 32_000, -1])]
    schema = pa.schema({"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())})
    url = Path(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)).as_uri()
    expected = {-1: "", -2: "", -3: "a ⁇  ⁇  ⁇ "} | dict(
        enumerate(map(processor.decode, sequences))
    )
    assert dict(collect_rows(decode_pieces(make_docs(rows, schema), url))) == expected


def test_compile_rejects_model_without_byte_fallback(model):
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceTransducer.compile(model.SerializeToString())


def test_empty_table_and_null_text(no_docs, make_docs):
    path = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    assert collect_rows(encode_pieces(no_docs, path)) == []
    assert collect_rows(encode_pieces(make_docs([(1, None)]), path)) == [(1, [], True)]


def test_sample_corpus_matches_sentencepiece(spark, sample_corpus, model):
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    actual = collect_encoded_rows(queries.piece_encodings(spark, sample_corpus))
    assert_same_rows(actual, expected_rows(processor, read_stored_rows(sample_corpus)))
    assert all(round_trip for _, _, round_trip in actual)

"""SentencePiece encoding and decoding using a compiled transducer.

The model is compiled once and broadcast, and no shuffle is needed. Pieces never span the start
of a word, so every path passes through the lexicon's start state there. Each task therefore
splits its texts at those boundaries and encodes each distinct part only once.

Long parts are encoded in windows, using under 50 MB regardless of length. In addition, a task
needs about 25 times the size of its longest text to hold the text, its ids and the decoded copy.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, starmap
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from reviewdesk.llm.batches import (
    slice_by_bytes,
    dictionary_encode_parts,
    flatten_bytes,
    map_texts,
    release_memory,
)
from reviewdesk.llm.columns import text_bytes
from reviewdesk.llm.piece_transducer import (
    START,
    WORD,
    WORD_BOUNDARY_MARKER,
    PairAcceptor,
    PieceTransducer,
)
from reviewdesk.llm.sources import read_tokenizer

# Texts are encoded in slices of this size; larger slices benefit more from word deduplication.
_SLICE_BYTES = 32 << 20
_TREE_BYTES = 1 << 18
_WINDOW = 1 << 16

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODING_TYPE = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "round_trip": pa.bool_()})
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str | PathLike, carried: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row and return the ``carried`` columns, ``token_ids`` and ``round_trip``.

    No BOS or EOS tokens are added, and a null or empty text has no ids. ``round_trip`` is true
    if decoding the ids reproduces the text. It is false when normalisation is lossy, for example
    when the text contains a literal word boundary marker.
    """
    broadcast_model = _broadcast_transducer(docs.sparkSession, model_path)

    def make_encoder() -> Callable[[pa.Array], Iterator[pa.Array]]:
        transducer = PieceTransducer(**broadcast_model.value)
        acceptor = transducer.pair_acceptor()

        def add_round_trip_flag(texts: pa.Array, ids: pa.Array) -> pa.Array:
            round_trip = pc.equal(_decode_ids(transducer, ids).cast(texts.type), texts)
            return pa.StructArray.from_arrays(
                [ids, round_trip], fields=list(_ENCODING_TYPE)
            )

        return lambda texts: starmap(
            add_round_trip_flag, _encode_texts(transducer, acceptor, texts)
        )

    encoding = map_texts(text_bytes(), make_encoder, _ENCODING_TYPE, _SLICE_BYTES)
    return docs.select(*carried, encoding.alias("_encoding")).select(
        *carried, "_encoding.*"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | PathLike) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    A null array and control ids decode to the empty string. A null or out-of-range id decodes
    as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_model = _broadcast_transducer(encoded_df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(PieceTransducer(**broadcast_model.value), ids)

    return encoded_df.select(
        "doc_id", decode(coalesce("token_ids", array())).alias("text")
    )


def _broadcast_transducer(spark: SparkSession, model_path: str | PathLike) -> Broadcast:
    transducer = PieceTransducer.compile(read_tokenizer(spark, model_path))
    return spark.sparkContext.broadcast(vars(transducer))


def _encode_texts(
    transducer: PieceTransducer, acceptor: PairAcceptor, texts: pa.Array
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Encode the texts and yield (texts, token ids) in small batches."""
    distinct_parts, groups = dictionary_encode_parts(texts)
    release_memory()
    # A text's leading part starts in a different normaliser state, so it is encoded separately.
    group_starts = [np.unique(text_offsets)[:-1] for _, _, text_offsets in groups]
    leading_parts = np.unique(
        np.hstack(
            [parts[starts] for (_, parts, _), starts in zip(groups, group_starts)]
        )
    )
    is_inner = np.zeros(len(distinct_parts), bool)
    for (_, parts, _), starts in zip(groups, group_starts):
        is_inner[np.delete(parts, starts)] = True
    chunks = [pa.array([], _TOKEN_IDS_TYPE)]
    inner_indices = _encode_parts(
        transducer, acceptor, pc.if_else(is_inner, distinct_parts, b""), WORD, chunks
    )
    leading_indices = _encode_parts(
        transducer, acceptor, distinct_parts.take(leading_parts), START, chunks
    )
    encoded_parts = pa.concat_arrays(chunks)
    del chunks
    for (rows, parts, text_offsets), starts in zip(groups, group_starts):
        encoded_indices = inner_indices[parts]
        encoded_indices[starts] = leading_indices[
            np.searchsorted(leading_parts, parts[starts])
        ]
        ids = encoded_parts.take(encoded_indices)
        release_memory()
        yield texts[rows], pa.ListArray.from_arrays(
            ids.offsets.take(text_offsets), ids.values
        )


def _encode_parts(
    transducer: PieceTransducer,
    acceptor: PairAcceptor,
    parts: pa.Array,
    state: int,
    chunks: list,
) -> np.ndarray:
    """Append the parts' token ids to ``chunks`` and return each part's row index across chunks."""
    order = pc.sort_indices(parts)
    row_offset = sum(map(len, chunks))
    sorted_parts = parts.take(order).cast(pa.large_string())
    for rows in slice_by_bytes(sorted_parts, _TREE_BYTES):
        texts = sorted_parts[rows].to_pylist()
        if len(texts) == 1:
            ids = np.concatenate(
                [*transducer.long_path(texts[0], state, acceptor, _WINDOW)]
            )
            offsets = [0, len(ids)]
        else:
            inputs = [transducer.normalise(text, state)[0] for text in texts]
            ids, offsets = transducer.shortest_paths(inputs, acceptor)
        chunks.append(pa.ListArray.from_arrays(offsets, ids))
    return row_offset + np.argsort(order.to_numpy())


def _decode_ids(transducer: PieceTransducer, ids: pa.Array) -> pa.Array:
    flat_ids, offsets = ids.flatten().fill_null(-1).to_numpy(), ids.offsets.to_numpy()
    if (
        is_unknown := flat_ids.view(f"u{flat_ids.itemsize}") >= len(transducer.pieces)
    ).any():
        flat_ids = np.where(is_unknown, transducer.unknown_id, flat_ids)
    # A leading boundary marker is the dummy prefix, unless the normaliser just maps spaces 1:1.
    strip_prefix = transducer.normalise(" ", START)[0] != WORD_BOUNDARY_MARKER

    def decode_row(row_ids: np.ndarray) -> str:
        pieces = (
            transducer.pieces[token_id]
            for token_id in row_ids
            if transducer.surfaces[token_id].as_py()
        )
        skip_first_byte = strip_prefix and next(pieces, "").startswith(
            WORD_BOUNDARY_MARKER
        )
        chunks = (
            transducer.surfaces.take(row_ids[i : i + _WINDOW])
            for i in range(0, len(row_ids), _WINDOW)
        )
        return _decode_utf8_lossy(
            b"".join(flatten_bytes(chunk)[0] for chunk in chunks)[skip_first_byte:]
        )

    row_bounds = pairwise((offsets - offsets[0]).tolist())
    return pa.array(
        [decode_row(flat_ids[start:stop]) for start, stop in row_bounds], pa.string()
    )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))

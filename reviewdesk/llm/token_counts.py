"""Compute exact token counts, encoding large documents in chunks.

A large text is split into overlapping chunks, which are distributed across the cluster and
encoded with offsets. Tokens near the ends of a chunk may be wrong, but between two stable
boundaries (see :mod:`reviewdesk.llm.token_encoders`) they match those of the full text. Adjacent
chunks are merged at a stable boundary present in both encodings. If an overlap has no such
boundary, the text is retried with wider overlaps, in the worst case as a single chunk.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    expr,
    isnotnull,
    lead,
    length,
    lit,
    octet_length,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewdesk.llm.batches import flat_map_texts, map_texts
from reviewdesk.llm.columns import sanitized_text
from reviewdesk.llm.sources import read_tokenizer
from reviewdesk.llm.token_encoders import Encoder, JsonEncoder, SentencePieceEncoder
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8
_SLICE_BYTES = 32 << 20

_CHUNK_SCHEMA = pa.schema({"start": pa.int64(), "chunk": pa.string()})
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "head": _BOUNDARIES_TYPE,
        "tail": _BOUNDARIES_TYPE,
    }
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    chunk_chars: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row; null or empty texts count as 0.

    The tokenizer is a ``tokenizers`` file (``.json``) or a SentencePiece model. Counts match
    the library's for the full text, with no special tokens added, regardless of ``chunk_chars``
    and the initial ``overlap``. Duplicate large texts are encoded only once.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    spark = docs.sparkSession
    encoder_cls = (
        JsonEncoder if str(tokenizer_path).endswith(".json") else SentencePieceEncoder
    )
    broadcast_definition = spark.sparkContext.broadcast(
        read_tokenizer(spark, tokenizer_path)
    )

    def load_encoder() -> Encoder:
        return encoder_cls(broadcast_definition.value)

    def make_token_counter() -> Callable[[pa.Array], pa.Array]:
        encoder = load_encoder()
        return lambda bodies: pa.array(encoder.counts(bodies))

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    needs_chunking = (length("text") > chunk_chars + overlap) & lit(
        load_encoder().can_cut
    )
    unchunked_count = map_texts(
        col("text").cast("binary"), make_token_counter, pa.int64(), _SLICE_BYTES
    )
    large_texts = texts.where(needs_chunking).withColumn("digest", sha2("text", 256))
    chunked_counts = _count_in_chunks(
        large_texts.select("digest", "text"), load_encoder, chunk_chars, overlap
    )
    return (
        texts.where(~needs_chunking)
        .select("doc_id", "n_bytes", unchunked_count.alias("n_tokens"))
        .unionByName(
            skew_join(
                large_texts.drop("text"), chunked_counts, ["digest"], "inner"
            ).drop("digest")
        )
    )


def _count_in_chunks(
    texts: DataFrame, load: Callable[[], Encoder], stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``digest``, retrying unaligned texts with wider overlaps."""
    completed, pending = [], texts
    while True:
        chunks = flat_map_texts(
            pending,
            ["text"],
            partial(_split_into_chunks, stride, overlap),
            _CHUNK_SCHEMA,
        )
        encoded = chunks.dropDuplicates(["digest", "start"]).mapInArrow(
            partial(_encode_chunks, load, overlap),
            from_arrow_schema(_ENCODED_CHUNK_SCHEMA),
        )
        counts = materialize(_merge_chunk_counts(encoded), "token-counts")
        completed.append(counts.where("aligned").drop("aligned"))
        failed = counts.where("NOT aligned").select("digest")
        if failed.isEmpty():
            return reduce(DataFrame.union, completed)
        pending = skew_join(texts, failed, ["digest"], "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
        stride = max(stride, overlap)


def _split_into_chunks(stride: int, overlap: int, text: str) -> list[tuple[int, str]]:
    starts = range(0, max(1, len(text) - overlap), stride)
    return [(start, text[start : start + stride + overlap]) for start in starts]


def _encode_chunks(
    load: Callable[[], Encoder], overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's tokens, in total and before each stable boundary in its overlaps."""
    encoder = None
    for batch in batches:
        encoder = encoder or load()
        rows = batch.drop_columns(["chunk"]).to_pylist()
        for row, chunk in zip(rows, batch["chunk"]):
            text = chunk.as_py()
            offsets = np.array(encoder.offsets(text), np.int64).reshape(-1, 2)
            row["n_tokens"] = len(offsets)
            for side, overlap_start in (
                ("head", 0),
                ("tail", max(0, len(text) - overlap)),
            ):
                positions = range(
                    overlap_start + 1, min(overlap_start + overlap, len(text))
                )
                stable_positions = [
                    pos
                    for pos in positions
                    if encoder.is_stable(text[pos - 1 : pos + 1])
                ]
                row[side] = [
                    (row["start"] + pos, n)
                    for pos, n in _find_token_boundaries(offsets, stable_positions)
                ]
        yield pa.RecordBatch.from_pylist(rows, _ENCODED_CHUNK_SCHEMA)


def _find_token_boundaries(
    offsets: np.ndarray, positions: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield each position that is not inside a token, with the number of tokens before it."""
    for position, count in zip(
        positions, np.searchsorted(offsets[:, 0], positions).tolist()
    ):
        if count == 0 or offsets[count - 1, 1] <= position:
            yield position, count


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum chunk counts into ``n_tokens`` per ``digest``, valid only if ``aligned`` is true.

    A text is aligned if every pair of adjacent chunks shares a boundary. Each pair adds the
    left chunk's tokens before that boundary and subtracts the right chunk's.
    """
    next_head = lead("head").over(Window.partitionBy("digest").orderBy("start"))
    return (
        encoded.withColumn("next_head", next_head)
        .withColumn(
            "at",
            expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
        )
        .withColumn(
            "gain", expr("if(next_head IS NULL, n_tokens, tail[at] - next_head[at])")
        )
        .groupBy("digest")
        .agg(F.sum("gain").alias("n_tokens"), every(isnotnull("gain")).alias("aligned"))
    )

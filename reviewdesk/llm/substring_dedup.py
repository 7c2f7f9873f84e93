"""Exact substring deduplication using a suffix array.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs elsewhere, in the same
document or another. All occurrences are removed, and windows never cross document boundaries.

The suffix array is built over the distinct segments that a coarse and then a fine winnowing pass
could not prove unique. Identical texts and segments are counted first and sorted only once, so
a group of duplicates costs no more than a single copy. A window is repeated if its suffix shares
a prefix of ``min_bytes`` with a neighbour in the array, or if its text or segment is a duplicate.

Only candidate segments are shuffled, never the texts, and the number of shuffle partitions scales
with the measured data size.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewdesk.llm.batches import flat_map_texts, map_texts, limit_arrow_batch_bytes
from reviewdesk.llm.block_ranking import BlockStrings, join_ranks
from reviewdesk.llm.columns import let, text_bytes
from reviewdesk.llm.difference_cover import rank_suffixes, sampling_period
from reviewdesk.llm.planes import unpack_matrix
from reviewdesk.llm.spans import SPAN_TYPE, merge_spans
from reviewdesk.llm.splits import (
    ROW_LOCATOR_COLUMNS,
    join_by_row_locator,
    store_by_split,
    with_row_locators,
)
from reviewdesk.llm.text_blocks import (
    PARTS_PER_BLOCK,
    partition_into_blocks,
    find_string_offsets,
)
from reviewdesk.llm.winnowing import covered_spans, suspect_windows
from reviewdesk.llm.words import CASE_PRESERVING_TABLE, Words
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.skew import scale_shuffle_partitions
from reviewdesk.sources.scratch import materialize, materialize_step

# Window bytes per candidate k-gram in the coarse and fine winnowing passes.
_COARSE, _FINE = 2, 12

# One in this many coarse anchors starts a new segment.
_LANDMARK_SPACING = 17

# Longest period searched for when choosing cut points. Text with a longer period goes into the
# suffix array as is.
_LONGEST_PERIOD = 4096

# Each word is encoded as four bytes. Only the first has its high bit set, and none is 0xFF.
_CODE_BYTES = 4
_CODE_BITS = 0x7F7F7F3F
_CODE_START = 0x80

_DIGEST_EXPR = "unhex(sha2(body, 256)) AS digest"

_SEGMENT_SCHEMA = pa.schema({"skipped": pa.int64(), "content": pa.binary()})
_SEGMENT_SPAN_SCHEMA = pa.schema([pa.field("digest", pa.binary()), *SPAN_TYPE])


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 400, block_size: int = 1 << 19
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    Spans are maximal ``[start, end)`` ranges of UTF-8 bytes and may split a character. Duplicate
    rows count as repeats of each other. A task holds about ``block_size`` suffixes at a time, or
    more in a very large corpus; this does not affect the result.
    """
    body = text_bytes("doc.text")
    return _with_repeated_spans(
        docs.select("doc_id", "text"), body, min_bytes, block_size
    ).select(
        "doc.doc_id",
        octet_length(body).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(body, whole_characters=False).cast("binary").alias("kept"),
    )


def drop_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, block_size: int = 1 << 19
) -> DataFrame:
    """Remove repeated spans, and any characters they split, from ``text``. Nulls stay null."""
    body = text_bytes("doc.text")
    deduped_text = when(size("spans") > 0, _remove_spans(body, whole_characters=True))
    return (
        _with_repeated_spans(docs, body, min_bytes, block_size)
        .select(
            col("doc")
            .withField("text", coalesce(deduped_text, "doc.text"))
            .alias("doc")
        )
        .select("doc.*")
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = 51, block_size: int = 1 << 19
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by its repeated ``passages``, measured in words.

    A passage (zero-based ``first_word``, ``n_words``) is a maximal run of words covered by windows
    of ``min_words`` that also occur elsewhere. Words are separated by ASCII whitespace.
    The suffix array is built over a 27-bit hash of each word, so collisions extend about one
    passage boundary in a hundred million by one word.
    """

    def to_word_span(span: Column) -> Column:
        first = ceil(span["start"] / _CODE_BYTES)
        stop = floor(span["end"] / _CODE_BYTES)
        return struct(first.alias("first_word"), (stop - first).alias("n_words"))

    spark = docs.sparkSession
    word_codes = map_texts(text_bytes("doc.text"), lambda: _encode_words, pa.binary())
    with limit_arrow_batch_bytes(spark), materialize_step(spark, "word-codes") as store:
        encoded_docs = with_row_locators(docs).select(
            col("doc").withField("text", word_codes).alias("doc")
        )
        encoded_docs = store(encoded_docs.select("doc.*"))
    doc_with_passages = (
        col("doc")
        .withField("passages", transform("spans", to_word_span))
        .dropFields("text")
    )
    return (
        _with_repeated_spans(
            encoded_docs, col("doc.text"), _CODE_BYTES * min_words, block_size
        )
        .select(doc_with_passages.alias("doc"))
        .select("doc.*")
    )


def _encode_words(bodies: pa.Array) -> pa.Array:
    words = Words.of(bodies, CASE_PRESERVING_TABLE)
    codes = words.hashes().astype("<u4") & _CODE_BITS | _CODE_START
    buffers = [None, pa.py_buffer(_CODE_BYTES * words.offsets), pa.py_buffer(codes)]
    return pa.Array.from_buffers(pa.large_binary(), len(bodies), buffers).cast(
        pa.binary()
    )


def _with_repeated_spans(
    docs: DataFrame, body: Column, window: int, block_size: int
) -> DataFrame:
    """Return each row as the struct ``doc``, with the maximal repeated ``spans`` of ``body``."""
    if window < 1:
        raise ValueError("a repeat cannot be empty")
    spark = docs.sparkSession
    located_docs = with_row_locators(docs)
    texts = located_docs.select(
        *ROW_LOCATOR_COLUMNS, lit(0).alias("offset"), body.alias("body")
    )
    with limit_arrow_batch_bytes(spark), materialize_step(
        spark, "repeated-spans"
    ) as store:
        summaries = _summarise_segments(texts).where(f"size >= {window}")
        with scale_shuffle_partitions(
            spark, summaries.agg(F.sum("size")).first()[0] or 0
        ):
            spans = store(
                _find_repeated_spans(texts, summaries, window, block_size)
                .groupBy(*ROW_LOCATOR_COLUMNS)
                .agg(expr("collect_set(struct(start, end)) AS spans"))
                .withColumn("spans", merge_spans("spans"))
            )
    return join_by_row_locator(located_docs, spans).withColumn(
        "spans", coalesce("spans", array())
    )


def _find_repeated_spans(
    texts: DataFrame, outlines: DataFrame, window: int, block_size: int
) -> DataFrame:
    """Return the row locator, ``start`` and ``end`` of spans covering all repeats.

    The spans may overlap. A segment is the ``body`` bytes at an ``offset`` in a text; the initial
    segments are whole texts, and ``outlines`` holds their summaries.
    """
    spark = texts.sparkSession
    split_segments = partial(
        _split_into_segments, window, max(1, block_size // PARTS_PER_BLOCK)
    )

    def find_candidates(bodies: DataFrame, *winnowing_args: int | None) -> DataFrame:
        with materialize_step(spark, "suspect-windows") as store:
            return store(suspect_windows(bodies, window, *winnowing_args))

    def join_candidate_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(batch["runs"].is_valid())
            for batch in candidate_runs.beside(batches)
        )

    def extract_segments(df: DataFrame, preprocess: Callable = iter) -> DataFrame:
        parts = flat_map_texts(
            df,
            ["body", "runs", "landmarks"],
            split_segments,
            _SEGMENT_SCHEMA,
            preprocess,
        )
        segments = parts.selectExpr(
            *ROW_LOCATOR_COLUMNS, "offset + skipped AS offset", "content AS body"
        )
        return materialize(segments, "stretches")

    candidates = find_candidates(texts, window // _COARSE, _LANDMARK_SPACING)
    candidates = skew_join(outlines, candidates, ["text_hash"], "inner")
    candidate_runs = store_by_split(
        candidates.select(*ROW_LOCATOR_COLUMNS, "runs", "landmarks"), "suspect-runs"
    )
    coarse_segments = extract_segments(texts, join_candidate_runs)
    candidates = find_candidates(
        coarse_segments.select("body").distinct(), window // _FINE, None
    )
    hashed_segments = coarse_segments.withColumn("text_hash", xxhash64("body"))
    fine_segments = extract_segments(
        skew_join(hashed_segments, candidates, ["text_hash"], "inner")
    )
    level_summaries = [
        outlines,
        _summarise_segments(coarse_segments),
        _summarise_segments(fine_segments),
    ]
    prefix_spans = _find_common_prefix_spans(fine_segments, window, block_size)
    spans = skew_join(
        level_summaries[-1], prefix_spans, ["digest"], "inner"
    ).selectExpr(*ROW_LOCATOR_COLUMNS, "offset + start AS start", "offset + end AS end")
    return reduce(
        DataFrame.union, map(_find_duplicate_segments, level_summaries), spans
    )


def _summarise_segments(segments: DataFrame) -> DataFrame:
    """Replace each segment's ``body`` with its ``size``, ``text_hash`` and ``digest``."""
    summary_exprs = [
        "octet_length(body) AS size",
        "xxhash64(body) AS text_hash",
        _DIGEST_EXPR,
    ]
    return materialize(
        segments.selectExpr(*ROW_LOCATOR_COLUMNS, "offset", *summary_exprs), "outlines"
    )


def _find_duplicate_segments(outlines: DataFrame) -> DataFrame:
    """Return the spans of segments that occur more than once, given the segment summaries."""
    duplicate_digests = outlines.groupBy("digest").count().where("count > 1")
    return skew_join(outlines, duplicate_digests, ["digest"], "left_semi").selectExpr(
        *ROW_LOCATOR_COLUMNS, "offset AS start", "offset + size AS end"
    )


def _find_common_prefix_spans(
    segments: DataFrame, window: int, block_size: int
) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` of prefixes shared by suffix array neighbours."""
    distinct_segments = segments.selectExpr(_DIGEST_EXPR, "body").dropDuplicates(
        ["digest"]
    )
    blocks, length, block_size = partition_into_blocks(
        distinct_segments,
        block_size,
        period=sampling_period(window),
        margin=window // _FINE,
    )
    text = BlockStrings(blocks.select("block", "symbols"), length)
    ranks = rank_suffixes(text, window, block_size, parity_only=True)
    return join_ranks(BlockStrings(blocks, length), ranks, block_size).mapInArrow(
        partial(_emit_covered_spans, window), from_arrow_schema(_SEGMENT_SPAN_SCHEMA)
    )


def _split_into_segments(
    window: int, most_windows: int, body: bytes, runs: np.ndarray, landmarks: np.ndarray
) -> list[tuple]:
    """Return the offset and bytes of segments covering ``runs``. No window is in two segments.

    Any cut points would be correct. These are content-defined, so that a passage is split into
    the same segments wherever it occurs.
    """
    landmarks = sorted(landmarks.tolist())

    def split_at(cut_points: list[int]) -> list[tuple]:
        return [
            (offset, body[offset : min(offset + most_windows, high) + window - 1])
            for low, high in pairwise(cut_points)
            for offset in range(low, high, most_windows)
        ]

    segments = []
    for start, end in covered_spans(runs, window):
        stop = min(end, len(body)) - window + 1
        span_landmarks = landmarks[
            bisect_left(landmarks, start) : bisect_left(landmarks, stop)
        ]
        periodic_segments = split_at(
            [start, *_find_periodic_cuts(body, start, stop, window), stop]
        )
        reduces_size = (
            sum(map(len, {content for _, content in periodic_segments})) < end - start
        )
        segments += (
            periodic_segments
            if reduces_size
            else split_at([start, *span_landmarks, stop])
        )
    return segments


def _find_periodic_cuts(body: bytes, start: int, stop: int, window: int) -> list[int]:
    """Find cut points whole periods apart in periodic text, so that its segments are identical."""
    step = max(1, window // 4)
    cut_points, pos = [], start
    while pos < stop:
        search_end = min(pos + _LONGEST_PERIOD, stop) + window - 1
        next_match = body.find(body[pos : pos + window], pos + step, search_end)
        if next_match >= 0:
            cut_points.append(pos)
        pos = max(next_match, pos + step)
    return cut_points


def _emit_covered_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for symbols, ranks, digests in zip(
            batch["symbols"], batch["ranks"], batch["digests"]
        ):
            offsets = find_string_offsets(unpack_matrix(symbols.as_py())[0])
            is_repeated = unpack_matrix(ranks.as_py())[0] % 2 == 1
            bounds = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            segment_idx = np.searchsorted(offsets, bounds[::2], "right") - 1
            start = bounds[::2] - offsets[segment_idx]
            end = bounds[1::2] - offsets[segment_idx] + window - 1
            yield pa.record_batch(
                [digests.values.take(segment_idx), start, end],
                schema=_SEGMENT_SPAN_SCHEMA,
            )


def _remove_spans(body: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside ``spans`` into a string.

    The result is only guaranteed to be valid UTF-8 if ``whole_characters`` is set.
    """
    starts = array_prepend(col("spans.end"), lit(0))
    stops = concat(col("spans.start"), array(octet_length(body)))

    def concat_gaps(content: Column) -> Column:
        def align_to_char(offset: Column, step: int) -> Column:
            def is_char_boundary(pos: Column) -> Column:
                return ~substring(content, pos + 1, 1).between(b"\x80", b"\xbf")

            return (
                F.filter(sequence(offset, offset + 3 * step), is_char_boundary)[0]
                if whole_characters
                else offset
            )

        def extract_gap(start: Column, stop: Column) -> Column:
            start = align_to_char(start, 1)
            stop = align_to_char(stop, -1)
            return substring(content, start + 1, stop - start).cast("string")

        return array_join(zip_with(starts, stops, extract_gap), "")

    return let(body, concat_gaps)

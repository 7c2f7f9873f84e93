"""Detect and remove benchmark (test set) contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
``benchmark`` item (``item_id``, ``text``) is split into sliding windows (n-grams) of ``window``
words. A shorter item yields a single window, and an item without words yields none.

The window hashes are added to a Bloom filter, and only the filter is broadcast. A single corpus
scan probes it with each document's windows, and the few candidates are verified by a join on
their words. The filter uses eight bytes per window, capped at ``max_index_bytes``: a larger
benchmark sends more false positives to the join but does not affect the results. Document text
is never copied or shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    isnotnull,
    shiftrightunsigned,
    struct,
    transform,
    when,
)

from reviewdesk.llm.batches import slice_by_bytes, map_texts
from reviewdesk.llm.columns import text_bytes
from reviewdesk.llm.spans import merge_spans
from reviewdesk.llm.splits import (
    ROW_LOCATOR_COLUMNS,
    join_by_row_locator,
    with_row_locators,
)
from reviewdesk.llm.words import Words, mixed, window_hashes
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize

# Lowercases A-Z and maps all other ASCII characters except a-z and 0-9 to spaces.
_NORMALISATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)

MAX_INDEX_BYTES = 128 << 20

# Blocked Bloom filter: each hash sets this many bits in one 64-bit cell, chosen by its upper bits.
_BITS_PER_HASH = 4
_CELL_SHIFT = 6 * _BITS_PER_HASH

_SLICE_BYTES = 1 << 20

_CANDIDATE_TYPE = pa.struct(
    {"words": pa.binary(), "length": pa.int32(), "starts": pa.list_(pa.int64())}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "suspects": pa.list_(_CANDIDATE_TYPE)}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the benchmark matches for each input row.

    ``n_hit`` counts the words covered by matching windows, and ``spans`` holds their maximal
    runs (zero-based ``first_word``, ``n_words``). ``item_ids`` lists the distinct ids of the
    matched items as sorted strings. An item with a null id still matches but is not listed.
    """
    windows = benchmark_windows(benchmark, window)
    scanned = _scan_for_candidates(
        with_row_locators(docs.select("doc_id", "text")), windows, max_index_bytes
    )
    spans_expr = "transform(spans, s -> struct(s.start AS first_word, s.end - s.start AS n_words))"
    return (
        join_by_row_locator(
            scanned.drop("suspects"), _verify_candidates(scanned, windows)
        )
        .withColumn("spans", expr(f"coalesce({spans_expr}, array())"))
        .selectExpr(
            "doc_id",
            "n_words",
            "aggregate(spans, 0L, (total, span) -> total + span.n_words) AS n_hit",
            "spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop documents that contain a benchmark window. An empty benchmark keeps all rows."""
    located_docs = with_row_locators(docs)
    windows = benchmark_windows(benchmark, window)
    candidates = _scan_for_candidates(
        located_docs, windows, max_index_bytes
    ).selectExpr(*ROW_LOCATOR_COLUMNS, "inline(suspects)")
    matches = skew_join(
        candidates, windows.select("words").distinct(), ["words"], "left_semi"
    )
    match_flags = matches.selectExpr(*ROW_LOCATOR_COLUMNS, "true AS hit").distinct()
    return (
        join_by_row_locator(located_docs, match_flags)
        .filter("hit IS NULL")
        .select("doc.*")
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove each contaminated span, from its first word through its last. Null text stays null."""
    located_docs = with_row_locators(docs)
    windows = benchmark_windows(benchmark, window)
    spans = _verify_candidates(
        _scan_for_candidates(located_docs, windows, max_index_bytes), windows
    ).drop("item_ids")
    contaminated_bytes = when(isnotnull("spans"), text_bytes("doc.text"))
    cleaned_bytes = arrow_udf(_remove_word_spans, "binary")(contaminated_bytes, "spans")
    text = coalesce(cleaned_bytes.cast("string"), "doc.text")
    cleaned_docs = join_by_row_locator(located_docs, spans).select(
        col("doc").withField("text", text).alias("doc")
    )
    return cleaned_docs.select("doc.*")


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Materialize ``item_id``, ``words``, ``length``, ``hash`` and ``bits`` for every window."""
    if window < 1:
        raise ValueError("a window needs at least one word")

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["body"], _SLICE_BYTES)
        ):
            words = Words.of(items["body"], _NORMALISATION_TABLE)
            word_counts = np.diff(words.offsets)
            remaining = words.remaining()
            item_indices = np.repeat(np.arange(len(word_counts)), word_counts)
            lengths = np.minimum(word_counts, window)[item_indices]
            for length, hashes in window_hashes(words.hashes(), window):
                starts = np.flatnonzero((lengths == length) & (remaining >= length))
                mixed_hashes = mixed(hashes[starts])
                yield pa.record_batch(
                    {
                        "item_id": items["item_id"].take(item_indices[starts]),
                        "words": pa.array(
                            _iter_window_texts(words, starts, length), pa.binary()
                        ),
                        "length": np.full(len(starts), length, np.int32),
                        "hash": mixed_hashes.view(np.int64),
                        "bits": _bloom_bit_masks(mixed_hashes).view(np.int64),
                    }
                )

    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("body"))
    schema = "item_id string, words binary, length int, hash long, bits long"
    return materialize(items.mapInArrow(extract_windows, schema), "benchmark-windows")


def build_bloom_filter(
    windows: DataFrame, max_bytes: int = MAX_INDEX_BYTES
) -> tuple[np.ndarray, set[int]]:
    """Return the Bloom filter's cells, capped at ``max_bytes``, and the distinct window lengths."""
    length_counts = windows.groupBy("length").count().toArrow()
    cells = np.zeros(
        max(1, min(sum(length_counts["count"].to_pylist()), max_bytes // 8)), np.int64
    )
    cell_index = shiftrightunsigned("hash", _CELL_SHIFT) % len(cells)
    cell_masks = (
        windows.groupBy(cell_index.alias("cell"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64), set(length_counts["length"].to_pylist())


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (hashes >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
    )


def _iter_window_texts(
    words: Words, starts: np.ndarray, length: int
) -> Iterator[bytes]:
    for start, stop in zip(words.starts[starts], words.stops[starts + length - 1]):
        yield b" ".join(words.spelling[start:stop].split())


def _scan_for_candidates(
    located_docs: DataFrame, windows: DataFrame, max_index_bytes: int
) -> DataFrame:
    """Materialize ``doc_id``, ``n_words`` and the candidate windows for each row locator.

    ``suspects`` holds the distinct windows that pass the Bloom filter.
    """
    bloom_broadcast = located_docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(windows, max_index_bytes)
    )
    scan_result = map_texts(
        text_bytes("doc.text"),
        lambda: partial(_probe_bloom_filter, *bloom_broadcast.value),
        _SCAN_RESULT_TYPE,
        _SLICE_BYTES,
    )
    scanned = located_docs.select(
        *ROW_LOCATOR_COLUMNS, "doc.doc_id", scan_result.alias("scanned")
    )
    return materialize(
        scanned.select(*ROW_LOCATOR_COLUMNS, "doc_id", "scanned.*"), "suspect-windows"
    )


def _probe_bloom_filter(
    cells: np.ndarray, lengths: set[int], bodies: pa.Array
) -> pa.Array:
    words = Words.of(bodies, _NORMALISATION_TABLE)
    remaining = words.remaining()
    candidates = [[] for _ in range(len(bodies))]
    for length, hashes in window_hashes(words.hashes(), max(lengths, default=0)):
        if length not in lengths:
            continue
        mixed_hashes = mixed(hashes)
        missing_bits = (
            _bloom_bit_masks(mixed_hashes)
            & ~cells[((mixed_hashes >> _CELL_SHIFT) % len(cells)).view(np.int64)]
        )
        starts = np.flatnonzero(
            (missing_bits == 0) & (remaining[: len(mixed_hashes)] >= length)
        )
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        starts_by_window = defaultdict(list)
        window_keys = zip(
            doc_indices.tolist(), _iter_window_texts(words, starts, length)
        )
        for key, start in zip(
            window_keys, (starts - words.offsets[doc_indices]).tolist()
        ):
            starts_by_window[key].append(start)
        for (doc_index, window_text), window_starts in starts_by_window.items():
            candidates[doc_index].append((window_text, length, window_starts))
    columns = [
        pa.array(np.diff(words.offsets)),
        pa.array(candidates, pa.list_(_CANDIDATE_TYPE)),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_SCAN_RESULT_TYPE))


def _verify_candidates(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the merged word ``spans`` and ``item_ids`` for each row locator with exact matches."""

    def build_span(start: Column) -> Column:
        return struct(start.alias("start"), (start + col("length")).alias("end"))

    items_by_window = windows.groupBy("words").agg(
        collect_set("item_id").alias("item_ids")
    )
    return (
        skew_join(
            scanned.selectExpr(*ROW_LOCATOR_COLUMNS, "inline(suspects)"),
            items_by_window,
            ["words"],
            "inner",
        )
        .groupBy(*ROW_LOCATOR_COLUMNS)
        .agg(
            flatten(collect_list(transform("starts", build_span))).alias("spans"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
        .withColumn("spans", merge_spans("spans"))
    )


def _remove_word_spans(bodies: pa.Array, spans: pa.Array) -> pa.Array:
    def clean_row(row: int) -> bytes:
        words = Words.of(bodies[row : row + 1], _NORMALISATION_TABLE)
        body = bodies[row].as_py()
        starts, ends = (field.to_numpy() for field in spans[row].values.flatten())
        retained_ranges = zip(
            [0, *words.stops[ends - 1]], [*words.starts[starts], len(body)]
        )
        return b"".join(body[start:stop] for start, stop in retained_ranges)

    rows = enumerate(bodies.is_valid().to_pylist())
    return pa.array(
        [clean_row(row) if is_contaminated else None for row, is_contaminated in rows],
        pa.binary(),
    )

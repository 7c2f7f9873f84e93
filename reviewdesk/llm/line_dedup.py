"""Cross-document line deduplication, using two Bloom filters to find candidate duplicates.

A line's key is the line with ASCII whitespace stripped from both ends and A-Z lowercased.
Lines whose key has at least ``min_length`` code points are kept only in the document with the
smallest id that contains the key. Repeats within that document are all kept.

1. Each input split inserts its documents' keys into a once-seen and a twice-seen filter.
2. The partial filters are merged by shard, and each split receives the words of the twice-seen
   filter that its keys can match.
3. Only candidate lines are shuffled. Their full keys are then compared, so a false positive
   adds work but never removes a line.
4. The line numbers to drop are joined back to their splits, where the lines are removed.

Both are blocked Bloom filters: a key sets one bit in each byte of a single 64-bit word. Only
non-zero words are stored. The filters grow with the corpus, but are never broadcast or held in
full by a single task.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reviewdesk.llm.batches import limit_arrow_batch_bytes
from reviewdesk.llm.columns import indices, let, text_bytes, sanitized_text
from reviewdesk.llm.splits import (
    ROW_LOCATOR_COLUMNS,
    SplitTable,
    join_by_row_locator,
    group_by_split,
    store_by_split,
    with_row_locators,
)
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize, materialize_step

_SHARD_WORDS = 4096

# Lookup table from 12 hash bits to a 32-bit mask with one bit set in each byte.
_HALF_MASKS = [
    sum(1 << 8 * byte + (bits >> 3 * byte & 7) for byte in range(4))
    for bits in range(4096)
]

_LineReader = Callable[[bytes], Iterator[tuple[int, bytes, int, int]]]


def dedup_lines(
    docs: DataFrame, min_length: int = 10, bits_per_line: int = 24
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``dropped_lines`` per row.

    Lines are split on ``\\n`` and numbered from 0; a null or empty text counts as one empty line.
    Rows with the same id are treated as one document, and null ids sort last.
    ``bits_per_line`` controls the Bloom filter size and does not affect the result.
    """
    text = sanitized_text("doc.text")
    return _with_dropped_lines(
        docs.select("doc_id", "text"), min_length, bits_per_line
    ).select(
        "doc.doc_id",
        _remove_lines(text, col("dropped")).alias("text"),
        _line_count(text).alias("n_lines"),
        coalesce(sort_array("dropped"), array()).alias("dropped_lines"),
    )


def drop_shared_lines(
    docs: DataFrame, min_length: int = 10, bits_per_line: int = 24
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines`, preserving all rows and null texts."""
    deduped_text = _remove_lines(col("doc.text"), col("dropped"))
    return (
        _with_dropped_lines(docs, min_length, bits_per_line)
        .select(col("doc").withField("text", deduped_text).alias("doc"))
        .select("doc.*")
    )


def merge_bloom_filters(
    word: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    """Merge filter entries by word. A bit set in ``once`` by two entries is set in ``twice``."""
    order = np.argsort(word)
    word = word[order]
    once = once[order]
    twice = twice[order]
    step = 1
    while (same_word := word[step:] == word[:-step]).any():
        prev_once = once[:-step] * same_word
        prev_twice = twice[:-step] * same_word
        twice[step:] |= prev_twice | prev_once & once[step:]
        once[step:] |= prev_once
        step *= 2
    is_last = np.diff(word, append=-1) != 0
    return pa.record_batch(
        {"word": word[is_last], "once": once[is_last], "twice": twice[is_last]}
    )


def _with_dropped_lines(
    docs: DataFrame, min_length: int, bits_per_line: int
) -> DataFrame:
    """Return each row as a ``doc`` struct, with any line numbers to remove in ``dropped``."""
    spark = docs.sparkSession
    located_df = with_row_locators(docs)
    texts_df = located_df.select(
        *ROW_LOCATOR_COLUMNS, "doc.doc_id", text_bytes("doc.text").alias("body")
    )
    n_lines = (
        located_df.agg(F.sum(_line_count(sanitized_text("doc.text")))).first()[0] or 0
    )
    read_lines = partial(_hash_lines, min_length, n_lines * bits_per_line // 64 + 1)
    with limit_arrow_batch_bytes(spark), materialize_step(
        spark, "dropped-lines"
    ) as store:
        duplicate_filter = store_by_split(
            _build_duplicate_filter(texts_df, read_lines), "twice-seen"
        )
        candidates_df = materialize(
            _find_candidate_lines(texts_df, duplicate_filter, read_lines),
            "suspected-lines",
        )
        owners_df = candidates_df.groupBy("key").agg(F.min("doc_id").alias("owner"))
        dropped_df = store(
            skew_join(candidates_df, owners_df, ["key"], "inner")
            .filter("NOT (doc_id <=> owner)")
            .groupBy(*ROW_LOCATOR_COLUMNS)
            .agg(collect_list("line").alias("dropped"))
        )
    return join_by_row_locator(located_df, dropped_df)


def _hash_lines(min_length: int, n_words: int, body: bytes) -> Iterator[tuple]:
    """Yield (line number, key, word index, signed bit mask) for keys of at least ``min_length``."""
    for line_number, line in enumerate(body.lower().split(b"\n")):
        key = line.strip()
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            key_hash = xxhash.xxh3_64_intdigest(key)
            mask = (
                _HALF_MASKS[key_hash & 4095] << 32 | _HALF_MASKS[key_hash >> 12 & 4095]
            )
            yield line_number, key, (key_hash >> 24) % n_words, mask - (
                mask >> 63 << 64
            )


def _build_duplicate_filter(texts_df: DataFrame, read_lines: _LineReader) -> DataFrame:
    """Return, for each ``split``, the words of the twice-seen filter that its keys can match."""

    def compute_entries(batch: pa.RecordBatch) -> np.ndarray:
        entries = [
            entry
            for body in batch["body"].to_pylist()
            for entry in {key: rest for _, key, *rest in read_lines(body)}.values()
        ]
        return np.array(entries, np.int64).reshape(-1, 2)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, split_batches in group_by_split(batches):
            word, mask = np.vstack(
                [compute_entries(batch) for batch in split_batches]
            ).T
            merged = merge_bloom_filters(word, mask, np.zeros_like(mask))
            yield merged.append_column("split", pa.array(np.full(len(merged), split)))

    def merge_shard(shard: pa.Table) -> pa.Table:
        word, once, twice = (
            shard[name].to_numpy() for name in ("word", "once", "twice")
        )
        merged = merge_bloom_filters(word, once, twice)
        twice = merged["twice"].to_numpy()[
            np.searchsorted(merged["word"].to_numpy(), word)
        ]
        can_match = (once & twice).view(np.uint8).reshape(-1, 8).all(axis=1)
        return pa.table({"split": shard["split"], "word": word, "twice": twice}).filter(
            can_match
        )

    return (
        texts_df.select("split", "body")
        .mapInArrow(
            build_partial_filters, "word long, once long, twice long, split long"
        )
        .withColumn("shard", expr(f"word div {_SHARD_WORDS}"))
        .groupBy("shard")
        .applyInArrow(merge_shard, "split long, word long, twice long")
    )


def _find_candidate_lines(
    texts_df: DataFrame, duplicate_filter: SplitTable, read_lines: _LineReader
) -> DataFrame:
    """Return the row locator, ``doc_id``, ``line`` and ``key`` of lines matching the filter."""

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, split_batches in group_by_split(batches):
            bits_by_word = dict(zip(*duplicate_filter.read(split).to_pydict().values()))
            for batch in split_batches:
                matches = [
                    (row_index, line_number, key)
                    for row_index, body in enumerate(batch["body"].to_pylist())
                    for line_number, key, word, mask in read_lines(body)
                    if bits_by_word.get(word, 0) & mask == mask
                ]
                if matches:
                    row_indices, line_numbers, keys = zip(*matches)
                    lines = batch.drop_columns("body").take(pa.array(row_indices))
                    lines = lines.append_column(
                        "line", pa.array(line_numbers, pa.int32())
                    )
                    yield lines.append_column("key", pa.array(keys, pa.binary()))

    schema = (
        StructType(list(texts_df.drop("body").schema))
        .add("line", "integer")
        .add("key", "binary")
    )
    return texts_df.mapInArrow(probe_filter, schema)


def _line_count(text: Column) -> Column:
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return n_newlines.cast("long") + 1


def _remove_lines(text: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(indices(size(lines)), dropped_indices)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(dropped_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )

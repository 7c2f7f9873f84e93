"""Build each document's shingle set and select the PartEnum signatures used as its join keys.

A text has about as many signatures as words, and nearly all are unique. The first pass therefore
counts them across the corpus, packed as eight bytes each without document ids, and stores for
each input split only those that occur at least twice. A second pass keeps each document's rarest
signatures, or none at all if its unique signatures prove that no other text is similar.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewdesk.llm import partenum
from reviewdesk.llm.batches import (
    flatten_bytes,
    find_run_offsets,
    limit_arrow_batch_bytes,
)
from reviewdesk.llm.columns import text_bytes
from reviewdesk.llm.partenum import HashSets
from reviewdesk.llm.splits import (
    SplitTable,
    group_by_split,
    store_by_split,
    with_row_locators,
)
from reviewdesk.llm.words import LOWERCASE_TABLE, Words, mixed, window_hashes
from reviewdesk.operators.skew import get_shuffle_partitions, scale_shuffle_partitions
from reviewdesk.sources.scratch import materialize_step

# An entry is a signature whose low byte is replaced by a count.
_COUNT_MASK = np.uint64(0xFF)

# Bytes of input text per shard. A task counts all the signatures of a shard at once.
_SHARD_BYTES = 8 << 20
_BATCH_BYTES = 2 << 20

_KEYED_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "novelty": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> HashSets:
    """Return the sorted hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    words = Words.of(texts, LOWERCASE_TABLE)
    n_words = np.diff(words.offsets)
    widths = np.repeat(np.minimum(n_words, shingle_words), n_words)
    hashes = np.zeros(len(widths), np.uint64)
    for width, windows in window_hashes(words.hashes(), shingle_words):
        np.copyto(
            hashes[: len(windows)], windows, where=widths[: len(windows)] == width
        )
    starts = np.flatnonzero(words.remaining() >= widths)
    shingles = mixed(hashes[starts])
    offsets = np.searchsorted(starts, words.offsets)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return HashSets(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def keyed_sets(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Materialize each row's ``doc_id``, ``n_shingles``, set ``digest`` and unique ``node`` id.

    Similar sets share at least one of their join ``keys``. Among identical sets, at least the
    smallest node has keys, and every row with keys also has its ``shingles``. Texts with less
    unique content get smaller node ids, so the smallest node in a bucket is likely the original
    that the others were copied from.
    """
    if shingle_words < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity is from 1 to 100 percent"
        )
    spark = docs.sparkSession
    located_docs = with_row_locators(docs.select(col("doc_id").cast("long"), "text"))
    texts = located_docs.select(
        "split", "doc.doc_id", text_bytes("doc.text").alias("body")
    )
    n_bytes = texts.agg(F.sum(octet_length("body"))).first()[0] or 0
    n_shards = max(get_shuffle_partitions(docs), n_bytes // _SHARD_BYTES)
    scatter = partial(_scatter_signatures, shingle_words, min_percent, n_shards)
    with (
        limit_arrow_batch_bytes(spark, _BATCH_BYTES),
        scale_shuffle_partitions(spark, n_bytes),
        materialize_step(spark, "keyed-sets") as store,
    ):
        signature_counts = (
            texts.mapInArrow(scatter, "shard long, split long, entries binary")
            .groupBy("shard")
            .applyInArrow(_count_shard_signatures, "split long, entries binary")
        )
        shared = store_by_split(signature_counts, "shared-signatures")
        keyed_df = texts.mapInArrow(
            partial(_select_join_keys, shingle_words, min_percent, shared),
            from_arrow_schema(_KEYED_SET_SCHEMA),
        )
        node_id = shiftleft("novelty", 56) + monotonically_increasing_id()
        return store(keyed_df.withColumn("node", node_id).drop("novelty"))


def _scatter_signatures(
    shingle_words: int,
    min_percent: int,
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct signatures and their counts, packed as one fragment per shard."""
    for split, split_batches in group_by_split(batches):
        for batch in split_batches:
            sets = build_shingle_sets(batch["body"], shingle_words)
            signatures = [
                partenum.sign(sets, min_percent, as_probe) for as_probe in (False, True)
            ]
            values = np.sort(
                np.hstack([sig.values for sig in signatures]) & ~_COUNT_MASK, axis=None
            )
            run_offsets = find_run_offsets(values)
            entries = values[run_offsets[:-1]] | np.minimum(
                np.diff(run_offsets).view(np.uint64), _COUNT_MASK
            )
            shard_ids = ((entries >> 32) * n_shards >> 32).view(np.int64)
            shards, fragments = _pack_fragments(shard_ids, entries)
            splits = np.full(len(shards), split)
            yield pa.record_batch(
                {"shard": shards, "split": splits, "entries": fragments}
            )


def _count_shard_signatures(fragments: pa.Table) -> pa.Table:
    """Return, per split, its signatures that occur at least twice, with log-scaled counts."""
    fragments = fragments.sort_by("split")
    packed, offsets = flatten_bytes(fragments["entries"].combine_chunks())
    entries = packed.view(np.uint64)
    splits = np.repeat(fragments["split"].to_numpy(), np.diff(offsets) // 8)
    order = np.argsort(entries & ~_COUNT_MASK, kind="stable")
    sorted_entries = entries[order]
    run_offsets = find_run_offsets(sorted_entries & ~_COUNT_MASK)
    totals = np.add.reduceat(sorted_entries & _COUNT_MASK, run_offsets[:-1])
    log_counts = np.repeat(
        np.minimum(8 * np.log2(totals), 255).astype(np.uint64), np.diff(run_offsets)
    )
    is_first = np.zeros(len(entries) + 1, bool)
    is_first[run_offsets] = is_first[find_run_offsets(splits[order])] = True
    results = np.empty_like(entries)
    results[order] = np.where(
        is_first[:-1], sorted_entries & ~_COUNT_MASK | log_counts, 0
    )
    is_shared = results & _COUNT_MASK > 0
    return pa.table(
        list(_pack_fragments(splits[is_shared], results[is_shared])),
        ["split", "entries"],
    )


def _pack_fragments(
    labels: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """For each run of equal labels, return the label and its entries packed as one binary value."""
    run_offsets = find_run_offsets(labels)
    buffers = [None, pa.py_buffer(8 * run_offsets), pa.py_buffer(entries)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
    return labels[run_offsets[:-1]], packed.cast(pa.binary())


def _select_join_keys(
    shingle_words: int,
    min_percent: int,
    shared: SplitTable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, split_batches in group_by_split(batches):
        # A zero sentinel keeps the array non-empty; matching it is the same as finding no entry.
        fragments = [bytes(8), *shared.read(split)["entries"].to_pylist()]
        entries = np.sort(np.frombuffer(b"".join(fragments), np.uint64))
        seen_digests = {None}
        del fragments
        for batch in split_batches:
            sets = build_shingle_sets(batch["body"], shingle_words)
            columns = _build_set_columns(sets, min_percent, entries, seen_digests)
            yield pa.record_batch([batch["doc_id"], *columns], schema=_KEYED_SET_SCHEMA)


def _build_set_columns(
    sets: HashSets, min_percent: int, entries: np.ndarray, seen_digests: set
) -> list:
    """Build the output columns for ``sets``. Sets whose digest was already seen need no keys."""
    sizes = np.diff(sets.offsets)
    digests = []
    is_new = []
    for start, stop in pairwise(sets.offsets.tolist()):
        digests.append(
            xxhash.xxh3_128_digest(sets.elements[start:stop]) if start < stop else None
        )
        is_new.append(digests[-1] not in seen_digests)
        seen_digests.add(digests[-1])
    prefixes, novelty = [], 0
    for as_probe in (False, True):
        signatures = partenum.sign(sets, min_percent, as_probe)
        ranks = _rank_signatures(signatures.values, entries)
        prefixes.append(partenum.select_prefix_signatures(signatures, ranks))
        novelty += (
            50
            * partenum.difference_lower_bounds(signatures, ranks)
            // (signatures.limits + 1)
        )
    set_indices, keys = map(np.concatenate, zip(*prefixes))
    order = np.argsort(set_indices, kind="stable")
    order = order[np.array(is_new)[set_indices[order]]]
    n_keys = np.bincount(set_indices[order], minlength=len(sizes))
    shingles = _to_list_array(
        sets.elements[np.repeat(n_keys > 0, sizes)], sizes * (n_keys > 0)
    )
    return [
        sizes,
        digests,
        np.minimum(novelty, 127),
        _to_list_array(keys[order], n_keys),
        shingles,
    ]


def _rank_signatures(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return each signature's sort key: its log count, then its own bits; 0 if it has no entry."""
    lookup_keys = values.ravel() & ~_COUNT_MASK
    order = np.argsort(lookup_keys)
    matches = np.empty_like(lookup_keys)
    matches[order] = entries.take(
        np.searchsorted(entries, lookup_keys[order]), mode="clip"
    )
    return np.where(
        matches & ~_COUNT_MASK == lookup_keys, matches << 56 | matches >> 8, 0
    ).reshape(values.shape)


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)), values.view(np.int64)
    )

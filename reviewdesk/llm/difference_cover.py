"""Distributed suffix sorting using the difference cover {1, 2} modulo 3.

Implements DC3 (Kärkkäinen, Sanders and Burkhardt, 2006), limited to a given prefix depth:

1. Sort the triples at positions 1 and 2 modulo 3, and use each rank as a lexicographic name.
2. Recursively sort the suffixes of the reduced string of names, to a third of the depth.
3. Merge in the non-sampled suffixes. Any two positions both reach sampled positions within
   two steps, so two symbols and a rank are enough to compare them.
4. Compare adjacent suffixes in the sorted order to detect equal prefixes.

The text is stored in blocks, with the symbol 0 separating strings. No prefix crosses a separator,
so a block's names stay in that block at every recursion level. Every sort spans all blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from reviewdesk.llm.block_ranking import (
    BlockStrings,
    LexicographicOrder,
    Records,
    join_ranks,
    rank_records,
)
from reviewdesk.llm.planes import ascending, pack, build_sort_keys, unpack_matrix
from reviewdesk.sources.scratch import materialize_step

# Prefixes up to this length are sorted directly, since they are barely longer than a merge record.
_MAX_DIRECT_SORT_DEPTH = 13

# Field offsets of the three ranks and the tail within a merge record.
_RANKS, _TAIL = 2, 5


def rank_suffixes(
    text: BlockStrings, depth: int, range_size: int, parity_only: bool = False
) -> BlockStrings:
    """Compute the inverse suffix array, ranking each suffix by its first ``depth`` bytes.

    Equal prefixes share a rank, which is odd if and only if the prefix is repeated. Positions with
    fewer than ``depth`` symbols left in their string get rank 0. Each task sorts about
    ``range_size`` suffixes. With ``parity_only``, only the lowest bit of each rank is sent back
    and materialized.
    """

    def run_and_materialize(
        step: Callable[[], BlockStrings], label: str
    ) -> BlockStrings:
        with materialize_step(text.rows.sparkSession, label) as store:
            result = step()
            return replace(result, rows=store(result.rows))

    def build_reduced_string(level: BlockStrings) -> BlockStrings:
        length = 2 * level.length // 3 + 1
        if level is text:
            encoded_triples = arrow_udf(_encode_triples, "binary")("symbols")
            return BlockStrings(
                level.rows.withColumn("symbols", encoded_triples), length
            )
        return rank_records(
            level.rows, _build_sampled_triples, LexicographicOrder(), length, range_size
        )

    def rank_level(level: BlockStrings, depth: int) -> BlockStrings:
        rank_args = level.length, range_size, parity_only and level is text
        if depth <= _MAX_DIRECT_SORT_DEPTH:
            return rank_records(
                level.rows,
                partial(_build_prefix_records, depth),
                LexicographicOrder(),
                *rank_args
            )
        next_depth = _recursion_depth(depth)
        sampled_ranks = run_and_materialize(
            lambda: rank_level(
                run_and_materialize(lambda: build_reduced_string(level), "names"),
                next_depth,
            ),
            "ranks",
        )
        build_records = partial(_build_merge_records, range(3 * next_depth, depth))
        blocks = join_ranks(level, sampled_ranks, range_size)
        return rank_records(blocks, build_records, _MergeOrder(), *rank_args)

    return run_and_materialize(lambda: rank_level(text, depth), "ranks")


def sampling_period(depth: int) -> int:
    """Return the period of the sampling pattern across all recursion levels.

    Equal substrings of a block are sampled identically if they are a multiple of this apart.
    """
    return (
        1
        if depth <= _MAX_DIRECT_SORT_DEPTH
        else 3 * sampling_period(_recursion_depth(depth))
    )


def _recursion_depth(depth: int) -> int:
    """Return how many full triples fit within ``depth`` from each of suffix offsets 0, 1 and 2."""
    return (depth - 2) // 3


def _valid_start_mask(symbols: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return a mask of the positions that have a non-separator symbol at every given offset."""
    is_symbol = np.append(symbols != 0, np.zeros(max(offsets), bool))
    return reduce(
        np.logical_and, (is_symbol[offset:][: len(symbols)] for offset in offsets)
    )


def _read(
    symbols: np.ndarray, positions: np.ndarray, offsets: range
) -> list[np.ndarray]:
    return [symbols[offset:].take(positions) for offset in offsets]


def _pack_bytes(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Pack up to four bytes into one integer, preserving lexicographic order."""
    return reduce(lambda acc, field: acc << 8 | field, fields, np.uint32(0))


def _build_prefix_records(depth: int, symbols: np.ndarray) -> Records:
    positions = np.flatnonzero(_valid_start_mask(symbols, range(depth)))
    return Records(len(symbols), positions, _read(symbols, positions, range(depth)))


def _build_sampled_triples(symbols: np.ndarray) -> Records:
    """Build records for the triples at positions 1 modulo 3, followed by those at 2 modulo 3.

    The last triple of each residue class overruns the block, leaving a separator between halves.
    """
    half_size = (len(symbols) + 2) // 3
    is_valid = _valid_start_mask(symbols, range(3))
    mod1_indices = np.flatnonzero(is_valid[1::3])
    mod2_indices = np.flatnonzero(is_valid[2::3])
    positions = np.append(3 * mod1_indices + 1, 3 * mod2_indices + 2)
    slots = np.append(mod1_indices, half_size + mod2_indices)
    return Records(2 * half_size, slots, _read(symbols, positions, range(3)))


def _encode_triples(blocks: pa.Array) -> pa.Array:
    """Encode the sampled byte triples as integers.

    This avoids a sort: the integers preserve order and are as compact as ranks.
    """
    encoded_blocks = []
    for block in blocks:
        triples = _build_sampled_triples(unpack_matrix(block.as_py())[0])
        names = np.zeros(triples.size, np.uint32)
        names[triples.slots] = _pack_bytes(triples.fields)
        encoded_blocks.append(pack(names[None]))
    return pa.array(encoded_blocks, pa.binary())


def _build_merge_records(
    tail: range, symbols: np.ndarray, sampled_ranks: np.ndarray
) -> Records:
    """Build one record per suffix: two symbols, the ranks at offsets 0 to 2, and the ``tail``.

    The ranks cover a depth that is a multiple of three; the tail holds the remaining symbols.
    """
    ranks = np.zeros(3 * len(sampled_ranks) // 2, sampled_ranks.dtype)
    ranks[1::3], ranks[2::3] = np.split(sampled_ranks, 2)
    is_rank_valid = ranks != 0
    is_rank_valid[::3] = True
    is_valid = (
        _valid_start_mask(symbols, [0, 1, *tail])
        & _valid_start_mask(is_rank_valid, range(3))[: len(symbols)]
    )
    positions = np.concatenate(
        [3 * np.flatnonzero(is_valid[residue::3]) + residue for residue in range(3)]
    )
    tail_fields = _read(symbols, positions, tail)
    tail_fields = [_pack_bytes(tail_fields)] if symbols.itemsize == 1 else tail_fields
    fields = (
        _read(symbols, positions, range(2))
        + _read(ranks, positions, range(3))
        + tail_fields
    )
    return Records(len(symbols), positions, fields)


class _MergeOrder(LexicographicOrder):
    """Sort order for merge records, where the rank at the non-sampled position (0 mod 3) is 0."""

    def sort(self, records: np.ndarray) -> np.ndarray:
        has_rank = records[_RANKS:_TAIL] != 0
        sampled = np.flatnonzero(has_rank[0])
        unsampled = np.flatnonzero(~has_rank[0])
        sampled = sampled[ascending(_build_merge_keys(records, 0, sampled))]
        unsampled = unsampled[ascending(_build_merge_keys(records, 1, unsampled))]
        insertion_points = np.zeros(len(unsampled), np.int64)
        for offset in (1, 2):
            sampled_keys = _build_merge_keys(
                records, offset, sampled[has_rank[offset][sampled]]
            )
            insertion_points += np.searchsorted(
                sampled_keys, _build_merge_keys(records, offset, unsampled)
            )
        return np.insert(sampled, insertion_points, unsampled)

    def ties(self, ordered: np.ndarray) -> np.ndarray:
        is_equal = ordered[:, 1:] == ordered[:, :-1]
        is_unranked = ordered[_RANKS:_TAIL] == 0
        is_equal[_RANKS:_TAIL] |= is_unranked[:, 1:] | is_unranked[:, :-1]
        return is_equal.all(axis=0)

    def _search_all_fields(
        self, ordered: np.ndarray, records: np.ndarray
    ) -> np.ndarray:
        insertion_points = np.zeros(records.shape[1], np.int64)
        for unranked_offset in range(3):
            indices = np.flatnonzero(records[_RANKS + unranked_offset] == 0)
            first_offset, second_offset = (
                offset for offset in range(3) if offset != unranked_offset
            )
            has_first_rank = ordered[_RANKS + first_offset] != 0
            for offset, mask in (
                (first_offset, has_first_rank),
                (second_offset, ~has_first_rank),
            ):
                keys = _build_merge_keys(ordered, offset, np.flatnonzero(mask))
                insertion_points[indices] += np.searchsorted(
                    keys, _build_merge_keys(records, offset, indices), "right"
                )
        return insertion_points


def _build_merge_keys(
    records: np.ndarray, offset: int, indices: np.ndarray
) -> np.ndarray:
    """Build sort keys for the records at ``indices``, which must all have a rank at ``offset``."""
    fields = (*records[:offset], records[_RANKS + offset], *records[_TAIL:])
    return build_sort_keys(np.stack([field.take(indices) for field in fields]))

"""Global ranking of records across blocks, using a distributed sample sort.

Each block deduplicates its records and range-partitions them into fragments. One shuffle sends
each range's fragments to a single task for sorting, and a second returns the ranks to their
blocks, where they are copied to the duplicates. A block therefore shuffles each value only once,
however frequent it is. Each task handles one range or a few blocks, regardless of the session's
shuffle partition count.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reviewdesk.llm.planes import (
    ascending,
    first_occurrence_indices,
    pack,
    build_sort_keys,
    unpack_matrix,
)

# These cap the size of the sample and the broadcast range bounds. Larger inputs get larger ranges.
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 24

_MAX_BLOCK_STRIDE = 8
_GROUPS_PER_TASK = 4

# One fragment per block also carries the block's ``repeats``, which pass through the sort unchanged.
_FRAGMENT_SCHEMA = pa.schema(
    {"range": pa.int32(), "block": pa.int32(), "size": pa.int64()}
    | dict.fromkeys(["repeats", "payload"], pa.binary())
)
_BLOCK_SCHEMA = pa.schema({"block": pa.int32(), "symbols": pa.binary()})


class Records(NamedTuple):
    """A block's records, one array per field. Ranks go to ``slots`` in an array of length ``size``."""

    size: int
    slots: np.ndarray
    fields: Sequence[np.ndarray]


@dataclass(frozen=True)
class BlockStrings:
    """Rows of ``block`` id and packed ``symbols``, with at most ``length`` symbols in total.

    Blocks are numbered from 0, and the text is randomly distributed across them.
    """

    rows: DataFrame
    length: int


class LexicographicOrder:
    """Ordering that compares records field by field, from first to last."""

    def sort(self, records: np.ndarray) -> np.ndarray:
        """Return the indices that sort the records in ascending order."""
        return ascending(build_sort_keys(records))

    def ties(self, sorted_records: np.ndarray) -> np.ndarray:
        """Return a mask of whether each record after the first equals its predecessor."""
        return (sorted_records[:, 1:] == sorted_records[:, :-1]).all(axis=0)

    def search(self, sorted_records: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Return each record's insertion point in ``sorted_records``, after any equal records."""
        positions = np.searchsorted(sorted_records[0], records[0])
        tied_indices = np.flatnonzero(
            sorted_records[0].take(positions, mode="clip") == records[0]
        )
        positions[tied_indices] = self._search_all_fields(
            sorted_records, records.take(tied_indices, axis=1)
        )
        return positions

    def _search_all_fields(
        self, sorted_records: np.ndarray, records: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(
            build_sort_keys(sorted_records), build_sort_keys(records), "right"
        )


def rank_records(
    blocks_df: DataFrame,
    describe: Callable[..., Records],
    order: LexicographicOrder,
    max_records: int,
    range_size: int,
    parity_only: bool = False,
) -> BlockStrings:
    """Globally rank the records that ``describe`` builds from each block's data columns.

    Ranks preserve ordering and ties, and a rank is odd if and only if the record has a duplicate.
    Slots without a record hold 0, and blocks without records produce no row. ``parity_only``
    keeps only the lowest bit of each rank.
    """
    range_size = max(range_size, max_records // _MAX_RANGES)
    # Blocks have similar distributions, so with many blocks a subset gives equally good range bounds.
    stride = min(_MAX_BLOCK_STRIDE, max_records // (4 * range_size) + 1)
    sample_df = blocks_df.where(f"block % {stride} = 0").mapInArrow(
        partial(_sample_records, describe, stride * _SAMPLES_PER_RANGE / range_size),
        "records binary",
    )
    borders = _choose_range_bounds(sample_df.toArrow()["records"].to_pylist(), order)
    # A rank is the range id followed by this many low bits, which leave headroom for skewed ranges.
    local_bits = (16 * max(range_size, _SAMPLES_PER_RANGE) - 1).bit_length()
    range_bits = borders.shape[1].bit_length()
    mask = 1 if parity_only else (1 << range_bits + local_bits) - 1
    schema = from_arrow_schema(_FRAGMENT_SCHEMA)
    fragments_df = blocks_df.mapInArrow(
        partial(_scatter_to_ranges, describe, order, borders), schema
    )
    by_range = fragments_df.repartitionById(borders.shape[1] + 1, "range").groupBy(
        "range"
    )
    ranked_df = by_range.applyInArrow(
        lambda fragments: _rank_range(order, local_bits, mask, fragments), schema
    )
    by_block = repartition_by_group(
        ranked_df, "block", max_records // range_size + 1
    ).groupBy("block")
    return BlockStrings(
        by_block.applyInArrow(_gather_ranks, from_arrow_schema(_BLOCK_SCHEMA)),
        max_records,
    )


def join_ranks(text: BlockStrings, ranks: BlockStrings, block_size: int) -> DataFrame:
    """Inner-join the text blocks to their ``ranks`` on ``block``."""
    blocks_df, ranks_df = (
        repartition_by_group(df, "block", text.length // block_size + 1)
        for df in (text.rows, ranks.rows.withColumnRenamed("symbols", "ranks"))
    )
    return blocks_df.join(ranks_df.hint("merge"), "block")


def repartition_by_group(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Repartition evenly sized groups, numbered from 0, scaling partitions with ``n_groups``."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(ceil(n_groups / _GROUPS_PER_TASK), min(n_groups, n_cores))
    return df.repartitionById(n_partitions, group_col)


def _iter_block_records(
    describe: Callable[..., Records], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Records]]:
    for batch in batches:
        for block, *columns in zip(
            batch["block"], *batch.drop_columns(["block"]).columns
        ):
            records = describe(
                *(unpack_matrix(column.as_py())[0] for column in columns)
            )
            if len(records.slots):
                yield block.as_py(), records


def _sample_records(
    describe: Callable[..., Records], rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, (_, slots, fields) in _iter_block_records(describe, batches):
        distinct = np.flatnonzero(
            first_occurrence_indices(fields) == np.arange(len(slots))
        )
        sampled = distinct[np.random.default_rng(block).random(len(distinct)) < rate]
        if len(sampled):
            yield pa.record_batch(
                {"records": [pack(_build_payload(slots, fields, sampled)[1:])]}
            )


def _build_payload(
    slots: np.ndarray, fields: Sequence[np.ndarray], indices: np.ndarray
) -> np.ndarray:
    """Stack the records at ``indices`` into a matrix whose first row holds their slots."""
    return np.stack(
        [slots[indices].astype(np.uint32), *(field.take(indices) for field in fields)]
    )


def _choose_range_bounds(samples: list[bytes], order: LexicographicOrder) -> np.ndarray:
    """Select distinct, evenly spaced records from the sorted sample as range bounds."""
    if not samples:
        return np.zeros((0, 0), np.uint32)
    records = np.hstack([unpack_matrix(sample) for sample in samples])
    records = records[:, order.sort(records)]
    dense_ranks = np.cumsum(np.append(False, ~order.ties(records)))
    bound_ranks = np.unique(dense_ranks[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
    return records[:, np.searchsorted(dense_ranks, bound_ranks)]


def _scatter_to_ranges(
    describe: Callable[..., Records],
    order: LexicographicOrder,
    borders: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, (size, slots, fields) in _iter_block_records(describe, batches):
        slots = slots.astype(np.uint32)
        distances = slots - slots.take(first_occurrence_indices(fields))
        distinct = np.flatnonzero(distances == 0)
        duplicates = np.flatnonzero(distances != 0)
        payload = _build_payload(slots, fields, distinct)
        range_ids = (
            order.search(borders, payload[1:])
            if borders.size
            else np.zeros_like(distinct)
        )
        sort_indices = np.argsort(
            range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
        )
        fragments = [
            dict(
                range=range_ids[indices[0]],
                block=block,
                size=size,
                payload=pack(_delta_encode_slots(part)),
            )
            for indices, part in _split_by_label(sort_indices, range_ids, payload)
        ]
        if len(duplicates):
            encoded_duplicates = _delta_encode_slots(
                np.stack([slots[duplicates], distances[duplicates]])
            )
            fragments[block % len(fragments)]["repeats"] = pack(encoded_duplicates)
        yield pa.RecordBatch.from_pylist(fragments, _FRAGMENT_SCHEMA)


def _delta_encode_slots(fragment: np.ndarray) -> np.ndarray:
    """Delta-encode the slots in place. They mostly increase, so deltas compress much better."""
    fragment[0, 1:] = np.diff(fragment[0].astype(np.uint32))
    return fragment


def _split_by_label(
    order: np.ndarray, labels: np.ndarray, records: np.ndarray
) -> Iterator[tuple]:
    """Return the indices and records of each run of equal labels after permuting by ``order``."""
    split_points = np.flatnonzero(np.diff(labels[order])) + 1
    return zip(
        np.split(order, split_points),
        np.split(records.take(order, axis=1), split_points, axis=1),
    )


def _rank_range(
    order: LexicographicOrder, local_bits: int, mask: int, fragments: pa.Table
) -> pa.Table:
    """Sort and rank one range, replacing each fragment's payload with its slots and ranks."""
    parts = [unpack_matrix(payload.as_py()) for payload in fragments["payload"]]
    split_points = np.cumsum([part.shape[1] for part in parts])[:-1]
    slots, records = np.split(np.hstack(parts), [1])
    del parts
    sort_indices = order.sort(records)
    ties = order.ties(records.take(sort_indices, axis=1))
    has_duplicate = np.append(ties, False) | np.append(False, ties)
    local_ranks = 2 * np.cumsum(np.append(True, ~ties)) + has_duplicate
    if local_ranks[-1] >> local_bits:
        raise OverflowError(
            "a range has far more distinct records than its sample promised"
        )
    ranks = np.empty(len(local_ranks), np.min_scalar_type(mask))
    ranks[sort_indices] = (
        fragments["range"][0].as_py() << local_bits | local_ranks
    ) & mask
    ranked_parts = np.split(np.vstack([slots, ranks]), split_points, axis=1)
    return fragments.drop_columns("payload").append_column(
        "payload", pa.array(map(pack, ranked_parts))
    )


def _gather_ranks(answers: pa.Table) -> pa.Table:
    """Write a block's ranks to their slots.

    Duplicates take the rank of their first occurrence, with the lowest bit set on both.
    """
    fragments = [unpack_matrix(payload.as_py()) for payload in answers["payload"]]
    symbols = np.zeros(answers["size"][0].as_py(), fragments[0].dtype)
    for slot_deltas, ranks in fragments:
        symbols[np.cumsum(slot_deltas, dtype=np.uint32)] = ranks
    for duplicates in answers["repeats"].drop_null():
        slot_deltas, distances = unpack_matrix(duplicates.as_py())
        slots = np.cumsum(slot_deltas, dtype=np.uint32)
        first_slots = (slots - distances).astype(np.int64)
        symbols[slots] = symbols[first_slots] = symbols.take(first_slots) | 1
    return pa.table(
        {"block": answers["block"][:1], "symbols": [pack(symbols[None])]}, _BLOCK_SCHEMA
    )

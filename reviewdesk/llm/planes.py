"""Utilities for unsigned integer matrices with one column per record and one row per field.

Thousands of records are serialized into a single Spark value, split into byte planes and
compressed. This is much smaller and faster than using one Spark row per record.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

# Fibonacci hashing multiplier (2 ** 64 / golden ratio): odd, and mixes the high bits well.
HASH_BASE = 0x9E3779B97F4A7C15


def build_sort_keys(records: np.ndarray) -> np.ndarray:
    """Encode each record as a byte string that preserves the sort order of its fields."""
    fields = np.stack(records, axis=1, dtype=records.dtype.newbyteorder(">"))
    return fields.view(f"S{len(records) * records.itemsize}").ravel()


def ascending(keys: np.ndarray) -> np.ndarray:
    """Argsort byte strings. Presorting on an 8-byte integer prefix does most of the work."""
    prefix_order = np.argsort(keys.astype("S8").view(">u8").astype(np.uint64))
    return prefix_order[np.argsort(keys.take(prefix_order), kind="stable")]


def first_occurrence_indices(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Return the index of each record's first occurrence.

    Candidates are grouped by hash and then compared field by field. If a hash collision
    causes a mismatch, the record maps to its own index.
    """
    record_indices = np.arange(len(fields[0]))
    keys = np.zeros(len(record_indices), np.uint64)
    for field in fields:
        keys += field
        keys *= HASH_BASE
    index_mask = (1 << len(record_indices).bit_length()) - 1
    keys = np.sort(keys.view(np.int64) & ~index_mask | record_indices)
    order = keys & index_mask
    keys -= order
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    first_indices = np.empty_like(record_indices)
    first_indices[order] = np.repeat(
        order[group_starts], np.diff(group_starts, append=len(record_indices))
    )
    is_match = np.logical_and.reduce(
        [field.take(first_indices) == field for field in fields]
    )
    return np.where(is_match, first_indices, record_indices)


def pack(records: np.ndarray) -> bytes:
    """Serialize a matrix as Zstandard-compressed byte planes."""
    planes = np.ascontiguousarray(
        records.ravel().view(np.uint8).reshape(-1, records.itemsize).T
    )
    return bytes([len(records), records.itemsize]) + zstandard.compress(planes, 1)


def unpack_matrix(packed: bytes) -> np.ndarray:
    """Deserialize a matrix written by :func:`pack`."""
    n_fields, itemsize = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        itemsize, -1
    )
    return np.stack(planes, axis=1).view(f"u{itemsize}").reshape(n_fields, -1)

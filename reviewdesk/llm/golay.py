"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit segment is within Hamming distance 3 of exactly one codeword, its *nearest*
codeword, and within distance 4 of either one or six *nearby* codewords. If two segments differ
in at most one bit, the nearest codeword of each is therefore a nearby codeword of the other.

When two fingerprints differ in at most three bits, one of their four 16-bit quarters matches
exactly. The other 48 bits hold two disjoint segments, one of which differs in at most one bit.
This gives eight hash tables, one per quarter and segment, keyed by the quarter and a 12-bit
codeword index. In at least one table, each fingerprint's nearest-codeword key is among the
other's nearby keys.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR_POLYNOMIAL = 0b1010_1110_0011
_SEGMENT_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_MAX_NEARBY_CODEWORDS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> _CHECK_BITS + shift & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, sorted by weight, padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_SEGMENT_BITS), weight)
    ]
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1, np.int32)
    for pattern, syndrome in zip(patterns, _compute_syndromes(np.array(patterns))):
        table[syndrome, table[syndrome].argmin()] = pattern
    return table


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the indices of each segment's nearby codewords, nearest first, padded with -1."""
    error_patterns = _SYNDROME_TABLE[_compute_syndromes(segments)]
    return np.where(
        error_patterns < 0, -1, (segments[:, None] ^ error_patterns) >> _CHECK_BITS
    )


def generate_fuzzy_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each hash table's keys, their fingerprints and a mask of the nearest-codeword keys."""
    quarters = [fingerprints >> shift & 0xFFFF for shift in (0, 16, 32, 48)]
    for table_index in range(8):
        quarter_index, segment_index = divmod(table_index, 2)
        low, middle, high = quarters[:quarter_index] + quarters[quarter_index + 1 :]
        segments = (high << 32 | middle << 16 | low) >> 24 * segment_index & (
            1 << _SEGMENT_BITS
        ) - 1
        codewords = find_nearby_codewords(segments)
        rows, ranks = np.nonzero(codewords >= 0)
        keys = (
            table_index << 16 | quarters[quarter_index][rows]
        ) << _INDEX_BITS | codewords[rows, ranks]
        yield keys, fingerprints[rows], ranks == 0

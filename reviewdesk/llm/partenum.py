"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for exact set-similarity joins.

Similar sets are guaranteed to share a signature. They also have similar sizes, so sets are
grouped into size *bands*, and each set gets signatures for its own band and the next. Within a
band, the similarity threshold bounds the Hamming distance (size of the symmetric difference).
The element domain is split into more than half that many *partitions*, so at least one partition
has at most one difference. Each partition has three subpartitions, and each pair of them
produces a signature, so at least one signature excludes the differing element.

More partitions are used than strictly required. This lets prefix filtering skip a set's most
frequent signatures, such as those of empty partitions or widely quoted passages, without
missing any similar set.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from reviewdesk.llm.batches import sum_by_offsets
from reviewdesk.llm.planes import HASH_BASE
from reviewdesk.llm.words import mixed

_NUM_SUBPARTITIONS = 3
_SUBSETS = list(combinations(range(_NUM_SUBPARTITIONS), 2))

# Minimum number of differences in a partition, indexed by its number of unmatched signatures.
_MIN_DIFFERENCES = np.array([0, 1, 1, 2])


class HashSets(NamedTuple):
    """Set ``i`` is ``elements[offsets[i]:offsets[i + 1]]``: distinct, well-mixed 64-bit hashes."""

    elements: np.ndarray
    offsets: np.ndarray


class Signatures(NamedTuple):
    """Signature ``values``, one column per partition. Set ``i`` starts at column ``offsets[i]``.

    ``limits[i]`` is the maximum Hamming distance from set ``i`` to any similar set in the band.
    """

    values: np.ndarray
    offsets: np.ndarray
    limits: np.ndarray


def sign(sets: HashSets, min_percent: int, use_next_band: bool) -> Signatures:
    """Compute each set's signatures for its own size band or the next. Empty sets have none."""

    def max_differences(total_size: np.ndarray) -> np.ndarray:
        return total_size * (100 - min_percent) // (100 + min_percent)

    sizes = np.diff(sets.offsets)
    upper_bounds = _band_upper_bounds(min_percent)
    bands = np.searchsorted(upper_bounds, sizes) + use_next_band
    n_partitions = np.where(
        sizes > 0, max_differences(2 * upper_bounds[bands]) * 9 // 16 + 4, 0
    )
    offsets = np.append(0, np.cumsum(n_partitions))
    low_bits, high_bits = (
        sets.elements.view(np.uint32).reshape(-1, 2).T.astype(np.int64)
    )
    partitions = np.repeat(offsets[:-1], sizes) + (
        high_bits * np.repeat(n_partitions, sizes) >> 32
    )
    hash_sums = np.zeros((_NUM_SUBPARTITIONS, offsets[-1]), np.uint64)
    np.add.at(
        hash_sums.ravel(),
        (low_bits * _NUM_SUBPARTITIONS >> 32) * offsets[-1] + partitions,
        sets.elements,
    )
    partition_keys = np.repeat((bands << 32) - offsets[:-1], n_partitions) + np.arange(
        offsets[-1]
    )
    values = [
        mixed(
            hash_sums[i]
            + hash_sums[j]
            + (partition_keys * _NUM_SUBPARTITIONS + subset).view(np.uint64) * HASH_BASE
        )
        for subset, (i, j) in enumerate(_SUBSETS)
    ]
    max_match_size = np.minimum(upper_bounds[bands], sizes * 100 // min_percent)
    return Signatures(
        np.stack(values), offsets, max_differences(sizes + max_match_size)
    )


def difference_lower_bounds(signatures: Signatures, ranks: np.ndarray) -> np.ndarray:
    """Return a lower bound on each set's distance to any other. Rank 0 marks unique signatures."""
    return sum_by_offsets(
        _MIN_DIFFERENCES[(ranks == 0).sum(axis=0)], signatures.offsets
    )


def select_prefix_signatures(
    signatures: Signatures, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply prefix filtering and return the set index and rank of each retained signature.

    ``ranks`` defines a global order over the corpus's signatures, with 0 for unique ones. All
    signatures before the first one that two sets share are unmatched, and so imply differences.
    A set therefore only needs its signatures until the implied differences exceed its limit.
    """
    slack = signatures.limits - difference_lower_bounds(signatures, ranks)
    subsets, partitions = np.nonzero(
        (ranks > 0) & np.repeat(slack >= 0, np.diff(signatures.offsets))
    )
    shared_ranks = ranks[subsets, partitions]
    set_ids = np.searchsorted(signatures.offsets, partitions, "right") - 1
    implied_diffs = np.diff(_MIN_DIFFERENCES)[
        (ranks[:, partitions] < shared_ranks).sum(axis=0)
    ]
    order = np.argsort(shared_ranks)
    order = order[np.argsort(set_ids[order], kind="stable")]
    shared_ranks = shared_ranks[order]
    set_ids = set_ids[order]
    implied_diffs = implied_diffs[order]
    prior_diffs = np.cumsum(implied_diffs) - implied_diffs
    in_prefix = (
        prior_diffs - prior_diffs[np.searchsorted(set_ids, set_ids)] <= slack[set_ids]
    )
    return set_ids[in_prefix], shared_ranks[in_prefix]


def _band_upper_bounds(min_percent: int) -> np.ndarray:
    """Return each band's maximum set size. A larger similar set is in the same or the next band."""
    bounds = [0]
    while bounds[-2:][0] < 1 << 31:
        bounds.append((bounds[-1] + 1) * 100 // min(min_percent, 80))
    return np.array(bounds)

"""Vectorized word splitting and 64-bit hashing that avoids creating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from reviewdesk.llm.planes import HASH_BASE

# Byte translation tables that map ASCII whitespace to spaces. The second also lowercases A-Z.
CASE_PRESERVING_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()

# Longer words are rare and are hashed individually.
_MAX_TYPICAL_WORD_BYTES = 48


class Words(NamedTuple):
    """Word boundaries for a batch of texts.

    Word ``i`` is ``spelling[starts[i]:stops[i]]``. Text ``t`` starts at word ``offsets[t]``.
    """

    spelling: bytes
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, bodies: pa.Array, translation_table: bytes) -> "Words":
        """Apply ``translation_table`` to the texts and split them on spaces."""
        texts = bodies.to_pylist()
        buffer = b" ".join([*texts, b" " * 8]).translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(buffer, np.uint8) != 0x20, prepend=False)
        )
        starts, stops = boundaries.reshape(-1, 2).T.copy()
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(buffer, starts, stops, np.searchsorted(starts, text_starts))

    def hashes(self) -> np.ndarray:
        """Hash each word, processing eight bytes at a time."""
        chunks = np.ndarray(len(self.spelling) - 7, "<u8", self.spelling, strides=1)

        def update_hashes(
            hashes: np.ndarray, positions: np.ndarray, bytes_left: np.ndarray
        ) -> np.ndarray:
            return mixed(
                hashes
                ^ chunks[positions]
                << (np.maximum(8 - bytes_left, 0) << 3).view(np.uint64)
            )

        lengths = self.stops - self.starts
        hashes = update_hashes(
            lengths.view(np.uint64) * HASH_BASE, self.starts, lengths
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_TYPICAL_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            hashes[pending] = update_hashes(
                hashes[pending], self.starts[pending] + offset, bytes_left
            )
            pending = pending[bytes_left > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.spelling[self.starts[i] : self.stops[i]]
            )
        return hashes

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )


def window_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to ``max_length`` with the hashes of all word n-grams of that length."""
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, min(max_length, len(word_hashes)) + 1):
        hashes = hashes[:-1] * HASH_BASE + word_hashes[length - 1 :]
        yield length, hashes


def mixed(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned integers using the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31

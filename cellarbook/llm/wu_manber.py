"""Multi-pattern matching over word sequences, using the Wu-Manber algorithm (1994).

Each word is one symbol. A window slides over the text, and its last block of words determines how far it can shift
without missing a match. When the shift is zero, that block's hash bucket gives the candidate patterns to verify.
"""

import numpy as np

from cellarbook.llm.batches import expand_ranges

BLOCK_WORDS = 2
# The scan is vectorized by splitting the text into lanes of this many words and advancing their windows together.
LANE_WORDS = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternTable:
    """Shift and hash tables for equal-length patterns, given as the rows of a matrix of word codes."""

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns = patterns
        n_patterns, self.length = patterns.shape
        self._block = min(BLOCK_WORDS, self.length)
        self._table_bits = min(24, max(12, (4 * patterns.size).bit_length()))
        codes = patterns.ravel()
        ends = np.arange(1, n_patterns + 1) * self.length - 1

        max_shift = min(self.length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(codes, ends - shift)] = shift

        keys = self._bucket_key(codes, ends)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        ends = self._unskippable_ends(codes)
        keys = self._bucket_key(codes, ends)
        end_indices, key_indices = expand_ranges(
            np.searchsorted(self._keys, keys),
            np.searchsorted(self._keys, keys, "right"),
        )
        starts = ends[end_indices] - self.length + 1
        pattern_indices = self._by_key[key_indices]
        is_match = (
            codes[starts[:, None] + np.arange(self.length)]
            == self._patterns[pattern_indices]
        ).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _unskippable_ends(self, codes: np.ndarray) -> np.ndarray:
        ends = np.arange(self.length - 1, len(codes), LANE_WORDS)
        limits = np.minimum(ends + LANE_WORDS, len(codes))
        candidates = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._block_hash(codes, ends)]
            candidates.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(candidates)

    def _block_hash(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash(codes, ends, self._block) >> 64 - self._table_bits

    def _bucket_key(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the last block's hash with a prefix hash, which distinguishes patterns that share a bucket."""
        prefix_hash = _hash(codes, ends - self._block, self.length - self._block)
        return self._block_hash(codes, ends) << 32 | prefix_hash >> 32


def _hash(codes: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(n_words):
        hashes = (
            hashes ^ hashes >> 32 ^ codes[ends - offset].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    return hashes

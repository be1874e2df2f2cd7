"""Word shingling and min-max hash signatures (Ji et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate similarity threshold and LSH parameters for candidate generation.

    Texts with Jaccard similarity ``s`` share no band with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false negative rate is 5 in a million at the threshold and below 1 in 100 million for ``s >= 0.85``.
    """

    words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands % 2:
            raise ValueError(
                "bands must be even: each band of minima has a twin of maxima"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes, lowercasing A-Z. A text with too few words is one shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes ^ hashes >> np.uint64(32)
            ) * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes)
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum under each permutation, then the maximum, giving two unbiased samples per permutation."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        minima, maxima = [], []
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._permutations * values[start : start + _SHINGLE_BATCH_SIZE]
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.append(np.min(minima, axis=0), np.max(maxima, axis=0))

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per band, or none if empty. A permutation's min and max are dependent, so no band has both."""
        if not len(shingles):
            return np.empty(0, np.int64)
        rows = self.signature(shingles).reshape(self.bands, self.band_rows)
        return (rows * self._band_weights).sum(axis=1).view(np.int64)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Random odd multipliers, each of which defines a permutation of the 32-bit integers."""
        shape = self.bands * self.band_rows // 2, 1
        return np.random.default_rng([self.seed, 0]).integers(
            2**32, size=shape, dtype=np.uint32
        ) | np.uint32(1)

    @cached_property
    def _band_weights(self) -> np.ndarray:
        shape = self.bands, self.band_rows
        return np.random.default_rng([self.seed, 1]).integers(
            2**64, size=shape, dtype=np.uint64
        ) | np.uint64(1)

"""Content-defined chunking and sliding word windows for detecting duplicate passages in a text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_intdigest

# The gear hash is ``h = 2 * h + GEAR[byte]`` in 16 bits, so it depends on the last 16 bytes only.
GEAR = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
# A word plus this many preceding words always covers the 16-byte hash window, however short the words are.
_GEAR_WORDS = 8


class Match(NamedTuple):
    """A byte range ``[start, end)`` that duplicates earlier text in document ``source_id``."""

    start: int
    end: int
    source_id: int | None


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each byte, vectorised by repeatedly doubling the window."""
    hashes = GEAR.take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def find_chunk_boundaries(text: bytes, radius: int) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries, including 0 and ``len(text)``.

    A boundary follows each word whose hash is the strict minimum within ``radius`` words. It depends only on nearby
    bytes, so an insertion does not affect distant boundaries. Using local minima instead of a bit mask gives chunks
    of more than ``radius`` words, ``2 * radius + 1`` on average, and very few oversized chunks.
    """
    data = np.frombuffer(text, np.uint8)
    is_space = _is_space(data)
    word_ends = np.flatnonzero(is_space[1:] > is_space[:-1])
    hashes = compute_gear_hashes(data)[word_ends]
    inner_hashes = hashes[radius:-radius]
    is_minimum = np.ones(len(inner_hashes), bool)
    for shift in (*range(radius), *range(radius + 1, 2 * radius + 1)):
        is_minimum &= inner_hashes < hashes[shift : shift + len(inner_hashes)]
    return (
        np.concatenate([[0], word_ends[radius:-radius][is_minimum] + 1, [len(text)]])
        if text
        else np.zeros(1, int)
    )


class WordWindows:
    """Sliding windows of ``words`` consecutive words, each indexed by the position of its first word."""

    def __init__(self, text: bytes, words: int) -> None:
        self.text, self.words = text, words
        boundaries = np.flatnonzero(
            np.diff(_is_space(np.frombuffer(b" " + text + b" ", np.uint8)))
        )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]

    def runs(self, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group the windows into runs and return the run boundaries, anchors and content digests.

        A window's anchor is the digest of the words that determine its first cut point, considering only cut points
        fully determined by the window's own bytes. All windows in a run share that cut point. A window without one,
        as in highly repetitive text, forms its own run and uses its own digest as the anchor. Identical windows
        therefore have the same anchor regardless of position, and never belong to the same run.
        """
        indices = np.arange(len(self._starts) - self.words + 1)
        if not len(indices):
            return np.zeros(1, np.int32), indices, indices
        lag = _GEAR_WORDS + radius
        cuts = self._ends.searchsorted(
            find_chunk_boundaries(self.text + b" ", radius)[1:-1]
        )
        cut = np.append(cuts, len(self._ends))[cuts.searchsorted(indices + lag)]
        has_cut = cut + radius < indices + self.words
        starts = np.flatnonzero(np.append(True, (cut[1:] != cut[:-1]) | ~has_cut[:-1]))
        bounds = np.append(starts, len(indices))
        cut = cut[starts]
        has_cut = has_cut[starts]
        anchors = self._digests(
            np.where(has_cut, cut - lag, starts),
            np.where(has_cut, lag + 1 + radius, self.words),
        )
        return (
            bounds.astype(np.int32),
            anchors,
            self._digests(starts, bounds[1:] - starts + self.words - 1),
        )

    def digests(self, indices: np.ndarray) -> np.ndarray:
        """Return the digests of the windows at the given indices."""
        return self._digests(indices, self.words)

    def passages(
        self, duplicates: Iterable[tuple[int, int, int | None]]
    ) -> Iterator[Match]:
        """Convert ``(start, end, source_id)`` ranges of duplicate windows to byte ranges. ``end`` is exclusive.

        Overlapping or adjacent duplicates are merged into one passage, attributed to the source with the most windows.
        """
        merged_spans: list[tuple[int, int, Counter]] = []
        for start, end, source_id in sorted(duplicates, key=itemgetter(0)):
            first_word, counts = start, Counter()
            if merged_spans and start <= merged_spans[-1][1]:
                first_word, _, counts = merged_spans.pop()
            counts[source_id] += end - start
            merged_spans.append((first_word, end + self.words - 1, counts))
        for first_word, end, counts in merged_spans:
            yield Match(
                int(self._starts[first_word]),
                int(self._ends[end - 1]),
                max(counts, key=counts.get),
            )

    def _digests(self, indices: np.ndarray, words: np.ndarray | int) -> np.ndarray:
        spans = zip(
            self._starts[indices].tolist(),
            self._ends[indices + words - 1].tolist(),
            strict=True,
        )
        return np.array(
            [xxh3_64_intdigest(self.text[start:end]) for start, end in spans], np.uint64
        ).view(np.int64)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))

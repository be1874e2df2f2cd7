"""Multi-pattern approximate string matching by edit distance, with no false negatives.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so every occurrence contains an exact match of a piece.
Short pieces also produce false positives, so hits are verified in two stages (Navarro and Baeza-Yates, 1999), both
using Myers's bit-parallel edit distance. Pieces are grouped into sections that fit in a machine word, and every
occurrence has a section with fewer edits than pieces. A vectorised filter checks all hits for this condition, and only
the remaining candidates are verified against the whole item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

_WORD_BITS = 64
_HIT_BATCH_SIZE = 8192
# The section filter compares code points modulo this size. Collisions can only lower a distance, so no match is lost.
_ALPHABET_SIZE = 128


class Occurrence(NamedTuple):
    """A match of the item at index ``item`` in the text at index ``text``, spanning ``[start, end)``."""

    text: int
    item: int
    distance: int
    start: int
    end: int


class FuzzyMatcher:
    """An index of non-empty items, each allowing up to ``error_percent`` of its length in edits, rounded down."""

    def __init__(self, items: Sequence[str], error_percent: int) -> None:
        self.items = items
        self.budgets = [len(item) * error_percent // 100 for item in items]
        postings, sections = defaultdict(list), []
        for idx, (item, max_edits) in enumerate(zip(items, self.budgets, strict=True)):
            piece_offsets = [
                len(item) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            pieces_per_section = max(1, _WORD_BITS // (piece_offsets[1] + 1))
            for first_piece in range(0, max_edits + 1, pieces_per_section):
                bounds = piece_offsets[
                    first_piece : first_piece + pieces_per_section + 1
                ]
                for start, end in pairwise(bounds):
                    postings[item[start:end]].append(
                        (idx, end, len(sections), end - bounds[0], len(bounds) - 2)
                    )
                sections.append(item[bounds[0] : bounds[-1]][:_WORD_BITS])

        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self._pieces.add_word(piece, idx)
        self._pieces.make_automaton()
        self._uses = pa.array(
            list(postings.values()), pa.list_(pa.list_(pa.int64(), 5))
        )
        self._section_lengths = np.array([len(section) for section in sections])
        self._masks = np.zeros((len(sections), _ALPHABET_SIZE), np.uint64)
        for masks, section in zip(self._masks, sections, strict=True):
            np.bitwise_or.at(
                masks,
                _encode_chars(section),
                np.uint64(1) << np.arange(len(section), dtype=np.uint64),
            )

    def search(self, texts: Sequence[str]) -> Iterator[Occurrence]:
        """Yield the lowest-distance occurrence, if any, of each item in each text. Ties go to the earliest."""
        windows = defaultdict(list)
        for text_idx, item_idx, start in sorted(set(self._candidates(texts))):
            lo, hi = (
                max(0, start - self.budgets[item_idx]),
                start + len(self.items[item_idx]) + self.budgets[item_idx],
            )
            spans = windows[text_idx, item_idx]
            if spans and lo <= spans[-1][1]:
                spans[-1][1] = hi
            else:
                spans.append([lo, hi])
        for (text_idx, item_idx), spans in windows.items():
            pattern, text = self.items[item_idx], texts[text_idx]
            distance, end, lo = min(
                (*find_best_match_end(pattern, text, lo, hi), lo) for lo, hi in spans
            )
            if distance <= self.budgets[item_idx]:
                _, length = find_best_match_end(pattern[::-1], text[lo:end][::-1])
                yield Occurrence(text_idx, item_idx, distance, end - length, end)

    def _candidates(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and start offset for each piece hit that passes the section filter.

        The offset is where the item would start if there were no insertions or deletions.
        """
        joined = "\n".join(texts)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        char_codes = _encode_chars(joined)
        hits = self._pieces.iter(joined)
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, _HIT_BATCH_SIZE)), np.int64
            )
        ):
            postings = self._uses.take(hit_batch[1::2])
            hit_end = np.repeat(hit_batch[::2] + 1, postings.value_lengths().to_numpy())
            item, end_in_item, section, end_in_section, k = (
                postings.flatten().flatten().to_numpy().reshape(-1, 5).T
            )
            is_candidate = (
                self._section_distances(
                    char_codes, section, hit_end - end_in_section, k
                )
                <= k
            )
            text_idx = (
                text_starts.searchsorted(hit_end[is_candidate] - 1, side="right") - 1
            )
            start = (hit_end - end_in_item)[is_candidate] - text_starts[text_idx]
            yield from zip(
                text_idx.tolist(),
                item[is_candidate].tolist(),
                start.tolist(),
                strict=True,
            )

    def _section_distances(
        self,
        char_codes: np.ndarray,
        section: np.ndarray,
        start: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        """Return each section's minimum edit distance to the text at ``start``, allowing a shift of ``max_edits``."""
        length = self._section_lengths[section]
        masks = self._masks.ravel()
        top_bit = (length - 1).astype(np.uint64)
        mask_offset = section * _ALPHABET_SIZE
        scan_start = start - max_edits
        v_neg = np.zeros(len(section), np.uint64)
        distance = length.astype(np.uint64)
        v_pos, min_distance = ~v_neg, distance
        for step in range((length + 2 * max_edits).max()):
            match_mask = masks.take(
                mask_offset + char_codes.take(scan_start + step, mode="clip")
            )
            v_pos, v_neg, h_pos, h_neg = _myers_step(v_pos, v_neg, match_mask)
            distance = distance + (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
            min_distance = np.minimum(min_distance, distance)
        return min_distance


def find_best_match_end(
    pattern: str, text: str, lo: int = 0, hi: int | None = None
) -> tuple[int, int]:
    """Return the edit distance and end offset of the earliest best match of ``pattern`` within ``text[lo:hi]``."""
    masks: dict[str, int] = defaultdict(int)
    for idx, character in enumerate(pattern):
        masks[character] |= 1 << idx
    top_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, lo
    for end, character in enumerate(text[lo:hi], lo + 1):
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            v_pos & full_mask, v_neg & full_mask, masks[character]
        )
        distance += (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
        best = min(best, (distance, end))
    return best


def _myers_step(v_pos, v_neg, match_mask):
    """Advance Myers's algorithm (1999) by one column, on integers or integer arrays.

    ``v_pos`` and ``v_neg`` are the vertical delta bit vectors, marking rows whose distance is higher or lower than in
    the row above. Returns the next column's vertical deltas, followed by its horizontal deltas relative to this one.
    """
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    h_pos_shifted = h_pos << 1
    return (
        h_neg << 1 | ~(diag_zero | h_pos_shifted),
        h_pos_shifted & diag_zero,
        h_pos,
        h_neg,
    )


def _encode_chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint8) & (
        _ALPHABET_SIZE - 1
    )

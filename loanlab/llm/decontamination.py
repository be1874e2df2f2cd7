"""Detect and drop documents that contain exact or fuzzy matches of benchmark test items."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.frames import require_columns, union_all
from loanlab.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
    map_slices,
)
from loanlab.llm.edit_matching import FuzzyMatcher, Occurrence
from loanlab.workspace import materialize_to_parquet

# The benchmark is broadcast in shards of about this many characters, and the corpus is scanned once per shard.
BLOCK_CHARS = 1_000_000

_LEAK = "struct<item_id: long, distance: int, start: int, end: int>"
# Scripts written without spaces (Thai, Chinese, Japanese, etc.), where any position may be a word boundary.
_UNSPACED = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_item_chars: int = 20,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns to ``docs``, replacing any existing columns with those names.

    Texts are compared after lowercasing and collapsing whitespace. A benchmark item (``item_id``, ``text``) has leaked
    if its edit distance to some substring of the document is at most ``error_percent`` of the item's length.
    ``leaks`` is sorted by ``item_id`` and holds each leaked item's minimum ``distance``, with ``start`` and ``end``
    as code point offsets into the original text.

    To avoid false positives, items shorter than ``min_item_chars`` must match exactly and on word boundaries.
    Null and blank items never match. Duplicate items count once, while items with the same text and different ids
    are reported separately. Null and empty documents are never contaminated, and a null or duplicate ``doc_id``
    does not affect the result. Either DataFrame may be empty.
    """
    joined = join_findings(
        docs, _find_leaks_by_document(docs, benchmark, error_percent, min_item_chars)
    )
    return joined.withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.ifnull("leaks", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_item_chars: int = 20,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, leaving the rest unchanged."""
    leaks = _find_leaks_by_document(docs, benchmark, error_percent, min_item_chars)
    return join_findings(docs, leaks.select(*KEY), "left_anti")


def normalise(text: str) -> str:
    """Lowercase ``text``, trim it and collapse its whitespace for comparison."""
    return " ".join(text.lower().split())


class _WordMatcher:
    """An Aho-Corasick index for exact, whole-word matching of non-empty items."""

    def __init__(self, items: Sequence[str]) -> None:
        self.items = items
        self._index = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_idx, item in enumerate(items):
            self._index.add_word(item, item_idx)
        self._index.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[Occurrence]:
        """Yield the first occurrence, if any, of each item in each text."""
        for text_idx, text in enumerate(texts):
            seen = set()
            for last_offset, item_idx in self._index.iter(text):
                start = last_offset + 1 - len(self.items[item_idx])
                end = last_offset + 1
                if (
                    item_idx not in seen
                    and not _splits_word(text, start)
                    and not _splits_word(text, end)
                ):
                    seen.add(item_idx)
                    yield Occurrence(text_idx, item_idx, 0, start, end)


@dataclass(frozen=True)
class _BenchmarkShard:
    """A shard of benchmark items whose matchers are built lazily, once per worker."""

    ids_by_text: dict[str, set[int | None]]
    error_percent: int
    min_item_chars: int

    @cached_property
    def matcher(self) -> FuzzyMatcher:
        return FuzzyMatcher(
            [item for item in self.ids_by_text if len(item) >= self.min_item_chars],
            self.error_percent,
        )

    @cached_property
    def short_matcher(self) -> _WordMatcher:
        return _WordMatcher(
            [item for item in self.ids_by_text if len(item) < self.min_item_chars]
        )

    def leaks(self, batch: pa.RecordBatch) -> Sequence:
        row_indices, leaks = [], []
        texts = [normalise(text.as_py()) for text in batch["text"]]
        for matcher in (self.matcher, self.short_matcher):
            matches = matcher.search(texts) if matcher.items else []
            for row_idx, occurrences in groupby(
                matches, key=lambda occurrence: occurrence.text
            ):
                source_offsets = _get_source_offsets(batch["text"][row_idx].as_py())
                for _, item_idx, distance, start, end in occurrences:
                    for item_id in self.ids_by_text[matcher.items[item_idx]]:
                        row_indices.append(row_idx)
                        leaks.append(
                            (
                                item_id,
                                distance,
                                source_offsets[start],
                                source_offsets[end - 1] + 1,
                            )
                        )
        return *batch.select(KEY).take(pa.array(row_indices, pa.int64())).columns, leaks


def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, min_item_chars: int
) -> DataFrame:
    if not 0 <= error_percent <= 50:
        raise ValueError("error_percent must lie between 0 and 50")

    def search_shard(shard: _BenchmarkShard) -> DataFrame:
        shard_bc = docs.sparkSession.sparkContext.broadcast(shard)
        return map_slices(
            select_keyed_texts(docs),
            lambda batch: shard_bc.value.leaks(batch),
            f"{KEY_SCHEMA}, leak {_LEAK}",
        )

    leaks = union_all(
        map(search_shard, _blocks(benchmark, error_percent, min_item_chars))
    )
    return materialize_to_parquet(
        leaks.groupBy(*KEY).agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )


def _blocks(
    benchmark: DataFrame, error_percent: int, min_item_chars: int
) -> Iterator[_BenchmarkShard]:
    items = require_columns(benchmark, ["item_id", "text"]).select(
        F.col("item_id").cast("long"), "text"
    )
    items = materialize_to_parquet(items.dropna(subset="text").distinct())
    num_shards = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / BLOCK_CHARS
    )
    for shard_idx in range(num_shards):
        ids_by_text: dict[str, set[int | None]] = {}
        for item_id, text in items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_idx
        ).collect():
            if normalised := normalise(text):
                ids_by_text.setdefault(normalised, set()).add(item_id)
        yield _BenchmarkShard(ids_by_text, error_percent, min_item_chars)


def _splits_word(text: str, offset: int) -> bool:
    pair = text[max(0, offset - 1) : offset + 1]
    return (
        len(pair) == 2
        and all(unicodedata.category(ch)[0] in "LMN" for ch in pair)
        and not _UNSPACED.search(pair)
    )


def _get_source_offsets(text: str) -> list[int]:
    """Map each character of the normalised text to its offset in the original ``text``."""
    offsets: list[int] = []
    for word in re.finditer(r"\S+", text):
        if len(word[0].lower()) == len(word[0]):
            offsets += range(word.start(), word.end() + 1)
        else:
            offsets += [
                offset for offset in range(*word.span()) for _ in text[offset].lower()
            ] + [word.end()]
    return offsets

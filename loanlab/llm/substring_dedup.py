"""Exact substring deduplication across a corpus, using content-defined chunking.

A word is removed if it falls in a window of ``min_words`` that occurred earlier. Gear hash boundaries group windows
into runs, such that identical windows fall in runs with the same anchor. Runs with a unique anchor have no duplicates,
identical runs are resolved as a whole, and only differing runs that share an anchor are compared window by window.
Each occurrence is joined only to its single source, so the cost per occurrence is independent of passage frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.llm.chunking import WordWindows
from loanlab.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
    map_slices,
    document_sort_key,
)
from loanlab.operators.joins import lookup_join, skew_safe_join
from loanlab.workspace import materialize_to_parquet

_RESULT_SCHEMA = (
    "doc_id long, text string, n_removed_words long, n_removed_chars long, "
    "removed array<struct<start: long, end: long, source_id: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing passages of ``min_words`` or more that occurred earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one, so a long periodic repeat
    collapses to its first period. Matches are byte-exact, and adjacent passages are merged. Also returns
    ``n_removed_words``, ``n_removed_chars`` and ``removed``: each passage's ``start`` and ``end`` in code points of
    the original text, and the ``source_id`` of the document where most of it first occurred.

    ``radius`` controls chunk size, see :func:`~loanlab.llm.chunking.find_chunk_boundaries`. It affects performance
    only; up to a tenth of ``min_words``, nearly every window contains a boundary and shares its run with others.

    Null text becomes empty. Rows with the same id and text count as one document and get the same result. Other rows
    with a duplicate id are separate documents, and null ids sort last. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = select_keyed_texts(docs)
    runs = _find_shared_runs(texts, min_words, radius)
    parts = skew_safe_join(
        runs.select(*KEY, "start", "digest"),
        _find_first_occurrences(runs, texts, min_words, radius),
        ["digest"],
    )
    parts = parts.select(*KEY, "start", F.explode("parts").alias("part"))
    duplicates = parts.filter(F.col("part.source") != document_sort_key("start"))
    start, end = (F.col("start") + F.col("part")[field] for field in ("start", "end"))
    repeats = _merge_adjacent_ranges(
        duplicates.withColumn("source_id", F.col("part.source.doc_id")),
        [*KEY, "source_id"],
        start,
        end,
    )
    doc_repeats = materialize_to_parquet(
        repeats.groupBy(*KEY).agg(
            F.collect_list(F.array("start", "end", "source_id")).alias("repeats")
        )
    )

    def deduplicate_batch(batch: pa.RecordBatch) -> Sequence:
        rows = zip(batch["text"].to_pylist(), batch["repeats"].to_pylist(), strict=True)
        return batch["doc_id"], *zip(
            *(_remove_repeats(text, spans or [], min_words) for text, spans in rows),
            strict=True,
        )

    return map_slices(
        join_findings(texts.drop("fingerprint"), doc_repeats),
        deduplicate_batch,
        _RESULT_SCHEMA,
    )


def _find_shared_runs(texts: DataFrame, min_words: int, radius: int) -> DataFrame:
    """Return ``KEY``, ``anchor``, ``digest``, ``start`` and ``size`` (in windows) of runs with a non-unique anchor."""

    def split_into_runs(batch: pa.RecordBatch) -> Sequence:
        doc_runs = [
            WordWindows(text, min_words).runs(radius)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return *batch.select(KEY).columns, *zip(*doc_runs, strict=True)

    index, bounds = F.col("index"), F.col("bounds")
    runs = (
        materialize_to_parquet(
            map_slices(
                texts,
                split_into_runs,
                f"{KEY_SCHEMA}, bounds array<int>, anchors array<long>, digests array<long>",
            )
        )
        .select(
            *KEY, "bounds", "digests", F.posexplode("anchors").alias("index", "anchor")
        )
        .withColumns(
            {"start": bounds[index], "size": bounds[index + 1] - bounds[index]}
        )
        .select(
            *KEY, "anchor", F.col("digests")[index].alias("digest"), "start", "size"
        )
    )
    shared_anchors = materialize_to_parquet(
        runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return materialize_to_parquet(
        skew_safe_join(runs, shared_anchors, ["anchor"], "left_semi")
    )


def _find_first_occurrences(
    runs: DataFrame, texts: DataFrame, min_words: int, radius: int
) -> DataFrame:
    """Map each ``digest`` to its ``parts``: ``start`` and ``end`` in the run, and the first run with those windows."""
    first_runs = materialize_to_parquet(
        runs.groupBy("anchor", "digest", "size").agg(
            F.min(document_sort_key("start")).alias("source")
        )
    )
    ambiguous_anchors = materialize_to_parquet(
        first_runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    windows = _explode_windows(
        lookup_join(first_runs, ambiguous_anchors, ["anchor"], "left_semi"),
        texts,
        min_words,
        radius,
    )
    sources = windows.groupBy("window").agg(
        F.min(document_sort_key("start")).alias("source"), F.count("*").alias("count")
    )
    with_source = skew_safe_join(
        windows,
        materialize_to_parquet(sources.filter("count > 1").drop("count")),
        ["window"],
        "left",
    )
    with_source = with_source.withColumn(
        "source", F.ifnull("source", document_sort_key("start"))
    )
    split_runs = _merge_adjacent_ranges(
        with_source, ["digest", "source"], F.col("offset"), F.col("offset") + 1
    )
    whole_runs = lookup_join(first_runs, ambiguous_anchors, ["anchor"], "left_anti")
    parts = split_runs.unionByName(
        whole_runs.select(
            "digest", "source", F.lit(0).alias("start"), F.col("size").alias("end")
        )
    )
    return materialize_to_parquet(
        parts.groupBy("digest").agg(
            F.collect_list(F.struct("start", "end", "source")).alias("parts")
        )
    )


def _explode_windows(
    first_runs: DataFrame, texts: DataFrame, min_words: int, radius: int
) -> DataFrame:
    """Return one row per window: its run's ``KEY``, ``start`` and ``digest``, its ``offset`` and ``window`` hash."""
    # Join only the start offsets to the texts: re-chunking is cheaper than also transferring sizes and digests.
    run_starts = materialize_to_parquet(
        first_runs.select("source.*")
        .groupBy(*KEY)
        .agg(F.collect_list("start").alias("starts"))
    )

    def hash_windows(batch: pa.RecordBatch) -> Sequence:
        doc_runs = []
        for text, starts in zip(
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["starts"].to_pylist(),
            strict=True,
        ):
            windows = WordWindows(text, min_words)
            bounds, _, digests = windows.runs(radius)
            runs = (
                (bounds[i], bounds[i + 1], digests[i])
                for i in bounds.searchsorted(starts)
            )
            doc_runs.append(
                [
                    (start, digest, windows.digests(np.arange(start, end)))
                    for start, end, digest in runs
                ]
            )
        return *batch.select(KEY).columns, doc_runs

    schema = f"{KEY_SCHEMA}, runs array<struct<start: int, digest: long, windows: array<long>>>"
    runs = materialize_to_parquet(
        map_slices(join_findings(texts, run_starts, "inner"), hash_windows, schema)
    ).select(*KEY, F.inline("runs"))
    return runs.select(
        *KEY, "start", "digest", F.posexplode("windows").alias("offset", "window")
    )


def _merge_adjacent_ranges(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Merge adjacent ranges per group by dropping shared endpoints, returning ``keys``, ``start`` and ``end``."""
    starts = F.collect_set(start)
    ends = F.collect_set(end)
    ranges = df.groupBy(*keys).agg(
        F.sort_array(F.array_except(starts, ends)).alias("start"),
        F.sort_array(F.array_except(ends, starts)).alias("end"),
    )
    return ranges.select(*keys, F.inline(F.arrays_zip("start", "end")))


def _remove_repeats(
    text: str, repeats: list, min_words: int
) -> tuple[str, int, int, list[tuple]]:
    if not repeats:
        return text, 0, 0, []
    data = text.encode()
    kept_segments = []
    removed_spans = []
    n_words = byte_pos = char_pos = 0
    for passage in WordWindows(data, min_words).passages(repeats):
        kept_segments.append(data[byte_pos : passage.start].decode())
        removed = data[passage.start : passage.end]
        start = char_pos + len(kept_segments[-1])
        byte_pos = passage.end
        char_pos = start + len(removed.decode())
        n_words = n_words + len(removed.split())
        removed_spans.append((start, char_pos, passage.source_id))
    deduplicated = "".join(kept_segments) + text[char_pos:]
    return deduplicated, n_words, len(text) - len(deduplicated), removed_spans

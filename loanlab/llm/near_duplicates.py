"""Cluster near-duplicate documents using banded min-max hashing (LSH) and exact Jaccard comparison.

The result is equivalent to an all-pairs comparison within each bucket, without generating all the pairs:

1. Collapse documents with identical shingle sets into a single node.
2. Compare each node with the pivot (smallest node id) of each of its buckets. This connects most components.
3. In buckets that still span multiple components, compare the nodes outside the largest component (the probes) with
   every node in the bucket. If there are many probes, as with templated documents, first use shingle counts to prune
   the nodes that overlap too little with other components to match any of them.

Comparisons run in tiles of bounded size, so a skewed bucket is distributed across many tasks. Each tile emits only
the edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loanlab.concurrency import get_compute_partition_count
from loanlab.llm.components import connected_components
from loanlab.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
    map_slices,
    document_sort_key,
)
from loanlab.llm.shingles import MinHashConfig
from loanlab.operators.joins import shuffle_join, skew_safe_join
from loanlab.workspace import materialize_to_parquet

# Approximate maximum number of shingles and nodes on each side of a tile.
TILE_SHINGLES = 2**19
TILE_NODES = 256
# Above this many probes in a bucket, pruning nodes is cheaper than comparing them.
CROWD_PROBES = 1024


def find_near_duplicates(
    docs: DataFrame, shingling: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``. ``component_id``
    is the smallest id in the connected component, and ``kept`` is true when it equals the row's ``doc_id``.

    Texts that are null or contain no words never match. Rows with the same id are matched on text only. Rows with a
    null id are matched normally; a component containing only such rows has a null ``component_id`` and is marked
    ``kept``. Other columns are ignored, and empty input returns an empty result.
    """
    clustered = _assign_group_representatives(docs, shingling).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )
    return clustered.withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingling: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`find_near_duplicates` component, keeping the smallest id.

    All columns are preserved. Among rows with the same id and text, even a text with no words, an arbitrary one is kept.
    """
    is_representative = F.bool_and(F.col("first") == document_sort_key()).alias(
        "is_first"
    )
    doc_stats = (
        _assign_group_representatives(docs, shingling)
        .groupBy(*KEY)
        .agg(is_representative, F.count("*").alias("rows"))
    )
    duplicates = materialize_to_parquet(doc_stats.filter("not is_first or rows > 1"))
    duplicated_representatives = join_findings(
        docs, duplicates.filter("is_first").select(*KEY), "left_semi"
    )
    unique_docs = join_findings(docs, duplicates.select(*KEY), "left_anti")
    return unique_docs.union(
        duplicated_representatives.dropDuplicates(["doc_id", "text"])
    )


def _assign_group_representatives(
    docs: DataFrame, shingling: MinHashConfig
) -> DataFrame:
    """Return each row's ``KEY``, ``n_shingles`` and ``first``, the :func:`document_sort_key` of its representative."""
    texts = select_keyed_texts(docs)
    signatures = materialize_to_parquet(_compute_signatures(texts, shingling))
    nodes = materialize_to_parquet(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min(document_sort_key()).alias("first"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    labelled = materialize_to_parquet(
        _assign_components(
            nodes.select("node", "digest", "first"),
            _cluster_candidates(nodes, texts, shingling),
        )
    )
    representatives = materialize_to_parquet(
        labelled.groupBy("component").agg(F.min("first").alias("first"))
    )
    representatives_by_digest = materialize_to_parquet(
        skew_safe_join(labelled.drop("first"), representatives, ["component"]).select(
            "digest", "first"
        )
    )
    joined = skew_safe_join(
        signatures.drop("bands"), representatives_by_digest, ["digest"], "left"
    )
    return joined.select(
        *KEY, "n_shingles", F.ifnull("first", document_sort_key()).alias("first")
    )


def _compute_signatures(texts: DataFrame, shingling: MinHashConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Sequence:
        shingle_sets = [shingling.shingles(text) for text in batch["text"].to_pylist()]
        signature_columns = [
            list(map(func, shingle_sets))
            for func in (len, xxh3_128_digest, shingling.band_keys)
        ]
        return *batch.select(KEY).columns, *signature_columns

    return map_slices(
        texts,
        hash_batch,
        f"{KEY_SCHEMA}, n_shingles long, digest binary, bands array<long>",
    )


def _cluster_candidates(
    nodes: DataFrame, texts: DataFrame, shingling: MinHashConfig
) -> DataFrame:
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    members = materialize_to_parquet(
        skew_safe_join(
            banded,
            materialize_to_parquet(buckets.filter("size > 1").drop("size")),
            ["bucket"],
        )
    )
    candidates = shuffle_join(
        nodes, members.select("node").distinct(), ["node"], "left_semi"
    )
    candidates = materialize_to_parquet(
        candidates.select(*(f"first.{name}" for name in KEY), "node")
    )
    node_texts = materialize_to_parquet(
        join_findings(texts, candidates, "inner").select("node", "text").distinct()
    )

    pivot_groups = members.select(
        F.col("pivot").alias("group"), "node", "n_shingles"
    ).distinct()
    pivot_groups = pivot_groups.withColumns(
        {"component": F.col("node"), "is_probe": F.col("node") == F.col("group")}
    )
    components = connected_components(
        _compare(materialize_to_parquet(pivot_groups), node_texts, shingling)
    )

    unresolved = materialize_to_parquet(
        _find_unresolved_buckets(
            materialize_to_parquet(
                _assign_components(members.filter("node != pivot"), components)
            )
        )
    )
    max_probes = (
        unresolved.filter("is_probe")
        .groupBy("group")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    if max_probes is None:
        return components
    if max_probes > CROWD_PROBES:
        prunable_nodes = materialize_to_parquet(
            _find_prunable_nodes(unresolved, node_texts, shingling)
        )
        unresolved = materialize_to_parquet(
            shuffle_join(unresolved, prunable_nodes, ["node"], "left_anti")
        )
    return connected_components(
        components.union(_compare(unresolved, node_texts, shingling))
    )


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return shuffle_join(rows, components, ["node"], "left").withColumn(
        "component", F.ifnull("component", "node")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets as comparison groups, flagging nodes outside the largest component as probes.

    The group id is a hash of its nodes, which deduplicates buckets that have the same nodes in different bands.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max(F.struct("size", "component")).alias("largest"),
        F.bit_xor("group").alias("group"),
    )
    is_probe = F.col("component") != F.col("largest.component")
    unresolved = skew_safe_join(
        members, materialize_to_parquet(buckets.filter("components > 1")), ["bucket"]
    )
    return unresolved.select(
        "group", "node", "n_shingles", "component", is_probe.alias("is_probe")
    ).distinct()


def _find_prunable_nodes(
    groups: DataFrame, node_texts: DataFrame, shingling: MinHashConfig
) -> DataFrame:
    """Find nodes with too many shingles exclusive to their component to reach the similarity threshold with another."""

    def shingle_batch(batch: pa.RecordBatch) -> Sequence:
        shingle_sets = [
            shingling.shingles(text).view(np.int64)
            for text in batch["text"].to_pylist()
        ]
        return batch["node"], batch["component"], batch["n_shingles"], shingle_sets

    nodes = shuffle_join(
        groups.select("node", "component", "n_shingles").distinct(),
        node_texts,
        ["node"],
    )
    node_shingles = materialize_to_parquet(
        map_slices(
            nodes,
            shingle_batch,
            "node long, component long, n_shingles long, shingle array<long>",
        )
    )
    shingles = node_shingles.withColumn("shingle", F.explode("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") == F.max("component")).alias("is_private")
    )
    exclusive_shingles = skew_safe_join(
        shingles,
        materialize_to_parquet(shingle_flags.filter("is_private")),
        ["shingle"],
        "left_semi",
    )
    is_prunable = 100 * F.col("count") > (100 - shingling.min_percent) * F.col(
        "n_shingles"
    )
    return (
        exclusive_shingles.groupBy("node", "n_shingles")
        .count()
        .filter(is_prunable)
        .select("node")
    )


def _compare(
    groups: DataFrame, node_texts: DataFrame, shingling: MinHashConfig
) -> DataFrame:
    """Compare each group's probes with all of its nodes and return the edges between matching components."""

    def count_blocks(condition: Column) -> Column:
        tile_fraction = F.greatest(
            F.col("n_shingles") / TILE_SHINGLES, F.lit(1 / TILE_NODES)
        )
        return F.ceil(
            F.sum(F.when(condition, F.least(tile_fraction, F.lit(1.0))))
        ).cast("int")

    def make_tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    grid_sizes = groups.groupBy("group").agg(
        count_blocks(F.col("is_probe")).alias("rows"),
        count_blocks(F.lit(True)).alias("columns"),
    )
    node_row = F.pmod(F.hash("node"), "rows")
    node_column = F.pmod(F.hash("node"), "columns")
    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1),
        lambda column: make_tile_key(node_row, column),
    )
    target_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda row: make_tile_key(row, node_column),
    )
    tiles = F.when(
        F.col("is_probe"), F.array_union(probe_tiles, target_tiles)
    ).otherwise(target_tiles)
    return (
        shuffle_join(
            skew_safe_join(
                groups, materialize_to_parquet(grid_sizes.filter("rows > 0")), ["group"]
            ),
            node_texts,
            ["node"],
        )
        .select("*", F.inline(tiles))
        .withColumn("is_probe", F.col("is_probe") & (F.col("row") == node_row))
        .select("group", "row", "column", "component", "is_probe", "text")
        .repartition(
            get_compute_partition_count(groups.sparkSession), "group", "row", "column"
        )
        .groupBy("group", "row", "column")
        .applyInArrow(
            lambda rows: _find_spanning_edges(rows, shingling), "one long, other long"
        )
    )


def _find_spanning_edges(tile: pa.Table, shingling: MinHashConfig) -> pa.Table:
    """Return a spanning forest over the tile's components that connects each probe to all of its matches."""
    edges = []
    probes = np.flatnonzero(tile["is_probe"].to_numpy())
    if len(probes):
        components = tile["component"].to_numpy().copy()
        shingle_sets = [shingling.shingles(text) for text in tile["text"].to_pylist()]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = sizes.cumsum() - sizes
        unique_shingles, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        for probe in probes:
            in_probe = np.zeros(len(unique_shingles), bool)
            in_probe[codes[offsets[probe] : offsets[probe] + sizes[probe]]] = True
            intersection_sizes = np.add.reduceat(
                in_probe[codes], offsets, dtype=np.int64
            )
            is_match = 100 * intersection_sizes >= shingling.min_percent * (
                sizes + sizes[probe] - intersection_sizes
            )
            matched_components = np.setdiff1d(components[is_match], components[probe])
            edges += [(components[probe], dst) for dst in matched_components]
            components[np.isin(components, matched_components)] = components[probe]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})

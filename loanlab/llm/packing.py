"""Pack tokenized documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.frames import require_columns
from loanlab.llm.documents import select_keyed_texts, map_slices
from loanlab.llm.tokenizer import PieceTokenizer
from loanlab.operators.joins import shuffle_join
from loanlab.operators.ordering import with_row_index
from loanlab.workspace import materialize_to_parquet

ID_TYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset
    in the document), ``length`` and ``ids`` (little-endian uint32 bytes). A null or empty text produces one piece
    containing ``eos_token_id``. Rows with a null or duplicate id each get their own pieces. Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(PieceTokenizer(tokenizer_file))

    def tokenize_and_split(batch: pa.RecordBatch) -> Sequence:
        token_ids, offsets = tokenizer.value.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
            ID_TYPE, copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        row_indices = np.repeat(np.arange(len(batch)), -(-doc_lengths // capacity))
        piece_indices = np.arange(len(row_indices)) - row_indices.searchsorted(
            row_indices
        )
        piece_lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        piece_bytes = [
            piece.tobytes()
            for piece in np.split(token_ids, piece_lengths.cumsum()[:-1])
        ]
        return (
            batch["doc_id"].take(row_indices),
            piece_indices,
            piece_indices * capacity,
            piece_lengths,
            piece_bytes,
        )

    texts = select_keyed_texts(docs).select("doc_id", "text")
    return map_slices(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-two-fit bin packing.

    Pieces of each length are distributed round-robin across shards of about ``shard_pieces`` rows, so every shard has
    the corpus's length distribution regardless of input order or skew. Shards are packed independently, at a cost of
    about one partially filled sequence each. Ties are broken by ``doc_id`` and ``piece``, so the result does not
    depend on partitioning.

    Every row is packed, including those with a null or duplicate id. Existing ``sequence_id`` and ``offset`` columns
    are replaced and all others are preserved. Raises ``ValueError`` if any ``length`` is null or outside 1 to
    ``capacity``. Empty input returns an empty result.
    """
    require_columns(pieces, ["doc_id", "piece", "length"])
    payload = F.struct(pieces.drop("sequence_id", "offset")["*"]).alias("whole")
    keyed_pieces = materialize_to_parquet(
        pieces.select(
            payload,
            "doc_id",
            "piece",
            "length",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total_count, valid_count = keyed_pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {capacity}"
        )
    num_shards = max(1, math.ceil(total_count / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row_index")
        bin_ids, offsets = best_two_fit(shard["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        with_row_index(
            keyed_pieces.drop("whole"), ["length"], ["doc_id", "piece", "row"]
        )
        .select(
            "row",
            "length",
            "row_index",
            F.pmod(F.col("row_index") + F.hash("length"), num_shards).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return shuffle_join(keyed_pieces, assignments, ["row"]).select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset within that bin. Items of equal length are assigned in input order."""
    slots = np.array(
        [
            (length, bin_id)
            for bin_id, bin_items in enumerate(_iter_bins(lengths, capacity))
            for length in bin_items
        ],
        np.int64,
    ).reshape(-1, 2)
    slot_length, slot_bin = slots.T
    global_offset = slot_length.cumsum() - slot_length
    slot_offset = global_offset - global_offset[slot_bin.searchsorted(slot_bin)]
    item_to_slot = np.empty(len(lengths), np.int64)
    item_to_slot[lengths.argsort(kind="stable")] = slot_length.argsort(kind="stable")
    return slot_bin[item_to_slot], slot_offset[item_to_slot]


def _iter_bins(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the item lengths in each bin.

    The same combination would be chosen until one of its lengths runs out, so it is repeated instead of recomputed.
    """
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    while length_counts.any():
        bin_items = _fill_bin(length_counts, capacity)
        repeats = max(
            0,
            min(
                (length_counts[length] - 1) // count
                for length, count in Counter(bin_items).items()
            ),
        )
        np.subtract.at(length_counts, bin_items, repeats)
        yield from [bin_items] * (1 + repeats)


def _fill_bin(length_counts: np.ndarray, capacity: int) -> list[int]:
    """Greedily fill a bin with the largest items that fit, then swap the smallest for a pair if that wastes less space.

    Updates ``length_counts`` in place.
    """
    bin_items, free_space = [], capacity
    while (candidates := np.flatnonzero(length_counts[: free_space + 1])).size:
        bin_items.append(int(candidates[-1]))
        length_counts[bin_items[-1]] -= 1
        free_space -= bin_items[-1]
    smallest = bin_items[-1]
    # Skip the swap for a single-item bin: that item is the largest remaining and would be alone in a later bin too.
    if (
        free_space
        and len(bin_items) > 1
        and sum(pair := _find_best_fit_pair(length_counts, free_space + smallest))
        > smallest
    ):
        length_counts[smallest] += 1
        np.subtract.at(length_counts, pair, 1)
        bin_items[-1:] = pair
    return bin_items


def _find_best_fit_pair(length_counts: np.ndarray, free_space: int) -> list[int]:
    """Find the two available lengths with the largest sum up to ``free_space``. On ties, save small items for later."""
    lengths = np.flatnonzero(length_counts[:free_space])
    smaller = lengths[2 * lengths <= free_space][::-1]
    larger = lengths[lengths.searchsorted(free_space - smaller, side="right") - 1]
    sums = np.where(
        (larger > smaller) | (length_counts[smaller] > 1), smaller + larger, 0
    )
    return (
        [int(larger[sums.argmax()]), int(smaller[sums.argmax()])] if sums.any() else []
    )

"""Hierarchical best-fit bin packing of document chunks into training sequences.

Chunks are hash-partitioned into groups of bounded size, each packed with best-fit decreasing.
Nearly full sequences are final. The rest are repacked as single items at the next level of a merge
tree with fewer groups, so each round only processes the previous round's underfilled sequences.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ultralake.llm import tokens
from ultralake.sources import scratch


def pack_documents(
    documents_df: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    **pack_options,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk returned by `tokens.chunk_documents`.

    All rows are packed, including duplicates and rows with no ID or text. Chunks are contiguous
    within each sequence. `pack_options` are forwarded to `pack`.
    """
    chunks_df = _add_item_ids(tokens.chunk_documents(documents_df, capacity, tokenizer))
    return pack(chunks_df, capacity, **pack_options).drop("item")


def training_sequences(
    documents_df: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    **pack_options,
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, token `ids` and chunk metadata in `pieces`."""
    chunks_df = _add_item_ids(
        tokens.chunk_documents(documents_df, capacity, tokenizer, with_ids=True)
    )
    assignments_df = pack(
        chunks_df.select("item", "length"), capacity, **pack_options
    ).drop("length")
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences_df = (
        chunks_df.join(assignments_df, "item")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
    )
    return sequences_df.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def pack(
    items_df: DataFrame,
    capacity: int,
    group_size: int = 50_000,
    fan_in: int = 8,
    min_fill_ratio: float = 0.99,
) -> DataFrame:
    """Pack items into sequences, adding `sequence_id` and `offset` columns.

    The input must be materialized, with a unique `item` and a `length` of at most `capacity`.
    Each task handles about `group_size` items. Each level merges `fan_in` groups into one, or fewer
    if the result would be too large. Packing stops at the root, or when the number of groups can
    no longer be reduced.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    def pack_level(level_df: DataFrame, n_groups: int, is_last: bool) -> DataFrame:
        bucketed_df = level_df.withColumn("group", pmod("group", lit(n_groups)))
        schema = f"{bucketed_df.schema.toNullable().toDDL()}, sequence_id long, offset long, filled long"
        packed_df = scratch.materialize(
            bucketed_df.groupBy("group").applyInArrow(pack_group, schema), "packed"
        )
        if is_last:
            return packed_df

        is_underfilled = col("filled") < min_fill_ratio * capacity
        bins_df = packed_df.filter(is_underfilled & (col("item") == col("sequence_id")))
        bins_df = bins_df.select("item", col("filled").alias("length"), "group")
        n_parents = max(ceil(n_groups / fan_in), ceil(bins_df.count() / group_size))
        parent_df = pack_level(bins_df, n_parents, is_last=n_parents in (1, n_groups))
        mapping_df = parent_df.select("item", "sequence_id", "offset").toDF(
            "sequence_id", "into", "shift"
        )
        repacked_df = packed_df.filter(is_underfilled).join(mapping_df, "sequence_id")
        repacked_df = repacked_df.withColumns(
            {
                "sequence_id": repacked_df.into,
                "offset": repacked_df.shift + col("offset"),
            }
        )
        return packed_df.filter(~is_underfilled).unionByName(
            repacked_df.drop("into", "shift")
        )

    n_leaves = max(1, ceil(items_df.count() / group_size))
    result_df = pack_level(
        items_df.withColumn("group", xxhash64("item")), n_leaves, is_last=n_leaves == 1
    )
    return result_df.drop("filled", "group")


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return the bin IDs and offsets.

    A bin's ID is the index of its first item.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set if any bin has exactly r free slots
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_index
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _add_item_ids(chunks_df: DataFrame) -> DataFrame:
    return scratch.materialize(
        chunks_df.withColumn("item", monotonically_increasing_id()), "pieces"
    )


def _pack_group(items: pa.Table, capacity: int) -> pa.Table:
    """Pack one group with best-fit decreasing. Each sequence takes the ID of its first item."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bin_ids, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
    return (
        items.append_column("sequence_id", items["item"].take(bin_ids).cast(pa.int64()))
        .append_column("offset", [offsets])
        .append_column(
            "filled", [np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]]
        )
    )

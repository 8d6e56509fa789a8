"""An exact similarity self-join in the metric space of sets under Jaccard distance.

Pivots partition a region into Voronoi cells. A set is replicated into another cell's window when
the triangle inequality cannot rule out a match there. Cells and their windows are partitioned
recursively, first by Spark until each fits in a task and then within the task, and the leaves are
compared pairwise. This follows Jacox and Samet, "Metric Space Similarity Joins" (2008).

Matching pairs are never emitted. A region returns each member's match count and a spanning forest.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ultralake.llm import arrays
from ultralake.operators.relational import union_all
from ultralake.sources import scratch

# Unrelated sets are equidistant from all pivots and would be replicated into every window. Cells
# are therefore capped at this radius, and outliers go to a final cell that has no pivot.
CELL_RADIUS = 0.5
_PIVOT_CANDIDATES = 64
_LEAF_SIZE = 32
_MAX_CELL_FRACTION = 0.8
_MAX_LEVELS = 30
_ATOM_BATCH_SIZE = 2048
_EPSILON = 1e-9
MEMBER_COLUMNS = "node", "size", "copies", "atoms", "weights", "passed"
_LINKS_SCHEMA = "node long, root long, links long"


class Sets(NamedTuple):
    """Sets stored as weighted atoms. `sizes` also counts elements that are unique to a set."""

    sizes: np.ndarray
    offsets: np.ndarray
    atoms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> "Sets":
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(members["atoms"]).to_numpy()
        )
        atoms, weights = (
            pc.list_flatten(members[name]).to_numpy() for name in ("atoms", "weights")
        )
        return cls(members["size"].to_numpy(), offsets, atoms, weights)

    def heads(self, prefix_lengths: np.ndarray) -> "Sets":
        positions = arrays.concat_ranges(self.offsets[:-1], prefix_lengths)
        offsets = arrays.lengths_to_offsets(prefix_lengths)
        return Sets(self.sizes, offsets, self.atoms[positions], self.weights[positions])

    def take(self, indices: np.ndarray) -> "Sets":
        positions, offsets = arrays.take_segments(self.offsets, indices)
        return Sets(
            self.sizes[indices], offsets, self.atoms[positions], self.weights[positions]
        )


def join_regions(members: DataFrame, percent: int, region_size: int) -> DataFrame:
    """Match sets within each `region` whose Jaccard similarity is at least `percent` percent.

    `members` has `region` and the `MEMBER_COLUMNS`. Pairs that share an atom in their prefixes
    (the first `passed` atoms of each) are counted in another region. Returns rows of `node`, a
    `root` it is connected to, and `links`; a node's `links` sum to the `copies` of all its matches.
    Each task holds at most about `region_size` sets at a time.
    """
    # Bit n of `guest` marks a replica created at level n. Pairs sharing a bit count elsewhere.
    # `before` is the size of the parent region.
    members = members.selectExpr("*", "0L AS guest", "CAST(NULL AS BIGINT) AS before")
    leaf_regions = []
    for level in range(_MAX_LEVELS + 1):
        members = scratch.materialize(members, "regions")
        oversized = scratch.materialize(
            _find_oversized_regions(members, region_size, level < _MAX_LEVELS),
            "crowded",
        )
        split_flags = {row.cut for row in oversized.select("cut").distinct().collect()}

        leaf_regions.append(
            members.join(oversized, "region", "left_anti") if split_flags else members
        )
        if False in split_flags:
            unsplittable = members.join(oversized.filter("NOT cut"), "region")
            leaf_regions.append(
                _partition_by_block_pairs(unsplittable, level, region_size)
            )
        if True not in split_flags:
            break
        members = _partition_by_pivots(
            members.join(oversized.filter("cut"), "region"), level, percent, region_size
        )

    def join_group(region: pa.Table) -> pa.Table:
        return _join_region(region, percent)

    return (
        union_all(leaf_regions)
        .groupBy("region")
        .applyInArrow(join_group, _LINKS_SCHEMA)
    )


def _find_oversized_regions(
    members: DataFrame, region_size: int, can_split: bool
) -> DataFrame:
    """Return oversized regions with their `count` and whether to split them by pivots (`cut`)."""
    counts = (
        members.groupBy("region", "before").count().filter(col("count") > region_size)
    )
    has_shrunk = isnull("before") | (col("count") <= _MAX_CELL_FRACTION * col("before"))
    return counts.select("region", "count", (has_shrunk & lit(can_split)).alias("cut"))


def _partition_by_pivots(
    members: DataFrame, level: int, percent: int, region_size: int
) -> DataFrame:
    """Partition regions by pivots, replicating a region's pivot candidates to all its chunks."""
    n_chunks = ceil(col("count") / region_size)
    node_hash = xxhash64("node", lit(level))
    chunked = members.withColumn("chunk", pmod(node_hash, n_chunks))
    candidates = members.filter(pmod(node_hash, col("count")) < _PIVOT_CANDIDATES)
    candidates = candidates.withColumn("chunk", explode(sequence(lit(0), n_chunks - 1)))
    combined = chunked.withColumn("candidate", lit(False)).unionByName(
        candidates.withColumn("candidate", lit(True))
    )

    def assign_cells(chunk: pa.Table) -> pa.Table:
        pivots = select_pivots(
            Sets.of(chunk.filter(chunk["candidate"]).sort_by("node"))
        )
        rows = chunk.filter(pc.invert(chunk["candidate"]))
        primary_cell, membership = assign_cells_and_windows(
            Sets.of(rows), pivots, percent
        )
        row, cell = np.nonzero(membership)
        replica_bits = (primary_cell[row] != cell).astype(np.int64) << level
        return (
            rows.take(row)
            .append_column("cell", [cell])
            .append_column("copied", [replica_bits])
        )

    schema = combined.schema.toNullable().add("cell", "long").add("copied", "long")
    assigned = combined.groupBy("region", "chunk").applyInArrow(assign_cells, schema)
    return _descend(assigned, col("cell"), col("copied"))


def _partition_by_block_pairs(
    members: DataFrame, level: int, region_size: int
) -> DataFrame:
    """Hash regions that pivots cannot split into blocks, with one subregion per block pair."""
    n_blocks = ceil(2 * col("count") / region_size)
    block = pmod(xxhash64("node"), n_blocks)
    other = col("other")
    paired = members.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    side_bits = (
        when(block < other, 1 << level).when(block > other, 2 << level).otherwise(0)
    )
    return _descend(
        paired, array(least(block, other), greatest(block, other)), side_bits
    )


def _descend(members: DataFrame, part, replica_bits) -> DataFrame:
    return members.select(
        xxhash64("region", part).alias("region"),
        *MEMBER_COLUMNS,
        col("guest").bitwiseOR(replica_bits).alias("guest"),
        col("count").alias("before"),
    )


def compute_overlap_sizes(left: Sets, right: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of left and right sets."""
    atoms, columns = np.unique(
        np.concatenate([left.atoms, right.atoms]), return_inverse=True
    )
    left_columns = columns[: len(left.atoms)]
    right_columns = columns[len(left.atoms) :]

    def to_dense(sets: Sets, indices: np.ndarray, start: int) -> np.ndarray:
        matrix = np.zeros((len(sets.sizes), min(_ATOM_BATCH_SIZE, len(atoms) - start)))
        in_batch = (indices >= start) & (indices < start + _ATOM_BATCH_SIZE)
        matrix[
            arrays.segment_ids(sets.offsets)[in_batch], indices[in_batch] - start
        ] = sets.weights[in_batch]
        return matrix

    intersection = np.zeros((len(left.sizes), len(right.sizes)))
    for start in range(0, len(atoms), _ATOM_BATCH_SIZE):
        intersection += (
            to_dense(left, left_columns, start)
            @ np.sign(to_dense(right, right_columns, start)).T
        )
    return intersection, left.sizes[:, None] + right.sizes - intersection


def compute_jaccard_distances(left: Sets, right: Sets) -> np.ndarray:
    """Return the pairwise Jaccard distances between the left and right sets."""
    intersection, union = compute_overlap_sizes(left, right)
    return 1 - intersection / union


def select_pivots(candidates: Sets) -> Sets:
    """Greedily select candidates that lie well outside the cells of earlier pivots."""
    is_far = compute_jaccard_distances(candidates, candidates) > 1.5 * CELL_RADIUS
    selected = []
    for candidate in range(len(is_far)):
        if is_far[candidate, selected].all():
            selected.append(candidate)
    return candidates.take(np.array(selected, np.intp))


def assign_cells_and_windows(
    sets: Sets, pivots: Sets, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's primary cell and a (sets, cells) membership mask that includes windows.

    If x is within `max_distance` of a set assigned to pivot p, then d(x, p) is at most the cell
    radius plus `max_distance`, and exceeds x's distance to any other pivot by at most twice
    `max_distance`. Windows only take sets from later cells, so cross-cell pairs are compared once.
    """
    max_distance = 1 - percent / 100 + _EPSILON
    distances = compute_jaccard_distances(sets, pivots)
    primary_cell = np.column_stack(
        [distances, np.full(len(distances), CELL_RADIUS)]
    ).argmin(axis=1)
    nearest = distances.min(axis=1, initial=1, keepdims=True)
    in_window = distances <= np.minimum(
        CELL_RADIUS + max_distance, nearest + 2 * max_distance
    )
    cells = np.arange(len(pivots.sizes) + 1)
    membership = cells == primary_cell[:, None]
    membership[:, :-1] |= in_window & (cells[:-1] < primary_cell[:, None])
    return primary_cell, membership


def build_adjacency_matrix(sets: Sets, percent: int) -> np.ndarray:
    """Build the adjacency matrix of matching sets, partitioning recursively while it saves work."""
    count = len(sets.sizes)
    if count > _LEAF_SIZE:
        sample = np.random.default_rng(count).choice(
            count, min(_PIVOT_CANDIDATES, count // 8)
        )
        _, membership = assign_cells_and_windows(
            sets, select_pivots(sets.take(sample)), percent
        )
        if (membership.sum(axis=0) ** 2).sum() <= _MAX_CELL_FRACTION * count**2:
            adjacency = np.zeros((count, count), bool)
            for cell in map(np.flatnonzero, membership.T):
                adjacency[np.ix_(cell, cell)] |= build_adjacency_matrix(
                    sets.take(cell), percent
                )
            return adjacency
    intersection, union = compute_overlap_sizes(sets, sets)
    return 100 * intersection >= percent * union


def _join_region(region: pa.Table, percent: int) -> pa.Table:
    nodes, replica_bits, copies = (
        region[name].to_numpy() for name in ("node", "guest", "copies")
    )
    sets = Sets.of(region)
    adjacency = build_adjacency_matrix(sets, percent)
    np.fill_diagonal(adjacency, False)
    owned_pairs = adjacency & ((replica_bits[:, None] & replica_bits) == 0)
    if (prefix_lengths := region["passed"].to_numpy()).any():
        owned_pairs &= (
            compute_overlap_sizes(
                sets.heads(prefix_lengths), sets.heads(prefix_lengths)
            )[0]
            == 0
        )
    match_counts = owned_pairs @ copies

    roots = nodes.copy()
    has_match = adjacency.any(axis=1)
    unvisited = has_match.copy()
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table(
        {
            "node": nodes[has_match],
            "root": roots[has_match],
            "links": match_counts[has_match],
        }
    )

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    random_text,
    split,
    table,
    words,
)
from ultralake.llm import arrays, voronoi
from ultralake.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def brute_force_groups(rows, threshold_percent: int = 75) -> Counter:
    shingles = [
        {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in (split(text) for _, text in rows)
    ]
    components = [{node} for node in range(len(rows))]
    degrees = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            degrees.update([i, j])
            for node in (merged := components[i] | components[j]):
                components[node] = merged
    component_ids = [
        min({rows[node][0] for node in nodes} - {None}, default=None)
        for nodes in components
    ]
    return Counter(
        (rows[n][0], len(shingles[n]), component_ids[n], degrees[n])
        for n in range(len(rows))
    )


def make_overlapping_corpus() -> list[tuple[int, str]]:
    """Generate chained overlapping excerpts, a dense cluster, shared prefixes and duplicates."""
    rng = Random(3)
    source = words(900, 1)
    original = words(60, 2)
    shared_prefix = words(30, 3)
    texts = [source[start : start + 60] for start in rng.sample(range(840), 220)]
    for seed in range(70):
        texts.append(
            [word if rng.random() > 0.02 else f"edit{seed}" for word in original]
        )
    texts += [
        shared_prefix + words(rng.randrange(12), 100 + seed) for seed in range(40)
    ]
    texts += [original] * 150 + [words(40, 200 + seed) for seed in range(20)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize("percent, region_size", [(75, 1024), (75, 24), (50, 1024)])
def test_groups_and_link_counts_match_brute_force(spark, percent, region_size):
    rows = make_overlapping_corpus() + EDGE_CASE_ROWS

    groups_df = near_duplicate_groups(
        table(spark, rows), percent, region_size=region_size
    )

    assert row_multiset(groups_df, *RESULT_COLUMNS) == brute_force_groups(rows, percent)


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A B c d\te f\ng"),
        (3, "a b c d e f"),
        *[(4, random_text(20, 1))] * 2,
        (5, ""),
        (6, None),
    ]

    deduplicated_df = drop_near_duplicates(table(spark, rows))

    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        [(1,), (3,), (4,), (5,), (6,)]
    )


def test_links_templated_pages_without_pairwise_comparison(spark, monkeypatch):
    similar_rows = [(n, f"{random_text(40, 1)} number{n}") for n in range(3000)]
    dissimilar_rows = [
        (n, f"{random_text(40, 2)} {random_text(7, n)}") for n in range(3000, 3100)
    ]
    original_join = voronoi.join_regions
    input_counts = []

    def join_spy(members_df, *args):
        input_counts.append(members_df.count())
        return original_join(members_df, *args)

    monkeypatch.setattr(voronoi, "join_regions", join_spy)
    groups_df = near_duplicate_groups(table(spark, similar_rows + dissimilar_rows))

    expected = {(0, 2999): 3000} | {(doc_id, 0): 1 for doc_id, _ in dissimilar_rows}
    assert row_multiset(groups_df, "component_id", "n_links") == expected
    assert input_counts[0] < 10


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_links(spark, rows):
    assert row_multiset(
        near_duplicate_groups(table(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_groups(rows)


def test_oversized_region_is_recursively_partitioned_by_pivots(spark):
    rng = Random(5)
    sets = [
        range(start, start + rng.randint(20, 30))
        for start in rng.sample(range(700), 400)
    ]
    members_df = spark.createDataFrame(
        [
            (0, node, len(elements), 1, list(elements), [1] * len(elements), 0)
            for node, elements in enumerate(sets)
        ],
        ["region", *voronoi.MEMBER_COLUMNS],
    )

    degrees_df = (
        voronoi.join_regions(members_df, 75, region_size=20)
        .groupBy("node")
        .sum("links")
    )

    expected = Counter()
    for (i, left), (j, right) in combinations(enumerate(map(set, sets)), 2):
        if 100 * len(left & right) >= 75 * len(left | right):
            expected.update([i, j])
    assert dict(degrees_df.collect()) == expected


@pytest.mark.parametrize("seed", range(5))
def test_each_linked_pair_is_compared_in_exactly_one_cell(seed):
    rng = np.random.default_rng(seed)
    starts = rng.integers(300, size=200)
    sizes = rng.integers(20, 40, size=200)
    elements = arrays.concat_ranges(starts, sizes)
    sets = voronoi.Sets(
        sizes, arrays.lengths_to_offsets(sizes), elements, np.ones(len(elements))
    )
    adjacency = voronoi.compute_jaccard_distances(sets, sets) <= 0.25

    primary_cells, membership = voronoi.assign_cells_and_windows(
        sets, sets.take(np.arange(12)), 75
    )

    cells = np.arange(membership.shape[1])
    for i, j in zip(*np.nonzero(adjacency)):
        is_primary_cell = (cells == primary_cells[i]) | (cells == primary_cells[j])
        assert (membership[i] & membership[j] & is_primary_cell).sum() == 1
    assert membership.sum() < 2 * len(sizes)
    assert (voronoi.build_adjacency_matrix(sets, 75) == adjacency).all()

"""Test race series linking and connected components against a brute-force pairwise reference."""

import random
from itertools import combinations, pairwise, product
from unittest.mock import Mock

from tests.support import make_cleaned_df, frame, result, tuples
from ultralake.operators.components import smallest_connected
from ultralake.operators.series import link_race_series
from ultralake.schemas import INT, schema


def reference_series(results_by_event: dict[str, set]) -> list[tuple]:
    series = {name: {name} for name in results_by_event}
    for left, right in combinations(results_by_event, 2):
        names_match = left.lower().replace(" ", "") == right.lower().replace(" ", "")
        if names_match or len(results_by_event[left] & results_by_event[right]) >= 3:
            merged = series[left] | series[right]
            series.update(dict.fromkeys(merged, merged))
    return sorted((name, min(names), len(names)) for name, names in series.items())


def make_event_results(results_by_event: dict[str, set]) -> list[dict]:
    return [
        result(name=name, performance=str(value))
        for name in results_by_event
        for value in results_by_event[name]
    ]


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(10, 110), 100)
    edges = [*pairwise(nodes), (1, 2), (2, 1), (5, 5)]
    edges_df = frame(
        spark, schema(one=INT, other=INT), [dict(one=a, other=b) for a, b in edges]
    )

    assert tuples(smallest_connected(edges_df)) == [
        (2, 1),
        *[(node, 10) for node in range(11, 110)],
    ]


def test_links_events_by_normalized_name_or_three_distinct_shared_results(spark):
    results_by_event = {
        "Old Sponsor Run": {1, 2, 3},
        "New Sponsor Run": {1, 2, 3, 4, 5},
        "NEWSPONSOR  RUN": {6, 7, 8},
        "Ängs Run": {6, 7, 8},
        "ängs run": {9},
        "Ängs\u00a0Run": {10},
        "Only Two in Common": {4, 5},
    }
    undated_rows = [
        result(name=name, date=None, performance=str(n))
        for name in results_by_event
        for n in range(3)
    ]
    rows = (
        make_event_results(results_by_event) * 2
        + undated_rows
        + make_event_results({None: {1, 2, 3}})
    )

    assert tuples(
        link_race_series(make_cleaned_df(spark, rows), 3)
    ) == reference_series(results_by_event)


def test_finds_links_among_high_frequency_results(spark):
    # Each grid result is shared by many names, but only a name and its alias have three in common.
    grid = {
        f"Grid {x}{y}{z}": {f"x{x}", f"y{y}", f"z{z}"}
        for x, y, z in product("ab", repeat=3)
    }
    aliases = {f"Twin {name}": grid[name] for name in ("Grid bbb", "Grid abb")}
    clique = {f"Clique {n}": {"c1", "c2", "c3", "stock"} for n in range(30)}
    unrelated = {f"Stranger {n}": {"stock", "c1", n} for n in range(30)}
    results_by_event = grid | aliases | clique | unrelated

    assert tuples(
        link_race_series(
            make_cleaned_df(spark, make_event_results(results_by_event)), 3
        )
    ) == reference_series(results_by_event)


def test_many_events_with_identical_results_converge_in_few_iterations(
    spark, monkeypatch
):
    result_sets = [set(results) for results in combinations("abcd", 3)]
    results_by_event = {
        f"Run {group}-{n}": results
        for group, results in enumerate(result_sets)
        for n in range(100)
    }
    components_spy = Mock(wraps=smallest_connected)
    monkeypatch.setattr("ultralake.operators.series.smallest_connected", components_spy)

    assert tuples(
        link_race_series(
            make_cleaned_df(spark, make_event_results(results_by_event)), 3
        )
    ) == reference_series(results_by_event)
    assert components_spy.call_count <= 3


def test_series_match_reference_for_randomly_overlapping_results(spark):
    rng = random.Random(3)
    results_by_event = {
        f"Run {n}": set(rng.sample(range(24), rng.randint(1, 6))) for n in range(60)
    }

    assert tuples(
        link_race_series(
            make_cleaned_df(spark, make_event_results(results_by_event)), 3
        )
    ) == reference_series(results_by_event)

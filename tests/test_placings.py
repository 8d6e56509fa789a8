"""Test window-based and count-based placings against a brute-force reference."""

import random

import pytest

from tests.support import make_cleaned_df, result, tuples
from ultralake.operators.placings import CLASS_KEY, ENTRY_COLUMNS, compute_placings


@pytest.fixture(scope="module")
def field() -> list[tuple[dict, float]]:
    """Return (result, score) pairs with skewed class sizes and many ties."""
    rng = random.Random(7)
    scored_results = []
    for i in range(400):
        minutes = rng.choice([0, 300, 301, 302, 304, 360, 900, 5000])
        common_fields = dict(
            result_id=str(i % 390),
            name=rng.choices(["Mass Run", "Small Run"], [9, 1])[0],
            label=rng.choice(["50km", None]),
            gender=rng.choice(["M", "M", "F", "X", None]),
        )
        if rng.random() < 0.7:
            finish_time = (
                f"{minutes // 60:0{rng.choice([1, 3])}}:{minutes % 60:02}:00 h"
            )
            scored_results.append(
                (result(performance=finish_time, **common_fields), minutes)
            )
        else:
            distance = rng.choice(["{} km", "{}.0km"]).format(minutes)
            scored_results.append(
                (result(type="time", performance=distance, **common_fields), -minutes)
            )
    return scored_results


def reference_placings(scored_results) -> list[tuple]:
    entries = {
        tuple(row[name] for name in ENTRY_COLUMNS): (row, score)
        for row, score in scored_results
    }
    placings = []
    for key, (row, score) in entries.items():
        class_entries = [
            pair
            for pair in entries.values()
            if all(pair[0][c] == row[c] for c in CLASS_KEY)
        ]
        genders_ahead = [
            other["athlete_gender"]
            for other, other_score in class_entries
            if other_score < score
        ]
        gender_place = row["athlete_gender"] and 1 + genders_ahead.count(
            row["athlete_gender"]
        )
        placings.append(
            dict(
                enumerate(
                    [*key, 1 + len(genders_ahead), gender_place, len(class_entries)]
                )
            )
        )
    return tuples(placings)


@pytest.mark.parametrize("mass_field", [0, 40, 1000], ids=["counted", "both", "ranked"])
def test_placings_match_reference_for_every_ranking_strategy(spark, field, mass_field):
    rows = [row for row, _ in field]
    unrankable_rows = [
        result(performance="DNF"),
        result(type="time"),
        result(type=None),
    ]

    placings_df = compute_placings(
        make_cleaned_df(spark, rows + rows[:50] + unrankable_rows), mass_field
    )

    assert tuples(placings_df) == reference_placings(field)

"""Test the star schema and the checks that detect modelling errors."""

from dataclasses import replace

from tests.support import make_cleaned_df, result, tuples
from ultralake.operators import dashboard, star_checks
from ultralake.operators import star as model
from ultralake.schemas import ATHLETES, EVENTS, RACE_LENGTH_COLUMN, PROFILE_COLUMNS


def build_star_schema(spark, rows) -> model.Star:
    results_df = make_cleaned_df(spark, rows)
    return model.Star(
        model.build_fact_table(results_df),
        model.build_event_dimension(results_df),
        model.build_athlete_dimension(results_df),
    )


def make_finishers(count: int, **overrides) -> list[dict]:
    return [result(born=1950 + n, finishers=count, **overrides) for n in range(count)]


def test_multiple_clubs_do_not_cause_mart_fanout(spark):
    rows = [result(club=f"Club {n}", performance=f"5:0{n}:00 h") for n in range(3)]
    design_args = (
        make_cleaned_df(spark, rows),
        "athlete_id",
        (*PROFILE_COLUMNS, "athlete_club"),
    )

    assert build_star_schema(spark, rows).mart("distance").count() == 3
    assert tuples(star_checks.measure_design_fanout(*design_args)) == [(3, 1, 3, 9)]


def test_event_dimension_keeps_one_class_and_class_dimension_keeps_all(spark):
    rows = make_finishers(3, label="85km", km=85.0) + make_finishers(
        2, label="100km", km=100.0
    )
    events_df = build_star_schema(spark, rows).events
    classes_df = model.event_classes(make_cleaned_df(spark, rows))

    assert tuples(
        events_df, RACE_LENGTH_COLUMN, "event_distance_km", model.FINISHERS_COLUMN
    ) == [("85km", 85.0, 13)]
    assert tuples(classes_df, RACE_LENGTH_COLUMN, "event_finishers") == [
        ("100km", 5),
        ("85km", 5),
    ]


def test_mart_filters_on_fact_event_type_not_dimension_event_type(spark):
    timed_row = result(label="24h", km=None, type="time", performance="200 km")
    star = build_star_schema(spark, [*make_finishers(2), timed_row])

    assert tuples(star.events, "event_type") == [("time",)]
    assert tuples(star.mart("time"), "result_id") == [(timed_row["result_id"],)]
    assert tuples(star_checks.count_type_mismatches(star.facts, star.events)) == [
        ("distance", "time", 2, 1)
    ]


def test_athlete_id_collision_is_reported_as_fanout(spark):
    rows = [
        result(category=None),
        result(gender=None, category="M", performance="5:00:00 h"),
    ]
    star = build_star_schema(spark, rows)

    assert tuples(star_checks.check_grain(star.athletes, "athlete_id")) == [
        (2, 1, False)
    ]
    assert tuples(star_checks.mart_fanout(star)) == [
        ("all", 2, 4, False),
        ("distance", 2, 4, False),
        ("time", 0, 0, True),
    ]


def test_billion_row_fanout_is_counted_without_materializing_join(spark):
    duplicates_df = make_cleaned_df(spark, [result()] * 1000)
    star = replace(
        build_star_schema(spark, [result()] * 1000),
        events=duplicates_df,
        athletes=duplicates_df,
    )

    assert ("distance", 1000, 10**9, False) in tuples(star_checks.mart_fanout(star))


def test_skewed_dimension_key_handling_does_not_change_mart(spark, monkeypatch):
    rows = [
        result(),
        result(name="Moor Run"),
        result(country="NOR"),
        result(name="Unlisted Run"),
    ]
    results_df = make_cleaned_df(spark, rows[:3] + rows[:1] * 2)
    events_df = results_df.select(*EVENTS.names)
    athletes_df = results_df.select(*ATHLETES.names)
    star = replace(
        build_star_schema(spark, rows), events=events_df, athletes=athletes_df
    )
    expected = tuples(star.mart("distance"))

    monkeypatch.setattr(model, "CROWDED_KEY", 2)

    assert len(expected) == 4 * 4 + 1 * 4 + 4 * 1 + 1 * 4
    assert tuples(replace(star).mart("distance")) == expected


def test_dashboard_filters_by_inclusive_distance_range_and_selected_years(spark):
    races = [(45.0, 2001), (60.0, 2002), (61.0, None)]
    star = build_star_schema(
        spark, [result(name=f"Race {km}", km=km, year=year) for km, year in races]
    )

    assert tuples(
        dashboard.summarise_distance_range(star, 45, 60), "year_of_event"
    ) == [(2001,), (2002,)]
    assert tuples(
        dashboard.summarise_selected_years(star, [2002]), "total_results"
    ) == [(1,)]
    assert tuples(dashboard.summarise_selected_years(star, []), "total_results") == [
        (3,)
    ]

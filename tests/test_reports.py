"""Test report tie-breaking, thresholds and rounding on inputs small enough to verify by hand."""

from datetime import date

from tests.support import make_cleaned_df, to_dicts, result, tuples
from ultralake.operators import reports
from ultralake.schemas import RACE_LENGTH_COLUMN


def test_top_k_breaks_ties_by_code_point_with_nulls_first(spark):
    countries = ["ZZZ", "ZZZ", "😀", "ｚ", "aaa", "BBB", None]

    top_df = reports.top_countries(
        make_cleaned_df(spark, [result(country=c) for c in countries]), k=5
    )

    assert [row["athlete_country"] for row in to_dicts(top_df)] == [
        "ZZZ",
        None,
        "BBB",
        "aaa",
        "ｚ",
    ]


def test_distances_are_selected_by_count_and_sorted_by_length(spark):
    distances = [100.0, 100.0, 100.0, 60.0, 60.0, 80.0, 80.0, 50.0]
    results_df = make_cleaned_df(
        spark, [result(km=km, label=f"{km:.0f}km") for km in distances]
    )

    assert [
        row[RACE_LENGTH_COLUMN]
        for row in to_dicts(reports.common_distances(results_df, 2))
    ] == ["60km", "100km"]
    assert tuples(
        reports.speed_by_distance(results_df, more_than=2), RACE_LENGTH_COLUMN
    ) == [("100km",)]


def test_histogram_rounds_decimal_values_half_away_from_zero(spark):
    speeds = [7.35, 7.349, 7.449, 0.15, -0.15, None]

    histogram_df = reports.speed_histogram(
        make_cleaned_df(spark, [result(speed=s) for s in speeds])
    )

    assert tuples(histogram_df) == [(-0.2, 1), (0.2, 1), (7.3, 1), (7.4, 2)]


def test_kpi_cube_distinguishes_null_year_from_all_years(spark):
    rows = [
        result(speed=8.0),
        result(year=None, speed=10.0),
        result(year=None, speed=None),
    ]

    totals_df = reports.build_kpi_cube(make_cleaned_df(spark, rows)).filter(
        "all_types AND all_genders"
    )

    columns = (
        "all_years",
        "year_of_event",
        "total_results",
        "unique_events",
        "avg_speed",
    )
    assert tuples(totals_df, *columns) == [
        (False, None, 2, 1, 10.0),
        (False, 2018, 1, 1, 8.0),
        (True, None, 3, 1, 9.0),
    ]


def test_new_course_record_requires_faster_plausible_speed(spark):
    def make_winner(year, km, speed):
        return result(
            date=date(year, 6, 1), label="10h", performance=f"{km} km", speed=speed
        )

    rows = [
        make_winner(2015, 100, 10.0),
        make_winner(2016, 90, 9.0),
        make_winner(2017, 100, 10.0),
    ]
    too_fast = make_winner(2016, 240, 24.0)
    miscalculated = make_winner(2017, 80, 15.0)
    rows += [too_fast, miscalculated, make_winner(2018, 110, 11.0)]

    records_df = reports.find_course_records(make_cleaned_df(spark, rows))

    assert tuples(records_df, "event_date", "record_speed", "previous_record") == [
        (date(2015, 6, 1), 10.0, None),
        (date(2018, 6, 1), 11.0, 10.0),
    ]

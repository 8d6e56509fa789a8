"""Test reports and checks against hand-computed results on small datasets with known defects."""

from tests.support import make_raw_record, result, tuples, write_tables
from ultralake.plans import audits, checks, dashboard, profiling

TIME_RACE = dict(
    name="Day Run", label="24h", type="time", km=None, performance="192 km", speed=8.0
)
RAW_ROWS = [
    make_raw_record(),
    make_raw_record(club="Club B"),
    make_raw_record(country="NOR", gender="F", category="W35"),
    make_raw_record(country="XXX"),
    make_raw_record(label="210km/5stages", name=None),
    make_raw_record(dates="31.08.-01.09.2019", gender=None, category=None),
]


def test_cleaning_loss(spark, tmp_path):
    loss = audits.cleaning_loss(
        spark, write_tables(tmp_path, {"raw_results": RAW_ROWS})
    )

    assert tuples(loss) == [(6, 2, 4, 3, 1, 66.7)]


def test_raw_profile(spark, tmp_path):
    profile = profiling.bronze_profile_report(
        spark, write_tables(tmp_path, {"raw_results": RAW_ROWS})
    )

    assert tuples(profile) == [
        ("category", "M35", 4),
        ("category", "W35", 1),
        ("country", "NOR", 1),
        ("country", "SWE", 4),
        ("country", "XXX", 1),
        ("gender", None, 1),
        ("gender", "F", 1),
        ("gender", "M", 4),
        ("label", "210km/5stages", 1),
        ("label", "50km", 5),
        ("table", "event_names", 2),
        ("table", "rows", 6),
        ("table", "stage_races", 1),
        ("table", "unknown_country", 1),
    ]


def test_validation_report(spark, tmp_path):
    stored = [
        *[result()] * 3,
        result(country="XXX", born=1950),
        result(name=None, date=None, label="6d", type=None, speed=0.0),
        result(**TIME_RACE),
    ]
    source = write_tables(tmp_path, {"stored_results": stored})

    assert tuples(checks.silver_validation_report(spark, source)) == [
        ("athlete_ids", 2, None),
        ("bad_speeds", 1, False),
        ("day_labels", 1, False),
        ("distance_rows", 4, None),
        ("duplicate_groups", 1, False),
        ("event_ids", 3, None),
        ("event_names", 3, None),
        ("max_birth_year", 1980, None),
        ("min_birth_year", 1950, None),
        ("multiday_performances", 0, True),
        ("null_dates", 1, False),
        ("other_types", 1, False),
        ("result_ids", 4, None),
        ("stage_labels", 0, True),
        ("time_rows", 1, None),
        ("total_rows", 6, None),
        ("unknown_country", 1, False),
    ]


def test_orphan_facts(spark, tmp_path):
    facts = [
        result(result_id="sound"),
        result(result_id="no event", name="Unlisted Run"),
        result(result_id="no profile", country="NOR"),
        result(result_id="neither", name="Unlisted Run", country="NOR"),
    ]
    star_tables = {
        "result_facts": facts,
        "event_dim": [result()] * 2,
        "athlete_dim": [result()] * 2,
    }

    orphans = checks.orphan_facts(spark, write_tables(tmp_path, star_tables))

    assert tuples(orphans, "result_id", "event_missing", "athlete_missing") == [
        ("neither", True, True),
        ("no event", True, False),
        ("no profile", False, True),
    ]


def test_dashboard_with_and_without_filters(spark, tmp_path):
    male_result = result(speed=11.0)
    female_result = result(**TIME_RACE, country="NOR", gender="F", category="F35")
    events = [male_result, result(label="160km", km=160.0), female_result]
    star_tables = {
        "result_facts": [male_result, female_result],
        "event_dim": events,
        "athlete_dim": [male_result, female_result],
    }
    source = write_tables(tmp_path, star_tables)

    def expected_panels(num_distances: int) -> list[tuple]:
        return [
            ("age", "F35", "F", 1, 8.0),
            ("age", "M35", "M", num_distances, 11.0),
            ("country", "NOR", None, 1, 8.0),
            ("country", "SWE", None, num_distances, 11.0),
            ("event", "Day Run", "time", 1, 8.0),
            ("event", "Lake Loop (SWE)", "distance", num_distances, 11.0),
            ("gender", "F", None, 1, 8.0),
            ("gender", "M", None, num_distances, 11.0),
            ("kpi", "countries", None, 2, None),
            ("kpi", "events", None, 2, None),
            ("kpi", "profiles", None, 2, None),
            ("kpi", "results", None, num_distances + 1, None),
            ("type", "distance", None, num_distances, 11.0),
            ("type", "time", None, 1, 8.0),
            ("year", "2018", None, num_distances + 1, {1: 9.5, 2: 10.0}[num_distances]),
        ]

    def get_filtered_panels(*filters) -> list[tuple]:
        return tuples(dashboard.dashboard_filtered_refresh(spark, source, *filters))

    assert tuples(dashboard.dashboard_refresh(spark, source)) == expected_panels(
        num_distances=2
    )
    assert get_filtered_panels(None, None, None) == expected_panels(num_distances=2)
    assert get_filtered_panels(None, 50, [2018]) == expected_panels(num_distances=1)
    assert [row[3] for row in get_filtered_panels(45, 100, [1977])] == [0] * 4

"""Tests for the cleaning rules. All rows are synthetic, and many are deliberately corrupted."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    make_cleaned_df,
    to_dicts,
    digest,
    make_raw_df,
    make_raw_record,
    result,
    expand_aliases,
    tuples,
)
from ultralake import schemas
from ultralake.operators import cleaning, cleaning_audits
from ultralake.operators.cleaning import (
    COMPLETE_ONLY_RULES,
    CURRENT_RULES,
    LENIENT_RULES,
    DATE_RECOVERY_RULES,
)

VALID_CASES = [
    (
        dict(),
        dict(type="distance", km=50.0, speed=10.251, date=date(2018, 1, 6), host="SWE"),
    ),
    (
        dict(label="24h", performance="245.6 km"),
        dict(type="time", km=None, speed=10.233),
    ),
    (dict(label="24h", performance="192.06 km"), dict(speed=8.003)),
    (dict(label="100mi", performance="20:00:00 h"), dict(km=160.934, speed=8.047)),
    (dict(label="50 km"), dict(km=50.0)),
    (dict(performance="2:30:00 h"), dict(speed=20.0)),
    (dict(performance="100:00:00 h"), dict(speed=0.5)),
    (dict(performance="100:05:00 h"), dict(speed=0.5)),
    (dict(performance="4:75:00 h"), dict(speed=9.524)),
    (dict(speed="04:52:39"), dict(speed=10.251)),
    (dict(dates="05.-06.01.2018"), dict(date=date(2018, 1, 5))),
    (dict(dates="06.01.1798"), dict(date=date(1798, 1, 6))),
    (
        dict(name=' "Lake" Loop (SWE) '),
        dict(name="Lake Loop (SWE)", event_id=result()["event_id"]),
    ),
    (dict(name="\tLake Loop"), dict(name="\tLake Loop", host="")),
    (dict(name="Lake (Night) ( NOR )"), dict(host="NOR")),
    (dict(name=None), dict(host=None, event_id=digest("2018-01-06"))),
    (dict(country="swe"), dict(country="SWE", athlete_id=result()["athlete_id"])),
    (dict(country="XXX "), dict(country="XXX ")),
    *[
        (dict(born=birth_year), dict(born=None))
        for birth_year in (1899.9, 2011.0, 5e9, float("nan"), None)
    ],
    (dict(born=1900.0), dict(born=1900)),
    (dict(born=2010.9), dict(born=2010)),
    (dict(gender="F", category="W35"), dict(category="F35")),
    (dict(gender="M", category="w35"), dict(category="w35")),
    (dict(gender="X"), dict(gender="X")),
    (dict(gender=None), dict(athlete_id=digest("SWE", 1980, "M35"))),
    (dict(category=None), dict(category=None)),
]
REJECTED_CASES = [
    (dict(performance=None, label="6d"), "missing_performance"),
    (dict(performance="3d 02:03:00 h", label="6d"), "multiday_performance"),
    (dict(label="6D", performance="512 km"), "day_event"),
    *[
        (dict(performance=text), "no_speed")
        for text in ("0:00:00 h", "50 km", "4:52:39 h\n")
    ],
    *[
        (dict(label=text), "no_speed")
        for text in ("250km/6stages", "50 mi", "50KM", None)
    ],
    *[(dict(label=text, performance="60 km"), "no_speed") for text in ("6.5h", "0h")],
    (dict(performance="2:29:59 h", country=None), "implausible_speed"),
    (dict(performance="101:00:00 h"), "implausible_speed"),
    *[
        (dict(country=text, dates=None), "unknown_country")
        for text in ("XXX", "xxx", None)
    ],
    (dict(gender="M", category="W45", dates=None), "gender_conflict"),
    (dict(gender="F", category="M35"), "gender_conflict"),
    *[
        (dict(dates=text), "bad_date")
        for text in ("20.05.-10.06.2018", "6.1.2018", "31.02.2018", "06.01.2018 ", None)
    ],
]


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return the valid and rejected rows for all cases, each keyed by case index."""
    case_overrides = [overrides for overrides, _ in VALID_CASES + REJECTED_CASES]
    raw_df = make_raw_df(
        spark,
        [
            make_raw_record(delivery_id=n, **overrides)
            for n, overrides in enumerate(case_overrides)
        ],
    )
    output_dfs = cleaning.with_ids(
        cleaning.filter_valid_rows(raw_df)
    ), cleaning.get_rejected_results(raw_df)
    return [{row["delivery_id"]: row for row in to_dicts(df)} for df in output_dfs]


@pytest.mark.parametrize(
    "number",
    range(len(VALID_CASES)),
    ids=[str(overrides) for overrides, _ in VALID_CASES],
)
def test_valid_row_is_cast_and_normalized(outcomes, number):
    valid, rejected = outcomes
    expected = expand_aliases(**VALID_CASES[number][1])

    assert {name: valid[number][name] for name in expected} == expected
    assert number not in rejected


@pytest.mark.parametrize(
    "case",
    range(len(REJECTED_CASES)),
    ids=[str(overrides) for overrides, _ in REJECTED_CASES],
)
def test_invalid_row_is_quarantined_unchanged_with_first_rejection_reason(
    outcomes, case
):
    valid, rejected = outcomes
    delivery_id, (overrides, reason) = len(VALID_CASES) + case, REJECTED_CASES[case]

    assert rejected[delivery_id] == make_raw_record(
        delivery_id=delivery_id, reason=reason, **overrides
    )
    assert delivery_id not in valid


def test_clean_results_accepts_source_headers(spark):
    source_df = (
        make_raw_df(spark, [make_raw_record()])
        .select(*schemas.SOURCE.names)
        .toDF(*schemas.HEADERS)
    )

    assert to_dicts(cleaning.clean_results(source_df)) == [result()]


def test_rejects_colliding_headers(spark):
    with pytest.raises(ValueError, match="same column name"):
        cleaning.snake_case_columns(
            spark.sql("SELECT 1 AS `Athlete club`, 2 AS `ATHLETE/CLUB`")
        )


def test_deduplication_keeps_one_intact_row_regardless_of_input_order(spark):
    rows = [
        make_raw_record(club=None, finishers=3),
        make_raw_record(club="Club B", finishers=3),
        make_raw_record(club="Club C", finishers=None),
        make_raw_record(performance="04:52:39 h"),
    ]
    expected = tuples([result(club="Club B"), result(performance="04:52:39 h")])

    assert tuples(cleaning.clean_results(make_raw_df(spark, rows))) == expected
    assert (
        tuples(cleaning.clean_results(make_raw_df(spark, rows[::-1]).repartition(3)))
        == expected
    )


SUSPECT_RECORDS = {
    "plain": make_raw_record(),
    "copy": make_raw_record(),
    "fast": make_raw_record(performance="2:15:00 h"),
    "unknown": make_raw_record(country="XXX"),
    "conflict": make_raw_record(category="W45"),
    "unborn": make_raw_record(born=1193.0),
    "crossing": make_raw_record(dates="31.12.-01.01.2020"),
}


@pytest.mark.parametrize(
    "rules, dropped",
    [
        (CURRENT_RULES, {"copy", "fast", "unknown", "conflict", "crossing"}),
        (DATE_RECOVERY_RULES, {"copy", "fast", "unknown", "conflict"}),
        (replace(CURRENT_RULES, speeds=(11, 30)), set(SUSPECT_RECORDS) - {"fast"}),
        (LENIENT_RULES, {"crossing"}),
        (COMPLETE_ONLY_RULES, {"unborn"}),
    ],
    ids=["current", "recovering", "own", "lenient", "complete"],
)
def test_each_rule_set_drops_expected_records(spark, rules, dropped):
    raw_df = make_raw_df(
        spark, [row | {"athlete_club": name} for name, row in SUSPECT_RECORDS.items()]
    )

    retained_cases = {
        row["athlete_club"] for row in to_dicts(cleaning.clean_results(raw_df, rules))
    }

    assert retained_cases == set(SUSPECT_RECORDS) - dropped


def test_recovers_start_date_from_cross_month_ranges(spark):
    start_dates = {
        "20.05.-10.06.2018": date(2018, 5, 20),
        "31.12.-01.01.2020": date(2019, 12, 31),
        "31.12.2022-03.01.2023": date(2022, 12, 31),
        "30.06.-99.99.2019": date(2019, 6, 30),
        "29.02.-01.03.2019": None,
        "05.-06.01.2018": None,
    }
    raw_df = make_raw_df(
        spark, [make_raw_record(dates=text, name=text) for text in start_dates] * 2
    )

    recovered = tuples(
        cleaning_audits.find_recoverable_results(raw_df), "event_name", "event_date"
    )

    assert recovered == sorted(
        (text, start) for text, start in start_dates.items() if start
    )


def test_rule_upgrade_is_idempotent(spark):
    outdated = [
        result(country="swe"),
        result(name=" Lake Loop (SWE)"),
        result(country="XXX"),
    ]
    stored_df = make_cleaned_df(spark, [result(), *outdated])
    upgraded_df = cleaning.clean_results(stored_df)
    new_ids = [result()["result_id"], result()["result_id"], None]

    assert tuples(cleaning_audits.find_changed_ids(stored_df)) == sorted(
        (row["result_id"], new_id, 1) for row, new_id in zip(outdated, new_ids)
    )
    assert to_dicts(upgraded_df) == [result()]
    assert to_dicts(cleaning_audits.find_changed_ids(upgraded_df)) == []

"""Compare column expressions with Python reference implementations on fuzzed text."""

import re
import sys
import unicodedata
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import frame, settings
from ultralake.functions import dates, measures, text
from ultralake.schemas import TEXT, TIMESTAMP, schema

batch_test_settings = hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def pattern_strategy(pattern: str):
    return st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True) | st.text(
        max_size=8
    )


def batch_strategy(element):
    return st.lists(element, min_size=100, max_size=100)


def evaluate(spark, expression, rows, data_type=TEXT) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    names = [f"value{n}" for n in range(len(rows[0]))]
    df = frame(
        spark,
        schema(**dict.fromkeys(names, data_type)),
        [dict(zip(names, r)) for r in rows],
    )
    return df.select(expression(*map(col, names))).toArrow()[0].to_pylist()


def reference_speed(label: str, performance: str) -> float | None:
    event_distance = re.fullmatch(r"(\d+\.?\d*)(\s*km|mi)", label, re.ASCII)
    finish_time = re.fullmatch(r"(\d+):(\d\d):(\d\d)\s*h", performance, re.ASCII)
    event_duration = re.fullmatch(r"(\d+)h", label, re.ASCII)
    distance_covered = re.fullmatch(r"(\d+\.?\d*)\s*km", performance, re.ASCII)
    km = hours = 0
    if event_distance and finish_time:
        km = float(event_distance[1]) * (1.60934 if event_distance[2] == "mi" else 1)
        hours = (
            int(finish_time[1]) * 3600 + int(finish_time[2]) * 60 + int(finish_time[3])
        ) / 3600
    elif event_duration and distance_covered:
        km = float(distance_covered[1])
        hours = float(event_duration[1])
    if not hours:
        return None
    return float(Decimal(repr(km / hours)).quantize(Decimal("0.001"), ROUND_HALF_UP))


def reference_start_date(date_text: str) -> date | None:
    parts = re.fullmatch(
        r"(\d\d)\.(\d\d)\.(\d{4})", re.sub(r"\.?-[0-9]+", "", date_text), re.ASCII
    )
    try:
        return parts and date(int(parts[3]), int(parts[2]), int(parts[1]))
    except ValueError:
        return None


@batch_test_settings
@given(
    batch_strategy(
        st.tuples(
            pattern_strategy(r"\d{1,3}\.?\d? ?(km|mi)"),
            pattern_strategy(r"\d{1,2}:\d\d:\d\d\s?h"),
        )
        | st.tuples(
            pattern_strategy(r"\d{1,2}h"), pattern_strategy(r"\d{1,3}\.?\d{0,3}\s?km")
        )
    )
)
def test_average_speed_matches_python_reference(spark, pairs):
    assert evaluate(spark, measures.average_speed, pairs) == [
        reference_speed(*p) for p in pairs
    ]


@batch_test_settings
@given(batch_strategy(pattern_strategy(r"[0-3]\d\.(-\d\d\.)?[01]\d\.[012]\d{3}")))
def test_start_date_matches_python_reference(spark, texts):
    start_dates = evaluate(
        spark, lambda value: dates.parse_date(dates.strip_range_end(value)), texts
    )

    assert start_dates == [reference_start_date(value) for value in texts]


def test_casefold_matches_python_for_all_unicode_3_2_cased_letters(spark):
    letters = [
        letter
        for letter in map(chr, range(sys.maxunicode + 1))
        if unicodedata.ucd_3_2_0.category(letter) in ("Lu", "Ll", "Lt")
    ]
    words = [*letters, "ΟΔΟΣ", "STRAẞE", "ᏣᎳᎩ", ""]

    assert evaluate(spark, text.casefold, words) == [word.casefold() for word in words]


def test_header_normalization_is_idempotent_and_matches_in_spark_and_python(spark):
    headers = ["a / b", " Event  distance/length\t", "GRÖSSE\u00a0\u2003Maß", ""]
    names = ["a___b", "event_distance_length", "grösse_mass", ""]

    assert evaluate(spark, text.snake_case, headers + names) == names + names
    assert [text.column_name(header) for header in headers + names] == names + names


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2023, 3, 31, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2023, 4, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        utc_dates = evaluate(spark, dates.utc_date, timestamps, TIMESTAMP)

    assert utc_dates == [timestamp.date() for timestamp in timestamps]

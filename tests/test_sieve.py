"""Test that the hash filter never misses, drops or duplicates rows; false positives are allowed."""

from datetime import date

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import make_raw_df, make_raw_record, result, tuples
from ultralake.operators import cleaning, sieve
from ultralake.operators.relational import count_distinct_keys


@pytest.fixture(params=[1, sieve.WORDS], ids=["crowded", "roomy"], autouse=True)
def words(request, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", request.param)


def test_split_flags_all_duplicates_and_preserves_rows(spark):
    df = spark.range(500).union(spark.range(40))
    key_hash = xxhash64("id")

    candidate_rows, unique_rows = map(
        tuples, sieve.split(df, key_hash, sieve.build_duplicate_filter(df, key_hash))
    )

    assert sorted(candidate_rows + unique_rows) == tuples(df)
    assert min(unique_rows) >= (40,)


def test_distinct_key_count_is_exact(spark):
    ids_df = (
        spark.range(500)
        .union(spark.range(40))
        .selectExpr("string(nullif(id, 7)) AS id")
    )

    assert tuples(count_distinct_keys(ids_df, "id")) == [(499,)]
    assert tuples(count_distinct_keys(ids_df.limit(0), "id")) == [(0,)]


def test_cleaning_removes_only_true_duplicates_and_prefers_valid_record(spark):
    rows = [
        make_raw_record(),
        make_raw_record(label="6d"),
        make_raw_record(dates="07.01.2018"),
        make_raw_record(country="NOR"),
    ]
    next_day_row = result(dates="07.01.2018", date=date(2018, 1, 7))

    cleaned_df = cleaning.clean_results(
        make_raw_df(spark, rows + [make_raw_record(country="XXX")] * 2)
    )

    assert tuples(cleaned_df) == tuples([result(), next_day_row, result(country="NOR")])

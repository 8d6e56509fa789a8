"""Test that approximate metrics stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import to_dicts, make_raw_df, make_raw_record, tuples
from ultralake.operators import sketches
from ultralake.plans import profiling, reports
from ultralake.schemas import RACE_LENGTH_COLUMN, SPEED_COLUMN
from ultralake.sources import tables


@pytest.fixture(scope="module", params=["large", "awkward"])
def source(request, data_dir, sample) -> str:
    return str(data_dir / "sf0.1") if request.param == "large" else sample


@pytest.fixture(scope="module")
def stored(source) -> pd.DataFrame:
    return pd.read_parquet(f"{source}/stored_results.parquet")


def assert_percentile(
    value: float, speeds: np.ndarray, quantile: float, rank_error: float
) -> None:
    assert value in speeds
    assert (speeds < value).mean() <= quantile + rank_error
    assert (speeds <= value).mean() >= quantile - rank_error


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_quartiles_are_within_error_bounds(spark, source, stored):
    speeds = stored[SPEED_COLUMN].dropna().to_numpy()

    (row,) = to_dicts(reports.speed_quartiles(spark, source))

    assert (row["min_speed"], row["max_speed"]) == (speeds.min(), speeds.max())
    for percentile in (25, 50, 75):
        assert_percentile(row[f"p{percentile}"], speeds, percentile / 100, 0.001)


def test_percentiles_by_class_are_within_error_bounds(spark, source, stored):
    valid_pdf = stored.dropna(subset=SPEED_COLUMN).query("athlete_gender in ('M', 'F')")
    speeds_by_class = dict(
        iter(valid_pdf.groupby([RACE_LENGTH_COLUMN, "athlete_gender"])[SPEED_COLUMN])
    )

    rows = tuples(reports.speed_percentiles_by_class(spark, source))

    assert [row[:3] for row in rows] == [
        (*key, len(speeds)) for key, speeds in speeds_by_class.items()
    ]
    for row in rows:
        for value, quantile in zip(row[3:], (0.1, 0.5, 0.9)):
            assert_percentile(
                value, speeds_by_class[row[:2]].to_numpy(), quantile, 0.01
            )


def test_stored_sketches_estimate_yearly_and_cumulative_counts(
    spark, source, stored, warehouse
):
    yearly_kpis = to_dicts(
        reports.approx_yearly_kpis(spark, source, warehouse.location)
    )

    assert len(yearly_kpis) == stored.year_of_event.nunique()
    for row in yearly_kpis:
        year_pdf = stored[stored.year_of_event == row["year_of_event"]]
        cumulative_pdf = stored[stored.year_of_event <= row["year_of_event"]]
        assert row["total_rows"] == len(year_pdf)
        for column, metric in sketches.SKETCH_METRICS.items():
            assert row[metric] == approx_count(year_pdf[column].nunique())
        assert row["events_to_date"] == approx_count(
            cumulative_pdf.event_name.nunique()
        )
        assert row["profiles_to_date"] == approx_count(
            cumulative_pdf.athlete_id.nunique()
        )
    assert warehouse.read(tables.YEARLY_SKETCHES).count() == len(yearly_kpis)


def test_sketches_estimate_counts_for_selected_years(spark, source, stored):
    (row,) = to_dicts(reports.approx_kpis_for_years(spark, source, [2015, 2022]))

    for column, metric in sketches.SKETCH_METRICS.items():
        assert row[metric] == approx_count(
            stored.query("year_of_event in (2015, 2022)")[column].nunique()
        )


def test_frequent_values_are_within_error_bounds(spark, source):
    raw_pdf = pd.read_parquet(f"{source}/raw_results.parquet")

    frequent_pdf = profiling.frequent_raw_values(spark, source).toPandas()

    assert frequent_pdf.column_name.nunique() == 4
    for column, items in frequent_pdf.groupby("column_name"):
        counts = raw_pdf[column].value_counts()
        non_null_count = raw_pdf[column].count()
        assert set(counts.index[counts >= 0.01 * non_null_count]) <= set(items["item"])
        for item, estimate in zip(items["item"], items.estimated_rows):
            assert counts[item] >= 0.005 * non_null_count
            assert abs(estimate - counts[item]) <= 0.005 * non_null_count


def test_finds_value_at_frequency_threshold_among_nulls_and_rare_values(spark):
    clubs = [*["Big Club"] * 100, *map(str, range(9_900)), *[None] * 20_000]
    raw_df = make_raw_df(spark, [make_raw_record(club=club) for club in clubs])

    assert tuples(
        sketches.find_frequent_values(raw_df, ["athlete_club"], 0.01), "item"
    ) == [("Big Club",)]

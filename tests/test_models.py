"""Test models against NumPy and pandas references, or by their error on held-out years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import make_cleaned_df, to_dicts, result, tuples
from ultralake.models import difficulty, segments, speed
from ultralake.plans import models
from ultralake.schemas import RACE_LENGTH_COLUMN, SPEED_COLUMN
from ultralake.sources import inputs


@pytest.fixture(scope="module")
def stored(sample) -> pd.DataFrame:
    return pd.read_parquet(f"{sample}/stored_results.parquet")


def filter_valid_distance_results(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.query(
        f"event_type == 'distance' and {SPEED_COLUMN} > 0 and event_distance_km > 0"
    )


@pytest.mark.parametrize(
    "sweeps, few_profiles", [(10, difficulty.SMALL_PROFILE_THRESHOLD), (3, 0)]
)
def test_course_difficulty_matches_alternating_means(
    spark, sample, stored, sweeps, few_profiles
):
    pdf = stored[stored[SPEED_COLUMN] > 0].dropna(
        subset=["event_name", RACE_LENGTH_COLUMN]
    )
    course_key = [pdf.event_name, pdf[RACE_LENGTH_COLUMN]]
    centered_log_speed = np.log(pdf[SPEED_COLUMN]) - np.log(pdf[SPEED_COLUMN]).mean()
    ability = 0
    for _ in range(sweeps):
        course_effect = (
            (centered_log_speed - ability).groupby(course_key).transform("mean")
        )
        ability = (
            (centered_log_speed - course_effect)
            .groupby(pdf.athlete_id)
            .transform("mean")
        )
    expected = np.exp(course_effect).groupby(course_key).agg(["size", "first"])

    results_df = inputs.stored_results(spark, sample)
    actual = tuples(
        difficulty.estimate_course_difficulty(results_df, sweeps, few_profiles)
    )

    assert [row[:3] for row in actual] == [
        (*key, size) for key, size in expected["size"].items()
    ]
    assert [row[3] for row in actual] == pytest.approx(
        expected["first"].tolist(), rel=1e-9
    )


def test_speed_coefficients_match_least_squares(spark, sample, stored):
    pdf = filter_valid_distance_results(stored).eval(
        "age = year_of_event - athlete_year_of_birth"
    )
    pdf = pdf.query("athlete_gender in ('M', 'F') and 16 <= age <= 90")
    terms = {
        "intercept": np.ones(len(pdf)),
        "log_km": np.log(pdf.event_distance_km),
        "age": pdf.age / 10,
        "age_squared": (pdf.age / 10) ** 2,
        "female": pdf.athlete_gender == "F",
    }
    expected = np.linalg.lstsq(
        np.column_stack(list(terms.values())), np.log(pdf[SPEED_COLUMN])
    )[0]

    actual = to_dicts(models.speed_factor_model(spark, sample))

    assert [row["term"] for row in actual] == list(terms)
    assert {row["training_rows"] for row in actual} == {len(pdf)}
    assert [row["coefficient"] for row in actual] == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(
    "lengths, births, genders",
    [
        ([50.0, 80.0], [1950, 1970, 1990], "M"),
        ([80.467], [1950, 1970, 1990], "MF"),
        ([50.0, 80.0], [1951, 1984], "MF"),
    ],
    ids=["one gender", "one length", "two ages"],
)
def test_speed_coefficients_are_null_for_rank_deficient_data(
    spark, lengths, births, genders
):
    rows = [
        result(km=km, born=birth_year, gender=gender, speed=birth_year / km / 4)
        for km in lengths
        for birth_year in births
        for gender in genders
    ] * 7

    coefficients_df = speed.fit_speed_coefficients(make_cleaned_df(spark, rows))

    assert (
        tuples(coefficients_df, "coefficient", "training_rows")
        == [(None, len(rows))] * 5
    )


@pytest.mark.parametrize("scale, share_of_baseline", [("sf0.01", 1.0), ("sf0.1", 0.85)])
def test_predictions_beat_mean_baseline_on_holdout(
    spark, data_dir, scale, share_of_baseline
):
    pdf = filter_valid_distance_results(
        pd.read_parquet(data_dir / scale / "stored_results.parquet")
    )
    train = pdf.query("year_of_event < 2022")
    holdout = pdf.query("year_of_event >= 2022")

    predictions = models.finish_speed_prediction(
        spark, str(data_dir / scale)
    ).toPandas()

    assert sorted(predictions.result_id) == sorted(holdout.result_id)
    mae = (
        (predictions.predicted_speed - predictions.actual_speed)
        .abs()
        .mean(skipna=False)
    )
    assert (
        mae
        < share_of_baseline
        * (holdout[SPEED_COLUMN] - train[SPEED_COLUMN].mean()).abs().mean()
    )


def test_predictions_are_positive_and_have_no_target_leakage(spark, sample):
    results_df = inputs.stored_results(spark, sample)
    is_holdout = col("year_of_event") >= 2022
    altered_df = results_df.withColumn(
        SPEED_COLUMN, when(is_holdout, 1.0).otherwise(col(SPEED_COLUMN))
    )
    altered_df = altered_df.where(results_df[SPEED_COLUMN] > 0)

    predictions, altered_predictions = (
        np.array(tuples(speed.predict_speeds(df, 2022), "predicted_speed"))
        for df in (results_df, altered_df)
    )

    assert np.isfinite(predictions).all() and (predictions > 0).all()
    assert predictions == pytest.approx(altered_predictions)


def test_cold_start_prediction_is_null_only_without_training_data(spark):
    unseen_row = result(
        year=2022, name=None, label=None, born=None, gender=None, km=1e300
    )

    with_history = to_dicts(
        speed.predict_speeds(make_cleaned_df(spark, [result(), unseen_row]), 2022)
    )
    without_history = to_dicts(
        speed.predict_speeds(make_cleaned_df(spark, [unseen_row]), 2022)
    )

    assert [row["predicted_speed"] for row in with_history] == [pytest.approx(10.251)]
    assert [row["predicted_speed"] for row in without_history] == [None]


def test_segments_are_compact_and_non_empty(spark, sample, stored):
    by_course = filter_valid_distance_results(stored).groupby(
        ["event_name", "event_distance_km"]
    )
    courses = models.race_segments(spark, sample).toPandas()
    courses = courses.sort_values(["event_name", "event_distance_km"])
    log_features = np.log(courses[list(segments.FEATURE_COLUMNS)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(courses.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert courses.avg_speed.tolist() == pytest.approx(
        by_course[SPEED_COLUMN].mean().tolist()
    )
    assert (
        courses.avg_field.tolist()
        == (by_course.size() / by_course.event_id.nunique()).tolist()
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == courses.segment).mean() >= 0.95
    assert (
        sq_distances[range(len(courses)), courses.segment].sum()
        <= (points**2).to_numpy().sum() / 2
    )


def test_single_course_yields_single_segment(spark):
    segments_df = segments.cluster_courses(make_cleaned_df(spark, [result()] * 3), 5)

    assert tuples(segments_df, "avg_field", "segment") == [(3.0, 0)]

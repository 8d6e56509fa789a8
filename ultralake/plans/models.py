"""Jobs that fit models to the cleaned results."""

from pyspark.sql import DataFrame, SparkSession

from ultralake.models import difficulty, segments, speed
from ultralake.sources import inputs
from ultralake.sources.inputs import Source


def course_difficulty(
    spark: SparkSession,
    source: Source,
    sweeps: int = 10,
    few_profiles: int = difficulty.SMALL_PROFILE_THRESHOLD,
) -> DataFrame:
    """Estimate course difficulty, controlling for athlete mix so that races are comparable."""
    return difficulty.estimate_course_difficulty(
        inputs.stored_results(spark, source), sweeps, few_profiles
    )


def speed_factor_model(spark: SparkSession, source: Source) -> DataFrame:
    """Model speed as a function of race length, age and gender."""
    return speed.fit_speed_coefficients(inputs.stored_results(spark, source))


def finish_speed_prediction(
    spark: SparkSession, source: Source, from_year: int = 2022
) -> DataFrame:
    """Predict each runner's speed in the latest season's distance races from earlier seasons."""
    return speed.predict_speeds(inputs.stored_results(spark, source), from_year)


def race_segments(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Cluster distance courses by length, speed and field size."""
    return segments.cluster_courses(inputs.stored_results(spark, source), count)

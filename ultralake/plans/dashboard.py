"""Queries for the dashboard, its filters and its natural-language questions."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from ultralake.operators import dashboard, reports
from ultralake.operators.questions import answer_questions
from ultralake.sources import inputs
from ultralake.sources.inputs import Source

DEFAULT_QUESTIONS = (
    "How many distance races were held per month since 1990?",
    "What is the average speed by race type?",
    "What is the share of results by gender in time races?",
    "What is the share of results by gender in distance races?",
    "Which 10 races have the most finishers?",
    "Which 3 countries had the fastest women in 100km races?",
    "What was the highest speed in 24h races?",
    "How many countries took part in 2022?",
)


def dashboard_refresh(
    spark: SparkSession, source: Source, countries: int = 15, races: int = 10
) -> DataFrame:
    """Compute the dashboard's four KPIs and six charts across both marts."""
    return dashboard.build_panels(inputs.read_star(spark, source), countries, races)


def dashboard_filtered_refresh(
    spark: SparkSession,
    source: Source,
    min_km: float | None = 45,
    max_km: float | None = 100,
    years: Collection[int] | None = (1977, 2022),
    countries: int = 15,
    races: int = 10,
) -> DataFrame:
    """Compute all dashboard panels with both the distance and year filters applied."""
    return dashboard.build_panels(
        inputs.read_star(spark, source), countries, races, min_km, max_km, years
    )


def dashboard_filter_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Precompute KPIs for every filter combination, since distinct counts are not additive."""
    return reports.build_kpi_cube(inputs.stored_results(spark, source))


def distance_range_slice(
    spark: SparkSession, source: Source, min_km: float = 45, max_km: float = 100
) -> DataFrame:
    """Serve the distance slider: yearly figures for the distance races within a range of km."""
    return dashboard.summarise_distance_range(
        inputs.read_star(spark, source), min_km, max_km
    )


def event_year_slice(
    spark: SparkSession, source: Source, years: Collection[int] | None = (1977, 2022)
) -> DataFrame:
    """Compute metrics by mart and country for the selected years, or all years if none."""
    return dashboard.summarise_selected_years(inputs.read_star(spark, source), years)


def monthly_events(
    spark: SparkSession, source: Source, since: str = "1990-01-01"
) -> DataFrame:
    """Count the distance races held in each month."""
    return dashboard.monthly_events(inputs.read_star(spark, source), since)


def mart_speed_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, maximum and mean speed in each of the two marts."""
    return dashboard.summarise_speeds(inputs.read_star(spark, source))


def mart_gender_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each gender's share of the results in each mart."""
    return dashboard.compute_gender_share(inputs.read_star(spark, source))


def ad_hoc_questions(
    spark: SparkSession, source: Source, questions: Sequence[str] = DEFAULT_QUESTIONS
) -> DataFrame:
    """Answer natural-language questions about the marts and report how each was parsed."""
    return answer_questions(inputs.read_star(spark, source), questions)

"""Reports on participation and speed."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ultralake.operators import cleaning, placings, reports, series, sketches
from ultralake.schemas import SPEED_COLUMN
from ultralake.session import small_shuffles, small_splits
from ultralake.sources import inputs, scratch, tables
from ultralake.sources.inputs import Source
from ultralake.sources.warehouse import Warehouse
from ultralake.streaming import feeds, monitors


def headline_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Count the results, events, athlete profiles and countries in the cleaned table."""
    return reports.compute_kpis(inputs.stored_results(spark, source))


def yearly_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Count results and races per year."""
    return reports.summarise_participation(
        inputs.stored_results(spark, source), by="year_of_event"
    )


def event_type_split(spark: SparkSession, source: Source) -> DataFrame:
    """Count results and races by event type (distance or time)."""
    return reports.summarise_participation(
        inputs.stored_results(spark, source), by="event_type"
    )


def top_countries(spark: SparkSession, source: Source, k: int = 15) -> DataFrame:
    """Return the top `k` athlete countries by result count, with their mean speed."""
    return reports.top_countries(inputs.stored_results(spark, source), k)


def top_events(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` races by finisher count, with their edition count and speed."""
    return reports.top_events(inputs.stored_results(spark, source), k)


def top_events_from_raw(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` races by valid finisher count, computed directly from the raw table."""
    required_columns = *reports.RACE_KEY, "year_of_event", SPEED_COLUMN
    raw_df = inputs.raw_results(spark, source)
    cleaned_df = cleaning.clean_results(raw_df, columns=required_columns)
    # Partition sizes are set at execution time, so the plan must run inside this block.
    with small_splits(spark), small_shuffles(raw_df):
        return scratch.checkpoint(reports.top_events(cleaned_df, k))


def speed_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise result counts and speeds by gender."""
    return reports.summarise_speed_by_gender(inputs.stored_results(spark, source))


def speed_by_age_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean speed by age category and gender."""
    return reports.speed_by_age_gender(inputs.stored_results(spark, source))


def speed_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count results by speed in 0.1 km/h bins."""
    return reports.speed_histogram(inputs.stored_results(spark, source))


def common_distances(spark: SparkSession, source: Source, k: int = 15) -> DataFrame:
    """Return the `k` most common race distances."""
    return reports.common_distances(inputs.stored_results(spark, source), k)


def speed_by_distance(
    spark: SparkSession, source: Source, more_than: int = 1000
) -> DataFrame:
    """Compute mean speed for each race distance whose result count exceeds `more_than`."""
    return reports.speed_by_distance(inputs.stored_results(spark, source), more_than)


def speed_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, maximum and approximate quartiles of all speeds."""
    return sketches.speed_quartiles(inputs.stored_results(spark, source))


def speed_percentiles_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate speed percentiles by race length and gender."""
    return sketches.estimate_speed_percentiles_by_class(
        inputs.stored_results(spark, source)
    )


def approx_yearly_kpis(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Store yearly sketches and use them to estimate distinct results, races and profiles."""
    return sketches.estimate_distinct_by_year(
        _refresh_sketches(spark, source, location)
    )


def approx_kpis_for_years(
    spark: SparkSession,
    source: Source,
    years: Collection[int] | None = (2018, 2019, 2020, 2021, 2022),
    location: str | None = None,
) -> DataFrame:
    """Estimate distinct results, races and profiles for the selected years, or all years if none.

    Estimates use the stored yearly sketches, which are updated incrementally with new cleaned rows.
    """
    return sketches.estimate_distinct_for_years(
        _refresh_sketches(spark, source, location), years
    )


def _refresh_sketches(
    spark: SparkSession, source: Source, location: str | None
) -> DataFrame:
    """Update and return the sketches at `location`, defaulting to the source warehouse if any."""
    use_source_warehouse = isinstance(source, Warehouse) and location is None
    warehouse = source if use_source_warehouse else Warehouse(spark, location)
    monitors.update_sketches(warehouse, feeds.stored_results(warehouse, source))
    return warehouse.read(tables.YEARLY_SKETCHES)


def course_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the progression of men's and women's course records across editions."""
    return reports.find_course_records(inputs.stored_results(spark, source))


def race_placings(
    spark: SparkSession,
    source: Source,
    mass_field: int = placings.LARGE_FIELD_THRESHOLD,
) -> DataFrame:
    """Rank finishers overall and by gender within their class, including in large races."""
    return placings.compute_placings(inputs.stored_results(spark, source), mass_field)


def race_series_linking(
    spark: SparkSession, source: Source, min_shared: int = 3
) -> DataFrame:
    """Link spelling and sponsor variants of a race name, which grouping by name would split."""
    return series.link_race_series(inputs.stored_results(spark, source), min_shared)


def stream_participation(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Update yearly participation from the raw stream, counting each valid result once."""
    warehouse = Warehouse(spark, location)
    monitors.update_participation(
        warehouse, feeds.raw_results(warehouse, source, increments)
    )
    return warehouse.read(tables.PARTICIPATION)

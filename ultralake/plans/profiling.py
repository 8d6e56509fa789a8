"""Jobs that profile the raw table to inform the cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ultralake import schemas
from ultralake.operators import profiling, sketches
from ultralake.operators.relational import union_labelled
from ultralake.schemas import RACE_LENGTH_COLUMN
from ultralake.sources import inputs
from ultralake.sources.inputs import Source


def bronze_profile_report(
    spark: SparkSession, source: Source, labels: int = 20
) -> DataFrame:
    """Profile the raw table's size and its label, gender, age and country distributions."""
    return profiling.profile_raw_table(inputs.raw_results(spark, source), labels)


def describe_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each source column: count, mean, standard deviation, minimum and maximum."""
    return profiling.describe(inputs.raw_results(spark, source), schemas.SOURCE.names)


def layer_null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report row counts, columns, data types and null counts for the raw and cleaned tables."""
    null_counts_by_table = {
        "raw_results": profiling.count_nulls(inputs.raw_results(spark, source)),
        "stored_results": profiling.count_nulls(inputs.stored_results(spark, source)),
    }
    return union_labelled("table_name", null_counts_by_table)


def frequent_raw_values(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = (
        "event_name",
        "athlete_club",
        RACE_LENGTH_COLUMN,
        "athlete_country",
    ),
    share: float = 0.01,
) -> DataFrame:
    """Find the most frequent race names, clubs, race lengths and countries in the raw table."""
    return sketches.find_frequent_values(
        inputs.raw_results(spark, source), columns, share
    )


def country_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw country codes with multiple spelling variants."""
    return profiling.find_country_variants(inputs.raw_results(spark, source))


def malformed_speeds(spark: SparkSession, source: Source) -> DataFrame:
    """List reported speeds that are not plain numbers, with their performance and race length."""
    return profiling.find_malformed_speeds(inputs.raw_results(spark, source))


def irregular_dates(spark: SparkSession, source: Source) -> DataFrame:
    """List non-standard date strings and how two date-range rules parse them."""
    return profiling.find_irregular_dates(inputs.raw_results(spark, source))


def age_categories_by_prefix(spark: SparkSession, source: Source) -> DataFrame:
    """List the women's and men's age categories that occur in the raw table."""
    return profiling.list_age_categories(inputs.raw_results(spark, source))

"""Jobs that build the cleaned (silver) layer."""

from pyspark.sql import DataFrame, SparkSession

from ultralake import schemas
from ultralake.operators import cleaning, cleaning_audits
from ultralake.operators.cleaning import COMPLETE_ONLY_RULES, LENIENT_RULES
from ultralake.schemas import RACE_LENGTH_COLUMN, SPEED_COLUMN
from ultralake.session import SPLIT_WITH_IDS, small_splits
from ultralake.sources import inputs, tables
from ultralake.sources.inputs import Source
from ultralake.sources.warehouse import Warehouse
from ultralake.streaming import feeds, silver


def silver_results(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Clean the raw table with the current rules and write the valid, deduplicated results."""
    results = cleaning.clean_results(inputs.raw_results(spark, source))
    with small_splits(spark):
        return Warehouse(spark, location).replace(tables.RESULTS, results)


def silver_results_stream(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Clean the raw table as a stream, dropping duplicates however late they arrive."""
    warehouse = Warehouse(spark, location)
    silver.follow(warehouse, feeds.raw_results(warehouse, source, increments))
    return warehouse.read(tables.RESULTS)


def silver_results_lenient(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Clean the raw table as a stream with the legacy lenient rules, which retain suspect rows."""
    warehouse = Warehouse(spark, location)
    raw = feeds.raw_results(warehouse, source, increments)
    silver.follow(warehouse, raw, tables.LENIENT_RESULTS, LENIENT_RULES)
    return warehouse.read(tables.LENIENT_RESULTS)


def silver_results_complete(spark: SparkSession, source: Source) -> DataFrame:
    """Return only complete records, cleaned with the legacy rules, with their parsed measures."""
    results = cleaning.clean_results(
        inputs.raw_results(spark, source), COMPLETE_ONLY_RULES
    )
    return cleaning.with_measures(results)


def recompute_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Parse raw labels and performances as numbers and recompute speed, without dropping rows."""
    parsed = cleaning.with_measures(
        cleaning.with_speed(inputs.raw_results(spark, source))
    )
    source_columns = "delivery_id", RACE_LENGTH_COLUMN, "athlete_performance"
    derived_columns = (
        *schemas.MEASURES.names,
        "event_distance_km",
        "event_type",
        SPEED_COLUMN,
    )
    return parsed.select(*source_columns, *derived_columns)


def rejected_results(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning rejects, with the reason."""
    rejected = cleaning.get_rejected_results(inputs.raw_results(spark, source))
    return Warehouse(spark, location).replace(tables.QUARANTINE, rejected)


def recover_date_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Recover results rejected only because their date range crosses a month or year boundary."""
    return cleaning_audits.find_recoverable_results(inputs.raw_results(spark, source))


def silver_rule_upgrade(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Rewrite a cleaned table with the current rules and return the changed or removed ids."""
    stored = inputs.stored_results(spark, source)
    with small_splits(spark, SPLIT_WITH_IDS):
        Warehouse(spark, location).replace(
            tables.RESULTS, cleaning.clean_results(stored)
        )
    return cleaning_audits.find_changed_ids(stored)

"""Jobs that validate a stored cleaned table or star schema. Failures are returned, not raised."""

from pyspark.sql import DataFrame, SparkSession

from ultralake.operators import star_checks, validation
from ultralake.operators.relational import union_labelled
from ultralake.schemas import EVENT_ATTRIBUTES, PROFILE_COLUMNS
from ultralake.sources import inputs
from ultralake.sources.inputs import Source

DIMENSION_DESIGNS = {
    "athlete": ("athlete_id", PROFILE_COLUMNS),
    "athlete_with_club": ("athlete_id", (*PROFILE_COLUMNS, "athlete_club")),
    "event": ("event_id", ("event_name", "event_date")),
    "event_with_class": ("event_id", (*EVENT_ATTRIBUTES, "event_number_of_finishers")),
}


def silver_validation_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count remaining cleaning rule violations, and report value ranges and key counts."""
    return validation.build_validation_report(inputs.stored_results(spark, source))


def duplicate_result_groups(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate results in the cleaned table."""
    return validation.duplicate_groups(inputs.stored_results(spark, source))


def country_case_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find country codes with inconsistent casing in the cleaned table."""
    return validation.find_country_case_collisions(inputs.stored_results(spark, source))


def gender_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored results whose age category contradicts the gender."""
    return validation.gender_conflicts(inputs.stored_results(spark, source))


def date_range_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Show the parsed start date for each date range in the cleaned table."""
    return validation.summarise_parsed_date_ranges(inputs.stored_results(spark, source))


def event_year_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find events whose declared year is not their start year, which distorts yearly reports."""
    return validation.count_year_conflicts(inputs.stored_results(spark, source))


def mixed_type_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find the events that have both distance and time classes under one id."""
    return validation.find_mixed_type_events(inputs.stored_results(spark, source))


def mixed_type_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List all results of the events that have both distance and time classes."""
    return validation.mixed_type_rows(inputs.stored_results(spark, source))


def type_field_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Check that km, performance and speed are consistent with the race type and each other."""
    return validation.check_type_consistency(inputs.stored_results(spark, source))


def stale_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find results whose stored ids differ from the ids recomputed from their values."""
    return validation.find_stale_ids(inputs.stored_results(spark, source))


def dimension_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the join fan-out that each of four dimension designs would cause."""
    results = inputs.stored_results(spark, source)
    fanout_by_design = {
        name: star_checks.measure_design_fanout(results, key, attributes)
        for name, (key, attributes) in DIMENSION_DESIGNS.items()
    }
    return union_labelled("design", fanout_by_design)


def dimension_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each stored dimension has exactly one row per key."""
    grain_checks = {
        "event_dim": star_checks.check_grain(
            inputs.event_dim(spark, source), "event_id"
        ),
        "athlete_dim": star_checks.check_grain(
            inputs.athlete_dim(spark, source), "athlete_id"
        ),
    }
    return union_labelled("dimension", grain_checks)


def duplicate_dimension_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the full event dimension rows with duplicate keys, which cause fan-out in the marts."""
    return star_checks.find_duplicate_key_rows(
        inputs.event_dim(spark, source), "event_id"
    )


def mart_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the marts of the stored star schema neither duplicate nor drop facts."""
    return star_checks.mart_fanout(inputs.read_star(spark, source))


def orphan_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the facts whose event or athlete profile is missing from its dimension."""
    return star_checks.find_orphan_facts(inputs.read_star(spark, source))


def event_type_disagreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count results that would go to the wrong mart if routed by the event dimension's type."""
    facts = inputs.result_facts(spark, source)
    events = inputs.event_dim(spark, source)
    return star_checks.count_type_mismatches(facts, events)


def mart_distance_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find events with results that the distance mart lists under another class's distance."""
    facts = inputs.result_facts(spark, source)
    events = inputs.event_dim(spark, source)
    return star_checks.find_distance_mismatches(facts, events)

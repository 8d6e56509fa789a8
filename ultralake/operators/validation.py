"""Data quality checks on a stored cleaned table. Failures are returned as rows, never raised."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnull, upper, when, year

from ultralake.functions import measures
from ultralake.functions.attributes import UNKNOWN_COUNTRY, is_gender_conflict
from ultralake.functions.figures import (
    distinct_count,
    distinct_count_with_null,
    row_count,
)
from ultralake.functions.keys import ID_KEY_COLUMNS, derived_id
from ultralake.functions.text import is_true, matches
from ultralake.operators.relational import (
    unpivot_metrics,
    sort_with_tiebreaker,
    union_all,
)
from ultralake.schemas import (
    DISTANCE,
    EVENT_TYPES,
    ID_COLUMNS,
    RACE_LENGTH_COLUMN,
    SPEED_COLUMN,
    TIME,
)
from ultralake.sources import scratch

# Stored speeds have three decimals; the last digit may differ by one.
SPEED_TOLERANCE = 0.0015


def build_validation_report(results: DataFrame) -> DataFrame:
    """Return one row per metric. Checks pass at 0; informational metrics have a null `passed`."""
    label = col(RACE_LENGTH_COLUMN)
    event_type = col("event_type")
    violations = {
        "unknown_country": col("athlete_country") == UNKNOWN_COUNTRY,
        "day_labels": measures.is_day_race(label),
        "stage_labels": measures.is_stage_race(label),
        "multiday_performances": measures.is_multiday(col("athlete_performance")),
        "null_dates": isnull("event_date"),
        "bad_speeds": ~is_true(col(SPEED_COLUMN) > 0),
        "other_types": ~is_true(event_type.isin(*EVENT_TYPES)),
    }
    row_metrics = results.agg(
        *[count_if(condition).alias(name) for name, condition in violations.items()],
        row_count("total_rows"),
        *[
            count_if(event_type == type_name).alias(f"{type_name}_rows")
            for type_name in EVENT_TYPES
        ],
        F.min("athlete_year_of_birth").alias("min_birth_year"),
        F.max("athlete_year_of_birth").alias("max_birth_year"),
    )
    # Separate distinct counts each scan one column. Combined, they would widen and copy every row.
    aggregates = [
        row_metrics,
        duplicate_groups(results).agg(row_count("duplicate_groups")),
        results.agg(distinct_count_with_null("event_name", "event_names")),
        *[results.agg(distinct_count(key, f"{key}s")) for key in ID_KEY_COLUMNS],
    ]
    metrics = union_all(unpivot_metrics(df, "metric", "value") for df in aggregates)
    is_check = col("metric").isin(*violations, "duplicate_groups")
    return metrics.withColumn("passed", when(is_check, col("value") == 0))


def duplicate_groups(results: DataFrame) -> DataFrame:
    """Return duplicate (event, athlete, performance) groups with their row count as `copies`."""
    groups = results.groupBy("event_id", "athlete_id", "athlete_performance")
    return groups.agg(row_count("copies")).filter(col("copies") > 1)


def find_country_case_collisions(results: DataFrame) -> DataFrame:
    """Find country codes stored with inconsistent casing."""
    countries = results.select("athlete_country").dropna().distinct()
    codes = countries.groupBy(upper("athlete_country").alias("country_upper"))
    return codes.agg(row_count("spellings")).filter(col("spellings") > 1)


def gender_conflicts(results: DataFrame) -> DataFrame:
    """Count rows per conflicting age category and gender pair, sorted by descending count."""
    category = col("athlete_age_category")
    gender = col("athlete_gender")
    conflicts = results.filter(is_gender_conflict(gender, category)).groupBy(
        category, gender
    )
    return conflicts.agg(row_count("cnt")).orderBy(desc("cnt"), category, gender)


def summarise_parsed_date_ranges(results: DataFrame) -> DataFrame:
    """Count rows per date range (a date string containing a dash) and its stored start date."""
    ranges = results.filter(col("event_dates").contains("-"))
    return ranges.groupBy("event_dates", "event_date").agg(row_count())


def count_year_conflicts(results: DataFrame) -> DataFrame:
    """Count rows per event and declared year where that year is null or not the start year."""
    is_mismatch = ~col("year_of_event").eqNullSafe(year("event_date"))
    conflicts = results.filter(col("event_date").isNotNull() & is_mismatch)
    return conflicts.groupBy("event_name", "event_date", "year_of_event").agg(
        row_count()
    )


def find_mixed_type_events(results: DataFrame) -> DataFrame:
    """Find events with more than one race type."""
    events = results.groupBy("event_id").agg(distinct_count("event_type", "type_count"))
    return events.filter(col("type_count") > 1)


def mixed_type_rows(results: DataFrame) -> DataFrame:
    """Return the event columns of every result in a mixed-type event, sorted by `event_id`."""
    mixed_events = scratch.materialize(find_mixed_type_events(results), "mixed-events")
    event_details = results.select(
        "event_id", "event_name", "event_date", "event_type", RACE_LENGTH_COLUMN
    )
    return sort_with_tiebreaker(
        event_details.join(mixed_events, "event_id", "left_semi"), "event_id"
    )


def check_type_consistency(results: DataFrame) -> DataFrame:
    """Count rows per race type whose km, performance or speed conflict with it or each other."""
    km = col("event_distance_km")
    performance = col("athlete_performance")
    is_distance = col("event_type") == DISTANCE
    is_time = col("event_type") == TIME
    is_invalid_km = (is_distance & km.isNull()) | (is_time & km.isNotNull())
    is_invalid_performance = (
        is_distance & ~is_true(matches(performance, measures.ELAPSED_PATTERN))
    ) | (is_time & ~is_true(matches(performance, measures.KILOMETRES_PATTERN)))
    speed_diff = F.abs(
        col(SPEED_COLUMN) - measures.average_speed(col(RACE_LENGTH_COLUMN), performance)
    )
    return results.groupBy("event_type").agg(
        row_count("total_rows"),
        count_if(is_invalid_km).alias("km_faults"),
        count_if(is_invalid_performance).alias("performance_faults"),
        count_if(~is_true(speed_diff <= SPEED_TOLERANCE)).alias("speed_faults"),
    )


def find_stale_ids(results: DataFrame) -> DataFrame:
    """Return rows where a stored id differs from the recomputed id, flagging which is stale."""
    stale_flags = {
        f"{key}_stale": ~col(key).eqNullSafe(derived_id(key)) for key in ID_KEY_COLUMNS
    }
    flagged = results.withColumns(stale_flags).select(*ID_COLUMNS, *stale_flags)
    return flagged.filter(reduce(or_, map(col, stale_flags)))

"""Participation and speed reports over a cleaned table.

Rows are not deduplicated, and strings are compared exactly as stored. Each report partially
aggregates before the shuffle, so a skewed race or country shuffles only one row per input task.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    grouping,
    lit,
    try_divide,
    when,
)

from ultralake.functions.figures import distinct_count, mean_speed, row_count
from ultralake.functions.measures import average_speed
from ultralake.operators.cleaning import CURRENT_RULES, CleaningRules
from ultralake.operators.relational import top_k
from ultralake.operators.validation import SPEED_TOLERANCE
from ultralake.schemas import DISTANCE, RACE_LENGTH_COLUMN, SPEED_COLUMN

RACE_KEY = ("event_name", "event_country", "event_type")
DISTANCE_KEY = ("event_distance_km", RACE_LENGTH_COLUMN)
FILTER_ROLLUP_FLAGS = {
    "year_of_event": "all_years",
    "event_type": "all_types",
    "athlete_gender": "all_genders",
}
DISTINCT_METRICS = {
    "event_name": "unique_events",
    "athlete_id": "unique_profiles",
    "athlete_country": "countries",
}


def compute_kpis(results: DataFrame) -> DataFrame:
    """Count results and distinct event IDs, event names, profiles and countries in one row."""
    return results.agg(
        row_count(),
        distinct_count("event_id", "unique_event_ids"),
        distinct_count("event_name", "unique_event_names"),
        distinct_count("athlete_id", "unique_profiles"),
        distinct_count("athlete_country", "countries"),
    )


def summarise_participation(results: DataFrame, by: str) -> DataFrame:
    """Count results and distinct race names, grouped and sorted by the `by` column."""
    aggregates = row_count(), distinct_count("event_name", "unique_events")
    return results.groupBy(by).agg(*aggregates).orderBy(by)


def top_countries(results: DataFrame, k: int) -> DataFrame:
    """Return the top `k` athlete countries by result count, with their mean speed."""
    countries = results.groupBy("athlete_country").agg(row_count(), mean_speed(2))
    return top_k(countries, "total_results", k, ["athlete_country"])


def top_events(results: DataFrame, k: int) -> DataFrame:
    """Return the top `k` races by result count, with their number of years held and mean speed."""
    races = results.groupBy(*RACE_KEY).agg(
        row_count("total_finishers"),
        distinct_count("year_of_event", "years_held"),
        mean_speed(2),
    )
    return top_k(races, "total_finishers", k, RACE_KEY)


def summarise_speed_by_gender(results: DataFrame) -> DataFrame:
    """Return the result count and mean, min and max speed for men and for women."""
    by_gender = _filter_men_and_women(results).groupBy("athlete_gender")
    return by_gender.agg(
        row_count(),
        mean_speed(3),
        F.round(F.min(SPEED_COLUMN), 3).alias("min_speed"),
        F.round(F.max(SPEED_COLUMN), 3).alias("max_speed"),
    ).orderBy("athlete_gender")


def speed_by_age_gender(results: DataFrame) -> DataFrame:
    """Return the result count and mean speed for men and women in each age category."""
    keys = "athlete_age_category", "athlete_gender"
    categorised = _filter_men_and_women(results).filter(
        col("athlete_age_category").isNotNull()
    )
    return (
        categorised.groupBy(*keys)
        .agg(row_count("race_count"), mean_speed(3))
        .orderBy(*keys)
    )


def speed_histogram(results: DataFrame) -> DataFrame:
    """Count results by speed, rounded to the nearest 0.1 km/h."""
    bucket = F.round(SPEED_COLUMN, 1).alias("speed_bucket")
    return (
        results.filter(col(SPEED_COLUMN).isNotNull())
        .groupBy(bucket)
        .count()
        .orderBy("speed_bucket")
    )


def common_distances(results: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distances by result count, sorted shortest first."""
    distances = (
        _filter_distance_races(results)
        .groupBy(RACE_LENGTH_COLUMN, "event_distance_km")
        .agg(row_count())
    )
    return top_k(distances, "total_results", k, DISTANCE_KEY).orderBy(*DISTANCE_KEY)


def speed_by_distance(results: DataFrame, more_than: int) -> DataFrame:
    """Return the mean speed per distance whose result count exceeds `more_than`, shortest first."""
    by_distance = _filter_distance_races(results).groupBy(
        RACE_LENGTH_COLUMN, "event_distance_km"
    )
    metrics = by_distance.agg(mean_speed(3), row_count())
    return metrics.filter(col("total_results") > more_than).orderBy(*DISTANCE_KEY)


def find_course_records(
    results: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Return the editions that set a speed record for their race name, race length and gender.

    A speed counts only if it is in the valid range and consistent with the row's race length and
    performance. A course's first edition sets a record with a null `previous_record`. A renamed
    race is treated as a new course; use `series.link_race_series` to find names to merge first.

    The window sees only each edition's best speed, so its size is independent of finisher counts.
    """
    course_key = "event_name", RACE_LENGTH_COLUMN, "athlete_gender"
    valid = _filter_men_and_women(results).dropna(subset=[*course_key, "event_date"])
    expected_speed = average_speed(col(RACE_LENGTH_COLUMN), col("athlete_performance"))
    within_tolerance = F.abs(col(SPEED_COLUMN) - expected_speed) <= SPEED_TOLERANCE
    valid = valid.filter(col(SPEED_COLUMN).between(*rules.speeds) & within_tolerance)
    editions = valid.groupBy(*course_key, "event_date").agg(
        F.max(SPEED_COLUMN).alias("record_speed")
    )
    window = Window.partitionBy(*course_key).orderBy("event_date")
    previous_record = F.max("record_speed").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = editions.withColumn("previous_record", previous_record)
    return with_previous.filter(
        col("record_speed") > coalesce("previous_record", lit(0.0))
    )


def build_kpi_cube(results: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of year, race type and gender, including "all" rollups.

    A cube with three distinct counts would expand every row 32 times. Instead, each row is exploded
    once per counted column and pre-aggregated, so only the distinct values are cubed.
    """
    metric_map = create_map(
        *[
            part
            for column, name in DISTINCT_METRICS.items()
            for part in (lit(name), column)
        ]
    )
    pre_aggregated = (
        results.select(
            *FILTER_ROLLUP_FLAGS,
            SPEED_COLUMN,
            explode(metric_map).alias("figure", "value"),
        )
        .groupBy(*FILTER_ROLLUP_FLAGS, "figure", "value")
        .agg(
            row_count("rows"),
            F.sum(SPEED_COLUMN).alias("speed_sum"),
            count(SPEED_COLUMN).alias("speeds"),
        )
    )

    cubed = pre_aggregated.groupingSets(
        [
            [*dimensions, "figure", "value"]
            for n in range(4)
            for dimensions in combinations(FILTER_ROLLUP_FLAGS, n)
        ],
        *FILTER_ROLLUP_FLAGS,
        "figure",
        "value",
    ).agg(
        *[
            (grouping(column) == 1).alias(flag)
            for column, flag in FILTER_ROLLUP_FLAGS.items()
        ],
        *[F.sum(name).alias(name) for name in ("rows", "speed_sum", "speeds")],
    )

    def select_for_metric(metric: str, column: str) -> Column:
        return when(col("figure") == metric, col(column))

    return cubed.groupBy(*FILTER_ROLLUP_FLAGS.values(), *FILTER_ROLLUP_FLAGS).agg(
        F.sum(select_for_metric("countries", "rows")).alias("total_results"),
        *[
            count(select_for_metric(name, "value")).alias(name)
            for name in DISTINCT_METRICS.values()
        ],
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
    )


def _filter_men_and_women(results: DataFrame) -> DataFrame:
    return results.filter(col("athlete_gender").isin("M", "F"))


def _filter_distance_races(results: DataFrame) -> DataFrame:
    has_distance = col("event_distance_km").isNotNull()
    return results.filter((col("event_type") == DISTANCE) & has_distance)

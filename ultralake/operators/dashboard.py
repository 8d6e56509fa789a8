"""Metrics for the two serving marts, computed from the star schema without building the marts.

A fact with duplicate event or profile dimension rows is counted once per match, as in the marts.
"""

from collections.abc import Collection
from datetime import date
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from ultralake.functions.figures import distinct_count, percentage, total
from ultralake.operators.relational import (
    unpivot_metrics,
    top_k,
    aggregate_to_rows,
    union_all,
)
from ultralake.operators.star import Star, rollup_mean_speed, rollup_aggregates
from ultralake.schemas import DISTANCE, EVENT_TYPES, TIME
from ultralake.session import run_concurrently
from ultralake.sources import scratch

RACE_COLUMNS = ("event_name", "event_type", "year_of_event")
ATHLETE_COLUMNS = (
    "athlete_id",
    "athlete_country",
    "athlete_gender",
    "athlete_age_category",
)


def build_panels(
    star: Star,
    max_countries: int,
    max_races: int,
    min_km: float | None = None,
    max_km: float | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Build the four KPIs and six charts, with one row per panel, item and detail.

    No panel mixes race and athlete attributes, so facts are pre-aggregated by each dimension and
    every panel is rolled up from one of the two summaries. This avoids shuffling individual facts.

    The optional `years` filter both marts; the optional, inclusive km bounds filter the distance mart.
    """
    in_years = col("year_of_event").isin(*years) if years else lit(True)
    marts = {EVENT_TYPES: star.of_events(in_years) if years else star}
    if min_km is not None or max_km is not None:
        distance_star = star.of_events(in_years & _in_distance_range(min_km, max_km))
        marts = {(DISTANCE,): distance_star, (TIME,): marts[EVENT_TYPES]}

    def summarise_by(group_columns: tuple[str, ...]) -> DataFrame:
        aggregated_df = union_all(
            subset.mart_tally(*group_columns, types=types)
            for types, subset in marts.items()
        )
        return scratch.checkpoint(
            aggregated_df.groupBy(*group_columns).agg(*rollup_aggregates())
        )

    jobs = partial(summarise_by, RACE_COLUMNS), partial(summarise_by, ATHLETE_COLUMNS)
    by_race, by_athlete = run_concurrently(star.facts.sparkSession, *jobs)
    known_gender_df = by_athlete.filter(col("athlete_gender").isin("M", "F"))
    known_category_df = known_gender_df.filter(col("athlete_age_category").isNotNull())
    tie_breakers = "item", "detail"
    return union_all(
        [
            _build_kpi_panel(
                by_race, results=total("rows"), events=count_distinct("event_name")
            ),
            _build_kpi_panel(
                by_athlete,
                profiles=count_distinct("athlete_id"),
                countries=count_distinct("athlete_country"),
            ),
            _build_chart_panel("year", by_race, "year_of_event"),
            _build_chart_panel("type", by_race, "event_type"),
            _build_chart_panel("gender", known_gender_df, "athlete_gender"),
            _build_chart_panel(
                "age", known_category_df, "athlete_age_category", "athlete_gender"
            ),
            top_k(
                _build_chart_panel("country", by_athlete, "athlete_country"),
                "total",
                max_countries,
                tie_breakers,
            ),
            top_k(
                _build_chart_panel("event", by_race, "event_name", "event_type"),
                "total",
                max_races,
                tie_breakers,
            ),
        ]
    )


def _in_distance_range(min_km: float | None, max_km: float | None) -> Column:
    lower_bound = -inf if min_km is None else min_km
    upper_bound = inf if max_km is None else max_km
    return col("event_distance_km").between(lower_bound, upper_bound)


def _build_kpi_panel(summary_df: DataFrame, **metrics: Column) -> DataFrame:
    metrics_df = summary_df.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return unpivot_metrics(metrics_df, "item", "total").select(
        lit("kpi").alias("panel"),
        "item",
        lit(None).cast("string").alias("detail"),
        "total",
        lit(None).cast("double").alias("avg_speed"),
    )


def _build_chart_panel(
    panel: str, summary_df: DataFrame, item: str, detail: str | None = None
) -> DataFrame:
    return summary_df.groupBy(
        lit(panel).alias("panel"),
        col(item).cast("string").alias("item"),
        (col(detail) if detail else lit(None).cast("string")).alias("detail"),
    ).agg(F.sum("rows").alias("total"), rollup_mean_speed())


def summarise_distance_range(star: Star, min_km: float, max_km: float) -> DataFrame:
    """Return yearly distance mart metrics for races from `min_km` to `max_km` inclusive."""
    star = star.of_events(_in_distance_range(min_km, max_km))
    aggregated_df = star.mart_tally(
        "year_of_event", "event_name", "athlete_country", types=(DISTANCE,)
    )
    return aggregated_df.groupBy("year_of_event").agg(
        _mart_row_count(),
        distinct_count("event_name", "unique_events"),
        distinct_count("athlete_country", "countries"),
        rollup_mean_speed(),
    )


def summarise_selected_years(star: Star, years: Collection[int] | None) -> DataFrame:
    """Return metrics per mart and athlete country for `years`, or for all rows if no years are given."""
    if years:
        star = star.of_events(col("year_of_event").isin(*years))
    aggregated_df = star.mart_tally("event_name", "athlete_country")
    return aggregated_df.groupBy("event_type", "athlete_country").agg(
        _mart_row_count(),
        distinct_count("event_name", "unique_events"),
        rollup_mean_speed(),
    )


def monthly_events(star: Star, start_date: date | str) -> DataFrame:
    """Count distinct race names per month in the distance mart, from `start_date` onwards."""
    distance_event_ids = (
        star.facts.filter(col("event_type") == DISTANCE).select("event_id").distinct()
    )
    month = trunc("event_date", "month").alias("month")
    return (
        star.events.filter(col("event_date") >= lit(start_date).cast("date"))
        .select("event_id", "event_name", month)
        .distinct()
        .join(distance_event_ids, "event_id", "left_semi")
        .groupBy("month")
        .agg(distinct_count("event_name", "event_count"))
        .orderBy("month")
    )


def summarise_speeds(star: Star) -> DataFrame:
    """Return the minimum, maximum and mean speed per mart, or nulls for a mart without speeds."""

    def build_metrics(event_type: str) -> Column:
        def mask_other_types(column: str) -> Column:
            return when(col("event_type") == event_type, col(column))

        return struct(
            lit(event_type.capitalize()).alias("event_type"),
            F.min(mask_other_types("min_speed")).alias("minimum_speed"),
            F.max(mask_other_types("max_speed")).alias("maximum_speed"),
            try_divide(
                F.sum(mask_other_types("speed_sum")), F.sum(mask_other_types("speeds"))
            ).alias("average_speed"),
        )

    return aggregate_to_rows(star.mart_tally(), map(build_metrics, EVENT_TYPES))


def compute_gender_share(star: Star) -> DataFrame:
    """Return the row count and percentage per gender in each mart, largest first."""
    aggregated_df = star.mart_tally("athlete_gender")
    gender_counts = aggregated_df.groupBy("event_type", "athlete_gender").agg(
        _mart_row_count()
    )
    mart_total = F.sum("total_results").over(Window.partitionBy("event_type"))
    shares = gender_counts.withColumn(
        "percentage", percentage(col("total_results"), mart_total, 2)
    )
    return shares.orderBy("event_type", desc("total_results"), "athlete_gender")


def _mart_row_count() -> Column:
    return F.sum("rows").alias("total_results")

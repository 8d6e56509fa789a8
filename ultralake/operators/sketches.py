"""Approximate metrics from mergeable sketches, using one pass, bounded memory and minimal shuffle."""

from collections.abc import Collection, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from ultralake.functions.figures import row_count, total
from ultralake.operators.relational import aggregate_to_rows
from ultralake.schemas import RACE_LENGTH_COLUMN, SPEED_COLUMN

SKETCH_METRICS = {
    "result_id": "results",
    "event_name": "events",
    "athlete_id": "profiles",
}
# 2^14 registers: at most 16 KB per sketch, with a standard error under 1%.
HLL_PRECISION = 14


def speed_quartiles(results: DataFrame) -> DataFrame:
    """Return one row with the exact min and max speed, and quartiles within 0.01% rank error."""
    min_max = F.min(SPEED_COLUMN).alias("min_speed"), F.max(SPEED_COLUMN).alias(
        "max_speed"
    )
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    metrics = _aggregate_speed_percentiles(
        results.groupBy(), percentiles, 10_000, *min_max
    )
    return metrics.select("min_speed", *percentiles, "max_speed")


def estimate_speed_percentiles_by_class(results: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 speed by race length and gender (M/F), within 0.1% rank error."""
    valid = results.dropna(subset=[SPEED_COLUMN, RACE_LENGTH_COLUMN]).filter(
        col("athlete_gender").isin("M", "F")
    )
    grouped = valid.groupBy(RACE_LENGTH_COLUMN, "athlete_gender")
    return _aggregate_speed_percentiles(
        grouped, {"p10": 0.1, "p50": 0.5, "p90": 0.9}, 1_000, row_count()
    )


def _aggregate_speed_percentiles(
    grouped: GroupedData,
    percentiles: Mapping[str, float],
    accuracy: int,
    *others: Column,
) -> DataFrame:
    speeds = percentile_approx(
        SPEED_COLUMN, list(percentiles.values()), accuracy
    ).alias("speeds")
    percentile_columns = {
        name: col("speeds")[index] for index, name in enumerate(percentiles)
    }
    return grouped.agg(*others, speeds).withColumns(percentile_columns).drop("speeds")


def build_yearly_sketches(results: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of results, races and profiles per non-null year."""

    def build_sketch(column: str, name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        value_hash = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(value_hash, HLL_PRECISION).alias(name)

    by_year = results.filter(col("year_of_event").isNotNull()).groupBy("year_of_event")
    return by_year.agg(
        row_count("total_rows"),
        *[build_sketch(*pair) for pair in SKETCH_METRICS.items()],
    )


def merge(sketches: DataFrame, others: DataFrame) -> DataFrame:
    """Merge two tables of yearly sketches into one row per year."""
    unions = [hll_union_agg(name).alias(name) for name in SKETCH_METRICS.values()]
    by_year = sketches.unionByName(others).groupBy("year_of_event")
    return by_year.agg(F.sum("total_rows").alias("total_rows"), *unions)


def estimate_distinct_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct counts. The input must have one row per year."""
    cumulative_window = Window.orderBy("year_of_event").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "year_of_event",
        "total_rows",
        *[hll_sketch_estimate(name).alias(name) for name in SKETCH_METRICS.values()],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in ("events", "profiles")
        ],
    )


def estimate_distinct_for_years(
    sketches: DataFrame, years: Collection[int] | None
) -> DataFrame:
    """Return one row of estimated distinct counts over `years`, or all years if empty or None."""
    filtered = sketches.filter(col("year_of_event").isin(*years)) if years else sketches
    return filtered.agg(
        total("total_rows").alias("total_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in SKETCH_METRICS.values()
        ],
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find values that make up at least `min_support` of a string column's non-null values.

    Counts come from a frequent-items sketch with error under `min_support` / 5, so no qualifying
    value is missed and none below `min_support` / 2 is reported. Rare values are never shuffled.
    """
    threshold = 0.75 * min_support
    max_reported = ceil(1 / threshold) + 1
    max_tracked = ceil(20 / min_support)

    def build_summary(column: str) -> Column:
        top_items = call_function(
            "approx_top_k", df[column], lit(max_reported), lit(max_tracked)
        )
        non_null_count = count(df[column])
        return struct(
            lit(column).alias("column_name"),
            non_null_count.alias("n"),
            top_items.alias("top"),
        )

    return (
        aggregate_to_rows(df, map(build_summary, columns))
        .select("column_name", "n", inline("top").alias("item", "estimated_rows"))
        .filter(
            col("item").isNotNull() & (col("estimated_rows") >= threshold * col("n"))
        )
        .drop("n")
    )

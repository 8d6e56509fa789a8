"""Star schema checks for key uniqueness, lost facts, join fan-out and mismatched attributes.

Join sizes are computed from row counts per key, so a heavily duplicated dimension is as cheap
to diagnose as a valid one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from ultralake.functions.figures import distinct_count, row_count, total
from ultralake.functions.measures import parse_elapsed_seconds
from ultralake.operators.relational import (
    unpivot_metrics,
    build_lookup,
    aggregate_to_rows,
    sort_with_tiebreaker,
    union_labelled,
)
from ultralake.operators.star import Star
from ultralake.schemas import DISTANCE, EVENT_TYPES, ID_COLUMNS, SPEED_COLUMN
from ultralake.sources import scratch

# Tolerance in km. Speeds have three decimals, so distances derived from them are approximate.
LENGTH_TOLERANCE = 0.25


def check_grain(dimension: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count, the distinct key count and whether they match."""
    counts = dimension.agg(
        row_count("total_rows"), distinct_count(key, "distinct_keys")
    )
    return counts.withColumn("passed", col("total_rows") == col("distinct_keys"))


def find_duplicate_key_rows(dimension: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key, sorted by key, with the count per key as `key_rows`."""
    duplicate_keys = build_lookup(dimension, [key], row_count("key_rows")).filter(
        col("key_rows") > 1
    )
    return sort_with_tiebreaker(dimension.join(duplicate_keys, key), key)


def measure_design_fanout(
    results: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row with the size of a dimension on `attributes` and of its join to `results`."""
    combinations = results.groupBy(key, *attributes).agg(row_count("rows"))
    key_counts = combinations.groupBy(key).agg(
        row_count("variants"), F.sum("rows").alias("rows")
    )
    return key_counts.agg(
        total("variants").alias("dimension_rows"),
        row_count("distinct_keys"),
        total("rows").alias("result_rows"),
        total(col("rows") * col("variants")).alias("matched_rows"),
    )


def mart_fanout(star: Star) -> DataFrame:
    """Compare fact and mart row counts, per mart and overall."""
    event_type = col("event_type")

    def build_scope_metrics(scope: str, in_scope: Column) -> Column:
        in_mart = in_scope & event_type.isin(*EVENT_TYPES)
        return struct(
            lit(scope).alias("scope"),
            total(when(in_scope, col("facts"))).alias("fact_rows"),
            total(when(in_mart, col("rows"))).alias("mart_rows"),
        )

    scopes = {type_name: event_type == type_name for type_name in EVENT_TYPES} | {
        "all": lit(True)
    }
    counts = aggregate_to_rows(
        star.tally(), [build_scope_metrics(*scope) for scope in scopes.items()]
    )
    return counts.withColumn("passed", col("fact_rows") == col("mart_rows"))


def find_orphan_facts(star: Star) -> DataFrame:
    """Return facts with no matching event or athlete row, flagging which one is missing.

    Missing events are found from the keys alone. If there are few, the facts are not shuffled.
    """
    event_ids = star.facts.select("event_id", lit(True).alias("lost")).distinct()
    missing_events = event_ids.join(
        star.events.select("event_id").distinct(), "event_id", "left_anti"
    )
    athletes = build_lookup(star.athletes, ["athlete_id"], row_count("profiles"))
    return (
        star.facts.join(athletes, "athlete_id", "left")
        .join(scratch.materialize(missing_events, "missing-events"), "event_id", "left")
        .select(
            *ID_COLUMNS,
            isnotnull("lost").alias("event_missing"),
            isnull("profiles").alias("athlete_missing"),
        )
        .filter(col("event_missing") | col("athlete_missing"))
    )


def count_type_mismatches(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Count results and events for each mismatched pair of fact and dimension event types."""
    fact_types = facts.groupBy("event_id", col("event_type").alias("fact_type")).agg(
        row_count()
    )
    dimension_types = events.select(
        "event_id", col("event_type").alias("dimension_type")
    ).distinct()
    return (
        fact_types.join(dimension_types, "event_id")
        .filter(col("fact_type") != col("dimension_type"))
        .groupBy("fact_type", "dimension_type")
        .agg(F.sum("total_results").alias("total_results"), row_count("total_events"))
    )


def find_distance_mismatches(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Find events whose dimension distance differs from that implied by any of their results."""
    hours = parse_elapsed_seconds(col("athlete_performance")) / 3600
    fact_distances = facts.filter(col("event_type") == DISTANCE).select(
        "event_id", (col(SPEED_COLUMN) * hours).alias("run_km")
    )
    dimension_distances = events.select(
        "event_id", col("event_distance_km").alias("shown_km")
    ).distinct()
    run_km = col("run_km")
    shown_km = col("shown_km")
    is_mismatch = shown_km.isNull() | (F.abs(shown_km - run_km) > LENGTH_TOLERANCE)
    # Group by a struct, because grouping by the join key would keep a skewed event in one task.
    return (
        fact_distances.join(dimension_distances, "event_id")
        .groupBy(struct("event_id", "shown_km").alias("shown"))
        .agg(
            count(run_km).alias("checked_results"),
            count(when(is_mismatch, run_km)).alias("mismatched_results"),
        )
        .filter(col("mismatched_results") > 0)
        .select("shown.*", "checked_results", "mismatched_results")
    )


def reconcile(results: DataFrame, star: Star, marts: DataFrame) -> DataFrame:
    """Run eight checks that the gold tables hold each cleaned result once, in the correct mart."""

    def count_by_type(df: DataFrame) -> DataFrame:
        return df.groupBy(col("event_type").alias("part")).agg(row_count("size"))

    def count_keys_and_rows(dimension: DataFrame, key: str) -> DataFrame:
        return unpivot_metrics(
            check_grain(dimension, key).drop("passed"), "part", "size"
        )

    counts = union_labelled(
        "table",
        {
            "silver": count_by_type(results),
            "facts": count_by_type(star.facts),
            "marts": count_by_type(marts),
            "event": count_keys_and_rows(star.events, "event_id"),
            "athlete": count_keys_and_rows(star.athletes, "athlete_id"),
        },
    )

    def sum_counts(table: str, part: str | None = None) -> Column:
        in_part = lit(True) if part is None else col("part") == part
        return total(when((col("table") == table) & in_part, col("size")))

    def build_check(name: str, expected: Column, actual: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            expected.alias("expected"),
            actual.alias("actual"),
            (expected == actual).alias("passed"),
        )

    checks = [
        build_check(
            f"{table}_grain",
            sum_counts(table, "distinct_keys"),
            sum_counts(table, "total_rows"),
        )
        for table in ("event", "athlete")
    ]
    checks.append(build_check("fact_parity", sum_counts("silver"), sum_counts("facts")))
    checks.append(
        build_check("mart_coverage", sum_counts("facts"), sum_counts("marts"))
    )
    for type_name in EVENT_TYPES:
        checks.append(
            build_check(
                f"{type_name}_fanout",
                sum_counts("facts", type_name),
                sum_counts("marts", type_name),
            )
        )
        checks.append(
            build_check(
                f"{type_name}_vs_silver",
                sum_counts("silver", type_name),
                sum_counts("marts", type_name),
            )
        )
    return aggregate_to_rows(counts, checks)

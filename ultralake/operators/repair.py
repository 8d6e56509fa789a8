"""Idempotent repairs for a star schema with duplicate keys or orphaned foreign keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from ultralake import schemas
from ultralake.functions.figures import row_count
from ultralake.functions.text import is_true
from ultralake.operators.relational import build_lookup, union_labelled
from ultralake.operators.star import Star, build_event_dimension
from ultralake.schemas import EVENT_TYPES


def has_valid_event_type() -> Column:
    """Return whether a fact's event type belongs to one of the marts."""
    return is_true(col("event_type").isin(*EVENT_TYPES))


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Drop facts with an invalid event type and keep one intact row per `result_id`."""
    return _deduplicate_by_key("result_id", facts.filter(has_valid_event_type()))


def unique_events(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Merge each event's distinct rows, summing finishers, and add placeholders for missing IDs."""
    return _add_missing_keys(
        "event_id", build_event_dimension(events.distinct()), facts
    )


def repair_athlete_dimension(athletes: DataFrame, facts: DataFrame) -> DataFrame:
    """Keep one intact row per `athlete_id` and add placeholders for IDs found only in the facts."""
    return _add_missing_keys(
        "athlete_id", _deduplicate_by_key("athlete_id", athletes), facts
    )


def build_wide_mart(star: Star, event_type: str) -> DataFrame:
    """Join the facts of one event type to both dimensions of a repaired star schema."""
    facts = star.facts.filter(col("event_type") == event_type)
    return facts.join(star.athletes, "athlete_id").join(
        star.events.drop("event_type"), "event_id"
    )


def count_mart_rows_per_result(star: Star) -> DataFrame:
    """Count the mart rows per `result_id` in an unrepaired star schema, as `former_rows`."""
    counts = star.facts.filter(has_valid_event_type()).select(
        *schemas.ID_COLUMNS, lit(1).alias("rows")
    )
    for key, dimension in ("event_id", star.events), ("athlete_id", star.athletes):
        duplicates = build_lookup(dimension, [key], row_count("copies")).filter(
            col("copies") > 1
        )
        fanout = col("rows") * coalesce("copies", lit(1))
        counts = (
            counts.join(duplicates, key, "left")
            .withColumn("rows", fanout)
            .drop("copies")
        )
    return counts.groupBy("result_id").agg(F.sum("rows").alias("former_rows"))


def find_violations(star: Star, marts: DataFrame) -> DataFrame:
    """Return one row per violated integrity `rule`, with the `count` of violating keys."""

    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().filter(col("count") > 1)

    def find_orphaned_keys(dimension: DataFrame, key: str) -> DataFrame:
        return star.facts.select(key).subtract(dimension.select(key))

    signed_rows = star.facts.select("result_id", lit(1).alias("sign")).union(
        marts.select("result_id", lit(-1))
    )
    count_diffs = signed_rows.groupBy("result_id").agg(F.sum("sign").alias("balance"))
    violations = {
        "unique results": find_duplicate_keys(star.facts, "result_id"),
        "unique events": find_duplicate_keys(star.events, "event_id"),
        "unique athletes": find_duplicate_keys(star.athletes, "athlete_id"),
        "known events": find_orphaned_keys(star.events, "event_id"),
        "known athletes": find_orphaned_keys(star.athletes, "athlete_id"),
        "one mart row per fact": count_diffs.filter(col("balance") != 0),
    }
    labelled = union_labelled(
        "rule", {rule: keys.select() for rule, keys in violations.items()}
    )
    return labelled.groupBy("rule").count()


def _deduplicate_by_key(key: str, df: DataFrame) -> DataFrame:
    non_key_struct = struct(*[name for name in df.columns if name != key])
    return df.groupBy(key).agg(F.max(non_key_struct).alias("row")).select(key, "row.*")


def _add_missing_keys(key: str, dimension: DataFrame, facts: DataFrame) -> DataFrame:
    missing_keys = facts.select(key).distinct().join(dimension, key, "left_anti")
    return dimension.unionByName(missing_keys, allowMissingColumns=True)

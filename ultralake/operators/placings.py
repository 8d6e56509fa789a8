"""Finishing places within each class of an event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, rint, signum, when

from ultralake.functions.figures import row_count
from ultralake.functions.measures import parse_elapsed_seconds, parse_kilometres
from ultralake.operators.relational import join_null_safe, filter_without_pushdown
from ultralake.schemas import DISTANCE, RACE_LENGTH_COLUMN, TIME
from ultralake.sources import scratch

CLASS_KEY = ("event_id", RACE_LENGTH_COLUMN, "event_type")
GENDER_CLASS_KEY = (*CLASS_KEY, "athlete_gender")
ENTRY_COLUMNS = ("result_id", *GENDER_CLASS_KEY, "athlete_performance")

# Maximum number of rows per class to sort in a single task.
LARGE_FIELD_THRESHOLD = 50_000
# A bucket spans 1% of a time or distance, so even the full range of doubles needs only 71,000.
BUCKETS_PER_LOG_UNIT = 100


def compute_placings(
    results: DataFrame, large_field_threshold: int = LARGE_FIELD_THRESHOLD
) -> DataFrame:
    """Return each distinct, parseable result with its overall place, gender place and field size.

    Ties share a rank and leave a gap. Classes are ranked with a window function, except that those
    over `large_field_threshold` rows get the same ranks from distributed counts to avoid skew.
    """
    scored_df = results.select(*ENTRY_COLUMNS, _score().alias("score"))
    entries = filter_without_pushdown(scored_df, col("score").isNotNull())
    class_sizes = results.groupBy(*CLASS_KEY).agg(row_count("mass_rows"))
    large_classes = scratch.materialize(
        class_sizes.filter(col("mass_rows") > large_field_threshold), "mass-classes"
    )
    if large_classes.isEmpty():
        ranked_df = _rank_with_window(entries)
    else:
        joined_df = join_null_safe(entries, large_classes, CLASS_KEY, "left")
        regular_df = joined_df.filter(col("mass_rows").isNull()).drop("mass_rows")
        skewed_df = joined_df.filter(col("mass_rows").isNotNull()).drop("mass_rows")
        ranked_df = _rank_with_window(regular_df).unionByName(
            _rank_with_counts(skewed_df)
        )
    gender_place = when(col("athlete_gender").isNotNull(), col("gender_place"))
    return ranked_df.select(
        *ENTRY_COLUMNS,
        "overall_place",
        gender_place.alias("gender_place"),
        "field_size",
    )


def _score() -> Column:
    """Return the ranking score: elapsed seconds or negated km covered, so that lower is better."""
    performance = col("athlete_performance")
    event_type = col("event_type")
    time_score = when(event_type == DISTANCE, parse_elapsed_seconds(performance))
    return time_score.when(event_type == TIME, 0.0 - parse_kilometres(performance))


def _rank_with_window(entries: DataFrame) -> DataFrame:
    def rank_within(partition_keys: Sequence[str]) -> Column:
        return (
            F.rank()
            .over(Window.partitionBy(*partition_keys).orderBy("score"))
            .cast("long")
        )

    # Repartition by class so that deduplication and all three windows share one shuffle.
    return (
        entries.repartition(*CLASS_KEY)
        .distinct()
        .withColumn("overall_place", rank_within(CLASS_KEY))
        .withColumn("field_size", count("*").over(Window.partitionBy(*CLASS_KEY)))
        .withColumn("gender_place", rank_within(GENDER_CLASS_KEY))
    )


def _rank_with_counts(entries: DataFrame) -> DataFrame:
    entries = scratch.materialize(entries.distinct(), "mass-fields")
    overall_ranks = _compute_score_ranks(entries, CLASS_KEY).withColumnRenamed(
        "place", "overall_place"
    )
    gender_ranks = _compute_score_ranks(entries, GENDER_CLASS_KEY).withColumnRenamed(
        "place", "gender_place"
    )
    ranked_df = join_null_safe(entries, overall_ranks, [*CLASS_KEY, "score"])
    return join_null_safe(
        ranked_df, gender_ranks.drop("field_size"), [*GENDER_CLASS_KEY, "score"]
    )


def _compute_score_ranks(entries: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rank each score as 1 + entries in lower buckets + lower-scoring entries in the same bucket."""

    def count_preceding(*partition_keys: str, order_by: str) -> Column:
        return F.sum("entries").over(
            Window.partitionBy(*partition_keys).orderBy(order_by)
        ) - col("entries")

    score = col("score")
    bucket = rint(signum(score) * log1p(F.abs(score)) * BUCKETS_PER_LOG_UNIT)
    score_counts = (
        entries.groupBy(*group_keys, score)
        .agg(row_count("entries"))
        .withColumn("band", bucket)
    )
    bucket_counts = score_counts.groupBy(*group_keys, "band").agg(
        F.sum("entries").alias("entries")
    )
    bucket_offsets = bucket_counts.select(
        *group_keys,
        "band",
        count_preceding(*group_keys, order_by="band").alias("ahead"),
        F.sum("entries").over(Window.partitionBy(*group_keys)).alias("field_size"),
    )
    score_offsets = score_counts.withColumn(
        "ahead_in_band", count_preceding(*group_keys, "band", order_by="score")
    )
    rank = 1 + col("ahead") + col("ahead_in_band")
    return join_null_safe(score_offsets, bucket_offsets, [*group_keys, "band"]).select(
        *group_keys, score, rank.alias("place"), "field_size"
    )

"""Estimate course difficulty, controlling for athlete ability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    exp,
    lit,
    log,
    xxhash64,
)

from ultralake.functions.figures import row_count
from ultralake.operators.relational import build_lookup
from ultralake.schemas import RACE_LENGTH_COLUMN, SPEED_COLUMN
from ultralake.sources import scratch

COURSE_COLUMNS = ["event_name", RACE_LENGTH_COLUMN]
# Courses and profiles use 128-bit hashes as join keys, a quarter the size of the original strings.
COURSE_KEY = ["course_high", "course_low"]
PROFILE_KEY = ["profile_high", "profile_low"]
# Broadcasting abilities for this many profiles takes about 64 MB per executor.
SMALL_PROFILE_THRESHOLD = 500_000
ROWS_PER_TASK = 5_000_000


def estimate_course_difficulty(
    results: DataFrame,
    n_iterations: int,
    broadcast_threshold: int = SMALL_PROFILE_THRESHOLD,
) -> DataFrame:
    """Return each course's result count and `speed_factor` (below 1 is slower than average).

    Log speed is decomposed into a course effect and a profile ability by alternating means,
    starting from equal abilities. The iterations only need a pre-aggregated count and sum for each
    (course, profile) pair. Factors are relative to the mean log speed over all results.

    With at most `broadcast_threshold` profiles, no course has more pairs than that, so the pairs
    stay partitioned by course and the abilities are broadcast. Otherwise each iteration shuffles
    the pairs.
    """
    if n_iterations < 1:
        raise ValueError("At least one sweep is needed")
    valid_results = results.filter(col(SPEED_COLUMN) > 0).dropna(subset=COURSE_COLUMNS)
    keyed = valid_results.withColumns(
        _hash_key_columns(COURSE_KEY, COURSE_COLUMNS)
        | _hash_key_columns(PROFILE_KEY, ["athlete_id"])
    )
    global_aggs = count("*"), count_distinct(*PROFILE_KEY), avg(log(SPEED_COLUMN))
    n_rows, n_profiles, global_mean = keyed.agg(*global_aggs).first()

    pair_aggs = row_count("rows"), F.sum(log(SPEED_COLUMN)).alias("log_sum")
    pair_stats = keyed.groupBy(*COURSE_KEY, *PROFILE_KEY).agg(*pair_aggs)
    if use_broadcast := n_profiles <= broadcast_threshold:
        n_partitions = max(
            results.sparkSession.sparkContext.defaultParallelism,
            n_rows // ROWS_PER_TASK,
        )
        pair_stats = pair_stats.repartition(
            n_partitions, *COURSE_KEY
        ).sortWithinPartitions(*COURSE_KEY)
    pair_stats.persist().count()
    try:
        effects = _compute_mean_residuals(
            pair_stats.withColumn("effect", lit(0.0)), COURSE_KEY
        )
        for _ in range(n_iterations - 1):
            abilities = scratch.checkpoint(
                _compute_mean_residuals(
                    pair_stats.join(effects, COURSE_KEY), PROFILE_KEY
                )
            )
            abilities = broadcast(abilities) if use_broadcast else abilities
            effects = _compute_mean_residuals(
                pair_stats.join(abilities, PROFILE_KEY), COURSE_KEY
            )

        courses = (
            valid_results.groupBy(COURSE_COLUMNS)
            .agg(row_count())
            .withColumns(_hash_key_columns(COURSE_KEY, COURSE_COLUMNS))
        )
        # Subtract the global mean, which the course effects absorb in the first iteration.
        speed_factor = exp(col("effect") - lit(global_mean)).alias("speed_factor")
        course_factors = courses.join(effects, COURSE_KEY).select(
            *COURSE_COLUMNS, "total_results", speed_factor
        )
        return scratch.checkpoint(course_factors)
    finally:
        pair_stats.unpersist()


def _hash_key_columns(key_names: list[str], columns: list[str]) -> dict[str, Column]:
    return {name: xxhash64(lit(seed), *columns) for seed, name in enumerate(key_names)}


def _compute_mean_residuals(pair_stats: DataFrame, key: list[str]) -> DataFrame:
    """Return the mean residual log speed per key after subtracting the other factor's `effect`."""
    mean_residual = F.sum(col("log_sum") - col("rows") * col("effect")) / F.sum("rows")
    return build_lookup(pair_stats, key, mean_residual.alias("effect"))

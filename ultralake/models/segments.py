"""Race market segmentation: cluster courses by distance, speed and field size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
)

from ultralake.models.speed import filter_valid_distance_results
from ultralake.schemas import SPEED_COLUMN
from ultralake.sources import scratch

FEATURE_COLUMNS = ("event_distance_km", "avg_speed", "avg_field")
# A log feature with a standard deviation below this is constant up to floating-point error.
CONSTANT_FEATURE_TOLERANCE = 1e-12


def cluster_courses(results: DataFrame, num_segments: int, seed: int = 0) -> DataFrame:
    """Return each distance course with its mean speed, mean field size and k-means `segment`.

    Features are log-transformed and standardised, so that they have equal weight and are
    compared by ratio rather than by absolute difference.
    """
    courses = scratch.materialize(_build_course_features(results), "courses")
    log_features = [log(feature) for feature in FEATURE_COLUMNS]
    moments = array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    means, stddevs = courses.agg(*moments).first()
    if not any(stddev and stddev > CONSTANT_FEATURE_TOLERANCE for stddev in stddevs):
        return courses.withColumn("segment", lit(0))

    scaled_features = {
        f"standard_{feature}": (
            (log_feature - mean) / stddev
            if stddev > CONSTANT_FEATURE_TOLERANCE
            else lit(0.0)
        )
        for feature, log_feature, mean, stddev in zip(
            FEATURE_COLUMNS, log_features, means, stddevs
        )
    }
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features_df = assembler.transform(courses.withColumns(scaled_features))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    return (
        k_means.fit(features_df)
        .transform(features_df)
        .select(*courses.columns, "segment")
    )


def _build_course_features(results: DataFrame) -> DataFrame:
    named_results = filter_valid_distance_results(results).filter(
        col("event_name").isNotNull()
    )
    return named_results.groupBy("event_name", "event_distance_km").agg(
        avg(SPEED_COLUMN).alias("avg_speed"),
        (count("*") / count_distinct("event_id")).alias("avg_field"),
    )

"""Regression models that explain and predict athlete speed in distance races."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    replace,
    struct,
    when,
)

from ultralake.functions.figures import row_count
from ultralake.models.regression import fit_least_squares
from ultralake.operators.relational import build_lookup
from ultralake.schemas import DISTANCE, RACE_LENGTH_COLUMN, SPEED_COLUMN
from ultralake.sources import scratch

YOUNGEST, OLDEST = 16, 90
# Shrink race and class effects towards zero, as if this many zero-residual results were added.
PRIOR_WEIGHT = 5.0
# Predictions are clamped between e^-20 and e^20 km/h, so that they are finite for any input.
LOG_SPEED_LIMIT = 20.0


def fit_speed_coefficients(results: DataFrame) -> DataFrame:
    """Fit log speed on distance, age and gender by least squares; coefficients are null if not unique."""
    known_gender = col("athlete_gender").isin("M", "F")
    training_df = filter_valid_distance_results(results).filter(
        known_gender & _athlete_age().isNotNull()
    )
    fit = fit_least_squares(
        training_df, _feature_columns(_athlete_age()), log(SPEED_COLUMN)
    )

    def build_row(term: str, coefficient: float) -> Column:
        return struct(
            lit(term).alias("term"),
            lit(coefficient if fit.unique else None)
            .cast("double")
            .alias("coefficient"),
            lit(fit.rows).cast("long").alias("training_rows"),
        )

    rows = array(*[build_row(*item) for item in fit.coefficients.items()])
    return results.sparkSession.tvf.inline(rows)


def predict_speeds(results: DataFrame, from_year: int) -> DataFrame:
    """Return actual and predicted speeds from `from_year` onwards, training on earlier years.

    Log speed is a linear function of distance, age and gender, plus a race effect and an effect
    for the class within the race. Unseen races and classes have an effect of zero.
    """
    valid_df = filter_valid_distance_results(results).withColumn(
        "race", _normalised_race_name()
    )
    training_df = valid_df.filter(col("year_of_event") < from_year)
    terms = {
        **_feature_columns(coalesce(_athlete_age(), lit(40))),
        "age_unknown": _athlete_age().isNull().cast("int"),
    }
    fit = fit_least_squares(training_df, terms, log(SPEED_COLUMN))

    residual_sum = F.sum(log(SPEED_COLUMN) - fit.predict(terms)).alias("deviation")
    classes = training_df.groupBy("race", RACE_LENGTH_COLUMN).agg(
        row_count("rows"), residual_sum
    )
    classes = scratch.materialize(classes, "class-deviations")
    num_rows = col("rows")
    race_effect = col("race_level")
    race_mean = F.sum("deviation") / (F.sum(num_rows) + PRIOR_WEIGHT)
    races = build_lookup(classes, ["race"], race_mean.alias("race_level"))
    class_mean = (col("deviation") - num_rows * race_effect) / (num_rows + PRIOR_WEIGHT)
    classes = classes.join(races, "race").select(
        "race", RACE_LENGTH_COLUMN, class_mean.alias("class_level")
    )

    effects = [coalesce(effect, lit(0.0)) for effect in ("race_level", "class_level")]
    log_speed = sum(effects, fit.predict(terms))
    clamped = greatest(lit(-LOG_SPEED_LIMIT), least(log_speed, lit(LOG_SPEED_LIMIT)))
    predicted = exp(clamped) if fit.rows else lit(None).cast("double")
    return (
        valid_df.filter(col("year_of_event") >= from_year)
        .join(races, "race", "left")
        .join(classes, ["race", RACE_LENGTH_COLUMN], "left")
        .select(
            "result_id",
            col(SPEED_COLUMN).alias("actual_speed"),
            predicted.alias("predicted_speed"),
        )
    )


def filter_valid_distance_results(results: DataFrame) -> DataFrame:
    """Return distance race results that have a positive speed and distance."""
    has_positive_measures = (col(SPEED_COLUMN) > 0) & (col("event_distance_km") > 0)
    return results.filter((col("event_type") == DISTANCE) & has_positive_measures)


def _athlete_age() -> Column:
    """Return the athlete's age in the year of the race, or null if unknown or out of range."""
    age = col("year_of_event").cast("long") - col("athlete_year_of_birth")
    return when(age.between(YOUNGEST, OLDEST), age)


def _normalised_race_name() -> Column:
    """Lowercase the race name and remove spaces, so that spelling variants share a join key."""
    return replace(lower("event_name"), lit(" "))


def _feature_columns(age: Column) -> dict[str, Column]:
    decades = age / 10
    return {
        "log_km": log("event_distance_km"),
        "age": decades,
        "age_squared": decades * decades,
        "female": col("athlete_gender").eqNullSafe("F").cast("int"),
    }

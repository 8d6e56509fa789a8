"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    isnull,
    lit,
    try_divide,
)

from ultralake.schemas import SPEED_COLUMN


def row_count(alias: str = "total_results") -> Column:
    """Count the rows in each group, including duplicates."""
    return count("*").alias(alias)


def distinct_count(column: str, alias: str) -> Column:
    """Return the exact count of distinct non-null values in each group."""
    return count_distinct(column).alias(alias)


def distinct_count_with_null(column: str, alias: str) -> Column:
    """Return the exact count of distinct values in each group, counting null as a value."""
    return count_distinct(isnull(column), coalesce(column, lit(""))).alias(alias)


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def mean_speed(scale: int) -> Column:
    """Return the mean of non-null speeds as `avg_speed`, rounded to `scale` decimal places."""
    # Round to 10 places first so floating-point summation order does not affect how ties round.
    return F.round(F.round(avg(SPEED_COLUMN), 10), scale).alias("avg_speed")


def percentage(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio as a percentage, rounded half up, or null if `denominator` is 0."""
    return F.round(try_divide(numerator * 100.0, denominator), scale)

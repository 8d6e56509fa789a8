"""Data profiling: null counts, summary statistics, value distributions and malformed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    stddev,
    struct,
    upper,
    when,
)
from pyspark.sql.types import NumericType, StructField

from ultralake.functions import dates, measures
from ultralake.functions.attributes import UNKNOWN_COUNTRY
from ultralake.functions.figures import distinct_count_with_null, row_count
from ultralake.functions.text import matches, strip
from ultralake.operators.relational import (
    unpivot_metrics,
    top_k,
    aggregate_to_rows,
    union_labelled,
    filter_without_pushdown,
)
from ultralake.schemas import RACE_LENGTH_COLUMN, SPEED_COLUMN


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, total row count and null count."""

    def build_null_stats(field: StructField) -> Column:
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            row_count("total_rows"),
            count_if(df[field.name].isNull()).alias("null_rows"),
        )

    return aggregate_to_rows(df, map(build_null_stats, df.schema))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute summary statistics in a single pass, returning one row per column.

    Numeric columns report the mean, sample standard deviation, min and max of their finite values.
    Other columns report their min and max as strings.
    """

    def build_column_stats(name: str) -> Column:
        value = df[name]
        numeric_stats = dict.fromkeys(
            ["mean", "stddev", "min_number", "max_number"], lit(None)
        )
        text_stats = dict.fromkeys(["min_text", "max_text"], lit(None))
        if isinstance(df.schema[name].dataType, NumericType):
            number = value.cast("double")
            finite = when(F.abs(number) < float("inf"), number)
            numeric_stats = dict(
                zip(numeric_stats, [f(finite) for f in (avg, stddev, F.min, F.max)])
            )
        else:
            text_stats = dict(zip(text_stats, [F.min(value), F.max(value)]))
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("non_null"),
            *[stat.cast("double").alias(key) for key, stat in numeric_stats.items()],
            *[stat.cast("string").alias(key) for key, stat in text_stats.items()],
        )

    return aggregate_to_rows(df, map(build_column_stats, columns or df.columns))


def value_counts(
    df: DataFrame, column: str, k: int | None = None, nulls: bool = True
) -> DataFrame:
    """Return the row count (`total`) per value (`item`), optionally for only the top `k` values."""
    filtered = df if nulls else df.filter(df[column].isNotNull())
    counts = filtered.groupBy(df[column].alias("item")).agg(row_count("total"))
    return counts if k is None else top_k(counts, "total", k, ["item"])


def profile_raw_table(raw: DataFrame, max_labels: int) -> DataFrame:
    """Profile the raw table's size and its label, gender, category and country distributions.

    Each section scans only the columns that it counts.
    """
    table_metrics = raw.agg(
        row_count("rows"),
        distinct_count_with_null("event_name", "event_names"),
        count_if(col("athlete_country") == UNKNOWN_COUNTRY).alias("unknown_country"),
        count_if(measures.is_stage_race(col(RACE_LENGTH_COLUMN))).alias("stage_races"),
    )
    sections = {
        "table": unpivot_metrics(table_metrics, "item", "total"),
        "label": value_counts(raw, RACE_LENGTH_COLUMN, k=max_labels),
        "gender": value_counts(raw, "athlete_gender"),
        "category": value_counts(raw, "athlete_age_category", nulls=False),
        "country": value_counts(raw, "athlete_country", nulls=False),
    }
    return union_labelled("section", sections)


def find_country_variants(raw: DataFrame) -> DataFrame:
    """Find country codes with multiple spellings and return the row count of each variant."""
    country = col("athlete_country")
    variant_counts = raw.filter(country.isNotNull()).groupBy(country).agg(row_count())
    return (
        variant_counts.withColumn("country_normalized", upper(strip(country)))
        .withColumn(
            "spellings", count("*").over(Window.partitionBy("country_normalized"))
        )
        .filter(col("spellings") > 1)
        .select(country, "country_normalized", "total_results")
    )


def find_malformed_speeds(raw: DataFrame) -> DataFrame:
    """Return distinct speeds that are not plain numbers, with their performance and race length."""
    malformed = raw.filter(~matches(col(SPEED_COLUMN), measures.NUMBER_PATTERN))
    return malformed.select(
        SPEED_COLUMN, "athlete_performance", RACE_LENGTH_COLUMN
    ).distinct()


def find_irregular_dates(raw: DataFrame) -> DataFrame:
    """Return unparseable date strings with start dates from the default and loose range patterns."""
    date_text = col("event_dates")
    date_counts = raw.groupBy(date_text).agg(row_count())
    loose_start_text = dates.strip_range_end(date_text, dates.LOOSE_RANGE_END_PATTERN)
    return filter_without_pushdown(
        date_counts, dates.parse_date(date_text).isNull()
    ).withColumns(
        {
            "start_date": dates.parse_date(dates.strip_range_end(date_text)),
            "loose_start_date": dates.parse_date(loose_start_text),
        }
    )


def list_age_categories(raw: DataFrame) -> DataFrame:
    """Return the distinct women's and men's age categories with their lower-case first letter."""
    first_letter = col("athlete_age_category").substr(1, 1)
    filtered = raw.filter(first_letter.isin("W", "w", "M", "m"))
    categories = filtered.select("athlete_age_category").distinct()
    return categories.withColumn("prefix", lower(first_letter))

"""Cleaning and validation expressions for race names and athlete profile attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, overlay, regexp_extract, replace, trim, when

from ultralake.functions.text import is_true

# The source's sentinel for an unknown country, and the host country suffix in race names.
UNKNOWN_COUNTRY = "XXX"
HOST_SUFFIX_PATTERN = r"\(([^)]+)\)\s*\z"


def remove_quotes(name: Column) -> Column:
    """Remove all double quotes from the name."""
    return replace(name, lit('"'))


def extract_host_country(name: Column) -> Column:
    """Extract the text in a race name's trailing parentheses, or an empty string if absent."""
    return trim(regexp_extract(name, HOST_SUFFIX_PATTERN, 1))


def clean_birth_year(value: Column, min_year: int, max_year: int) -> Column:
    """Truncate the value to an integer year, returning null outside the inclusive bounds."""
    return when((value >= min_year) & (value < max_year + 1), value.try_cast("int"))


def normalize_category(category: Column) -> Column:
    """Replace the age category prefix `W` with `F` to match the gender code."""
    female_category = overlay(category, lit("F"), 1)
    return when(category.startswith("W"), female_category).otherwise(category)


def is_unknown_country(country: Column) -> Column:
    """Check whether the country is null or marked as unknown."""
    return country.isNull() | (country == UNKNOWN_COUNTRY)


def is_gender_conflict(gender: Column, category: Column) -> Column:
    """Check whether gender `M` has an `F` age category or vice versa. Never returns null."""
    opposite_gender = when(gender == "M", "F").when(gender == "F", "M")
    return is_true(category.startswith(opposite_gender))

"""Full-string matching, Unicode-aware text normalization and snake_case column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    transform,
    upper,
    when,
)

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Null input returns null."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return coalesce(condition, lit(False))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z", "")


def casefold(text: Column) -> Column:
    """Apply Unicode case folding, which unlike `lower` also maps ß to ss and ς to σ."""

    def fold_char(char: Column) -> Column:
        # An uppercase round trip folds every letter except the dotless i and the Cherokee script.
        # The `concat` calls stop Spark from optimizing away the nested case conversions.
        round_trip = lower(concat(upper(concat(lower(char)))))
        return (
            when(char == "ı", char)
            .when(char.rlike(r"\p{IsCherokee}"), upper(char))
            .otherwise(round_trip)
        )

    folded = array_join(transform(split(text, ""), fold_char), "")
    return when(length(text) == octet_length(text), lower(text)).otherwise(folded)


def snake_case(header: Column) -> Column:
    """Normalize a column of header strings using the same rules as `column_name`."""
    return regexp_replace(casefold(strip(header)), rf"/|{WHITESPACE_PATTERN}+", "_")


def column_name(header: str) -> str:
    """Trim and case-fold a header, replacing each slash and each run of whitespace with `_`."""
    return re.sub(r"/|\s+", "_", header.strip().casefold())


def sql_escaped(text: str) -> str:
    """Escape text for a single-quoted Spark SQL literal, also preventing `${...}` substitution."""
    return re.sub(r"[\\'{]", r"\\\g<0>", text)

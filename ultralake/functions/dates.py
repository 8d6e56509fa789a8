"""Parse start dates from free-text race dates and date ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_replace,
    unix_micros,
    when,
)

from ultralake.functions.text import matches

# Race date formats in the source data.
DATE_PATTERN = r"\d\d\.\d\d\.\d{4}"
CROSS_MONTH_PATTERN = rf"\d\d\.\d\d\.-{DATE_PATTERN}"
FULL_RANGE_PATTERN = rf"{DATE_PATTERN}-{DATE_PATTERN}"
RANGE_END_PATTERN = r"\.?-\d+"
LOOSE_RANGE_END_PATTERN = r"\.?-[^.]*"

MICROS_PER_DAY = 86_400_000_000


def parse_date(text: Column) -> Column:
    """Parse a strict `dd.MM.yyyy` date, returning null for invalid input, including year 0."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        matches(text, DATE_PATTERN) & ~text.endswith("0000"), iso_date.try_cast("date")
    )


def strip_range_end(text: Column, end_pattern: str = RANGE_END_PATTERN) -> Column:
    """Remove the end day from a date range: `09.-10.06.2013` becomes `09.06.2013`.

    Ranges that cross a month boundary do not yield a valid date; see `extract_long_range_start`.
    """
    return when(text.contains("-"), regexp_replace(text, end_pattern, "")).otherwise(
        text
    )


def is_cross_month(text: Column) -> Column:
    """Whether the text has the shape of `31.08.-01.09.2019`, real days or not."""
    return matches(text, CROSS_MONTH_PATTERN)


def is_long_range(text: Column) -> Column:
    """Check whether the text is a date range whose start includes a month and optionally a year."""
    return matches(text, f"{CROSS_MONTH_PATTERN}|{FULL_RANGE_PATTERN}")


def extract_long_range_start(text: Column) -> Column:
    """Extract the start date of a long range as a `dd.MM.yyyy` string, or null for other input.

    A missing start year defaults to the end year, or to the previous year if the start would
    otherwise fall after the end.
    """
    start_mmdd = concat(text.substr(4, 2), text.substr(1, 2))
    end_mmdd = concat(text.substr(11, 2), text.substr(8, 2))
    start_year = text.substr(14, 4).try_cast("int") - (start_mmdd > end_mmdd).cast(
        "int"
    )
    start_date = concat(text.substr(1, 6), lpad(start_year.cast("string"), 4, "0"))
    return when(is_cross_month(text), start_date).when(
        matches(text, FULL_RANGE_PATTERN), text.substr(1, 10)
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(instant)
    days = (micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return date_from_unix_date(days.cast("int"))

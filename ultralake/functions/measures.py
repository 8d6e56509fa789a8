"""Parse numbers from race labels (`50km`, `24h`) and performances (`4:52:39 h`, `171.2 km`).

Parsing requires a case-sensitive match of the full, untrimmed string. Other input returns null
instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, substring_index, try_divide, when

from ultralake.functions.text import matches
from ultralake.schemas import DISTANCE, TIME

# Formats used in published results, and the mile-to-km conversion factor.
NUMBER_PATTERN = r"\d+\.?\d*"
ELAPSED_PATTERN = r"\d+:\d\d:\d\d\s*h"
KILOMETRES_PATTERN = rf"{NUMBER_PATTERN}\s*km"
MILES_PATTERN = rf"{NUMBER_PATTERN}mi"
HOURS_PATTERN = r"\d+h"
DISTANCE_PATTERN = rf"{NUMBER_PATTERN}\s*(km|mi)"
MULTIDAY_PREFIX_PATTERN = r"\A\d+d\s"
DAYS_SUFFIX_PATTERN = r"\d[dD]\z"
KM_PER_MILE = 1.60934


def _parse_amount(text: Column, pattern: str, unit: str) -> Column:
    # Check the suffix first to skip the regex for most rows.
    is_match = text.endswith(unit) & matches(text, pattern)
    return when(is_match, substring_index(text, unit, 1).try_cast("double"))


def parse_elapsed_seconds(performance: Column) -> Column:
    """Convert a finishing time to seconds. Minutes and seconds above 59 are accepted as is."""
    hours = substring_index(performance, ":", 1).try_cast("double")
    mm_ss = substring_index(performance, ":", -2)
    minutes = mm_ss.substr(1, 2).try_cast("int")
    seconds = mm_ss.substr(4, 2).try_cast("int")
    return when(
        matches(performance, ELAPSED_PATTERN), hours * 3600 + minutes * 60 + seconds
    )


def parse_kilometres(text: Column) -> Column:
    """Parse the distance from a label or performance given in km."""
    return _parse_amount(text, KILOMETRES_PATTERN, "km")


def parse_race_hours(label: Column) -> Column:
    """Parse the duration of a time race in whole hours."""
    return _parse_amount(label, HOURS_PATTERN, "h")


def parse_race_km(label: Column) -> Column:
    """Parse a distance race's length in km, unrounded. `50 mi` (with a space) returns null."""
    return coalesce(
        parse_kilometres(label), _parse_amount(label, MILES_PATTERN, "mi") * KM_PER_MILE
    )


def parse_race_type(label: Column) -> Column:
    """Return `distance` or `time`, or null for day races, stage races and unparseable labels."""
    return when(matches(label, DISTANCE_PATTERN), DISTANCE).when(
        matches(label, HOURS_PATTERN), TIME
    )


def parse_race_unit(label: Column) -> Column:
    """Return `km`, `mi` or `h` for a label with a parseable amount, otherwise `other`."""
    return (
        when(matches(label, KILOMETRES_PATTERN), "km")
        .when(matches(label, MILES_PATTERN), "mi")
        .when(matches(label, HOURS_PATTERN), "h")
        .otherwise("other")
    )


def average_speed(label: Column, performance: Column) -> Column:
    """Compute km/h to three decimal places, or null if label and performance are incompatible."""
    time_race_speed = try_divide(parse_kilometres(performance), parse_race_hours(label))
    distance_race_speed = try_divide(
        parse_race_km(label), parse_elapsed_seconds(performance) / 3600
    )
    return F.round(coalesce(time_race_speed, distance_race_speed), 3)


def is_multiday(performance: Column) -> Column:
    """Check whether a finishing time starts with a day count, e.g. `2d 05:41:09 h`."""
    return performance.rlike(MULTIDAY_PREFIX_PATTERN)


def is_day_race(label: Column) -> Column:
    """Check whether the race duration is given in days, e.g. `6d`."""
    return label.rlike(DAYS_SUFFIX_PATTERN)


def is_stage_race(label: Column) -> Column:
    """Whether the race is run in stages, as `210km/5stages` is."""
    return label.contains("/")

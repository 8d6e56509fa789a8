"""Parse, validate and deduplicate raw results, and assign their ids.

All steps before deduplication are row-level, need no shuffle and support both batch and streaming.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, trim, upper, when

from ultralake import schemas
from ultralake.functions import attributes, dates, measures
from ultralake.functions.keys import (
    NATURAL_KEY_COLUMNS,
    derived_id,
    result_hash,
    result_natural_key,
)
from ultralake.operators import sieve
from ultralake.functions.text import column_name
from ultralake.operators.relational import filter_without_pushdown
from ultralake.schemas import RACE_LENGTH_COLUMN, SPEED_COLUMN
from ultralake.session import small_shuffles, small_splits
from ultralake.sources import scratch


@dataclass(frozen=True)
class CleaningRules:
    """Normalisation and validation settings for cleaning.

    Attributes:
        speeds: Inclusive bounds of a valid speed in km/h.
        birth_years: Inclusive bounds of a valid birth year; others become null.
        standardise_text: Trim names, upper-case countries and map `W` categories to `F`.
        check_profile: Reject unknown countries and categories that contradict the gender.
        complete_only: Require every source column except the club, instead of a parseable date.
        recover_date_ranges: Also parse date ranges that cross a month or year boundary.
        keep_copies: Skip deduplication of results.
    """

    speeds: tuple[float, float] = (0.5, 20.0)
    birth_years: tuple[int, int] = (1900, 2010)
    standardise_text: bool = True
    check_profile: bool = True
    complete_only: bool = False
    recover_date_ranges: bool = False
    keep_copies: bool = False


_LEGACY_RULE_OPTIONS = dict(
    speeds=(0.5, 25.0), standardise_text=False, check_profile=False, keep_copies=True
)
CURRENT_RULES = CleaningRules()
LENIENT_RULES = CleaningRules(**_LEGACY_RULE_OPTIONS)
COMPLETE_ONLY_RULES = CleaningRules(**_LEGACY_RULE_OPTIONS, complete_only=True)
DATE_RECOVERY_RULES = CleaningRules(recover_date_ranges=True)

# The source columns that `parse_raw_results` reads.
PARSED_COLUMNS = (
    "event_dates",
    "event_name",
    RACE_LENGTH_COLUMN,
    "athlete_performance",
    *schemas.PROFILE_COLUMNS,
)


def clean_results(
    raw_df: DataFrame,
    rules: CleaningRules = CURRENT_RULES,
    columns: Sequence[str] = tuple(schemas.CLEANED.names),
) -> DataFrame:
    """Build the cleaned table from `raw_df`, which may still use the source headers as column names.

    Pass `columns` to select fewer columns, since Spark cannot prune them through the whole-row
    deduplication, or to pass through extra columns from `raw_df`.

    Only duplicate candidates are sorted and shuffled. Unless the rules keep duplicates, candidates
    are detected eagerly, so `raw_df` must be a batch DataFrame that gives the same rows on every read.
    """
    raw_df = snake_case_columns(raw_df)
    if rules.keep_copies:
        return with_ids(filter_valid_rows(raw_df, rules)).select(*columns)
    required_columns = {*columns, *NATURAL_KEY_COLUMNS} - set(schemas.ID_COLUMNS)
    ordered_columns = dict.fromkeys([*schemas.CLEANED.names, *columns])
    # The validity flag comes first, so that deduplication prefers valid rows to invalid ones.
    projection = is_valid(rules).alias("_is_valid"), *[
        name for name in ordered_columns if name in required_columns
    ]
    candidates_df, unique_df = (
        df.select(*projection)
        for df in split_duplicate_candidates(parse_raw_results(raw_df, rules))
    )
    results = filter_without_pushdown(
        deduplicate_results(candidates_df).union(unique_df), col("_is_valid")
    )
    return with_ids(results).select(*columns)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """The rows with headers such as `Event distance/length` turned into plain column names."""
    names = [column_name(header) for header in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Some of these headers give the same column name: {df.columns}"
        )
    return df.toDF(*names)


def filter_valid_rows(
    raw_df: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Return parsed rows that pass validation, without adding ids. Duplicates and extra columns are kept."""
    return filter_without_pushdown(parse_raw_results(raw_df, rules), is_valid(rules))


def get_rejected_results(
    raw_df: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Return the unmodified raw rows that fail validation, with the first `reason` that applies."""
    parsed_df = parse_raw_results(raw_df.withColumn("delivered", struct("*")), rules)
    rejected_df = filter_without_pushdown(parsed_df, ~is_valid(rules))
    return rejected_df.select("delivered.*", rejection_reason(rules).alias("reason"))


def parse_raw_results(
    raw_df: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Parse and normalise the free-text columns without dropping any rows."""
    parsed_df = with_start_date(with_speed(raw_df), rules.recover_date_ranges)
    return with_normalised_attributes(parsed_df, rules)


def with_speed(df: DataFrame) -> DataFrame:
    """Add the race distance in km and the race type, and replace the reported speed with a recomputed one."""
    return df.withColumns(_speed_columns())


# Cache the large expressions so that streaming queries do not rebuild them for every micro-batch.
@cache
def _speed_columns() -> dict[str, Column]:
    race_length = col(RACE_LENGTH_COLUMN)
    performance = col("athlete_performance")
    return {
        "event_distance_km": measures.parse_race_km(race_length),
        "event_type": measures.parse_race_type(race_length),
        SPEED_COLUMN: measures.average_speed(race_length, performance),
    }


def with_measures(df: DataFrame) -> DataFrame:
    """Add the inputs to the speed calculation: elapsed seconds, km covered and race duration in hours."""
    performance = col("athlete_performance")
    return df.withColumns(
        {
            "performance_seconds": measures.parse_elapsed_seconds(performance),
            "performance_km": measures.parse_kilometres(performance),
            "event_hours": measures.parse_race_hours(col(RACE_LENGTH_COLUMN)),
        }
    )


def with_start_date(df: DataFrame, recover_date_ranges: bool = False) -> DataFrame:
    """Add `event_date`, the first day of the race, or null if it cannot be parsed."""
    as_text, as_date = _start_date_steps(recover_date_ranges)
    return df.withColumn("event_date", as_text).withColumn("event_date", as_date)


@cache
def _start_date_steps(recover_date_ranges: bool) -> tuple[Column, Column]:
    event_dates = col("event_dates")
    start_date_text = dates.strip_range_end(event_dates)
    if recover_date_ranges:
        start_date_text = coalesce(
            dates.extract_long_range_start(event_dates), start_date_text
        )
    return start_date_text, dates.parse_date(col("event_date"))


def with_normalised_attributes(
    df: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Normalise the race name and athlete profile, and add the host country."""
    return df.withColumns(_normalised_columns(rules))


@cache
def _normalised_columns(rules: CleaningRules) -> dict[str, Column]:
    event_name = attributes.remove_quotes(col("event_name"))
    birth_year = col("athlete_year_of_birth")
    normalised = {
        "event_name": event_name,
        "event_country": attributes.extract_host_country(event_name),
        "athlete_year_of_birth": attributes.clean_birth_year(
            birth_year, *rules.birth_years
        ),
    }
    if rules.standardise_text:
        normalised["event_name"] = trim(event_name)
        normalised["athlete_country"] = upper("athlete_country")
        normalised["athlete_age_category"] = attributes.normalize_category(
            col("athlete_age_category")
        )
    return normalised


def with_ids(df: DataFrame) -> DataFrame:
    """Add the event, athlete profile and result ids."""
    keyed_df = df.withColumns(
        {name: derived_id(name) for name in ("event_id", "athlete_id")}
    )
    return keyed_df.withColumn("result_id", derived_id("result_id"))


def rejection_conditions(rules: CleaningRules = CURRENT_RULES) -> dict[str, Column]:
    """Return the rejection conditions for parsed rows, keyed by name. They never evaluate to null."""
    speed = col(SPEED_COLUMN)
    conditions = {
        "no_speed": speed.isNull(),
        "implausible_speed": speed.isNotNull() & ~speed.between(*rules.speeds),
    }
    if rules.check_profile:
        gender = col("athlete_gender")
        category = col("athlete_age_category")
        conditions["unknown_country"] = attributes.is_unknown_country(
            col("athlete_country")
        )
        conditions["gender_conflict"] = attributes.is_gender_conflict(gender, category)
    if rules.complete_only:
        required_columns = [
            name for name in schemas.SOURCE.names if name != "athlete_club"
        ]
        conditions["incomplete"] = reduce(or_, map(isnull, required_columns))
    else:
        conditions["bad_date"] = isnull("event_date")
    return conditions


def missing_speed_conditions() -> dict[str, Column]:
    """Return conditions for known causes of a missing speed, each with its own rejection reason."""
    performance = col("athlete_performance")
    return {
        "missing_performance": performance.isNull(),
        "multiday_performance": measures.is_multiday(performance),
        "day_event": measures.is_day_race(col(RACE_LENGTH_COLUMN)),
    }


@cache
def is_valid(rules: CleaningRules = CURRENT_RULES) -> Column:
    """Return whether a parsed row passes all validation rules."""
    return ~reduce(or_, rejection_conditions(rules).values())


def rejection_reason(rules: CleaningRules = CURRENT_RULES) -> Column:
    """Return the name of the first rule that a parsed row fails, or null for a valid row."""
    conditions = {**missing_speed_conditions(), **rejection_conditions(rules)}
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into duplicate candidates and rows known to be unique.

    The input is scanned once, eagerly, to count result hashes. Neither output needs a shuffle.
    """
    with small_splits(df.sparkSession), small_shuffles(df):
        duplicate_filter = scratch.materialize(
            sieve.build_duplicate_filter(df, result_hash()), "repeated-results"
        )
    return sieve.split(df, result_hash(), duplicate_filter)


def deduplicate_results(df: DataFrame) -> DataFrame:
    """Keep one whole row per natural key: event, profile and performance text.

    The row that sorts last is kept, which favours non-null values and is deterministic. Partial
    aggregation also deduplicates before the shuffle, so each task emits a result only once,
    however skewed the key.
    """
    natural_key = result_natural_key()
    payload = struct(*[name for name in df.columns if name not in natural_key])
    deduplicated_df = df.groupBy(*natural_key.values()).agg(
        F.max(payload).alias("copy")
    )
    return deduplicated_df.select(*natural_key, "copy.*").select(*df.columns)

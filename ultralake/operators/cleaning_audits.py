"""Audits that account for every row that cleaning rejects, deduplicates or changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when

from ultralake import schemas
from ultralake.functions import dates, measures
from ultralake.functions.attributes import UNKNOWN_COUNTRY
from ultralake.functions.figures import distinct_count, percentage, row_count
from ultralake.functions.keys import result_natural_key
from ultralake.functions.text import matches
from ultralake.operators import cleaning
from ultralake.operators.cleaning import (
    COMPLETE_ONLY_RULES,
    CURRENT_RULES,
    LENIENT_RULES,
    DATE_RECOVERY_RULES,
    CleaningRules,
)
from ultralake.operators.relational import (
    top_k,
    aggregate_to_rows,
    union_labelled,
    filter_without_pushdown,
)
from ultralake.schemas import ID_COLUMNS, RACE_LENGTH_COLUMN, SPEED_COLUMN
from ultralake.sources import scratch

# Reported speeds have two or three decimals, so speeds within this tolerance are treated as equal.
SPEED_TOLERANCE = 0.0105


def summarise_row_loss(
    raw_df: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Return one row of input and output counts, with the difference split into rejects and duplicates."""
    counts = cleaning.parse_raw_results(raw_df, rules).agg(
        row_count("bronze_rows"),
        _valid_result_count(rules).alias("silver_rows"),
        count_if(cleaning.is_valid(rules)).alias("valid_rows"),
    )
    bronze_count, silver_count, valid_count = map(col, counts.columns)
    return counts.select(
        bronze_count,
        silver_count,
        (bronze_count - silver_count).alias("dropped_rows"),
        (bronze_count - valid_count).alias("rejected_rows"),
        (valid_count - silver_count).alias("duplicate_rows"),
        percentage(bronze_count - silver_count, bronze_count, 1).alias(
            "dropped_percent"
        ),
    )


def _valid_result_count(rules: CleaningRules) -> Column:
    return count_distinct(
        when(cleaning.is_valid(rules), struct(*result_natural_key().values()))
    )


def measure_rule_impact(
    raw_df: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule."""
    conditions = cleaning.rejection_conditions(rules)
    failure_count = sum(condition.cast("int") for condition in conditions.values())

    def build_metrics(rule: str, condition: Column) -> Column:
        return struct(
            lit(rule).alias("rule"),
            count_if(condition).alias("failing_rows"),
            count_if(condition & (failure_count == 1)).alias("sole_cause_rows"),
        )

    parsed_df = cleaning.parse_raw_results(raw_df, rules)
    return aggregate_to_rows(
        parsed_df,
        [build_metrics(rule, condition) for rule, condition in conditions.items()],
    )


def compare_rule_sets(raw_df: DataFrame) -> DataFrame:
    """Count the rows that pass the lenient, complete-only and current rules, per declared year.

    The legacy rules are unaffected by the current normalisation, so the input is parsed only once.
    """
    return (
        cleaning.parse_raw_results(raw_df)
        .groupBy("year_of_event")
        .agg(
            row_count("raw_rows"),
            count_if(cleaning.is_valid(LENIENT_RULES)).alias("lenient_rows"),
            count_if(cleaning.is_valid(COMPLETE_ONLY_RULES)).alias("complete_rows"),
            count_if(cleaning.is_valid(CURRENT_RULES)).alias("valid_rows"),
            _valid_result_count(CURRENT_RULES).alias("distinct_results"),
        )
    )


def find_merged_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return results with more than one valid row. Multiple clubs may indicate different athletes.

    A prefilter on 8-byte hash counts first excludes the vast majority, which occur only once.
    """
    candidates_df, _ = cleaning.split_duplicate_candidates(
        cleaning.parse_raw_results(raw_df)
    )
    candidates_df = filter_without_pushdown(candidates_df, cleaning.is_valid())
    count_aliases = {
        "delivery_id": "deliveries",
        "athlete_club": "clubs",
        RACE_LENGTH_COLUMN: "labels",
    }
    return (
        cleaning.with_ids(candidates_df)
        .groupBy(*ID_COLUMNS)
        .agg(
            row_count("copies"),
            *[distinct_count(*item) for item in count_aliases.items()]
        )
        .filter(col("copies") > 1)
    )


def find_recoverable_results(raw_df: DataFrame) -> DataFrame:
    """Return distinct results rejected only because their dates cross a month or year boundary."""
    long_range_df = raw_df.filter(dates.is_long_range(col("event_dates")))
    columns = (
        *ID_COLUMNS,
        "event_name",
        "event_date",
        "event_type",
        "athlete_performance",
    )
    return cleaning.clean_results(long_range_df, DATE_RECOVERY_RULES, columns)


def summarise_cross_month_loss(raw_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return one row counting cross-month rows in each layer, and raw ones with no other obvious defect."""
    is_cross_month = dates.is_cross_month(col("event_dates"))
    race_length = col(RACE_LENGTH_COLUMN)
    # A null in any of the three columns makes the condition null, and such a row is not counted.
    otherwise_valid = ~(
        measures.is_stage_race(race_length)
        | measures.is_day_race(race_length)
        | measures.is_multiday(col("athlete_performance"))
        | (col("athlete_country") == UNKNOWN_COUNTRY)
    )
    layers = {
        "raw": raw_df.filter(is_cross_month).select(otherwise_valid.alias("sound")),
        "stored": stored_df.filter(is_cross_month).select(lit(False).alias("sound")),
    }
    return union_labelled("layer", layers).agg(
        count_if(col("layer") == "raw").alias("bronze_rows"),
        count_if(col("layer") == "stored").alias("stored_rows"),
        count_if("sound").alias("net_rows"),
    )


def count_cross_month_rows(raw_df: DataFrame, max_labels: int) -> DataFrame:
    """Count cross-month rows by year, by start month and by the most frequent race length labels."""
    event_dates = col("event_dates")
    cross_month_df = raw_df.filter(dates.is_cross_month(event_dates)).select(
        event_dates.substr(-4, 4).alias("year"),
        event_dates.substr(4, 2).alias("start_month"),
        RACE_LENGTH_COLUMN,
    )
    unpivoted_df = cross_month_df.withColumnRenamed(
        RACE_LENGTH_COLUMN, "label"
    ).unpivot([], None, "breakdown", "item")
    counts = scratch.checkpoint(
        unpivoted_df.groupBy("breakdown", "item").agg(row_count())
    )
    is_label = col("breakdown") == "label"
    top_labels = top_k(counts.filter(is_label), "total_results", max_labels, ["item"])
    return counts.filter(~is_label).union(top_labels)


def audit_reported_speeds(raw_df: DataFrame) -> DataFrame:
    """Compare reported and recomputed speeds, counting each outcome per race length unit."""
    race_length = col(RACE_LENGTH_COLUMN)
    reported = col(SPEED_COLUMN)
    recomputed = col("recomputed")
    status = (
        when(recomputed.isNull(), "not_computable")
        .when(reported.isNull(), "missing")
        .when(~matches(reported, measures.NUMBER_PATTERN), "malformed")
        .when(
            F.abs(reported.try_cast("double") - recomputed) < SPEED_TOLERANCE, "agrees"
        )
        .otherwise("differs")
    )
    return (
        raw_df.withColumn(
            "recomputed",
            measures.average_speed(race_length, col("athlete_performance")),
        )
        .groupBy(
            measures.parse_race_unit(race_length).alias("unit"), status.alias("verdict")
        )
        .agg(row_count())
    )


def find_changed_ids(
    stored_df: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Return stored result ids that change under `rules`, with row counts. The new id is null if rejected."""
    source_df = stored_df.select(
        col("result_id").alias("old_result_id"), *schemas.SOURCE.names
    )
    new_id = when(cleaning.is_valid(rules), col("result_id")).alias("new_result_id")
    id_pairs = cleaning.with_ids(cleaning.parse_raw_results(source_df, rules)).select(
        "old_result_id", new_id
    )
    changed_df = filter_without_pushdown(
        id_pairs, ~col("new_result_id").eqNullSafe(col("old_result_id"))
    )
    return changed_df.groupBy(*id_pairs.columns).agg(row_count("stored_rows"))

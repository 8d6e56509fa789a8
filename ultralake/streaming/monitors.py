"""Metric tables updated from streams. No watermark is used, as rows may arrive years late."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, year

from ultralake.functions.dates import utc_date
from ultralake.functions.figures import row_count
from ultralake.operators import cleaning, sketches
from ultralake.operators.cleaning import CURRENT_RULES, PARSED_COLUMNS
from ultralake.sources import tables
from ultralake.sources.warehouse import Warehouse
from ultralake.streaming import feeds
from ultralake.streaming.increments import process_available_batches
from ultralake.streaming.silver import append_cleaned

LATE_AFTER_DAYS = 30
_PARTICIPATION_TABLES = (
    tables.COUNTED_RESULTS,
    tables.RACE_PARTICIPATION,
    tables.PARTICIPATION,
)


def update_delivery_quality(
    warehouse: Warehouse, raw: feeds.Feed, late_after_days: int = LATE_AFTER_DAYS
) -> None:
    """Update the daily data quality metrics from a raw table."""
    job = partial(track_delivery_quality, late_after_days=late_after_days)
    feeds.follow(warehouse, [tables.DELIVERY_QUALITY], raw, job)


def update_participation(warehouse: Warehouse, raw: feeds.Feed) -> None:
    """Update the participation metrics from a raw table."""
    feeds.follow(warehouse, _PARTICIPATION_TABLES, raw, track_participation)


def update_sketches(warehouse: Warehouse, results: feeds.Feed) -> None:
    """Update the yearly sketches from a cleaned table."""
    feeds.follow(warehouse, [tables.YEARLY_SKETCHES], results, track_sketches)


def track_sketches(warehouse: Warehouse, results: DataFrame) -> None:
    """Merge sketches of new cleaned rows into the stored yearly sketches."""
    table = tables.YEARLY_SKETCHES

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        warehouse.update(
            table,
            partial(sketches.merge, sketches.build_yearly_sketches(batch_df)),
            increment,
        )

    input_df = results.select("year_of_event", *sketches.SKETCH_METRICS)
    process_available_batches(
        input_df, warehouse.create(table), "results", process_batch
    )


def track_delivery_quality(
    warehouse: Warehouse, raw: DataFrame, late_after_days: int
) -> None:
    """Add new raw rows to the daily total, rejected and late row counts."""
    table = tables.DELIVERY_QUALITY

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        landing_day = utc_date(col("landed_at")).alias("landing_day")
        is_late = datediff("landing_day", "event_date") > late_after_days
        grouped_by_day = (
            cleaning.parse_raw_results(batch_df)
            .select("*", landing_day)
            .groupBy("landing_day")
        )
        counts_df = grouped_by_day.agg(
            row_count("total_rows"),
            count_if(~cleaning.is_valid()).alias("rejected_rows"),
            count_if(is_late).alias("late_rows"),
        )
        warehouse.update(
            table, partial(_merge_counts, counts_df, ["landing_day"]), increment
        )

    warehouse.create(table)
    process_available_batches(
        raw.select("landed_at", *PARSED_COLUMNS),
        warehouse.path(table),
        "raw",
        process_batch,
    )


def track_participation(warehouse: Warehouse, raw: DataFrame) -> None:
    """Add valid, previously unseen results to the metrics per start year and race type.

    Distinct race counts are not additive across increments, so results are counted per race name
    and the metrics are rolled up from those counts.
    """

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        new_results_df = append_cleaned(
            warehouse, tables.COUNTED_RESULTS, CURRENT_RULES, batch_df, increment
        )
        race_keys = ["start_year", "event_type", "event_name"]
        with_year_df = new_results_df.withColumn("start_year", year("event_date"))
        merge_race_counts = partial(
            _merge_counts, with_year_df.groupBy(race_keys).agg(row_count()), race_keys
        )
        race_counts_df = warehouse.update(
            tables.RACE_PARTICIPATION, merge_race_counts, increment
        )
        metrics_df = race_counts_df.groupBy("start_year", "event_type").agg(
            F.sum("total_results").alias("total_results"),
            count("event_name").alias("unique_events"),
        )
        warehouse.update(tables.PARTICIPATION, lambda _: metrics_df, increment)

    for table in _PARTICIPATION_TABLES:
        warehouse.create(table)
    process_available_batches(
        raw.select(*PARSED_COLUMNS),
        warehouse.path(tables.COUNTED_RESULTS),
        "raw",
        process_batch,
    )


def _merge_counts(arrived: DataFrame, keys: list[str], stored: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(arrived).groupBy(keys).agg(*sum_exprs)

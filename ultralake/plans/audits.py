"""Jobs that audit the effect of cleaning on the raw rows."""

from pyspark.sql import DataFrame, SparkSession

from ultralake.operators import cleaning_audits
from ultralake.sources import inputs, tables
from ultralake.sources.inputs import Source
from ultralake.sources.warehouse import Warehouse
from ultralake.streaming import feeds, monitors


def cleaning_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the rows dropped between the raw and cleaned tables."""
    return cleaning_audits.summarise_row_loss(inputs.raw_results(spark, source))


def cleaning_rule_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw rows each rule rejects, and how many disabling only that rule would recover."""
    return cleaning_audits.measure_rule_impact(inputs.raw_results(spark, source))


def rule_set_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare how many raw rows each of the three rule sets retains per year."""
    return cleaning_audits.compare_rule_sets(inputs.raw_results(spark, source))


def merged_result_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report what deduplication merges: redelivered rows or indistinguishable athletes."""
    return cleaning_audits.find_merged_duplicates(inputs.raw_results(spark, source))


def reported_speed_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count reported speeds that are missing, incorrect or cannot be recomputed."""
    return cleaning_audits.audit_reported_speeds(inputs.raw_results(spark, source))


def cross_month_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Count results with cross-month date ranges, which cleaning cannot parse."""
    raw = inputs.raw_results(spark, source)
    stored = inputs.stored_results(spark, source)
    return cleaning_audits.summarise_cross_month_loss(raw, stored)


def cross_month_breakdown(
    spark: SparkSession, source: Source, labels: int = 20
) -> DataFrame:
    """Break down unparseable cross-month date ranges by year, month and race length."""
    return cleaning_audits.count_cross_month_rows(
        inputs.raw_results(spark, source), labels
    )


def stream_delivery_quality(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    increments: int = 3,
    late_after_days: int = monitors.LATE_AFTER_DAYS,
) -> DataFrame:
    """Monitor daily counts of received, rejected and late-arriving rows in the raw stream."""
    warehouse = Warehouse(spark, location)
    raw = feeds.raw_results(warehouse, source, increments)
    monitors.update_delivery_quality(warehouse, raw, late_after_days)
    return warehouse.read(tables.DELIVERY_QUALITY)

"""Readers for job inputs from `<table>.parquet` exports, a warehouse or a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ultralake import schemas
from ultralake.operators.star import Star
from ultralake.sources import landing, tables
from ultralake.sources.landing import LandingFolder
from ultralake.sources.warehouse import Table, Warehouse

Source = str | Warehouse
LandingSource = str | LandingFolder


def export_path(export_dir: str, table_name: str) -> str:
    """Return the path of an exported table, which may be a single file or a directory."""
    if isinstance(export_dir, Warehouse | LandingFolder):
        raise ValueError(
            f"This job needs {table_name}, which a {type(export_dir).__name__} cannot supply"
        )
    return f"{export_dir}/{table_name}.parquet"


def _read_export(
    spark: SparkSession, export_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(export_path(export_dir, table_name))


def _read(
    spark: SparkSession, source: Source, export_name: str, table: Table
) -> DataFrame:
    if isinstance(source, Warehouse):
        return source.read(table)
    return _read_export(spark, source, export_name, table.schema)


def landing_files(spark: SparkSession, source: str) -> DataFrame:
    """Read an export of delivered CSV files, with one row per file containing its full text."""
    return _read_export(spark, source, "landing_files", schemas.LANDING_FILES)


def read_landing_lines(spark: SparkSession, source: LandingSource) -> DataFrame:
    """Read each `line` of the delivered files, with `file_id`, `line_number` and `is_header`."""
    if isinstance(source, LandingFolder):
        return landing.read_numbered_lines(spark, source.path)
    return landing.split_deliveries(landing_files(spark, source))


def prepare_landing_folder(
    spark: SparkSession, source: LandingSource, target_dir: str | None = None
) -> str:
    """Return a directory containing the delivered files.

    An export is unpacked into `target_dir`, or a temporary directory if none is given.
    """
    if isinstance(source, LandingFolder):
        return source.path
    return landing.land_deliveries(landing_files(spark, source), target_dir)


def raw_results(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw records with their delivery ID and arrival time."""
    if isinstance(source, Warehouse):
        return _to_export_schema(source.read(tables.RAW_RESULTS))
    return _read_export(spark, source, "raw_results", schemas.RAW)


def read_raw_stream(warehouse: Warehouse) -> DataFrame:
    """Read a warehouse's `raw_results` as a stream of appended rows."""
    return _to_export_schema(warehouse.stream(tables.RAW_RESULTS))


def _to_export_schema(records: DataFrame) -> DataFrame:
    return records.select("delivery_id", "landed_at", *schemas.HEADERS).toDF(
        *schemas.RAW.names
    )


def stored_results(spark: SparkSession, source: Source) -> DataFrame:
    """Read the cleaned table written by previous runs."""
    return _read(spark, source, "stored_results", tables.RESULTS)


def result_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the stored fact table."""
    return _read(spark, source, "result_facts", tables.FACTS)


def event_dim(spark: SparkSession, source: Source) -> DataFrame:
    """Read the stored event dimension."""
    return _read(spark, source, "event_dim", tables.EVENTS)


def athlete_dim(spark: SparkSession, source: Source) -> DataFrame:
    """Read the stored athlete dimension."""
    return _read(spark, source, "athlete_dim", tables.ATHLETES)


def read_star(spark: SparkSession, source: Source) -> Star:
    """Read the star schema: the fact table and its event and athlete dimensions."""
    return Star(
        result_facts(spark, source),
        event_dim(spark, source),
        athlete_dim(spark, source),
    )

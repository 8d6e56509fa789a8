"""Jobs that validate and ingest delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ultralake import inferred, refresh, schemas
from ultralake.functions import csv
from ultralake.operators import landing_checks
from ultralake.sources import inputs, landing, tables
from ultralake.sources.inputs import LandingSource
from ultralake.sources.warehouse import Warehouse
from ultralake.streaming import bronze, feeds, silver
from ultralake.streaming.increments import assign_increment


def landing_manifest(spark: SparkSession, source: LandingSource) -> DataFrame:
    """List the landed files with their arrival time, size and record count."""
    if isinstance(source, landing.LandingFolder):
        return landing.list_files(spark, source.path)
    deliveries = inputs.landing_files(spark, source)
    return landing.build_manifest(deliveries, landing.land_deliveries(deliveries))


def landing_schema_inference(spark: SparkSession, source: LandingSource) -> DataFrame:
    """Infer field types from all landed records to define or validate the streaming schema."""
    string_schema = schemas.schema(**dict.fromkeys(schemas.HEADERS, schemas.TEXT))
    records = landing.read_fields(
        spark, inputs.prepare_landing_folder(spark, source), string_schema
    )
    return landing_checks.infer_types(records)


def landing_repeated_files(spark: SparkSession, source: LandingSource) -> DataFrame:
    """Find duplicate files redelivered under another name, which inflate the raw table."""
    if isinstance(source, landing.LandingFolder):
        lines = landing.read_numbered_lines(spark, source.path)
        digests = landing_checks.compute_digests_from_lines(
            lines, landing.list_empty_files(spark, source.path)
        )
    else:
        digests = landing_checks.compute_text_digests(
            inputs.landing_files(spark, source)
        )
    return landing_checks.find_duplicate_files(digests)


def normalize_headers(spark: SparkSession, source: LandingSource) -> DataFrame:
    """Normalize each file's headers to column names and flag schema drift and name collisions."""
    if isinstance(source, landing.LandingFolder):
        return landing_checks.build_header_report(
            landing.read_header_lines(spark, source.path)
        )
    deliveries = inputs.landing_files(spark, source)
    header_lines = deliveries.withColumn("line", csv.header_line(deliveries.csv_text))
    return landing_checks.build_header_report(header_lines)


def landing_malformed_records(spark: SparkSession, source: LandingSource) -> DataFrame:
    """Find malformed records that would silently lose fields during ingestion."""
    return landing_checks.find_malformed_records(
        inputs.read_landing_lines(spark, source)
    )


def bronze_ingest_stream(
    spark: SparkSession,
    source: LandingSource,
    location: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Stream each delivered file into the raw table exactly once and return the records.

    A landing folder is read in place. An export is landed in `increments` batches, and the stream
    stops after each batch.
    """
    warehouse = Warehouse(spark, location)
    if isinstance(source, landing.LandingFolder):
        bronze.ingest_landing(warehouse, source.path)
    else:
        deliveries = inputs.landing_files(spark, source)
        landing_dir = warehouse.inbox("files")
        for increment in range(increments):
            landing.land_deliveries(
                deliveries.filter(assign_increment("file_id", increments) == increment),
                landing_dir,
            )
            bronze.ingest_landing(warehouse, landing_dir)
    return inputs.raw_results(spark, warehouse).select(*schemas.SOURCE.names)


def ingest_inferred_schema(
    spark: SparkSession,
    source: LandingSource,
    location: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Load and clean all files using a schema inferred from one file, keeping extra columns.

    `seed` is that file's ID, and extra columns are those beyond the standard twelve. The schema is
    inferred on the first run and reused on all later runs.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.versions(tables.INFERRED_SCHEMA):
        schema = inferred.infer_schema(inputs.read_landing_lines(spark, source), seed)
        warehouse.replace(tables.INFERRED_SCHEMA, schema)
    layout = inferred.get_layout(warehouse)
    inferred.load(
        warehouse,
        inputs.prepare_landing_folder(spark, source, warehouse.inbox("files")),
        layout,
    )
    return inferred.completeness_report(warehouse, layout)


def landing_load_ledger(
    spark: SparkSession, source: LandingSource, location: str | None = None
) -> DataFrame:
    """Load new files and count the rejected, existing, duplicate and new records in each.

    If the source is an export directory, first seed the warehouse with its `raw_results`.
    """
    warehouse = Warehouse(spark, location)
    if isinstance(source, landing.LandingFolder):
        return refresh.load_with_ledger(warehouse, source.path)
    bronze.ingest_archive(warehouse, inputs.export_path(source, "raw_results"))
    silver.follow(warehouse, feeds.raw_results(warehouse, warehouse))
    deliveries = inputs.landing_files(spark, source)
    landing_dir = landing.land_deliveries(deliveries, warehouse.inbox("files"))
    return refresh.load_with_ledger(warehouse, landing_dir, deliveries)

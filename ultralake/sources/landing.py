"""I/O for the landing folder, where result files arrive as UTF-8 CSV with a header line.

Files are read line by line, so a file of any size can be split across tasks. Ingestion and auditing
use the same `functions.csv` expressions to split lines and fields.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    replace,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ultralake import schemas
from ultralake.functions import csv
from ultralake.sources import files, scratch
from ultralake.sources.warehouse import MAX_FILE_AGE_OPTIONS

FILE_COLUMNS = "file_id", "file_name", "landed_at"
# Matches file names from `land_deliveries`, capturing the ID and arrival time in microseconds.
_LANDED_FILE_PATTERN = r"^delivery_(-?\d+)_(-?\d+)\.csv$"


@dataclass(frozen=True)
class LandingFolder:
    """Marks a job's source as a directory of CSV files rather than Parquet exports."""

    path: str


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every `line` of every file, along with `FILE_COLUMNS`.

    Files are read in blocks, each by one task. `position` is consecutive within a `block`.
    """
    return with_positions(
        _with_file_metadata(spark.read.text(landing_dir, lineSep="\n"))
    )


def stream_lines(spark: SparkSession, landing_dir: str, **options) -> DataFrame:
    """Stream each new file's lines once. Callers must apply `with_positions` per micro-batch."""
    reader = spark.readStream.options(**{**MAX_FILE_AGE_OPTIONS, **options})
    return _with_file_metadata(reader.text(landing_dir, lineSep="\n")).drop(
        "raw_line", "size_bytes"
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a `position` column that increases monotonically in scan order."""
    return lines.withColumn("position", monotonically_increasing_id())


def read_numbered_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the output of `read_lines` with a 1-based `line_number` and an `is_header` flag."""
    lines = scratch.materialize(read_lines(spark, landing_dir), "lines")
    blocks = lines.groupBy("file_id", "block").agg(
        count("*").alias("lines"),
        F.min("position").alias("first"),
        F.min(when(csv.has_content(col("line")), col("position"))).alias(
            "first_filled"
        ),
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("block")
    offset = F.sum("lines").over(cumulative_window) - col("lines") - col("first") + 1
    header_line_number = (
        F.min(col("first_filled") + col("shift"))
        .over(cumulative_window)
        .alias("header")
    )
    blocks = blocks.withColumn("shift", offset).select(
        "file_id", "block", "shift", header_line_number
    )
    line_number = col("position") + col("shift")
    return (
        lines.join(scratch.materialize(blocks, "blocks"), ["file_id", "block"])
        .withColumns(
            {
                "line_number": line_number.cast("int"),
                "is_header": line_number.eqNullSafe(col("header")),
            }
        )
        .drop("shift", "header")
    )


def split_deliveries(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery's `csv_text` into lines, numbered as in `read_numbered_lines`."""
    lines = deliveries.select(
        "file_id", csv.split_lines(col("csv_text")).alias("lines")
    )
    # Make this non-nullable, or Spark would split every file again just for a null check.
    header_line_number = zeroifnull(
        array_position(transform("lines", csv.has_content), True)
    )
    line_number = (col("index") + 1).alias("line_number")
    return (
        lines.withColumn("header", header_line_number)
        .select("file_id", "header", posexplode_outer("lines").alias("index", "line"))
        .select(
            "file_id",
            "line",
            line_number,
            (line_number == col("header")).alias("is_header"),
        )
    )


def read_header_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the `file_id` and first non-blank `line` of each file that has one."""
    non_blank_lines = read_lines(spark, landing_dir).filter(
        csv.has_content(col("line"))
    )
    return non_blank_lines.groupBy("file_id").agg(
        min_by("line", struct("block", "position")).alias("line")
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines from a materialized DataFrame or micro-batch."""
    non_blank_lines = lines.filter(csv.has_content(col("line")))
    block_starts = non_blank_lines.groupBy("file_id", "block").agg(
        F.min("position").alias("position")
    )
    headers = block_starts.groupBy("file_id").agg(
        min_by("position", "block").alias("position")
    )
    # Safe to broadcast: 8 bytes per file is far less than the file listing Spark already holds.
    return non_blank_lines.join(
        broadcast(headers.select("position")), "position", "left_anti"
    )


def read_fields(spark: SparkSession, landing_dir: str, schema: StructType) -> DataFrame:
    """Read all records in `landing_dir` using `schema`."""
    lines = scratch.materialize(
        read_lines(spark, landing_dir).drop("raw_line"), "lines"
    )
    return parse_records(drop_headers(lines), schema)


def read_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all records in `landing_dir` using the standard headers as column names."""
    return read_fields(spark, landing_dir, schemas.DELIVERED)


def parse_records(
    records: DataFrame, schema: StructType, *passthrough_columns: Column | str
) -> DataFrame:
    """Parse CSV lines into `schema` by position. Empty, missing and unparseable fields are null."""
    fields, typed_columns = _build_parse_expressions(schema)
    return records.withColumn("fields", fields).select(
        *typed_columns, *passthrough_columns
    )


# Cached to avoid rebuilding these expressions for every micro-batch.
@cache
def _build_parse_expressions(schema: StructType) -> tuple[Column, list[Column]]:
    return csv.split_values(col("line")), [
        csv.typed(nullif(get("fields", index), lit("")), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per file, with `FILE_COLUMNS`, `size_bytes` and `record_count`."""
    non_blank_count = count_if(csv.has_content(col("line")))
    lines_by_file = read_lines(spark, landing_dir).groupBy(*FILE_COLUMNS, "size_bytes")
    record_counts = lines_by_file.agg(
        greatest(non_blank_count - 1, lit(0)).alias("record_count")
    )
    return record_counts.union(
        list_empty_files(spark, landing_dir).select("*", lit(0), lit(0))
    )


def list_empty_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return `FILE_COLUMNS` for zero-byte files, which never appear in a Spark scan."""
    fs, root = FileSystem.from_uri(files.to_arrow_path(spark, landing_dir))
    empty_files = [
        (file.path, file.base_name, file.mtime)
        for file in fs.get_file_info(FileSelector(root))
        if file.is_file and not file.size and not file.base_name.startswith(("_", "."))
    ]
    listing_df = spark.createDataFrame(
        empty_files, "path string, name string, modified timestamp"
    )
    return listing_df.select(*_file_metadata_columns(*map(col, listing_df.columns)))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata = col("_metadata")
    file_name = url_decode(replace(metadata.file_name, lit("+"), lit("%2B")))
    file_name = when(metadata.file_name.contains("%"), file_name).otherwise(
        metadata.file_name
    )
    return text_df.select(
        *_file_metadata_columns(
            metadata.file_path, file_name, metadata.file_modification_time
        ),
        metadata.file_size.alias("size_bytes"),
        metadata.file_block_start.alias("block"),
        col("value").alias("raw_line"),
        csv.without_line_end(col("value")).alias("line"),
    )


def _file_metadata_columns(
    path: Column, file_name: Column, modified_at: Column
) -> list[Column]:
    """Build the `FILE_COLUMNS` expressions.

    The ID and arrival time are parsed from the file name if `land_deliveries` wrote the file.
    Otherwise, they fall back to a hash of the path and the modification time.
    """
    parsed_id, parsed_micros = (
        regexp_extract(file_name, _LANDED_FILE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return [
        coalesce(parsed_id, xxhash64(path)).alias("file_id"),
        file_name.alias("file_name"),
        coalesce(timestamp_micros(parsed_micros), modified_at).alias("landed_at"),
    ]


def build_manifest(deliveries: DataFrame, landing_dir: str) -> DataFrame:
    """Join each delivery to the size and record count of the file `land_deliveries` wrote."""
    file_stats = list_files(deliveries.sparkSession, landing_dir).drop(
        "file_name", "landed_at"
    )
    return deliveries.select(*FILE_COLUMNS).join(file_stats, "file_id")


def land_deliveries(deliveries: DataFrame, landing_dir: str | None = None) -> str:
    """Write each delivery's `csv_text`, byte for byte, to a directory and return its path.

    Files are named by `file_id` and `landed_at`, since source file names may not be unique or safe.
    Each file is renamed into place when complete, so streams never read a partial file. Existing
    files are not overwritten.
    """
    spark = deliveries.sparkSession
    landing_dir = landing_dir or scratch.create_temp_dir(spark, "landing")
    files.make_folder(spark, landing_dir)
    arrow_path = files.to_arrow_path(spark, landing_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(arrow_path)
        for batch in batches:
            for file_name, csv_text in zip(
                batch["name"].to_pylist(), batch["csv_text"]
            ):
                if fs.get_file_info(f"{root}/{file_name}").is_file:
                    continue
                staging_path = f"{root}/.{uuid4().hex}"
                with fs.open_output_stream(staging_path) as file:
                    file.write(csv_text.as_buffer())
                fs.move(staging_path, f"{root}/{file_name}")
            yield batch.select(["name"])

    file_name = format_string("delivery_%s_%s.csv", "file_id", unix_micros("landed_at"))
    files_df = deliveries.select(file_name.alias("name"), "csv_text")
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return landing_dir

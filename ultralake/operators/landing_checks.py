"""Data quality checks on landed CSV files, to catch problems that loading by position would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    get,
    inline_outer,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from ultralake import schemas
from ultralake.functions import csv
from ultralake.functions.text import snake_case
from ultralake.operators.relational import (
    build_lookup,
    aggregate_to_rows,
    filter_without_pushdown,
)
from ultralake.sources import scratch
from ultralake.sources.landing import FILE_COLUMNS


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, reported by position."""
    types_by_width = array(*map(lit, csv.TYPE_LADDER))

    def profile_column(position: int, name: str) -> Column:
        widest_type = get(types_by_width, F.max(csv.type_width(df[name])))
        return struct(
            lit(position).alias("position"),
            coalesce(widest_type, lit("string")).alias("inferred_type"),
            count(df[name]).alias("filled"),
        )

    return aggregate_to_rows(
        df, [profile_column(*field) for field in enumerate(df.columns, start=1)]
    )


def compute_text_digests(deliveries: DataFrame) -> DataFrame:
    """Compute a `digest` for each file whose full content is stored in `csv_text`."""
    return deliveries.select(*FILE_COLUMNS, sha2("csv_text", 256).alias("digest"))


def compute_digests_from_lines(lines: DataFrame, empty_files: DataFrame) -> DataFrame:
    """Compute a `digest` for each file as a distributed sum of the hashes of its numbered lines."""
    line_hash = sha2(concat_ws(":", "line_number", "raw_line"), 256)
    hash_chunks = [
        conv(substring("hashed", start, 15), 16, 10) for start in (1, 16, 31)
    ]
    chunk_sums = [F.sum(chunk.cast("decimal(20)")) for chunk in hash_chunks]
    per_file = lines.withColumn("hashed", line_hash).groupBy(*FILE_COLUMNS)
    digests = per_file.agg(
        concat_ws(":", F.max("size_bytes"), *chunk_sums).alias("digest")
    )
    return digests.union(empty_files.withColumn("digest", lit("")))


def find_duplicate_files(digests: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, each with the id of the first such file."""
    digests = scratch.materialize(digests, "file-digests")
    first_file_id = F.min(struct("landed_at", "file_id"))["file_id"].alias(
        "first_file_id"
    )
    matched_df = digests.join(
        build_lookup(digests, ["digest"], first_file_id), "digest"
    ).drop("digest")
    return matched_df.filter(col("file_id") != col("first_file_id"))


def build_header_report(first_lines: DataFrame) -> DataFrame:
    """List the headers in each file's first `line` with their column names, flagging drift and collisions.

    A file's headers are sorted by name, so that each is compared with its two neighbours only.
    """

    def build_header_entry(header: Column, index: Column) -> Column:
        position = (index + 1).alias("position")
        return struct(
            snake_case(header).alias("column_name"), position, header.alias("header")
        )

    def flag_collision(entry: Column, index: Column) -> Column:
        previous_name, next_name = (
            get("headers", index + offset).column_name for offset in (-1, 1)
        )
        collides = entry.column_name.eqNullSafe(
            previous_name
        ) | entry.column_name.eqNullSafe(next_name)
        return entry.withField("collides", collides)

    expected_name = get(lit(schemas.SOURCE.names), col("position") - 1)
    matches_schema = col("column_name").eqNullSafe(expected_name).alias("as_expected")
    return (
        first_lines.filter(csv.has_content(col("line")))
        .withColumn(
            "headers",
            sort_array(transform(csv.split_values(col("line")), build_header_entry)),
        )
        .select("file_id", inline_outer(transform("headers", flag_collision)))
        .select(
            "file_id", "position", "header", "column_name", matches_schema, "collides"
        )
    )


def find_malformed_records(lines: DataFrame) -> DataFrame:
    """Return the numbered data lines with a wrong field count or an unparseable number, with the reason."""
    records = (
        lines.filter(~col("is_header") & csv.has_content(col("line")))
        .withColumn("fields", csv.split_fields(col("line")))
        .withColumns(
            {"field_count": size("fields"), "reason": _malformed_reason(col("fields"))}
        )
        .select("file_id", "line_number", "field_count", "reason", "line")
    )
    return filter_without_pushdown(records, col("reason").isNotNull())


def _malformed_reason(fields: Column) -> Column:
    expected_count = len(schemas.SOURCE)
    reason = when(size(fields) < expected_count, "too_few_fields")
    reason = reason.when(size(fields) > expected_count, "too_many_fields")
    for index, field in enumerate(schemas.SOURCE):
        if field.dataType in csv.NUMBER_FORMATS:
            text = csv.field_text(get(fields, index))
            is_unparseable = (text != "") & csv.typed(text, field.dataType).isNull()
            reason = reason.when(is_unparseable, "bad_number")
    return reason

"""Load files using a schema inferred from a seed file, so that extra columns are preserved."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, element_at, lit, size, struct
from pyspark.sql.types import StructType

from ultralake import schemas
from ultralake.functions import csv
from ultralake.functions.text import column_name
from ultralake.operators import landing_checks
from ultralake.operators.relational import aggregate_to_rows
from ultralake.schemas import DOUBLE, TEXT
from ultralake.sources import landing, tables
from ultralake.sources.warehouse import Table, Warehouse
from ultralake.streaming import bronze, feeds, silver

# Source columns that pass through cleaning unread and keep their inferred types.
_UNUSED_COLUMNS = "year_of_event", "event_number_of_finishers", "athlete_club"


class TableLayout(NamedTuple):
    """Table definitions for a stored schema. The first 12 fields are the standard source columns."""

    fields: StructType
    raw: Table
    cleaned: Table


def infer_schema(lines: DataFrame, seed_file_id: int | None = None) -> DataFrame:
    """Return `position`, `header` and `inferred_type` for each seed file column, padded to 12.

    The seed defaults to the file with the most header fields, breaking ties by lowest file ID.
    """
    headers = lines.filter("is_header").select(
        "file_id", csv.split_values(col("line")).alias("all")
    )
    if seed_file_id is not None:
        headers = headers.filter(col("file_id") == seed_file_id)
    widest_header = headers.orderBy(size("all").desc(), "file_id").first()
    if seed_file_id is not None and not widest_header:
        raise ValueError(f"No file with the id {seed_file_id} has a header")
    seed_file_id, names = widest_header or (None, [])
    names += [""] * (len(schemas.SOURCE) - len(names))

    records = lines.filter((col("file_id") == seed_file_id) & ~col("is_header"))
    string_schema = schemas.schema(
        **{f"field_{index}": TEXT for index in range(len(names))}
    )
    fields = landing.parse_records(
        records.filter(csv.has_content(col("line"))), string_schema
    )
    header = element_at(lit(names), col("position")).alias("header")
    return landing_checks.infer_types(fields).select(
        "position", header, "inferred_type"
    )


def get_layout(warehouse: Warehouse) -> TableLayout:
    """Build the table layout from the inferred schema stored in the warehouse."""
    columns = []
    for position, header, data_type in sorted(
        warehouse.read(tables.INFERRED_SCHEMA).collect()
    ):
        # The position suffix stops extra columns from colliding with each other or derived columns.
        extra_name = f"{re.sub(r'[^a-z0-9]+', '_', column_name(header))}_{position}"
        name = (
            schemas.SOURCE.names[position - 1]
            if position <= len(schemas.SOURCE)
            else extra_name
        )
        columns.append(f"`{name}` {data_type}")
    fields = StructType.fromDDL(", ".join(columns))

    standard_fields = [
        fields[field.name] if field.name in _UNUSED_COLUMNS else field
        for field in schemas.CLEANED
    ]
    cleaned_schema = StructType(standard_fields + fields.fields[len(schemas.SOURCE) :])
    raw_schema = schemas.schema(fields, schemas.ORIGIN)
    return TableLayout(
        fields,
        Table(
            "bronze",
            "inferred_results",
            "Every record under the inferred schema.",
            raw_schema,
        ),
        Table(
            "silver",
            "inferred_results",
            "Valid results, each once, with the further columns of the inferred schema.",
            cleaned_schema,
            **tables.EVENT_DATE_LAYOUT,
        ),
    )


def load(warehouse: Warehouse, folder: str, layout: TableLayout) -> None:
    """Ingest new files from `folder` into the layout's raw table, then update its cleaned table."""

    def clean(warehouse: Warehouse, raw_df: DataFrame) -> None:
        casts = {
            name: col(name).cast(TEXT)
            for name in schemas.SOURCE.names
            if name not in _UNUSED_COLUMNS
        }
        casts["athlete_year_of_birth"] = csv.typed(
            casts["athlete_year_of_birth"], DOUBLE
        )
        silver.clean_arrivals(warehouse, raw_df.withColumns(casts), layout.cleaned)

    bronze.ingest_landing(warehouse, folder, layout.raw)
    feeds.follow(
        warehouse, [layout.cleaned], feeds.of_table(warehouse, layout.raw), clean
    )


def completeness_report(warehouse: Warehouse, layout: TableLayout) -> DataFrame:
    """Return the stored schema with each column's non-null counts in the raw and cleaned tables."""

    def count_non_nulls(table: Table, alias: str, *extra_aggregates) -> DataFrame:
        aggregates = [
            struct(
                lit(position).alias("position"),
                *extra_aggregates,
                count(name).alias(alias),
            )
            for position, name in enumerate(layout.fields.names, start=1)
        ]
        return aggregate_to_rows(warehouse.read(table), aggregates)

    cleaned_counts = count_non_nulls(
        layout.cleaned, "cleaned_values", count("*").alias("cleaned_rows")
    )
    schema_df = warehouse.read(tables.INFERRED_SCHEMA)
    return schema_df.join(count_non_nulls(layout.raw, "raw_values"), "position").join(
        cleaned_counts, "position"
    )

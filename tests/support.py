"""Test data builders and result comparison helpers. All races and athletes are synthetic."""

import hashlib
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ultralake import schemas
from ultralake.session import build_session
from ultralake.sources.warehouse import Table, Warehouse

TABLE_SCHEMAS = {
    "landing_files": schemas.LANDING_FILES,
    "raw_results": schemas.RAW,
    "stored_results": schemas.CLEANED,
    "result_facts": schemas.FACTS,
    "event_dim": schemas.EVENTS,
    "athlete_dim": schemas.ATHLETES,
}
HEADER = ",".join(schemas.HEADERS)
COLUMN_ALIASES = {
    "year": "year_of_event",
    "dates": "event_dates",
    "name": "event_name",
    "label": "event_distance_length",
    "finishers": "event_number_of_finishers",
    "performance": "athlete_performance",
    "club": "athlete_club",
    "country": "athlete_country",
    "born": "athlete_year_of_birth",
    "gender": "athlete_gender",
    "category": "athlete_age_category",
    "speed": "athlete_average_speed",
    "km": "event_distance_km",
    "type": "event_type",
    "date": "event_date",
    "host": "event_country",
}
# No test runs long enough to benefit from the optimising JIT compiler or a concurrent GC.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session(folder: Path, extra_conf: dict | None = None):
    default_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", default_conf | (extra_conf or {}))
    session.sparkContext.setLogLevel("ERROR")
    return session


def expand_aliases(**values) -> dict:
    return {COLUMN_ALIASES.get(name, name): value for name, value in values.items()}


def make_raw_record(**overrides) -> dict:
    """Build a raw record from valid defaults and the given overrides."""
    defaults = expand_aliases(
        delivery_id=1,
        landed_at=datetime(2018, 1, 8, tzinfo=UTC),
        year=2018,
        dates="06.01.2018",
        name="Lake Loop (SWE)",
        label="50km",
        finishers=3,
        performance="4:52:39 h",
        club="Club A",
        country="SWE",
        born=1980.0,
        gender="M",
        category="M35",
        speed="10.0",
    )
    return defaults | expand_aliases(**overrides)


def digest(*parts) -> str:
    text = "||".join(str(part) for part in parts if part is not None)
    return hashlib.sha256(text.encode()).hexdigest()


def result(**overrides) -> dict:
    """Build a cleaned record with the given overrides, deriving any IDs not provided."""
    cleaned = dict(
        born=1980, speed=10.251, km=50.0, type="distance", date=date(2018, 1, 6)
    )
    row = make_raw_record(**cleaned, host="SWE") | expand_aliases(**overrides)
    row.setdefault("event_id", digest(row["event_name"], row["event_date"]))
    row.setdefault(
        "athlete_id", digest(*[row[name] for name in schemas.PROFILE_COLUMNS])
    )
    key_parts = (
        row["event_id"],
        row["athlete_id"],
        row["event_date"],
        row["athlete_performance"],
    )
    row.setdefault("result_id", digest(*key_parts))
    return {name: row[name] for name in schemas.CLEANED.names}


def csv_line(**overrides) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    row = make_raw_record(**overrides)
    return ",".join(format_field(row[name]) for name in schemas.SOURCE.names)


def write_landing_file(folder: Path, name: str, *lines: str) -> Path:
    (folder / name).write_text("\n".join([HEADER, *lines, ""]), encoding="utf-8")
    return folder / name


def arrow_table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_raw_df(spark, rows):
    return frame(spark, schemas.RAW, rows)


def make_cleaned_df(spark, rows):
    return frame(spark, schemas.CLEANED, rows)


def write_tables(folder: Path, rows_by_table: dict, base: Path | None = None) -> str:
    """Write each table to `folder` as Parquet, prepending its rows from `base` if given."""
    for name, rows in rows_by_table.items():
        table = arrow_table(TABLE_SCHEMAS[name], rows)
        if base:
            base_table = pq.read_table(base / f"{name}.parquet").select(
                table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def to_dicts(rows) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def tuples(rows, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples of the given columns (all by default)."""
    records = rows if isinstance(rows, list) else to_dicts(rows)
    values = [tuple(row[name] for name in columns or row) for row in records]
    return sorted(values, key=_row_sort_key)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats to 9 digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(tuples(actual), tuples(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values: dict):
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class FailingWarehouse(Warehouse):
    """Test double for an existing warehouse that raises on every write to the given table."""

    def __init__(self, warehouse: Warehouse, table: Table, after_writing: bool = False):
        super().__init__(warehouse.spark, warehouse.location)
        self.failing = table
        self.after_writing = after_writing

    def append(self, table, *args):
        return self._attempt(super().append, table, *args)

    def replace(self, table, *args, **kwargs):
        return self._attempt(partial(super().replace, **kwargs), table, *args)

    def update(self, table, *args):
        return self._attempt(super().update, table, *args)

    def _attempt(self, write, table, *args):
        if table != self.failing:
            return write(table, *args)
        if self.after_writing:
            write(table, *args)
        raise OSError("power cut")


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return tuple(map(value_sort_key, row))


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other

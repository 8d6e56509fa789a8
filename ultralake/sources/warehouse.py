"""Versioned Parquet tables under one root directory, registered in the session catalog.

    <location>/<layer>/<table>/v00000002/increment=<name>/[part=<value>/]part-*.parquet

The highest version of a table is the current one. Replacing a table creates a version; appends and
updates add an increment to the current version. Writes are staged under a hidden name and committed
by rename, so readers never see partial data and a failed write leaves the table unchanged. Data is
never deleted. Each table must have a single writer.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from ultralake import schemas
from ultralake.functions.text import sql_escaped
from ultralake.sources import files, scratch

RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
# By default a file stream ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Subdirectory of a table version that holds the checkpoints of the streams writing to it.
CHECKPOINT_SUBDIR = "_progress"


@dataclass(frozen=True)
class Table:
    """A table definition: layer, name, description, schema and storage layout.

    Attributes:
        partition: String column or SQL string expression to partition by.
        order: Columns to sort by within each file.
        is_updated: Whether an increment supersedes the partitions it contains instead of appending.
        group_rows: Maximum rows per Parquet row group. A row group cannot be split across tasks.
    """

    layer: str
    name: str
    description: str
    schema: StructType
    partition: str | None = None
    order: tuple[str, ...] = ()
    is_updated: bool = False
    group_rows: int | None = None

    def part(self) -> Column:
        """Return the partition value column. The prefix stops Spark reading "" back as null."""
        return expr(f"concat('p', {self.partition})")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. Assumes a small number of partitions."""
        return [row[0] for row in df.select(self.part()).distinct().collect()]


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read the Parquet files under `path` as a stream that picks up new files."""
    reader = spark.readStream.options(
        **RECURSIVE_LOOKUP_OPTIONS, **MAX_FILE_AGE_OPTIONS, **options
    )
    return reader.schema(schema).parquet(path)


class Warehouse:
    """Manages the tables under `location`, which defaults to a new scratch directory.

    Tables are registered in the catalog as `<name>_<layer>.<table>`. The default name is derived
    from the location to avoid namespace collisions between warehouses. All state is stored in
    files, so a new session with an empty catalog can resume where the previous one stopped.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(
            spark, location or scratch.create_scratch_dir(spark, "warehouse")
        )
        self.name = (
            name or f"races_{hashlib.sha256(self.location.encode()).hexdigest()[:10]}"
        )
        self._described: dict[str, str] = {}
        self._drafts: dict[str, str] = {}

    def catalog_name(self, table: Table) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self._namespace(table.layer)}.`{table.name}`"

    def inbox(self, name: str) -> str:
        """Return a landing directory for streaming input, creating it if missing."""
        inbox_dir = f"{self.location}/inbox/{name}"
        files.make_folder(self.spark, inbox_dir)
        return inbox_dir

    def home(self, table: Table) -> str:
        """Return the table's root directory, which contains all of its versions."""
        return f"{self.location}/{table.layer}/{table.name}"

    def versions(self, table: Table) -> list[str]:
        """List the table's version directories, oldest first. All but the last may be deleted."""
        if staging_dir := self._drafts.get(self.home(table)):
            return [staging_dir]
        names = files.glob_names(self.spark, f"{self.home(table)}/v[0-9]*")
        return [f"{self.home(table)}/{name}" for name in names]

    def path(self, table: Table) -> str:
        """Return the directory of the table's current version."""
        if not (versions := self.versions(table)):
            raise FileNotFoundError(
                f"{self.location} has no table {table.layer}.{table.name}"
            )
        return versions[-1]

    def increments(self, table: Table) -> list[str]:
        """Return the sorted increment names of the table's current version."""
        return list_increments(self.spark, self.path(table))

    def read(
        self,
        table: Table,
        increments: Iterable[str] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, optionally limited to some increments or partitions."""
        path = self.path(table)
        if table.is_updated:
            data_dirs = self._latest(table, path).values()
        else:
            names = (
                list_increments(self.spark, path) if increments is None else increments
            )
            data_dirs = [_increment_path(path, name) for name in names]
        return self._scan(table, path, data_dirs, partitions)

    def read_with_increments(self, table: Table) -> DataFrame:
        """Read an append-only table with an `increment` column naming each row's increment."""
        path = self.path(table)
        read_schema = schemas.schema(table.schema, increment=schemas.TEXT)
        data_dirs = [
            _increment_path(path, name) for name in list_increments(self.spark, path)
        ]
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", path)
            .parquet(*data_dirs)
            .drop("part")
        )

    def stream(self, table: Table, **options) -> DataFrame:
        """Read an append-only table as a stream."""
        return stream_parquet(self.spark, self.path(table), table.schema, **options)

    def create(self, table: Table) -> str:
        """Create the table if it does not exist and return its current version directory."""
        if not (versions := self.versions(table)):
            versions.append(self._next_version(table))
            files.make_folder(self.spark, versions[-1])
        self._describe(table, versions[-1])
        return versions[-1]

    def register(self, tables: Iterable[Table]) -> None:
        """Register the tables in the catalog for SQL access, skipping any that do not exist."""
        for table in tables:
            if versions := self.versions(table):
                self._describe(table, versions[-1])

    def replace(
        self,
        table: Table,
        df: DataFrame,
        increment: str = "all",
        keep_checkpoints: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `df`, which may derive from it, and return the stored rows.

        With `keep_checkpoints`, streams that write to the table do not reprocess their input.
        """
        version_dir = self._next_version(table)
        with files.publishing(self.spark, version_dir) as staging_dir:
            self._write(table, df, _increment_path(staging_dir, increment))
            if keep_checkpoints:
                files.copy(
                    self.spark,
                    f"{self.path(table)}/{CHECKPOINT_SUBDIR}",
                    f"{staging_dir}/{CHECKPOINT_SUBDIR}",
                )
        self._describe(table, version_dir)
        return self._scan(table, version_dir, [_increment_path(version_dir, increment)])

    @contextmanager
    def rebuilding(self, *tables: Table) -> Iterator[None]:
        """Point this instance at empty staging versions while other readers still see the old data.

        The new versions are published in the given order when the block exits without an error.
        """
        staging_dirs = {
            self.home(table): f"{self.home(table)}/draft-{uuid4().hex}"
            for table in tables
        }
        for staging_dir in staging_dirs.values():
            files.make_folder(self.spark, staging_dir)
        outer_staging_dirs = {
            root: self._drafts[root] for root in staging_dirs if root in self._drafts
        }
        self._drafts.update(staging_dirs)
        try:
            yield
        finally:
            # Remove only this call's entries, as other threads may be rebuilding other tables.
            for root in staging_dirs:
                del self._drafts[root]
            self._drafts.update(outer_staging_dirs)
        for table in tables:
            files.rename(
                self.spark, staging_dirs[self.home(table)], self._next_version(table)
            )
        self.register(tables)

    def append(
        self,
        table: Table,
        df: DataFrame,
        increment: str,
        derive_columns: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append `df` unless the increment already exists, and return the increment's stored rows.

        `derive_columns` is a row-wise transform that adds the columns missing from `df`. It runs
        after sorting so that the derived columns are not carried through the sort.
        """
        path = self.path(table)
        if not files.exists(
            self.spark, increment_dir := _increment_path(path, increment)
        ):
            with files.publishing(self.spark, increment_dir) as staging_dir:
                self._write(table, df, staging_dir, derive_columns)
            self._describe(table, path, has_changed=True)
        return self._scan(table, path, [increment_dir])

    def update(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        increment: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Apply `transform` unless the increment was already applied, and return the table.

        If `partitions` is given, only those are read and rewritten, and `transform` must not
        produce rows outside them. Increment names must be in ascending order.
        """
        if not table.is_updated:
            raise ValueError(f"{table.name} can only be appended to or replaced")
        path = self.path(table)
        applied_increments = self.increments(table)
        if increment not in applied_increments:
            if applied_increments and increment < applied_increments[-1]:
                raise ValueError(
                    f"Increment {increment} comes before {applied_increments[-1]}"
                )
            with files.publishing(
                self.spark, _increment_path(path, increment)
            ) as staging_dir:
                self._write(
                    table,
                    transform(self.read(table, partitions=partitions)),
                    staging_dir,
                )
                # A partition that is now empty still needs a directory to supersede its old data.
                for partition in self._latest(table, path) if table.partition else ():
                    if partitions is None or partition in partitions:
                        files.make_folder(self.spark, f"{staging_dir}/part={partition}")
            self._describe(table, path, has_changed=True)
        return self.read(table)

    def _namespace(self, layer: str) -> str:
        return f"`{self.name}_{layer}`"

    def _next_version(self, table: Table) -> str:
        versions = self.versions(table)
        latest_version = int(versions[-1].rpartition("/v")[2]) if versions else 0
        return f"{self.home(table)}/v{latest_version + 1:08d}"

    def _latest(self, table: Table, version_dir: str) -> dict[str, str]:
        """Map each partition of an updatable table to its most recently written directory."""
        if not table.partition:
            return {
                "": _increment_path(version_dir, name)
                for name in list_increments(self.spark, version_dir)
            }
        partition_dirs = files.glob_paths(
            self.spark, f"{version_dir}/increment=*/part=*"
        )
        return {path.rpartition("=")[2]: path for path in partition_dirs}

    def _write(
        self,
        table: Table,
        df: DataFrame,
        output_dir: str,
        derive_columns: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        partition_fields = {"part": schemas.TEXT} if table.partition else {}
        if table.partition:
            df = df.withColumn("part", table.part()).sortWithinPartitions(
                "part", *table.order
            )
        df = (derive_columns(df) if derive_columns else df).to(
            schemas.schema(table.schema, **partition_fields)
        )
        writer = df.write.partitionBy(*partition_fields).options(
            **files.COMPACT_PARQUET_OPTIONS
        )
        if table.group_rows:
            writer = writer.option("parquet.block.row.count.limit", table.group_rows)
        writer.parquet(output_dir)

    def _scan(
        self,
        table: Table,
        version_dir: str,
        data_dirs: Iterable[str],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        if not table.partition:
            return self.spark.read.schema(table.schema).parquet(*data_dirs)
        read_schema = schemas.schema(
            table.schema, increment=schemas.TEXT, part=schemas.TEXT
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", version_dir)
            .parquet(*data_dirs)
        )
        if partitions is not None:
            df = df.filter(col("part").isin(*partitions))
        if table.partition in table.schema.names:
            # Derive the column from the directory name so filters on it get partition pruning.
            df = df.withColumn(table.partition, expr("substring(part, 2)"))
        return df.drop("increment", "part")

    def _describe(
        self, table: Table, version_dir: str, has_changed: bool = False
    ) -> None:
        """Point the catalog at this version, creating the namespace and the entry if missing."""
        name = self.catalog_name(table)
        catalog = self.spark.catalog
        if self.home(table) in self._drafts:
            return
        if self._described.get(name) == version_dir and not has_changed:
            return
        if not any(
            table_name.startswith(self._namespace(table.layer))
            for table_name in [*self._described]
        ):
            self._claim_namespace(table.layer)
        if table.is_updated:
            self._describe_latest(table, version_dir)
        elif catalog.tableExists(name):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION '{sql_escaped(version_dir)}'"
            )
        else:
            catalog.createTable(
                name,
                version_dir,
                "parquet",
                table.schema,
                table.description,
                **RECURSIVE_LOOKUP_OPTIONS,
            )
        self._described[name] = version_dir

    def _describe_latest(self, table: Table, version_dir: str) -> None:
        """Register an updatable table as a view over the latest directory of each partition."""
        relative_dirs = [
            path[len(version_dir) + 1 :]
            for path in self._latest(table, version_dir).values()
        ]
        pattern = f"{version_dir}/{{{','.join(relative_dirs)}}}"
        if relative_dirs and files.has_match(self.spark, f"{pattern}/part-*"):
            query = f"SELECT * FROM parquet.`{pattern.replace('`', '``')}`"
        else:
            null_columns = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in table.schema
            ]
            query = f"SELECT {', '.join(null_columns)} WHERE false"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(table)}"
            f" COMMENT '{sql_escaped(table.description)}' AS {query}"
        )

    def _claim_namespace(self, layer: str) -> None:
        namespace = self._namespace(layer)
        layer_dir = f"{self.location}/{layer}"
        description = (
            f"The {layer} layer of the race-results warehouse at {self.location}"
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace}"
            f" COMMENT '{sql_escaped(description)}' LOCATION '{sql_escaped(layer_dir)}'"
        )
        if self.spark.catalog.getDatabase(namespace).description != description:
            raise ValueError(
                f"{namespace} belongs to something else; choose another name"
            )


def list_increments(spark: SparkSession, version_dir: str) -> list[str]:
    """Return the sorted increment names in a version directory."""
    entries = files.glob_names(spark, f"{version_dir}/[^_.]*")
    if unexpected_entries := [
        entry for entry in entries if not entry.startswith("increment=")
    ]:
        raise ValueError(
            f"{version_dir} holds {unexpected_entries}, which are no increments; refresh it in full"
        )
    return [entry.removeprefix("increment=") for entry in entries]


def _increment_path(version_dir: str, increment: str) -> str:
    return f"{version_dir}/increment={increment}"

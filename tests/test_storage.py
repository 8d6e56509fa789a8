"""Test the warehouse, landing folder and scratch space."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests import awkward
from tests.support import csv_line, write_landing_file, frame, tuples
from ultralake import schemas
from ultralake.sources import landing, scratch
from ultralake.sources.warehouse import Table, Warehouse

LAPS = Table("gold", "laps", "A runner's laps.", schemas.schema(id=schemas.LONG))


def read_catalog_rows(warehouse: Warehouse) -> list[tuple]:
    return tuples(warehouse.spark.table(warehouse.catalog_name(LAPS)))


def test_replace_preserves_description_and_previous_snapshot(spark, warehouse):
    previous_df = warehouse.replace(LAPS, spark.range(2))
    assert read_catalog_rows(warehouse) == [(0,), (1,)]

    warehouse.replace(LAPS, previous_df.filter("id = 1"))

    assert read_catalog_rows(warehouse) == tuples(warehouse.read(LAPS)) == [(1,)]
    assert tuples(previous_df) == [(0,), (1,)]
    assert (
        spark.catalog.getTable(warehouse.catalog_name(LAPS)).description
        == LAPS.description
    )
    assert len(warehouse.versions(LAPS)) == 2


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    warehouse.create(LAPS)
    assert read_catalog_rows(warehouse) == []

    for batch_id in ("first", "first", "second"):
        warehouse.append(LAPS, spark.range(1), batch_id)
    assert read_catalog_rows(warehouse) == [(0,), (0,)]


def test_update_is_idempotent_and_affects_only_target_partitions(spark, warehouse):
    partitioned_table = replace(LAPS, partition="id % 3", is_updated=True)
    warehouse.create(partitioned_table)
    assert read_catalog_rows(warehouse) == []
    warehouse.replace(partitioned_table, spark.range(3))

    for _ in range(2):
        warehouse.update(
            partitioned_table,
            lambda df: df.withColumn("id", col("id") + 3),
            "first",
            ["p1"],
        )
    warehouse.update(partitioned_table, lambda df: df.limit(0), "second", ["p2"])

    assert (
        read_catalog_rows(warehouse)
        == tuples(warehouse.read(partitioned_table))
        == [(0,), (4,)]
    )
    with pytest.raises(ValueError, match="comes before"):
        warehouse.update(partitioned_table, lambda df: df, "earlier")


def test_rebuild_is_not_visible_to_readers_until_committed(spark, warehouse):
    warehouse.replace(LAPS, spark.range(1))

    with warehouse.rebuilding(LAPS):
        warehouse.append(LAPS, spark.range(5, 6), "first")
        assert tuples(Warehouse(spark, warehouse.location).read(LAPS)) == [(0,)]
        assert read_catalog_rows(warehouse) == [(0,)]

    assert read_catalog_rows(warehouse) == [(5,)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(LAPS, spark.range(1))
    failing_df = spark.range(4, numPartitions=4).filter("assert_true(id < 3) IS NULL")

    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(PySparkException):
            write(LAPS, failing_df, "next")

    assert read_catalog_rows(warehouse) == tuples(warehouse.read(LAPS)) == [(0,)]


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the club's 100% data"), name="club")

    for row_count in (2, 1):
        warehouse.replace(LAPS, spark.range(row_count))

    assert tuples(spark.sql("SELECT * FROM club_gold.laps")) == [(0,)]


def test_cannot_overwrite_catalog_entries_of_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.replace(LAPS, spark.range(1))

    with pytest.raises(ValueError, match="another name"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.name).create(LAPS)

    assert read_catalog_rows(warehouse) == [(0,)]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="gold.laps"):
        warehouse.read(LAPS)


def test_landing_files_preserve_bytes_and_are_named_by_id_and_arrival_time(
    spark, landing_folder
):
    deliveries = awkward.ROWS_BY_TABLE["landing_files"]

    for _ in range(2):
        landing.land_deliveries(
            frame(spark, schemas.LANDING_FILES, deliveries), str(landing_folder)
        )

    assert {path.name: path.read_bytes() for path in landing_folder.iterdir()} == {
        f"delivery_{file_id}_{landed_at.timestamp():.0f}000000.csv": text.encode()
        for file_id, landed_at, text in tuples(
            deliveries, "file_id", "landed_at", "csv_text"
        )
    }


def test_csv_fields_map_to_columns_by_position(spark, landing_folder):
    write_landing_file(
        landing_folder,
        "a.csv",
        csv_line(finishers="n/a") + ",extra",
        '2019,,"A, \\"B\\" "',
    )

    records_df = landing.read_records(spark, str(landing_folder))

    assert tuples(
        records_df, "Year of event", "Event name", "Event number of finishers"
    ) == [
        (2018, "Lake Loop (SWE)", None),
        (2019, 'A, "B" ', None),
    ]


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = Path(scratch.create_scratch_dir(spark, "trial").removeprefix("file:"))

    assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def session_without_checkpoint_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(
        scratch.get_checkpoint_dir(session_without_checkpoint_folder("local[2]"))
    ).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session_without_checkpoint_folder("yarn"))

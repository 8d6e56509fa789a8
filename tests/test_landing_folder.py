"""Test ingestion, manifest and audits on synthetic files on disk, some deliberately malformed."""

import os
from datetime import UTC, date, datetime

import pytest

from tests.support import HEADER, csv_line, write_landing_file, settings, tuples
from ultralake.plans import audits
from ultralake.plans import landing as jobs
from ultralake.sources import landing, tables
from ultralake.sources.landing import LandingFolder


@pytest.fixture
def source(landing_folder) -> LandingFolder:
    return LandingFolder(str(landing_folder))


def set_arrival_time(path, day: int) -> None:
    os.utime(path, (datetime(2018, 1, day, tzinfo=UTC).timestamp(),) * 2)


def test_jobs_handle_empty_files_and_control_characters_consistently(
    spark, source, landing_folder
):
    write_landing_file(
        landing_folder, "odd.csv", csv_line(club="lone\rreturn") + "\r", "\f", " \t\r"
    )
    (landing_folder / "empty.csv").touch()

    bronze_df = jobs.bronze_ingest_stream(spark, source)

    assert tuples(bronze_df, "athlete_club", "athlete_average_speed") == [
        (None, None),
        ("lone\rreturn", "10.0"),
    ]
    manifest_df = jobs.landing_manifest(spark, source)
    assert tuples(manifest_df, "file_name", "record_count") == [
        ("empty.csv", 0),
        ("odd.csv", 2),
    ]
    assert tuples(
        jobs.landing_malformed_records(spark, source), "line_number", "line"
    ) == [(3, "\f")]


def test_ingests_and_audits_large_file_split_across_partitions(
    spark, source, landing_folder
):
    lines = (
        [""] * 9000 + [HEADER] + [csv_line(finishers=number) for number in range(600)]
    )
    lines[9500] = "too,short"
    for day, name in enumerate(["original.csv", "copy.csv", "reordered.csv"], start=1):
        content = [*lines[:-2], *lines[:-3:-1]] if name == "reordered.csv" else lines
        (landing_folder / name).write_text("\n".join(content))
        set_arrival_time(landing_folder / name, day)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert (
            landing.read_lines(spark, source.path).select("block").distinct().count()
            > 5
        )
        assert (
            tuples(jobs.landing_malformed_records(spark, source), "line_number")
            == [(9501,)] * 3
        )
        assert tuples(jobs.landing_repeated_files(spark, source), "file_name") == [
            ("copy.csv",)
        ]
        assert (
            tuples(jobs.normalize_headers(spark, source), "as_expected")
            == [(True,)] * 36
        )
        assert jobs.bronze_ingest_stream(spark, source).count() == 1800


def test_detects_column_name_collisions_in_very_wide_header(
    spark, source, landing_folder
):
    names = [f"lap {number}" for number in range(11_000)]
    (landing_folder / "wide.csv").write_text(",".join([*names, "LAP  7"]))

    collisions_df = jobs.normalize_headers(spark, source).filter("collides")

    assert tuples(collisions_df, "position") == [(8,), (11_001,)]


def test_load_ledger_attributes_results_to_earliest_file_and_is_idempotent(
    spark, source, warehouse, landing_folder
):
    records = (
        csv_line(),
        csv_line(country="NOR"),
        csv_line(country="NOR"),
        csv_line(country="XXX"),
    )
    set_arrival_time(write_landing_file(landing_folder, "later.csv", *records), 9)
    jobs.landing_load_ledger(spark, source, warehouse.location)
    set_arrival_time(write_landing_file(landing_folder, "earlier.csv", csv_line()), 8)
    (landing_folder / "empty.csv").touch()

    jobs.landing_load_ledger(spark, source, warehouse.location)
    versions = warehouse.versions(tables.LOAD_LEDGER)
    ledger_df = jobs.landing_load_ledger(spark, source, warehouse.location)

    assert tuples(ledger_df.drop("file_id", "landed_at")) == [
        ("earlier.csv", 1, 0, 0, 0, 1),
        ("empty.csv", 0, 0, 0, 0, 0),
        ("later.csv", 4, 1, 0, 2, 1),
    ]
    assert warehouse.versions(tables.LOAD_LEDGER) == versions
    assert warehouse.read(tables.RESULTS).count() == 2


def test_extra_columns_propagate_to_cleaned_table_using_first_inferred_schema(
    spark, source, warehouse, landing_folder
):
    seed_csv = f"{HEADER},Bib,BIB,Result id\n{csv_line(born='unknown')},7,A7,x\n"
    (landing_folder / "seed.csv").write_text(seed_csv)
    jobs.ingest_inferred_schema(spark, source, warehouse.location)
    wider_csv = f"{HEADER},a,b,c,d\n{csv_line(country='NOR')},n/a,8,,dropped\n{csv_line(label='6d')},9\n"
    (landing_folder / "wider.csv").write_text(wider_csv)

    report = tuples(jobs.ingest_inferred_schema(spark, source, warehouse.location))

    assert [report[8], *report[11:]] == [
        (9, "Athlete year of birth", "string", 3, 2, 1),
        (12, "Athlete average speed", "double", 3, 2, 2),
        (13, "Bib", "int", 2, 2, 1),
        (14, "BIB", "string", 2, 2, 2),
        (15, "Result id", "string", 1, 2, 1),
    ]

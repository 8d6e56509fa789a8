"""End-to-end CLI tests, from ingesting landing files to querying results."""

import pyarrow.parquet as pq
import pytest

from tests.support import csv_line, write_landing_file, tuples
from ultralake.cli import main
from ultralake.plans.catalog import JOBS


def test_lists_every_job_with_description(capsys):
    main(["jobs"])

    output = capsys.readouterr().out
    assert len(output.splitlines()) == 2 * len(JOBS)
    assert (
        "distance_range_slice(min_km, max_km)\n    Serve the distance slider" in output
    )


def test_runs_jobs_and_queries_against_refreshed_warehouse(
    spark, landing_folder, tmp_path, capsys
):
    write_landing_file(
        landing_folder, "a.csv", csv_line(), csv_line(), csv_line(country="NOR")
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    main(["refresh", "--landing", str(landing_folder), *warehouse_args])
    main(
        [
            "run",
            "top_countries",
            *warehouse_args,
            "--set",
            "k=1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    main(
        [
            "run",
            "merged_result_audit",
            *warehouse_args,
            "--output",
            str(tmp_path / "merged"),
        ]
    )
    main(["ask", "Who won?", "How many countries took part in 2018?", *warehouse_args])
    main(
        [
            "sql",
            "SELECT min(`Event distance/length`) FROM races_bronze.raw_results",
            *warehouse_args,
        ]
    )

    output = capsys.readouterr().out
    assert tuples(pq.read_table(tmp_path / "top")) == [("NOR", 1, 10.25)]
    assert tuples(pq.read_table(tmp_path / "merged"), "copies", "deliveries") == [
        (2, 1)
    ]
    assert "|countries where year_of_event = 2018|NULL|2.0" in output
    assert "['who', 'won'] are not understood" in output
    assert "|50km" in output


def test_audits_landing_folder_in_place(spark, landing_folder, tmp_path):
    landing_file = write_landing_file(
        landing_folder, "week 1+2.csv", csv_line(), "", csv_line(finishers="n/a")
    )

    for job in ("landing_manifest", "landing_malformed_records"):
        main(
            [
                "run",
                job,
                "--landing",
                str(landing_folder),
                "--output",
                str(tmp_path / job),
            ]
        )

    manifest = pq.read_table(tmp_path / "landing_manifest")
    malformed = pq.read_table(tmp_path / "landing_malformed_records")
    assert tuples(manifest, "file_name", "size_bytes", "record_count") == [
        (landing_file.name, landing_file.stat().st_size, 2)
    ]
    assert tuples(malformed, "line_number", "reason") == [(4, "bad_number")]
    assert tuples(malformed, "file_id") == tuples(manifest, "file_id")


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (
            ["run", "top_events", "--tables", "x", "--set", "n=3"],
            "top_events takes ['k']",
        ),
        (["run", "top_events", "--tables", "x", "--set", "3"], "NAME=VALUE"),
        (["run", "silver_results", "--tables", "x"], "--set location=DIR"),
        (
            ["run", "top_events", "--warehouse", "/nowhere"],
            "has no table silver.results",
        ),
        (["run", "top_events", "--landing", "x"], "needs stored_results"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)

    assert complaint in capsys.readouterr().err

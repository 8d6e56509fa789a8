"""Tests for how many times a load scans existing warehouse rows."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import frame, make_raw_record, result, tuples
from ultralake import schemas
from ultralake.operators import sieve
from ultralake.operators.ledger import build_load_ledger
from ultralake.sources import tables

RAW_WITH_FILE_NAME_SCHEMA = schemas.schema(schemas.RAW, file_name=schemas.TEXT)
COUNT_COLUMNS = tables.LOAD_LEDGER.schema.names[3:]


@pytest.fixture(params=[1, sieve.WORDS], ids=["crowded", "roomy"], autouse=True)
def words(request, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", request.param)


def with_read_counter(df, accumulator):
    """Wrap the DataFrame so that each row read increments the accumulator."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.coalesce(1).mapInArrow(count_rows, df.schema)


def test_load_ledger_scans_archive_once(spark):
    # Synthetic data covering duplicates, event name variants, nulls and invalid records.
    archive = [
        make_raw_record(),
        make_raw_record(),
        make_raw_record(name=None),
        make_raw_record(name="Moor Run"),
    ]
    archive += [make_raw_record(country="FIN", label="6d"), make_raw_record(dates=None)]
    records_by_file = {
        1: [
            make_raw_record(name=' "Lake Loop" (SWE)', dates="06.-07.01.2018"),
            make_raw_record(country="FIN"),
        ],
        2: [
            make_raw_record(country="FIN"),
            make_raw_record(country="fin"),
            make_raw_record(name=None),
            make_raw_record(dates=None),
        ],
        3: [make_raw_record(name="Fell Run", born=None), {}],
        4: [],
    }
    records = [
        row
        | dict(
            delivery_id=n,
            file_name="a.csv",
            landed_at=datetime(2023, 5, 9 - n, tzinfo=UTC),
        )
        for n, rows in records_by_file.items()
        for row in rows
    ]
    rows_read = spark.sparkContext.accumulator(0)
    archive_df = with_read_counter(frame(spark, schemas.RAW, archive), rows_read)
    archive_df = archive_df.withColumn("file_name", lit(None).cast("string"))
    files_df = spark.range(1, 5).toDF("file_id")

    ledger_df = build_load_ledger(
        archive_df.union(frame(spark, RAW_WITH_FILE_NAME_SCHEMA, records)), files_df
    )

    assert tuples(ledger_df, "file_id", *COUNT_COLUMNS) == [
        (1, 2, 0, 1, 1, 0),
        (2, 4, 1, 1, 1, 1),
        (3, 2, 1, 0, 0, 1),
        (4, 0, 0, 0, 0, 0),
    ]
    assert rows_read.value == len(archive)
    assert (
        tuples(build_load_ledger(archive_df, files_df), *COUNT_COLUMNS)
        == [(0, 0, 0, 0, 0)] * 4
    )

"""Test streaming job recovery from a failure between the sink write and the batch commit."""

from datetime import date
from functools import partial
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FailingWarehouse,
    arrow_table,
    frame,
    make_raw_record,
    result,
    run_sql,
    tuples,
)
from ultralake import schemas
from ultralake.plans import sql
from ultralake.plans.cleaning import silver_results_stream
from ultralake.session import SPLIT_SIZE, SPLIT_WITHOUT_IDS
from ultralake.sources import inputs, tables
from ultralake.sources.warehouse import Warehouse, stream_parquet
from ultralake.streaming import monitors, serving
from ultralake.streaming.increments import process_available_batches, replay

FIRST_BATCH = [make_raw_record(), make_raw_record(), make_raw_record(country="XXX")]
SECOND_BATCH = [
    make_raw_record(club="Club Z"),
    make_raw_record(dates="06.01.1798"),
    make_raw_record(performance="04:52:39 h"),
]


@pytest.fixture
def arrive(spark, landing_folder):
    """Provide a helper that adds a Parquet file to the landing folder and streams the folder."""

    def add_file(schema, rows):
        file_index = len(list(landing_folder.iterdir()))
        pq.write_table(
            arrow_table(schema, rows), landing_folder / f"{file_index}.parquet"
        )
        return stream_parquet(spark, str(landing_folder), schema)

    return add_file


@pytest.fixture
def interrupted(warehouse, arrive):
    """Run a job on two batches, failing the second after it writes to `table`, then retrying."""

    def run(job, table, schema, first_batch, second_batch):
        job(warehouse, arrive(schema, first_batch))
        stream = arrive(schema, second_batch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(FailingWarehouse(warehouse, table, after_writing=True), stream)
        job(warehouse, stream)

    return run


@pytest.mark.parametrize(
    "job, schema, row",
    [
        (
            partial(monitors.track_delivery_quality, late_after_days=30),
            schemas.RAW,
            make_raw_record(),
        ),
        (serving.upsert_events, schemas.CLEANED, result()),
    ],
)
def test_missing_checkpoint_raises_instead_of_double_counting(
    warehouse, arrive, tmp_path, job, schema, row
):
    stream = arrive(schema, [row])
    job(warehouse, stream)
    copy_path = copytree(
        tmp_path / "warehouse", tmp_path / "copy", ignore=ignore_patterns("_progress")
    )

    with pytest.raises(FileNotFoundError, match="is lost"):
        job(Warehouse(warehouse.spark, str(copy_path)), stream)


def test_upsert_writes_only_affected_partitions(warehouse, arrive, tmp_path):
    editions = [result(date=date(year, 1, 6)) for year in (2016, 2017, 2018)]
    undated = result(date=None, event_id="moved")
    serving.upsert_events(warehouse, arrive(schemas.CLEANED, [*editions, undated]))

    serving.upsert_events(warehouse, arrive(schemas.CLEANED, [editions[1]]))
    serving.upsert_events(
        warehouse, arrive(schemas.CLEANED, [result(event_id="moved")])
    )

    written_partitions = tmp_path.glob(
        "warehouse/gold/*/v*/increment=results-00000001/part=*"
    )
    assert [folder.name for folder in written_partitions] == ["part=p2017"]
    events = warehouse.read(tables.EVENTS_WITH_COUNTS).selectExpr(
        "year(event_date)", "total_results"
    )
    assert tuples(events) == [(2016, 1), (2017, 2), (2018, 1), (2018, 2)]


def test_silver_stream_keeps_one_intact_row_per_valid_result(spark, sample):
    columns = ", ".join(schemas.CLEANED.names)
    valid_rows = run_sql(
        sample, f"{sql.statement('shared/cleaned_raw')} SELECT {columns} FROM valid"
    )

    stored = silver_results_stream(spark, sample).toArrow()

    assert tuples(stored, "result_id") == sorted(set(tuples(valid_rows, "result_id")))
    assert set(tuples(stored)) <= set(tuples(valid_rows))


def test_participation_counts_each_result_and_race_once(warehouse, interrupted):
    interrupted(
        monitors.track_participation,
        tables.RACE_PARTICIPATION,
        schemas.RAW,
        FIRST_BATCH,
        SECOND_BATCH,
    )

    assert tuples(warehouse.read(tables.PARTICIPATION)) == [
        (1798, "distance", 1, 1),
        (2018, "distance", 2, 1),
    ]


def test_delivery_quality_counts_each_row_once(warehouse, interrupted):
    job = partial(monitors.track_delivery_quality, late_after_days=30)

    interrupted(job, tables.DELIVERY_QUALITY, schemas.RAW, FIRST_BATCH, SECOND_BATCH)

    assert tuples(warehouse.read(tables.DELIVERY_QUALITY)) == [
        (date(2018, 1, 8), 6, 1, 1)
    ]


def test_event_upsert_is_idempotent_on_retry(warehouse, interrupted):
    second_batch = [result(finishers=4), result(name="Moor Run", finishers=None)]

    interrupted(
        serving.upsert_events,
        tables.EVENTS_WITH_COUNTS,
        schemas.CLEANED,
        [result()],
        second_batch,
    )

    columns = "event_name", "event_number_of_finishers", "total_results"
    assert tuples(warehouse.read(tables.EVENTS_WITH_COUNTS), *columns) == [
        ("Lake Loop (SWE)", 7, 2),
        ("Moor Run", None, 1),
    ]


def test_interrupted_replay_resumes_without_duplicates(spark, tmp_path):
    df = spark.range(30)
    folder = str(tmp_path / "inbox")

    next(replay(df, folder, "id", 3))
    assert 0 < len(pq.read_table(f"{folder}/arrived")) < 30

    assert len(list(replay(df, folder, "id", 3))) == 3
    assert tuples(pq.read_table(f"{folder}/arrived")) == tuples(df)


def test_batches_enable_aqe_for_skew_handling(arrive, tmp_path):
    conf_values = []

    def capture_conf(batch_df, _):
        conf_values.append(batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    process_available_batches(
        arrive(schemas.RAW, FIRST_BATCH), str(tmp_path / "table"), "raw", capture_conf
    )

    assert conf_values == ["true"]


def test_split_size_override_applies_only_to_batches(spark, arrive, tmp_path):
    conf_values = []

    def capture_conf(batch_df, _):
        conf_values.append(batch_df.sparkSession.conf.get(SPLIT_SIZE))

    process_available_batches(
        arrive(schemas.RAW, FIRST_BATCH), str(tmp_path / "table"), "raw", capture_conf
    )

    assert conf_values == [str(SPLIT_WITHOUT_IDS)]
    assert spark.conf.get(SPLIT_SIZE, None) is None

"""Test that a larger raw table scales out to more tasks without increasing per-task memory.

Split, partition, memory page and sieve sizes are scaled down to match the test tables. The job
runs in a separate process, and each task's peak memory is read from the Spark event log.
"""

import json
import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table, make_raw_record, start_session
from ultralake import schemas
from ultralake.operators import sieve
from ultralake.plans.reports import top_events_from_raw

FINISHERS_PER_RACE = 3600
RACE_COUNTS = {"small": 2, "large": 16}
SCALED_DOWN_CONFIG = {
    "spark.buffer.pageSize": "64k",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def write_races(source: Path, num_races: int) -> None:
    """Write synthetic race results, duplicating each race across two files."""
    folder = source / "raw_results.parquet"
    folder.mkdir(parents=True)
    times = [
        f"5:{place // 60:02d}:{place % 60:02d} h" for place in range(FINISHERS_PER_RACE)
    ]
    for race in range(num_races):
        rows = [
            make_raw_record(name=f"Race {race:02d} (SWE)", performance=time)
            for time in times
        ]
        for copy_index in range(2):
            pq.write_table(
                arrow_table(schemas.RAW, rows), folder / f"{race}-{copy_index}.parquet"
            )


def run_job(work: Path) -> dict[str, list]:
    sieve.WORDS = 2**10
    spark = start_session(work, SCALED_DOWN_CONFIG | {"spark.eventLog.dir": str(work)})
    top_events = {}
    for size in RACE_COUNTS:
        spark.sparkContext.setLocalProperty("size", size)
        races = top_events_from_raw(spark, str(work / size)).collect()
        top_events[size] = [(race.event_name, race.total_finishers) for race in races]
    spark.stop()
    return top_events


def read_peak_memory(log_file: Path) -> Counter:
    size_by_stage, peak_memory = {}, Counter()
    with log_file.open(encoding="utf-8") as log:
        for event in map(json.loads, log):
            if event["Event"] == "SparkListenerStageSubmitted":
                size_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("size")
            elif "Task Metrics" in event:
                size = size_by_stage[event["Stage ID"]]
                peak_memory[size] = max(
                    peak_memory[size], event["Task Metrics"]["Peak Execution Memory"]
                )
    return peak_memory


def test_top_events_task_memory_stays_bounded_with_8x_input(tmp_path):
    for size, num_races in RACE_COUNTS.items():
        write_races(tmp_path / size, num_races)

    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        top_events = pool.submit(run_job, tmp_path).result()

    assert top_events["large"] == [
        (f"Race {race:02d} (SWE)", FINISHERS_PER_RACE) for race in range(10)
    ]
    peak_memory = read_peak_memory(next(tmp_path.glob("local-*")))
    assert 0 < peak_memory["large"] < 1.5 * peak_memory["small"]

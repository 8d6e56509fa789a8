"""Spark session defaults, partition sizing and concurrent execution of actions."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by large races, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Pack small delivery files together and split highly compressed result files.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording a call site for every expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use the JVM's case mappings, since loading ICU's takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
OPEN_COST = "spark.sql.files.openCostInBytes"
# Parquet size of about 700,000 results, which one task can sort in memory.
SPLIT_WITHOUT_IDS = 8 * 2**20
SPLIT_WITH_IDS = 32 * 2**20

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Shuffle size of about 700,000 hashes, which one task can count in memory.
MAX_ADVISORY_PARTITION_BYTES = 8 * 2**20

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BATCHED = 2**20

# Maps each overridden (session, setting) pair to its original value and active limits.
_active_limits: dict[tuple[SparkSession, str], tuple[str | None, list[int]]] = {}
_limits_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULTS`, overridden by `settings`.

    If `master` is omitted, spark-submit determines it.
    """
    builder = SparkSession.builder.appName("ultralake").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_splits(spark: SparkSession, most: int = SPLIT_WITHOUT_IDS) -> Iterator[None]:
    """Temporarily cap input partitions at `most` bytes.

    Results are up to 50 times larger in memory than in Parquet, so sorting or counting a
    default-sized split spills to disk. Small files are still packed together.
    """
    with config_upper_bound(spark, SPLIT_SIZE, most), config_upper_bound(
        spark, OPEN_COST, most // 64
    ):
        yield


@contextmanager
def small_shuffles(rows: DataFrame, *more: DataFrame) -> Iterator[None]:
    """Temporarily scale the shuffle partition count with the input to bound partition size.

    Shuffles use at least as many partitions as the inputs combined, and only small partitions are
    coalesced. Enter `small_splits` first. Pass source tables rather than derived DataFrames, since
    getting the partition count executes any upstream shuffle.
    """
    spark = rows.sparkSession
    num_partitions = sum(df.select().rdd.getNumPartitions() for df in (rows, *more))
    setting = (
        INITIAL_PARTITIONS
        if spark.conf.get(INITIAL_PARTITIONS, None)
        else SHUFFLE_PARTITIONS
    )
    with config_lower_bound(spark, setting, num_partitions), config_upper_bound(
        spark, ADVISORY_PARTITION_SIZE, MAX_ADVISORY_PARTITION_BYTES
    ):
        yield


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the Arrow batches sent to Python workers at about 1 MiB.

    Several copies of each batch are held off-heap, where Spark cannot track or spill them.
    """
    return config_upper_bound(spark, BATCH_SIZE, MOST_BATCHED)


def config_upper_bound(
    spark: SparkSession, setting: str, limit: int
) -> AbstractContextManager:
    """Temporarily cap a count or size setting at `limit`. Thread-safe."""
    return _apply_config_bound(spark, setting, limit, min)


def config_lower_bound(
    spark: SparkSession, setting: str, limit: int
) -> AbstractContextManager:
    """Temporarily raise a count or size setting to at least `limit`. Thread-safe."""
    return _apply_config_bound(
        spark, setting, max(limit, _parse_size(spark.conf.get(setting))), max
    )


@contextmanager
def _apply_config_bound(
    spark: SparkSession, setting: str, limit: int, strictest: Callable
) -> Iterator[None]:
    key = spark, setting

    def update_config() -> None:
        if limits and (
            original is None
            or strictest(*limits, _parse_size(original)) != _parse_size(original)
        ):
            spark.conf.set(setting, strictest(limits))
        elif original is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, original)

    with _limits_lock:
        original, limits = _active_limits.setdefault(
            key, (spark.conf.get(setting, None), [])
        )
        limits.append(limit)
        update_config()
    try:
        yield
    finally:
        with _limits_lock:
            limits.remove(limit)
            if not limits:
                del _active_limits[key]
            update_config()


def _parse_size(value: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", value.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
        return [future.result() for future in futures]

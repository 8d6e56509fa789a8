"""Helpers to run streams with the available-now trigger and replay stored tables as streams."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from ultralake.session import config_upper_bound, small_splits
from ultralake.sources import files
from ultralake.sources.warehouse import (
    CHECKPOINT_SUBDIR,
    list_increments,
    stream_parquet,
)

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def increment_name(feed: str, batch_id: int) -> str:
    """Return the warehouse increment name for a feed's micro-batch."""
    return f"{feed}-{batch_id:08d}"


def process_available_batches(
    stream_df: DataFrame,
    version_dir: str,
    feed: str,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Pass each new micro-batch to `process_batch` with its increment name, then stop.

    The checkpoint is stored in `version_dir`, a version of a table that `process_batch` writes.
    An interrupted batch is retried with the same rows and increment name. Retries are idempotent
    because the warehouse skips increments that it has already committed.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{version_dir}/{CHECKPOINT_SUBDIR}/{feed}"
    committed = [
        name
        for name in list_increments(spark, version_dir)
        if name.startswith(f"{feed}-")
    ]
    if committed and not files.exists(
        spark, f"{checkpoint_dir}/offsets/{int(committed[-1].split('-')[1])}"
    ):
        raise FileNotFoundError(
            f"{checkpoint_dir} is lost, so new rows cannot be told from stored ones"
        )
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, increment_name(feed, batch_id))
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with _limit_listing_parallelism(spark), small_splits(spark):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            if query.isActive:
                query.stop()


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap file listing parallelism. By default Spark starts a task per new file, however small."""
    max_tasks = (
        spark.conf.get(LISTING_PARALLELISM_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return config_upper_bound(spark, LISTING_PARALLELISM_KEY, int(max_tasks))


def assign_increment(key_column: str, num_increments: int) -> Column:
    """Hash `key_column` to a zero-based increment index below `num_increments`."""
    return pmod(xxhash64(key_column), lit(num_increments))


def replay(
    df: DataFrame, replay_dir: str, key_column: str, num_increments: int
) -> Iterator[DataFrame]:
    """Replay `df` unchanged into `replay_dir`, yielding a file stream after each increment.

    Rows with the same `key_column` value arrive in the same increment; order is otherwise arbitrary.
    The rows are written only once per directory, so an interrupted replay is safe to rerun.
    """
    spark = df.sparkSession
    pending_dir = f"{replay_dir}/waiting"
    source_dir = f"{replay_dir}/arrived"
    if not files.exists(spark, pending_dir):
        with files.publishing(spark, pending_dir) as staging_dir:
            assigned_df = df.withColumn(
                "turn", assign_increment(key_column, num_increments)
            )
            assigned_df.write.partitionBy("turn").parquet(staging_dir)
    files.make_folder(spark, source_dir)
    for index in range(num_increments):
        if files.exists(spark, f"{pending_dir}/turn={index}"):
            files.rename(spark, f"{pending_dir}/turn={index}", f"{source_dir}/{index}")
        yield stream_parquet(spark, source_dir, df.schema)

"""Working space in the shared folder named by `spark.checkpoint.dir`.

What is kept there outlives any executor, so a job that loses one carries on from it.
"""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ultralake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ultralake-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _local_temp_dir().name


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named scratch directory and return its path."""
    scratch_dir = files.qualify_path(
        spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
    )
    files.make_folder(spark, scratch_dir)
    return scratch_dir


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted when the Spark application exits."""
    temp_dir = create_scratch_dir(spark, prefix)
    fs, hadoop_path = files.resolve(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and provides size
    statistics for join planning. `options` are passed to the Parquet writer.
    """
    path = f"{create_temp_dir(rows.sparkSession, prefix)}/rows"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

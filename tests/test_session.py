"""Test that session config limits apply only while their context managers are active."""

import pyarrow as pa
import pytest

from tests.support import settings
from ultralake.session import (
    BATCH_SIZE,
    INITIAL_PARTITIONS,
    ADVISORY_PARTITION_SIZE,
    MAX_ADVISORY_PARTITION_BYTES,
    SHUFFLE_PARTITIONS,
    SPLIT_SIZE,
    config_upper_bound,
    limit_arrow_batch_size,
    small_shuffles,
    small_splits,
)


def test_config_limits_can_exit_in_any_order(spark):
    first = config_upper_bound(spark, SPLIT_SIZE, 1000)
    second = config_upper_bound(spark, SPLIT_SIZE, 2000)

    first.__enter__()
    with second:
        assert spark.conf.get(SPLIT_SIZE) == "1000"
        first.__exit__(None, None, None)
        assert spark.conf.get(SPLIT_SIZE) == "2000"

    assert spark.conf.get(SPLIT_SIZE, None) is None


def test_smaller_session_split_size_is_preserved(spark):
    with settings(spark, {SPLIT_SIZE: "1MB"}):
        with small_splits(spark):
            assert spark.conf.get(SPLIT_SIZE) == "1MB"
        assert spark.conf.get(SPLIT_SIZE) == "1MB"


@pytest.mark.parametrize("setting", [SHUFFLE_PARTITIONS, INITIAL_PARTITIONS])
@pytest.mark.parametrize("own, held", [("2", "30"), ("50", "50")])
def test_shuffle_partition_count_is_at_least_input_partition_count(
    spark, setting, own, held
):
    input_dfs = spark.range(100, numPartitions=20), spark.range(100, numPartitions=10)

    with settings(spark, {setting: own}):
        with small_shuffles(*input_dfs):
            assert spark.conf.get(setting) == held
            assert spark.conf.get(ADVISORY_PARTITION_SIZE) == str(
                MAX_ADVISORY_PARTITION_BYTES
            )
        assert spark.conf.get(setting) == own
        assert spark.conf.get(ADVISORY_PARTITION_SIZE, None) is None


def test_arrow_batches_are_capped_near_one_megabyte_without_losing_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    df = spark.range(2000, numPartitions=1).selectExpr("repeat('x', 4000) AS text")
    original_batch_size = spark.conf.get(BATCH_SIZE)

    with limit_arrow_batch_size(spark):
        batch_stats = df.mapInArrow(measure_batches, "rows long, size long").collect()

    assert sum(batch.rows for batch in batch_stats) == 2000
    assert max(batch.size for batch in batch_stats) < 1.1 * 2**20
    assert spark.conf.get(BATCH_SIZE) == original_batch_size

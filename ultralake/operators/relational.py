"""Shared DataFrame helpers that avoid redundant computation and handle data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from ultralake.functions.figures import total
from ultralake.operators import sieve


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_column: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column with each one's label."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Spark pushes a plain filter below projections, inlining a column's full expression at every
    reference. It cannot push a filter below the generator that produces its input.
    """
    flagged = df.withColumn("_keep", explode(array(condition)))
    return flagged.filter(col("_keep")).drop("_keep")


def top_k(
    df: DataFrame, sort_column: str, k: int, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows by `sort_column`, with `tiebreakers` ascending and nulls first."""
    return df.orderBy(desc(sort_column), *tiebreakers).limit(k)


def unpivot_metrics(
    metrics: DataFrame, name_column: str, value_column: str
) -> DataFrame:
    """Unpivot a single row of metrics into one (`name_column`, `value_column`) row per metric."""
    return metrics.unpivot([], metrics.columns, name_column, value_column)


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    return df.agg(array(*agg_structs).alias("summaries")).select(inline("summaries"))


def build_lookup(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame with skewed keys.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A plain `groupBy` on the join key passes its partitioning to the join, which disables
    this optimisation. Grouping by an extra column derived from the key keeps it enabled.
    """
    grouped = df.groupBy(*keys, F.hash(keys[0]).alias("_apart"))
    return grouped.agg(*aggregates).drop("_apart")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on `keys` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def sort_with_tiebreaker(df: DataFrame, key: str) -> DataFrame:
    """Sort by `key`, breaking ties by source partition ID.

    The tiebreaker lets Spark spread the rows of a skewed key across many tasks, even if they are
    exact duplicates.
    """
    return (
        df.withColumn("_task", spark_partition_id()).orderBy(key, "_task").drop("_task")
    )


def count_distinct_keys(df: DataFrame, key: str, *conditions: Column) -> DataFrame:
    """Return one row with the exact distinct count of a mostly unique key, excluding nulls.

    If `conditions` are given, return one count per condition, all computed in the same two passes.
    """
    key_hash = xxhash64(key)
    has_key = col(key).isNotNull()
    filters = {
        f"ids_{index}": cond for index, cond in enumerate(conditions or [lit(True)])
    }
    flagged = sieve.flag_matches(
        df, key_hash, sieve.build_duplicate_filter(df, key_hash)
    )
    # Keys known to be unique share one group, which is partially aggregated before the shuffle.
    groups = flagged.groupBy(when(col("is_caught"), col(key)).alias("suspect"))
    groups = groups.agg(
        *[count_if(has_key & cond).alias(name) for name, cond in filters.items()]
    )

    def count_keys_in_group(name: str) -> Column:
        return when(isnull("suspect"), col(name)).otherwise(least(name, lit(1)))

    return groups.agg(
        *[total(count_keys_in_group(name)).alias(name) for name in filters]
    )

"""Test the physical plan properties that jobs need in order to scale to a large cluster."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from tests.support import result, settings, tuples
from ultralake.operators import cleaning
from ultralake.operators.relational import sort_with_tiebreaker
from ultralake.plans.catalog import JOBS
from ultralake.sources import inputs, tables


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_sort_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(4000, numPartitions=8).select(
        least("id", lit(3)).alias("key")
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_pdf = (
            sort_with_tiebreaker(skewed_df, "key")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )

    assert sorted_pdf.key.tolist() == [0, 1, 2] + [3] * 3997
    assert sorted_pdf.task.value_counts().max() <= 1000


def test_cleaning_parses_once_and_preaggregates_before_single_shuffle_then_hashes(
    spark, sample
):
    cleaned_df = cleaning.clean_results(inputs.raw_results(spark, sample))
    pre_shuffle, post_shuffle = re.split(
        r"^\(\d+\) Exchange", get_query_plan(cleaned_df), flags=re.MULTILINE
    )

    assert pre_shuffle.count("round(") == 1
    assert "partial_max" in pre_shuffle
    assert (pre_shuffle.count("sha2("), post_shuffle.count("sha2(")) == (0, 3)


@pytest.mark.parametrize(
    "name",
    [
        "landing_malformed_records",
        "normalize_headers",
        "recompute_speed",
        "silver_results_complete",
        "stale_key_audit",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample, name):
    plan_operators = set(operators(JOBS[name](spark, sample)))

    assert plan_operators <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


@pytest.mark.parametrize(
    "name, in_scan",
    [
        (
            "top_countries",
            "struct<athlete_country:string,athlete_average_speed:double>",
        ),
        ("common_distances", "EqualTo(event_type,distance)"),
        ("distance_range_slice", "GreaterThanOrEqual(event_distance_km,45.0)"),
        ("distance_range_slice", "EqualTo(event_type,distance)"),
        ("event_year_slice", "In(year_of_event, [1977,2022])"),
        ("mart_fanout", "struct<event_id:string,athlete_id:string,event_type:string>"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, name, in_scan):
    assert in_scan in get_query_plan(JOBS[name](spark, sample))


@pytest.mark.parametrize(
    "name", ["top_countries", "top_events", "bronze_profile_report"]
)
def test_top_k_jobs_avoid_global_sort(spark, sample, name):
    plan = get_query_plan(JOBS[name](spark, sample))

    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["distance_range_slice", "event_year_slice"])
def test_slices_semi_join_facts_before_aggregation(spark, sample, name):
    plan = get_query_plan(JOBS[name](spark, sample))

    assert plan.index("Join type: LeftSemi") < plan.index("partial_sum(")


def test_duplicate_audit_avoids_shuffle_join_with_auto_broadcast_disabled(
    spark, sample
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_operators = operators(JOBS["merged_result_audit"](spark, sample))

    assert [name for name in plan_operators if name.endswith("Join")] == [
        "BroadcastHashJoin"
    ]

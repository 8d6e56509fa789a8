"""Compare the columns, types and rows of every job that has a SQL equivalent against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import assert_same_table, run_sql
from ultralake.plans import sql
from ultralake.plans.catalog import JOBS

ASCENDING_SORT_KEYS = {
    "common_distances": "event_distance_km",
    "duplicate_dimension_rows": "event_id",
    "mixed_type_rows": "event_id",
    "monthly_events": "month",
    "speed_by_age_gender": "athlete_age_category",
    "speed_by_distance": "event_distance_km",
    "speed_histogram": "speed_bucket",
    "yearly_participation": "year_of_event",
}
DESCENDING_SORT_KEYS = {"gender_conflicts": "cnt", "top_countries": "total_results"}
EMPTY_INPUT_ROW_COUNTS = {
    "ad_hoc_questions": 2,
    "approx_kpis_for_years": 1,
    "ingest_inferred_schema": 12,
    "speed_factor_model": 5,
    "speed_quartiles": 1,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, empty):
    """Yield futures for the selected jobs. Small jobs are mostly idle, so they run concurrently."""
    sources = {"test_job_matches_sql": sample, "test_job_handles_empty_tables": empty}
    cases = [
        (test.callspec.params["name"], sources[test.originalname])
        for test in request.session.items
        if test.module is request.module
    ]

    def run_job(name: str, source: str):
        return JOBS[name](spark, source).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(run_job), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(outcomes, sample, name):
    actual = outcomes[name, sample].result()

    assert actual.num_rows > 0
    assert_same_table(actual, run_sql(sample, sql.statement(name)))
    if column := (ASCENDING_SORT_KEYS | DESCENDING_SORT_KEYS).get(name):
        values = actual[column].drop_null().to_pylist()
        assert values == sorted(values, reverse=name in DESCENDING_SORT_KEYS)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(outcomes, empty, name):
    actual = outcomes[name, empty].result()

    if name in sql.names():
        assert_same_table(actual, run_sql(empty, sql.statement(name)))
    else:
        assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

"""Test that table row counts after multiple runs are exact and computed from shared scans."""

import pytest
from pyspark.sql.functions import expr

from tests.support import frame, result, tuples
from tests.test_query_plans import operators
from ultralake.operators import sieve
from ultralake.operators.relational import count_distinct_keys
from ultralake.sources import tables

POPULATED_TABLES = (
    tables.RESULTS,
    tables.FACTS,
    tables.ATHLETES,
    tables.MARTS["distance"],
)


@pytest.mark.parametrize("words", [1, sieve.WORDS], ids=["crowded", "roomy"])
def test_distinct_key_counts_are_exact_for_overlapping_subsets(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(540).selectExpr("id", "string(nullif(id % 500, 7)) AS key")
    predicates = map(expr, ["id < 30", "id >= 20", "id >= 490", "id < 0", "id = NULL"])

    assert tuples(count_distinct_keys(df, "key", *predicates)) == [(29, 499, 49, 0, 0)]
    assert operators(count_distinct_keys(df, "key")).count("Range") == 2

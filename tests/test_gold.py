"""Tests for the gold tables, which track appends and overwrites to the cleaned table."""

from tests.support import make_cleaned_df, result, tuples
from ultralake.plans.cleaning import silver_rule_upgrade
from ultralake.sources import inputs, tables


def test_hex_ids_are_stored_in_well_under_64_bytes(spark, warehouse, tmp_path):
    df = make_cleaned_df(spark, [result(performance=str(n)) for n in range(5000)])

    warehouse.replace(tables.FACTS, df.coalesce(1))

    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 5000 * 45

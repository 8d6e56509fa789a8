"""Tests for streaming jobs whose source is appended to or overwritten between runs."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_cleaned_df,
    make_raw_record,
    result,
    tuples,
    write_tables,
)
from ultralake.plans import reports, sql
from ultralake.plans.audits import stream_delivery_quality
from ultralake.sources import tables

EARLY = ("SWE", "SWE", "NOR")
LATE = ("SWE", "FIN")


def test_overwritten_export_is_fully_reprocessed(spark, tmp_path):
    totals = []
    for countries in (EARLY, EARLY + LATE, LATE):
        source = write_tables(
            tmp_path, {"raw_results": [make_raw_record(country=c) for c in countries]}
        )
        daily_quality_df = stream_delivery_quality(
            spark, source, str(tmp_path / "warehouse"), increments=2
        )
        totals += tuples(daily_quality_df, "total_rows")

    assert totals == [(3,), (5,), (2,)]


def test_sketches_are_updated_incrementally(spark, warehouse):
    warehouse.create(tables.RESULTS)
    kpis = []

    for increment, countries in ("early", EARLY), ("late", LATE), ("late", LATE):
        rows = [result(country=country) for country in countries] + [result(year=1999)]
        warehouse.append(tables.RESULTS, make_cleaned_df(spark, rows), increment)
        kpis += tuples(
            reports.approx_kpis_for_years(spark, warehouse), "total_rows", "results"
        )

    assert kpis == [(3, 2), (5, 3), (5, 3)]
    assert len(warehouse.increments(tables.YEARLY_SKETCHES)) == 2

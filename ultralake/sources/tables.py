"""Definitions of all warehouse tables written by the jobs."""

from dataclasses import replace

from ultralake import schemas
from ultralake.schemas import (
    BINARY,
    DATE,
    DISTANCE,
    INT,
    RACE_LENGTH_COLUMN,
    LONG,
    TEXT,
    TIME,
    select_fields,
    schema,
)
from ultralake.sources.warehouse import Table

# Partition by start year from 2015 onward. Earlier years have few results, so 2000-2014 uses
# five-year partitions and everything before 2000 shares a single partition.
_PERIOD_PARTITION_EXPR = """string(CASE
    WHEN event_date >= DATE '2015-01-01' THEN least(year(event_date), 2100)
    WHEN event_date >= DATE '2000-01-01' THEN year(event_date) div 5 * 5
    ELSE 0
END)"""
EVENT_DATE_LAYOUT = {"partition": _PERIOD_PARTITION_EXPR, "order": ("event_date",)}

RAW_RESULTS = Table(
    "bronze",
    "raw_results",
    "Every delivered record, untouched, under the headers of the source, and where it came from.",
    schema(schemas.DELIVERED, schemas.ORIGIN),
    # Keep row groups well below the `session.small_splits` size so files of any size can be split.
    group_rows=200_000,
)
WITHDRAWN_RESULTS = Table(
    "bronze",
    "withdrawn_results",
    "The raw rows of deliveries that were taken back out of the warehouse.",
    RAW_RESULTS.schema,
)
LOAD_LEDGER = Table(
    "bronze",
    "load_ledger",
    "Per loaded file, how many of its records were rejected, known, repeated or new.",
    schema(
        select_fields(schemas.LANDING_FILES, "file_id", "file_name", "landed_at"),
        total_records=LONG,
        rejected_records=LONG,
        known_records=LONG,
        repeated_records=LONG,
        new_results=LONG,
    ),
)
INFERRED_SCHEMA = Table(
    "bronze",
    "inferred_schema",
    "The columns of the seed file, under which all files are loaded into inferred_results.",
    schema(position=INT, header=TEXT, inferred_type=TEXT),
)
DELIVERY_QUALITY = Table(
    "bronze",
    "delivery_quality",
    "Rows that arrived, were rejected and came late, per UTC day of arrival.",
    schema(landing_day=DATE, total_rows=LONG, rejected_rows=LONG, late_rows=LONG),
    is_updated=True,
)

RESULTS = Table(
    "silver",
    "results",
    "Typed, valid results: one row per event, athlete profile and performance.",
    schemas.CLEANED,
    **EVENT_DATE_LAYOUT,
)
LENIENT_RESULTS = Table(
    "silver",
    "lenient_results",
    "Results under the earlier rules, with copies, unknown countries and speeds up to 25 km/h.",
    schemas.CLEANED,
    **EVENT_DATE_LAYOUT,
)
QUARANTINE = Table(
    "silver",
    "quarantine",
    "Raw rows that cleaning rejects, unchanged, with the reason.",
    schema(schemas.RAW, reason=TEXT),
)
COUNTED_RESULTS = Table(
    "silver",
    "counted_results",
    "The results that the participation figures already include.",
    select_fields(
        schemas.CLEANED, "result_id", "event_date", "event_type", "event_name"
    ),
    **EVENT_DATE_LAYOUT,
)

EVENTS = Table(
    "gold",
    "dim_event",
    "One row per race name and start date, showing one of its classes.",
    schemas.EVENTS,
    **EVENT_DATE_LAYOUT,
    is_updated=True,
)
EVENTS_WITH_COUNTS = Table(
    "gold",
    "dim_event_counted",
    "The event dimension with the number of results per event, kept current by a stream.",
    schema(schemas.EVENTS, total_results=LONG),
    **EVENT_DATE_LAYOUT,
    is_updated=True,
)
EVENT_CLASSES = Table(
    "gold",
    "dim_event_class",
    "One row per class of an event, with its declared finishers and its listed results.",
    schema(
        select_fields(schemas.CLEANED, "event_id", RACE_LENGTH_COLUMN),
        listed_results=LONG,
        declared_finishers=INT,
        missing_results=LONG,
        event_classes=LONG,
        event_finishers=LONG,
    ),
)
ATHLETES = Table(
    "gold",
    "dim_athlete",
    "Demographic profiles (country, birth year, gender, age category), not persons.",
    schemas.ATHLETES,
)
FACTS = Table(
    "gold",
    "fct_results",
    "One row per dated result, with its own race type, performance and speed.",
    schemas.FACTS,
    partition="event_type",
)
MARTS = {
    DISTANCE: Table(
        "gold",
        "mart_distance_events",
        "Results of races over a fixed length, with their event and athlete attributes.",
        schemas.MART,
    ),
    TIME: Table(
        "gold",
        "mart_time_events",
        "Results of races over a fixed time, with their event and athlete attributes.",
        schemas.MART,
    ),
}
RACE_PARTICIPATION = Table(
    "gold",
    "race_participation",
    "Valid results per start year, race type and race name.",
    schema(start_year=INT, event_type=TEXT, event_name=TEXT, total_results=LONG),
    is_updated=True,
)
PARTICIPATION = Table(
    "gold",
    "participation",
    "Valid results and distinct races per start year and race type.",
    schema(start_year=INT, event_type=TEXT, total_results=LONG, unique_events=LONG),
    is_updated=True,
)
YEARLY_SKETCHES = Table(
    "gold",
    "yearly_sketches",
    "Per year, HyperLogLog sketches of results, races and profiles that merge across years.",
    schema(
        year_of_event=INT,
        total_rows=LONG,
        results=BINARY,
        events=BINARY,
        profiles=BINARY,
    ),
    is_updated=True,
)

REPAIRED_FACTS = replace(FACTS, layer="repaired", description="One fact per result.")
REPAIRED_EVENTS = replace(EVENTS, layer="repaired", description="One row per event id.")
REPAIRED_ATHLETES = replace(
    ATHLETES, layer="repaired", description="One row per profile id."
)
UNTYPED_FACTS = Table(
    "repaired", "untyped_facts", "Facts that fit neither mart.", schemas.FACTS
)
_WIDE_MART_SCHEMA = schema(
    select_fields(schemas.CLEANED, "result_id", "event_type", "event_id", "athlete_id"),
    schemas.MART[1:9],
    select_fields(schemas.EVENTS, "event_number_of_finishers"),
    schemas.MART[9:],
)
REPAIRED_MARTS = {
    event_type: replace(mart, layer="repaired", schema=_WIDE_MART_SCHEMA)
    for event_type, mart in MARTS.items()
}

ALL_TABLES = (
    RAW_RESULTS,
    WITHDRAWN_RESULTS,
    LOAD_LEDGER,
    INFERRED_SCHEMA,
    DELIVERY_QUALITY,
    RESULTS,
    LENIENT_RESULTS,
    QUARANTINE,
    COUNTED_RESULTS,
    EVENTS,
    EVENTS_WITH_COUNTS,
    EVENT_CLASSES,
    ATHLETES,
    FACTS,
    *MARTS.values(),
    RACE_PARTICIPATION,
    PARTICIPATION,
    YEARLY_SKETCHES,
    REPAIRED_FACTS,
    REPAIRED_EVENTS,
    REPAIRED_ATHLETES,
    UNTYPED_FACTS,
    *REPAIRED_MARTS.values(),
)

"""Streaming updates of the event dimension from cleaned rows, and of the marts from facts."""

from pyspark.sql import DataFrame

from ultralake import gold, schemas
from ultralake.operators.star import Star
from ultralake.sources import tables
from ultralake.sources.warehouse import Warehouse
from ultralake.streaming.increments import process_available_batches


def upsert_events(warehouse: Warehouse, results: DataFrame) -> None:
    """Upsert a stream of cleaned rows into the event dimension with result counts."""
    table = tables.EVENTS_WITH_COUNTS

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        gold.upsert_events(warehouse, table, batch_df, increment)

    warehouse.create(table)
    process_available_batches(
        results.select(*schemas.EVENTS.names),
        warehouse.path(table),
        "results",
        process_batch,
    )


def append_to_marts(
    warehouse: Warehouse, facts: DataFrame, events: DataFrame, athletes: DataFrame
) -> None:
    """Join a stream of facts with static dimensions and append the result to both marts."""

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        gold.append_marts(warehouse, Star(batch_df, events, athletes), increment)

    for table in tables.MARTS.values():
        warehouse.create(table)
    process_available_batches(
        facts, warehouse.path(tables.MARTS[schemas.DISTANCE]), "facts", process_batch
    )

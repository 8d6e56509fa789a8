"""Deterministic surrogate keys, hashed from row values so they match across runs and streams."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, sha2, xxhash64

from ultralake.schemas import PROFILE_COLUMNS

# Hash inputs for each ID. Changing these values or their order invalidates stored IDs.
SEPARATOR = "||"
ID_KEY_COLUMNS = {
    "event_id": ("event_name", "event_date"),
    "athlete_id": PROFILE_COLUMNS,
    "result_id": ("event_id", "athlete_id", "event_date", "athlete_performance"),
}
NATURAL_KEY_COLUMNS = (
    "event_date",
    "event_name",
    "athlete_performance",
    *PROFILE_COLUMNS,
)


@cache
def derived_id(name: str) -> Column:
    """Compute the ID `name` as the hex SHA-256 of its non-null key values joined by `SEPARATOR`."""
    return sha2(_joined(name), 256)


def result_natural_key() -> dict[str, Column]:
    """Return named key columns that match for two rows if and only if their `result_id`s would.

    Grouping by these avoids computing the IDs, and unlike hex digests they compress well in a shuffle.
    """
    non_profile_columns = {
        name: col(name) for name in NATURAL_KEY_COLUMNS if name not in PROFILE_COLUMNS
    }
    return {**non_profile_columns, "profile": _joined("athlete_id").alias("profile")}


@cache
def result_hash() -> Column:
    """Return a 64-bit hash of the result's natural key, omitting the date as it is costly to parse."""
    return xxhash64(
        *[
            column
            for name, column in result_natural_key().items()
            if name != "event_date"
        ]
    )


def event_hash() -> Column:
    """Return a 64-bit hash of the event key, shared by all results of an event."""
    return xxhash64(*ID_KEY_COLUMNS["event_id"])


def _joined(name: str) -> Column:
    return concat_ws(
        SEPARATOR, *[col(column).cast("string") for column in ID_KEY_COLUMNS[name]]
    )

"""Schemas and column names for the source records and derived tables."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()

# Distance races are scored by time over a fixed distance; time races by distance in a fixed time.
DISTANCE, TIME = "distance", "time"
EVENT_TYPES = (DISTANCE, TIME)

SPEED_COLUMN = "athlete_average_speed"
RACE_LENGTH_COLUMN = "event_distance_length"


def schema(*base_schemas: StructType, **columns) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source_schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of `source_schema`, in the given order."""
    return StructType([source_schema[name] for name in names])


# Expected column headers of a delivered CSV file.
HEADERS = (
    "Year of event",
    "Event dates",
    "Event name",
    "Event distance/length",
    "Event number of finishers",
    "Athlete performance",
    "Athlete club",
    "Athlete country",
    "Athlete year of birth",
    "Athlete gender",
    "Athlete age category",
    "Athlete average speed",
)

SOURCE = schema(
    year_of_event=INT,
    event_dates=TEXT,
    event_name=TEXT,
    event_distance_length=TEXT,
    event_number_of_finishers=INT,
    athlete_performance=TEXT,
    athlete_club=TEXT,
    athlete_country=TEXT,
    athlete_year_of_birth=DOUBLE,
    athlete_gender=TEXT,
    athlete_age_category=TEXT,
    athlete_average_speed=TEXT,
)
DELIVERED = schema(**{header: field.dataType for header, field in zip(HEADERS, SOURCE)})
RAW = schema(schema(delivery_id=LONG, landed_at=TIMESTAMP), SOURCE)
ORIGIN = schema(delivery_id=LONG, landed_at=TIMESTAMP, file_name=TEXT)
LANDING_FILES = schema(file_id=LONG, file_name=TEXT, landed_at=TIMESTAMP, csv_text=TEXT)

_TYPE_OVERRIDES = {"athlete_year_of_birth": INT, SPEED_COLUMN: DOUBLE}
CLEANED = schema(
    **{field.name: _TYPE_OVERRIDES.get(field.name, field.dataType) for field in SOURCE},
    event_distance_km=DOUBLE,
    event_type=TEXT,
    event_date=DATE,
    event_country=TEXT,
    event_id=TEXT,
    athlete_id=TEXT,
    result_id=TEXT,
)
MEASURES = schema(performance_seconds=DOUBLE, performance_km=DOUBLE, event_hours=DOUBLE)

EVENT_ATTRIBUTES = (
    "event_name",
    "event_type",
    RACE_LENGTH_COLUMN,
    "event_distance_km",
    "event_country",
    "event_date",
    "year_of_event",
)
PROFILE_COLUMNS = (
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
)
ID_COLUMNS = ("result_id", "event_id", "athlete_id")

EVENTS = schema(
    select_fields(CLEANED, "event_id", *EVENT_ATTRIBUTES),
    event_number_of_finishers=LONG,
)
ATHLETES = select_fields(CLEANED, "athlete_id", *PROFILE_COLUMNS)
FACTS = select_fields(
    CLEANED, *ID_COLUMNS, "event_type", "athlete_performance", SPEED_COLUMN
)
MART = select_fields(
    CLEANED,
    "result_id",
    "athlete_performance",
    SPEED_COLUMN,
    "event_name",
    RACE_LENGTH_COLUMN,
    "event_distance_km",
    "event_country",
    "event_date",
    "year_of_event",
    "athlete_country",
    "athlete_gender",
    "athlete_age_category",
    "athlete_year_of_birth",
)

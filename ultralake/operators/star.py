"""Star schema: the event and athlete dimensions, the fact table, and the marts that join them.

Dimensions have no broadcast hints. Spark broadcasts a dimension when its size is under
`spark.sql.autoBroadcastJoinThreshold`; otherwise it shuffles and AQE splits skewed partitions.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ultralake import schemas
from ultralake.functions.figures import distinct_count, row_count
from ultralake.operators import sieve
from ultralake.operators.relational import build_lookup
from ultralake.schemas import (
    EVENT_ATTRIBUTES,
    EVENT_TYPES,
    RACE_LENGTH_COLUMN,
    PROFILE_COLUMNS,
    SPEED_COLUMN,
)
from ultralake.sources import scratch

FINISHERS_COLUMN = "event_number_of_finishers"
# Hot key threshold: the maximum dimension rows per key that a single task should join.
CROWDED_KEY = 50_000


def build_event_dimension(results: DataFrame) -> DataFrame:
    """Build the event dimension with one row per event, including `total_results`.

    All attributes come from the last row in sort order, so label, km and type are consistent.
    Finishers are summed over result rows; see `event_classes` for a total counting each class once.
    """
    # Selecting a row requires a sort, so hash-aggregate to roughly one row per class first.
    classes = results.groupBy("event_id", *EVENT_ATTRIBUTES)
    return _aggregate_events(
        classes.agg(F.sum(FINISHERS_COLUMN).alias(FINISHERS_COLUMN), row_count())
    )


def upsert_events(
    known: DataFrame, updates: DataFrame, keep_attributes: bool = False
) -> DataFrame:
    """Upsert event rows built from new results into the existing dimension `known`.

    With `keep_attributes`, only the totals of existing events change, so previously joined rows
    stay valid. If `updates` is small enough to broadcast, unaffected events are not shuffled.
    """
    matched = known.join(updates, "event_id", "left_semi")
    combined = matched.withColumn("is_kept", lit(keep_attributes)).unionByName(
        updates.withColumn("is_kept", lit(False)), allowMissingColumns=True
    )
    merged = _aggregate_events(combined, "is_kept").select(*known.columns)
    return known.join(updates, "event_id", "left_anti").unionByName(merged)


def _aggregate_events(rows: DataFrame, *priority_columns: str) -> DataFrame:
    sum_columns = FINISHERS_COLUMN, "total_results"
    events = rows.groupBy("event_id").agg(
        F.max(struct(*priority_columns, *EVENT_ATTRIBUTES)).alias("shown"),
        *[F.sum(name).alias(name) for name in sum_columns],
    )
    return events.select(
        "event_id", *[f"shown.{name}" for name in EVENT_ATTRIBUTES], *sum_columns
    )


def event_classes(results: DataFrame) -> DataFrame:
    """Compare listed results with declared finishers per event and label, and add event totals."""
    classes = results.groupBy("event_id", RACE_LENGTH_COLUMN).agg(
        distinct_count("result_id", "listed_results"),
        F.max(FINISHERS_COLUMN).alias("declared_finishers"),
    )
    event_window = Window.partitionBy("event_id")
    return classes.withColumns(
        {
            "missing_results": col("declared_finishers") - col("listed_results"),
            "event_classes": count("*").over(event_window),
            "event_finishers": F.sum("declared_finishers").over(event_window),
        }
    )


def build_athlete_dimension(results: DataFrame) -> DataFrame:
    """Return distinct profiles. Club is excluded: it is not in the id and would fan out joins."""
    return results.select(*schemas.ATHLETES.names).distinct()


def build_fact_table(results: DataFrame) -> DataFrame:
    """Build one fact per dated result, keeping its event type because an event may have both."""
    return _filter_dated_results(results).select(*schemas.FACTS.names)


def _filter_dated_results(results: DataFrame) -> DataFrame:
    return results.filter(col("event_date").isNotNull())


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Keys are not enforced and may be duplicated or missing."""

    facts: DataFrame
    events: DataFrame
    athletes: DataFrame

    def mart(self, event_type: str) -> DataFrame:
        """Return the facts of `event_type`, left-joined to both dimensions."""
        return self._joined.filter(col("event_type") == event_type).select(
            *schemas.MART.names
        )

    @cached_property
    def _joined(self) -> DataFrame:
        with_athletes = _join_dimension(self.facts, self.athletes, "athlete_id")
        return _join_dimension(
            with_athletes, self.events.drop("event_type"), "event_id"
        )

    def with_used_events_only(self) -> "Star":
        """Drop unreferenced events to avoid shuffling the full dimension for a small fact table."""
        event_ids = scratch.materialize(
            self.facts.select("event_id").distinct(), "used-event-ids"
        )
        events = scratch.materialize(
            self.events.join(event_ids, "event_id", "left_semi"), "used-events"
        )
        return replace(self, events=events)

    def of_events(self, condition: Column) -> "Star":
        """Filter the star to the event rows matching `condition` and their facts.

        The ids are materialized first so Spark knows when they are small enough to filter the
        facts during the scan.
        """
        events = self.events.filter(condition)
        event_ids = scratch.materialize(
            events.select("event_id").distinct(), "chosen-events"
        )
        return Star(
            self.facts.join(event_ids, "event_id", "left_semi"), events, self.athletes
        )

    def tally(self, *attributes: str) -> DataFrame:
        """Return partial aggregates of the joined rows, to be rolled up by type and `attributes`.

        `facts` counts fact rows and `rows` counts the joined rows they produce. `speeds` (a count),
        `speed_sum`, `min_speed` and `max_speed` aggregate the non-null speeds of the joined rows.

        Facts are pre-aggregated before joining the large event dimension. Dimension rows with the
        same key and attributes are counted instead of joined, so duplicate keys add no join cost.
        """
        profile_columns = [name for name in PROFILE_COLUMNS if name in attributes]
        event_columns = [
            name
            for name in EVENT_ATTRIBUTES
            if name in set(attributes) - {"event_type"}
        ]
        speed = col(SPEED_COLUMN)
        one = lit(1).cast("long")
        partials = self.facts.withColumns(
            dict(facts=one, rows=one, speeds=speed.isNotNull().cast("long"))
            | dict(speed_sum=speed, min_speed=speed, max_speed=speed)
        )
        partials = _apply_join_fanout(
            partials,
            _count_dimension_rows(self.athletes, "athlete_id", profile_columns),
            "athlete_id",
        )
        event_counts = _count_dimension_rows(self.events, "event_id", event_columns)
        if "athlete_id" in attributes:
            # An athlete rarely appears twice in an event, so pre-aggregation would not help.
            # Materializing lets Spark avoid shuffling the facts when the event side is small.
            event_counts = scratch.materialize(event_counts, "counted-events")
        else:
            partials = partials.groupBy("event_id", "event_type", *profile_columns).agg(
                *rollup_aggregates()
            )
        return _apply_join_fanout(partials, event_counts, "event_id")

    def mart_tally(
        self, *attributes: str, types: tuple[str, ...] = EVENT_TYPES
    ) -> DataFrame:
        """Return `tally` filtered to the marts of the given event types."""
        return self.tally(*attributes).filter(col("event_type").isin(*types))


class WideStar(Star):
    """A star with denormalized facts (full cleaned rows) and dimensions built to include them.

    Each event therefore has one row, and each fact's profile is in the athlete dimension. Most
    facts already hold the values a join would add, so only the rest are shuffled for the marts.
    """

    @classmethod
    def of(
        cls, results: DataFrame, events: DataFrame, athletes: DataFrame
    ) -> "WideStar":
        """Create a star with the same marts as one based on `build_fact_table(results)`."""
        return cls(_filter_dated_results(results), events, athletes)

    @cached_property
    def _joined(self) -> DataFrame:
        attributes = [name for name in EVENT_ATTRIBUTES if name != "event_type"]
        event_columns = ["event_id", *attributes]
        events = self.events.filter(col("event_id").isNotNull()).select(event_columns)
        unmatched_classes = self.facts.select(event_columns).distinct().subtract(events)
        event_hash = xxhash64(*event_columns)
        unmatched_filter = scratch.materialize(
            sieve.of(unmatched_classes, event_hash), "other-classes"
        )
        facts_to_join, matching_facts = sieve.split(
            self._with_profiles(), event_hash, unmatched_filter
        )
        return (
            facts_to_join.drop(*attributes)
            .join(events, "event_id", "left")
            .unionByName(matching_facts)
        )

    def _with_profiles(self) -> DataFrame:
        """Return one row per fact and profile matching its athlete id."""
        profile = struct(*PROFILE_COLUMNS)
        shared_id_profiles = self.athletes.join(
            _count_dimension_rows(self.athletes, "athlete_id", []), "athlete_id"
        )
        shared_id_profiles = scratch.materialize(
            shared_id_profiles.select("athlete_id", profile.alias("listed")),
            "shared-ids",
        )
        resolved_profile = coalesce(
            "listed", when(col("athlete_id").isNotNull(), profile)
        )
        joined = _join_dimension(
            self.facts, shared_id_profiles, "athlete_id"
        ).withColumn("listed", resolved_profile)
        return joined.drop(*PROFILE_COLUMNS).select("*", "listed.*")


def _count_dimension_rows(
    dimension: DataFrame, key: str, attributes: list[str]
) -> DataFrame:
    """Count `copies` per key and attributes. Without attributes, return only duplicate keys."""
    counts = build_lookup(dimension, [key, *attributes], row_count("copies"))
    return counts if attributes else counts.filter(col("copies") > 1)


def _apply_join_fanout(
    partials: DataFrame, dimension_counts: DataFrame, key: str
) -> DataFrame:
    fanout = coalesce("copies", lit(1))
    scaled = {name: col(name) * fanout for name in ("rows", "speeds", "speed_sum")}
    return (
        partials.join(dimension_counts, key, "left").withColumns(scaled).drop("copies")
    )


def _join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join facts to a dimension, handling key skew on the dimension side.

    Spark splits skewed partitions only on the left side of a left join, but on both sides of an
    inner join. Hot keys are guaranteed to match, so they can use an inner join.
    """
    if (hot_keys := _find_hot_keys(dimension, key)) is None:
        return facts.join(dimension, key, "left")
    unskewed_facts, unskewed_dim = (
        df.join(hot_keys, key, "left_anti") for df in (facts, dimension)
    )
    skewed_dim = dimension.join(hot_keys, key, "left_semi")
    return unskewed_facts.join(unskewed_dim, key, "left").unionByName(
        facts.join(skewed_dim, key)
    )


def _find_hot_keys(dimension: DataFrame, key: str) -> DataFrame | None:
    """Return the hot keys, or None. Each covers over 0.01% of the rows, so the result is small."""
    if (total_rows := dimension.count()) <= CROWDED_KEY:
        return None
    key_counts = dimension.groupBy(key).count()
    hot_keys = key_counts.filter(col("count") > max(CROWDED_KEY, total_rows / 10_000))
    hot_keys = scratch.materialize(hot_keys, "crowded-keys")
    return None if hot_keys.isEmpty() else broadcast(hot_keys)


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up partial aggregates from `Star.tally`."""
    sums = [
        F.sum(name).alias(name) for name in ("facts", "rows", "speeds", "speed_sum")
    ]
    return [
        *sums,
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
    ]


def rollup_mean_speed() -> Column:
    """Compute `avg_speed`, the mean of the non-null speeds, from partial aggregates."""
    return try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed")

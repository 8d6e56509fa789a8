"""Entity resolution for races: group a race's spelling variants and sponsor names into a series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    desc,
    lit,
    lower,
    replace,
    row_number,
    struct,
    xxhash64,
)

from ultralake.functions.figures import row_count
from ultralake.operators.components import smallest_connected
from ultralake.operators.relational import build_lookup
from ultralake.sources import scratch

NAME_COLUMN = "event_name"
RESULT_KEY = ("event_date", "athlete_id", "athlete_performance")
# Spark applies a window group limit before the shuffle only for limits up to 1,000.
MAX_PIVOTS_PER_PASS = 512


def link_race_series(results: DataFrame, min_shared: int) -> DataFrame:
    """Return each race name with the smallest name in its series and the series' name count.

    Names are linked if they differ only in case and spaces, or if they share at least `min_shared`
    results. A series is a connected component of the resulting graph.
    """
    names = scratch.materialize(
        results.select(NAME_COLUMN).dropna().distinct(), "race-names"
    )
    roots = _link_by_shared_results(
        _link_spelling_variants(names), _find_duplicate_candidates(results), min_shared
    )
    members = _with_series(names, roots)
    sizes = build_lookup(members, ["series_name"], row_count("series_size"))
    return members.join(sizes, "series_name").select(
        NAME_COLUMN, "series_name", "series_size"
    )


def _link_spelling_variants(names: DataFrame) -> DataFrame:
    normalized = names.withColumn("spelling", replace(lower(NAME_COLUMN), lit(" ")))
    pivots = build_lookup(normalized, ["spelling"], F.min(NAME_COLUMN).alias("pivot"))
    return normalized.join(pivots, "spelling").select(NAME_COLUMN, "pivot")


def _find_duplicate_candidates(results: DataFrame) -> DataFrame:
    """Return distinct (name, result) records for possible duplicates, found by counting hashes."""
    fingerprint = xxhash64(*RESULT_KEY).alias("fingerprint")
    records = results.select(NAME_COLUMN, *RESULT_KEY, fingerprint).dropna()
    duplicate_hashes = build_lookup(
        records, ["fingerprint"], row_count("spread")
    ).filter(col("spread") > 1)
    # Drop the join key before deduplicating, or all copies of a result would stay in one task.
    deduplicated = (
        records.join(duplicate_hashes, "fingerprint").drop("fingerprint").distinct()
    )
    return scratch.materialize(
        deduplicated.select("*", fingerprint), "repeated-filings"
    )


def _link_by_shared_results(
    edges: DataFrame, records: DataFrame, min_shared: int
) -> DataFrame:
    """Add edges between names that share results, and return each name's component root.

    Names that share a result are compared with a pivot among them rather than pairwise. A result
    is resolved once all its remaining names are in one series, which nearly always takes one pass.
    Unresolved results are retried with new pivots until none remain, so no link is missed.
    """
    unresolved = scratch.materialize(
        _apply_prefix_filter(records, min_shared), "unsettled"
    )
    size_window = Window.partitionBy("fingerprint").orderBy(
        desc("filings"), NAME_COLUMN
    )
    num_pivots = 1
    while True:
        ranked = unresolved.withColumn("turn", row_number().over(size_window))
        pivots = scratch.materialize(ranked.filter(col("turn") <= num_pivots), "pivots")
        new_edges = _verify_candidate_pairs(
            _generate_candidate_pairs(unresolved, pivots), records, min_shared
        )
        edges = smallest_connected(edges.union(new_edges))

        remaining = unresolved.drop("series_name").join(
            pivots, ["fingerprint", NAME_COLUMN], "left_anti"
        )
        unresolved = scratch.materialize(
            _filter_cross_series_results(_with_series(remaining, edges)), "unsettled"
        )
        if unresolved.isEmpty():
            return edges

        representatives = _find_representatives(
            _filter_cross_series_results(_with_series(records, edges)), min_shared
        )
        edges = edges.union(representatives)
        unresolved = unresolved.join(
            representatives.filter(f"{NAME_COLUMN} = stand_in"),
            NAME_COLUMN,
            "left_semi",
        )
        num_pivots = min(2 * num_pivots, MAX_PIVOTS_PER_PASS)


def _apply_prefix_filter(records: DataFrame, min_shared: int) -> DataFrame:
    """Drop each name's `min_shared` - 1 most frequent results.

    Two names that share enough results still match on the rarest one, while a placeholder result
    that appears under many unrelated names generates no candidate pairs.
    """
    frequency_key = struct("spread", "fingerprint")
    frequency_window = Window.partitionBy(NAME_COLUMN).orderBy(
        desc("spread"), desc("fingerprint")
    )
    ranked = records.withColumn("rank", row_number().over(frequency_window))
    cutoffs = ranked.filter(col("rank") == min_shared).select(
        NAME_COLUMN, frequency_key.alias("cut")
    )
    record_counts = records.groupBy(NAME_COLUMN).agg(row_count("filings"))
    return (
        records.join(
            scratch.materialize(cutoffs.join(record_counts, NAME_COLUMN), "cuts"),
            NAME_COLUMN,
        )
        .filter(frequency_key <= col("cut"))
        .select(
            "fingerprint", NAME_COLUMN, "filings", col(NAME_COLUMN).alias("series_name")
        )
    )


def _find_representatives(
    cross_series_records: DataFrame, min_shared: int
) -> DataFrame:
    """Map each name that could still link two series to the smallest name with the same results.

    Such names are linked to each other and have the same neighbours, so one can represent them all.
    """
    digest_parts = [bit_xor(xxhash64(lit(seed), *RESULT_KEY)) for seed in range(2)]
    digests = build_lookup(
        cross_series_records,
        [NAME_COLUMN],
        row_count("results"),
        struct(*digest_parts).alias("digest"),
    )
    digests = scratch.materialize(
        digests.filter(col("results") >= min_shared), "contested-names"
    )
    representatives = build_lookup(
        digests, ["digest"], F.min(NAME_COLUMN).alias("stand_in")
    )
    return digests.join(representatives, "digest").select(NAME_COLUMN, "stand_in")


def _generate_candidate_pairs(unresolved: DataFrame, pivots: DataFrame) -> DataFrame:
    pivots = pivots.select(
        "fingerprint",
        col(NAME_COLUMN).alias("pivot"),
        col("series_name").alias("pivot_series"),
    )
    pairs = unresolved.join(pivots, "fingerprint")
    return (
        pairs.filter(col("series_name") != col("pivot_series"))
        .select(NAME_COLUMN, "pivot")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, records: DataFrame, min_shared: int
) -> DataFrame:
    """Verify each pair's exact overlap by joining the smaller result set to the pivot's results."""
    pivot_records = records.select(col(NAME_COLUMN).alias("pivot"), *RESULT_KEY)
    return (
        candidates.join(records, NAME_COLUMN)
        .join(pivot_records, ["pivot", *RESULT_KEY], "left_semi")
        .groupBy(NAME_COLUMN, "pivot")
        .agg(row_count("shared"))
        .filter(col("shared") >= min_shared)
        .drop("shared")
    )


def _filter_cross_series_results(records: DataFrame) -> DataFrame:
    is_cross_series = (F.min("series_name") != F.max("series_name")).alias("apart")
    cross_series_hashes = build_lookup(
        records, ["fingerprint"], is_cross_series
    ).filter("apart")
    return records.join(cross_series_hashes, "fingerprint", "left_semi")


def _with_series(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", NAME_COLUMN), NAME_COLUMN, "left")
    return joined.withColumn("series_name", coalesce("root", NAME_COLUMN)).drop("root")

"""Load reconciliation: count the records each file contributed to the cleaned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, isnull, struct, when

from ultralake.functions.figures import row_count, total
from ultralake.functions.keys import NATURAL_KEY_COLUMNS, event_hash
from ultralake.operators import cleaning, sieve
from ultralake.operators.relational import build_lookup
from ultralake.schemas import ORIGIN, SPEED_COLUMN
from ultralake.session import small_splits
from ultralake.sources import scratch


def build_load_ledger(raw_df: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Count each landed file's records by outcome: rejected, already archived, duplicate or new.

    `raw_df` is the raw table with lineage columns; archived rows have no file name. A new result is
    attributed to the first file containing it, by arrival time and then id, regardless of load order.
    """
    with small_splits(raw_df.sparkSession):
        candidates_df, unique_df = cleaning.split_duplicate_candidates(
            _stage_landed_event_rows(cleaning.parse_raw_results(raw_df))
        )
        counts = _count_duplicate_candidates(candidates_df)
    counts = counts.unionByName(
        _count_unique_records(unique_df), allowMissingColumns=True
    )
    counts = counts.groupBy("file_id").agg(
        *[total(name).alias(name) for name in counts.columns[1:]]
    )
    duplicate_count = expr(
        "total_records - rejected_records - known_records - new_results"
    )
    counts = counts.withColumn("repeated_records", duplicate_count)
    return landed_files.join(counts, "file_id", "left").fillna(0, counts.columns[1:])


def _stage_landed_event_rows(df: DataFrame) -> DataFrame:
    """Stage all records from landed files, plus the archived records for the same events.

    No other archived row can duplicate a landed result, so the archive need not be scanned again.
    """
    event_filter = sieve.of(df.filter(col("file_name").isNotNull()), event_hash())
    matched_df, _ = sieve.split(df, event_hash(), event_filter)
    staging_df = matched_df.select(*ORIGIN.names, *NATURAL_KEY_COLUMNS, SPEED_COLUMN)
    return scratch.materialize(staging_df, "landed-events")


def _count_unique_records(df: DataFrame) -> DataFrame:
    """Count each file's records that have no duplicate anywhere; each is either rejected or new."""
    landed_df = df.filter(col("file_name").isNotNull())
    return landed_df.groupBy(col("delivery_id").alias("file_id")).agg(
        row_count("total_records"),
        count_if(~cleaning.is_valid()).alias("rejected_records"),
        count_if(cleaning.is_valid()).alias("new_results"),
    )


def _count_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Count each file's duplicate candidates by outcome. `df` must contain all of their duplicates."""
    keyed_df = cleaning.with_ids(df)
    file_key = struct("landed_at", col("delivery_id").alias("file_id"))
    record_counts = keyed_df.groupBy(
        when(col("file_name").isNotNull(), file_key).alias("file"),
        when(cleaning.is_valid(), col("result_id")).alias("result_id"),
    )
    record_counts = scratch.materialize(
        record_counts.agg(row_count("records")), "copies"
    )
    is_archived = bool_or(isnull("file")).alias("is_known")
    first_file = F.min("file").alias("first")
    result_lookup = build_lookup(record_counts, ["result_id"], is_archived, first_file)

    landed_df = record_counts.filter(col("file").isNotNull()).join(
        result_lookup, "result_id", "left"
    )
    return landed_df.groupBy("file.file_id").agg(
        total("records").alias("total_records"),
        total(when(isnull("result_id"), col("records"))).alias("rejected_records"),
        total(when(col("is_known"), col("records"))).alias("known_records"),
        count_if(~col("is_known") & (col("file") == col("first"))).alias("new_results"),
    )

"""Exact deduplication against a persistent digest index, using only built-in Spark operations.

The index is a Parquet table bucketed and sorted by digest. Each new batch is reduced to one row per
digest and sort-merge joined to the index, which is never shuffled. Unseen digests are appended.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    is_valid_utf8,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    translate,
    when,
)

from ultralake.functions.text import sql_escaped
from ultralake.llm import corpus
from ultralake.sources import files, scratch

DIGEST_COLUMN = "text_sha256"


def text_digest() -> Column:
    """Return the SHA-256 of the text with only A-Z lowercased. Null is treated as empty."""
    text = coalesce(col("text").cast("string"), lit(""))
    ascii_lowered = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    is_ascii = (octet_length(text) == length(text)) & is_valid_utf8(text)
    return sha2(when(is_ascii, lower(text)).otherwise(ascii_lowered), 256).alias(
        DIGEST_COLUMN
    )


class DigestIndex:
    """Maps the digest of every ingested text to the id of the document retained for it.

    All state is stored in the files at `location`; if omitted, the index lasts as long as the
    application. `buckets` defaults to the number of shuffle partitions and is fixed when the index
    is created. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        location = files.qualify_path(
            spark, location or scratch.create_temp_dir(spark, "digests")
        )
        if existing := files.glob_names(spark, f"{location}/buckets-*"):
            buckets = int(existing[0].removeprefix("buckets-"))
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        table_path = f"{location}/buckets-{self.buckets}"
        self.table = (
            f"digest_index_{hashlib.sha256(table_path.encode()).hexdigest()[:16]}"
        )
        files.make_folder(spark, table_path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({DIGEST_COLUMN} STRING, keep_id BIGINT)"
            f" USING parquet CLUSTERED BY ({DIGEST_COLUMN}) SORTED BY ({DIGEST_COLUMN})"
            f" INTO {self.buckets} BUCKETS LOCATION '{sql_escaped(table_path)}'"
        )

    def entries(self) -> DataFrame:
        """Return the current index entries: `text_sha256` and `keep_id`."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def merge(self, groups: DataFrame, how: str) -> DataFrame:
        """Sort-merge join rows that have distinct digests with the index, bucket by bucket."""
        bucketed = groups.repartition(self.buckets, DIGEST_COLUMN)
        return bucketed.join(self.entries().hint("merge"), DIGEST_COLUMN, how)

    def admit(self, documents: DataFrame) -> DataFrame:
        """Eagerly add a batch's new digests to the index and flag which of its rows to keep.

        Returns `doc_id`, `keep_id`, `group_size` (rows with this digest in the batch), `kept`,
        `text_sha256` and `row_key`. An already indexed text keeps its original document.
        Otherwise the largest id is kept (nulls sort lowest), and only one of any identical rows.
        Retrying a batch, e.g. after a failure, is idempotent: it adds no duplicates and returns the
        same results. Duplicates are counted before any shuffle, and text is never shuffled.
        """
        row_id = monotonically_increasing_id().alias("row")
        digests = documents.select("doc_id", text_digest(), corpus.row_key(), row_id)
        digests = scratch.materialize(digests, "digests")
        groups = digests.groupBy(DIGEST_COLUMN).agg(
            F.max(struct("doc_id", "row")).alias("last"), count("*").alias("group_size")
        )
        # Materialize, or Spark pushes the anti join below the count and shuffles every duplicate.
        groups = scratch.materialize(groups, "groups")
        self.merge(groups, "left_anti").select(
            DIGEST_COLUMN, "last.doc_id"
        ).write.insertInto(self.table)

        # Materialize so the join below can split partitions skewed by heavily duplicated texts.
        survivors = scratch.materialize(self.merge(groups, "inner"), "keepers")
        is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
            col("row") == col("last.row")
        )
        return digests.join(survivors, DIGEST_COLUMN).select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            DIGEST_COLUMN,
            "row_key",
        )


def drop_exact_duplicates(
    documents: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Deduplicate documents against `index` (a new one by default), preserving all columns."""
    dedup_results = (index or DigestIndex(documents.sparkSession)).admit(documents)
    return corpus.keep_by_row_key(documents, dedup_results.filter("kept"))

"""Jobs that run the corpus operators with default settings on a directory of Parquet tables.

documents   doc_id, text, lang
pages       page_id, url, html
benchmark   item_id, text
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ultralake.llm import (
    decontamination,
    digest_index,
    jaccard_join,
    language_id,
    licenses,
    lm_scoring,
    main_text,
    packing,
    pii,
    warc,
)
from ultralake.sources import inputs, scratch

EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM digests
"""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `input_dir`."""
    return spark.read.parquet(inputs.export_path(input_dir, name))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` modulo `n_folds` equals `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def archive_round_trip(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive at `location`, read it back, and summarize each record."""
    location = location or scratch.create_temp_dir(spark, "archive")
    warc.write_archive(read_table(spark, input_dir, "pages"), location)
    records = warc.measure_payloads(warc.read_archive(spark, location))
    return warc.resolve_revisits(scratch.materialize(records, "records"))


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return licenses.scan_licenses(read_table(spark, input_dir, "documents")).drop(
        "detections"
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect personally identifiable information (PII) in each document."""
    return pii.find_personal_data(read_table(spark, input_dir, "documents"))


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    documents = read_table(spark, input_dir, "documents")
    return jaccard_join.near_duplicate_groups(documents).drop("row_key")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(read_table(spark, input_dir, "pages"))


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all document chunks into training sequences of at most 2,048 tokens."""
    return packing.pack_documents(
        read_table(spark, input_dir, "documents"), tokenizer=tokenizer
    )


def exact_duplicates(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Flag exact duplicates within the input and against the digest index at `location`."""
    index = digest_index.DigestIndex(spark, location)
    return index.admit(read_table(spark, input_dir, "documents")).drop("row_key")


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    documents = read_table(spark, input_dir, "documents")
    held_out = in_fold(3, 1)
    model = language_id.train_language_model(documents.filter(~held_out))
    language = language_id.language_of(model).alias("language")
    predictions = documents.select("doc_id", held_out.alias("held_out"), language)
    return predictions.select("doc_id", "held_out", "language.*")


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether and where each document is contaminated by a benchmark item."""
    documents, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(documents, benchmark)


def model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute language model scores for all documents, holding out a tenth from training."""
    return lm_scoring.score_documents(
        read_table(spark, input_dir, "documents"), in_fold(10, 0)
    )

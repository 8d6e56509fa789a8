"""Preprocess raw documents into packed training sequences.

Each stage takes (spark, documents, input table directory). All stages except the last filter the
documents and preserve their schema.
"""

from pyspark.sql import DataFrame, SparkSession

from ultralake.llm import (
    decontamination,
    digest_index,
    jaccard_join,
    language_id,
    packing,
)
from ultralake.llm.jobs import read_table
from ultralake.sources import files, scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the corpus labels and drop documents it cannot identify.

    If no documents are labelled, only those containing no letters are dropped.
    """
    return language_id.drop_unidentified(docs, language_id.train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest ID."""
    return digest_index.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and assign each chunk to a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each to Parquet.

    Stage outputs are written under `location`, which defaults to a temporary directory. Rerunning
    with the same `location` resumes an interrupted pipeline after its last completed stage.
    """
    location = location or scratch.create_temp_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, output_path := f"{location}/{name}"):
            with files.publishing(spark, output_path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(output_path)
    return docs

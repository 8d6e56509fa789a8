"""A compact representation of a corpus's shingle sets that preserves all intersection sizes.

Shingles that occur in exactly the same documents are interchangeable, so they are merged into one
weighted *atom*. Shingles unique to one document only count towards its set size. For example, two
copies of a long text that differ by one word reduce to one atom and two set sizes.

The texts are read once. Within a batch, the documents that share a shingle form one posting list
(a `holder`), so each shingle is shuffled once per batch, even if a third of the corpus contains it.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ultralake.llm import arrays, corpus, texts
from ultralake.sources import scratch

# Target input text size per hash bucket. Within a bucket, shingles are identified by 48 additional
# hash bits.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_SHINGLE_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
_HOLDER_DTYPE = np.dtype([("id", "<i8"), ("documents", "<i4"), ("shingles", "<i4")])

# Two row types share a single shuffle: pass-through document rows and shingle bucket rows.
_DOCUMENT_FIELDS = {
    "row": pa.int64(),
    "doc_id": pa.int64(),
    "row_key": pa.string(),
    "size": pa.int64(),
    "fingerprint": pa.binary(),
    "holders": pa.list_(pa.int64()),
}
_POSTINGS_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | {"bucket": pa.int32(), "shingles": pa.binary(), "held": pa.binary()}
)
_MERGED_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | dict.fromkeys(["holder", "atom", "frequency", "weight"], pa.int64())
)


class ShingleSets(NamedTuple):
    """Deduplicated shingle sets. Documents with identical sets share a `fingerprint` and `node`."""

    documents: DataFrame  # row, doc_id, row_key, size, fingerprint
    nodes: DataFrame  # fingerprint, node (the row with the smallest ID), doc_id, size, copies
    atoms: DataFrame  # node, size, copies, atom, frequency (document count), weight (shingle count)


def compute_shingle_sets(documents_df: DataFrame, shingle_size: int) -> ShingleSets:
    """Eagerly compute word shingle sets, splitting on ASCII whitespace and lowercasing A-Z."""
    text_bytes = documents_df.select(F.sum(octet_length("text"))).first()[0] or 0
    spark = documents_df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        spark.sparkContext.defaultParallelism, ceil(text_bytes / _TEXT_BYTES_PER_BUCKET)
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_list_id = TaskContext.get().partitionId() << 36
        for batch in texts.iter_slices(batches):
            doc_metadata, postings, n_lists = _build_postings(
                batch, shingle_size, n_buckets, next_list_id
            )
            next_list_id += n_lists
            yield from (doc_metadata, postings)

    # Sort so that batch boundaries and row IDs are deterministic across task retries.
    input_df = documents_df.select(
        col("doc_id").cast("long"), corpus.row_key(), texts.sanitize_text()
    )
    input_df = input_df.sortWithinPartitions("row_key").withColumn(
        "row", monotonically_increasing_id()
    )
    postings_df = input_df.mapInArrow(
        index_partition, from_arrow_schema(_POSTINGS_SCHEMA)
    )
    postings_df = postings_df.repartitionById(
        min(n_buckets, n_partitions), "bucket"
    ).groupBy("bucket")
    merged_df = scratch.materialize(
        postings_df.applyInArrow(_merge, from_arrow_schema(_MERGED_SCHEMA)), "atoms"
    )

    metadata_df = merged_df.where(col("row").isNotNull())
    canonical_doc = F.min(
        struct(isnull("doc_id"), "doc_id", "row", "size", "holders")
    ).alias("first")
    nodes_df = metadata_df.groupBy("fingerprint").agg(
        canonical_doc, count("*").alias("copies")
    )
    fields = (
        "first.doc_id",
        col("first.row").alias("node"),
        "first.size",
        "first.holders",
    )
    nodes_df = scratch.materialize(
        nodes_df.select("fingerprint", "copies", *fields), "sets"
    )

    grouped_atoms = merged_df.where(col("holder").isNotNull()).groupBy(
        "holder", "atom", "frequency"
    )
    membership_df = nodes_df.select(
        "node", "size", "copies", explode("holders").alias("holder")
    )
    atoms_df = membership_df.join(
        grouped_atoms.agg(F.sum("weight").alias("weight")), "holder"
    ).drop("holder")
    metadata_df = metadata_df.select("row", "doc_id", "row_key", "size", "fingerprint")
    return ShingleSets(metadata_df, nodes_df.drop("holders"), atoms_df)


def _pad_to_schema(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    values = [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema]
    return pa.record_batch(values, schema)


def _build_inverted_index(
    strings: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes and their posting lists, as row indices and offsets."""
    words = texts.split_words(pc.ascii_lower(strings), texts.NOT_SPACE)
    hashes = texts.hash_strings(words.vocabulary)[words.codes]
    shingles, starts = texts.hash_ngrams(hashes, words.offsets, shingle_size)
    shingles, codes = np.unique(shingles, return_inverse=True)
    pairs = np.sort(codes << 32 | arrays.segment_ids(words.offsets)[starts])
    pairs = pairs[arrays.run_offsets(pairs)[:-1]]
    return shingles, pairs & 0xFFFFFFFF, arrays.run_offsets(pairs >> 32)


def _build_postings(
    batch: pa.RecordBatch, shingle_size: int, n_buckets: int, first_list_id: int
) -> tuple[pa.RecordBatch, pa.RecordBatch, int]:
    """Return a batch's document metadata, bucketed shingles and distinct posting list count."""
    shingles, rows, offsets = _build_inverted_index(batch["text"], shingle_size)
    signatures = arrays.segment_sums(arrays.splitmix64(rows), offsets)
    signatures, list_ids = np.unique(signatures, return_inverse=True)
    representatives = np.empty(len(signatures), np.intp)
    representatives[list_ids] = np.arange(len(list_ids))
    positions, member_offsets = arrays.take_segments(offsets, representatives)
    member_rows = rows[positions]
    list_ids_by_row = arrays.segment_ids(member_offsets)[
        np.argsort(member_rows, kind="stable")
    ]

    fingerprints = np.zeros((2, len(batch)), np.uint64)
    for sums, hashes in zip(fingerprints, (shingles, arrays.splitmix64(shingles))):
        np.add.at(sums, rows, np.repeat(hashes, np.diff(offsets)))
    doc_metadata = {name: batch[name] for name in ("row", "doc_id", "row_key")} | {
        "bucket": (batch["row"].to_numpy() % n_buckets).astype(np.int32),
        "size": np.bincount(rows, minlength=len(batch)),
        "fingerprint": arrays.to_blobs(
            fingerprints.T.ravel(), 2 * np.arange(len(batch) + 1)
        ),
        "holders": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(np.bincount(member_rows, minlength=len(batch))),
            list_ids_by_row + first_list_id,
        ),
    }
    postings = _group_by_bucket(
        shingles, list_ids, np.diff(member_offsets), n_buckets, first_list_id
    )
    return (
        _pad_to_schema(doc_metadata, _POSTINGS_SCHEMA),
        _pad_to_schema(postings, _POSTINGS_SCHEMA),
        len(signatures),
    )


def _group_by_bucket(
    shingles: np.ndarray,
    list_ids: np.ndarray,
    doc_counts: np.ndarray,
    n_buckets: int,
    first_list_id: int,
) -> dict:
    """Return each bucket's shingles sorted by posting list ID, with the shingle count per list."""
    quotients, bucket_ids = np.divmod(shingles, np.uint64(n_buckets))
    sort_keys = bucket_ids.astype(np.int64) << 32 | list_ids
    order = np.argsort(sort_keys)
    quotients = quotients[order]
    sort_keys = sort_keys[order]
    packed = np.empty(len(quotients), _SHINGLE_DTYPE)
    packed["low"], packed["high"] = quotients, quotients >> np.uint64(32)

    run_offsets = arrays.run_offsets(sort_keys)
    bucket_ids, list_ids = np.divmod(sort_keys[run_offsets[:-1]], 1 << 32)
    list_stats = np.rec.fromarrays(
        [list_ids + first_list_id, doc_counts[list_ids], np.diff(run_offsets)],
        dtype=_HOLDER_DTYPE,
    )
    bucket_offsets = arrays.run_offsets(bucket_ids)
    return {
        "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
        "shingles": arrays.to_blobs(packed, run_offsets[bucket_offsets]),
        "held": arrays.to_blobs(list_stats, bucket_offsets),
    }


def _merge(bucket: pa.Table) -> pa.Table:
    """Group a bucket's shared shingles into atoms by their posting lists, and count per atom."""
    postings = bucket.filter(pc.is_null(bucket["row"]))
    packed, _ = arrays.from_blobs(postings["shingles"], _SHINGLE_DTYPE)
    list_stats, _ = arrays.from_blobs(postings["held"], _HOLDER_DTYPE)
    shingles = packed["high"].astype(np.int64) << 32 | packed["low"]
    order = np.argsort(shingles)
    list_indices = np.repeat(
        np.arange(len(list_stats), dtype=np.int32), list_stats["shingles"]
    )[order]
    offsets = arrays.run_offsets(shingles[order])
    doc_counts = arrays.segment_sums(
        list_stats["documents"].astype(np.int64)[list_indices], offsets
    )

    shared_indices = np.flatnonzero(doc_counts > 1)
    positions, offsets = arrays.take_segments(offsets, shared_indices)
    list_ids = list_stats["id"][list_indices[positions]]
    shingle_ids = arrays.segment_ids(offsets)
    atom_ids = arrays.segment_sums(arrays.splitmix64(list_ids), offsets).view(np.int64)
    occurrences = pa.table(
        {
            "holder": list_ids,
            "atom": atom_ids[shingle_ids],
            "frequency": doc_counts[shared_indices][shingle_ids],
        }
    )
    atom_weights = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])

    doc_metadata = bucket.filter(pc.is_valid(bucket["row"])).select(
        list(_DOCUMENT_FIELDS)
    )
    tables = [doc_metadata, atom_weights.rename_columns({"count_all": "weight"})]
    return pa.concat_tables(tables, promote_options="default").cast(_MERGED_SCHEMA)

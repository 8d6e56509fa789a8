"""Document scoring with a context-mixing language model and an exact word unigram baseline."""

from collections.abc import Iterator
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
    zeroifnull,
)

from ultralake.llm import arrays, texts
from ultralake.llm.context_mixing import (
    SLICE_BYTES,
    MixingModel,
    compute_code_lengths,
    train_mixing_model,
)
from ultralake.session import limit_arrow_batch_size
from ultralake.sources import scratch

SMOOTHING = 0.1
_MAX_COMMON_WORD_LENGTH = 32
_MAX_PENDING_WORDS = 1 << 20


def score_documents(
    documents: DataFrame,
    held_out: Column,
    common_words: int = 200_000,
    **mixing_options,
) -> DataFrame:
    """Train on rows where `held_out` is false or null, then score the full text of every row.

    `score` is the text's log10 probability under context mixing (`mixing_options` are passed to
    `train_mixing_model`), and `bits_per_byte` is its code length per byte, including the
    end-of-text marker. `base_score` is the log10 probability of its `n_tokens` tokens (words plus
    the marker) under a unigram model with additive smoothing; `n_known` of them occur among the
    `train_tokens` training tokens. Both models lowercase A-Z. A null or empty text consists of the
    marker alone. Rows are not deduplicated. With no training data, counts are 0.

    The vocabulary stays distributed and is looked up with a join. Up to `common_words` of the most
    frequent short words are broadcast, which removes the hot keys and most rows from that join.
    """
    input_df = documents.select(
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        texts.sanitize_text(),
    )
    train_df = input_df.filter(~col("held_out"))
    with limit_arrow_batch_size(documents.sparkSession):
        vocabulary = scratch.materialize(count_words(train_df), "vocabulary")
    n_train_tokens, vocabulary_size = vocabulary.select(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    common_vocabulary = _get_most_frequent_words(vocabulary, common_words)
    scored_df = _score_texts(
        input_df, train_mixing_model(train_df, **mixing_options), common_vocabulary
    )
    with limit_arrow_batch_size(documents.sparkSession):
        scored_df = scratch.materialize(
            scored_df.withColumn("row", monotonically_increasing_id()), "scores"
        )

    rare_df = scored_df.select("row", explode("rare").alias("word"))
    # Words often share a prefix, so leading the join key with a hash makes sorting much faster.
    rare_df, known_df = (
        df.withColumn("hash", xxhash64("word")) for df in (rare_df, vocabulary)
    )
    rare_df = rare_df.join(known_df, ["hash", "word"]).groupBy("row")
    gain = F.log10(col("count") / SMOOTHING + 1)
    rare_df = rare_df.agg(
        count("*").alias("rare_known"), F.sum(gain).alias("rare_gain")
    )
    oov_log_prob = log10(
        SMOOTHING / (n_train_tokens + SMOOTHING * (vocabulary_size + 1))
    )
    base_score = col("n_tokens") * oov_log_prob + col("gain") + zeroifnull("rare_gain")
    return scored_df.join(rare_df, "row", "left").select(
        *("doc_id", "held_out", "n_tokens"),
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (col("bits") * -log10(2)).alias("score"),
        (col("bits") / col("bytes")).alias("bits_per_byte"),
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, using the empty string as the end-of-text marker."""

    def merge_counts(pending: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(pending).group_by("word", use_threads=False)
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in texts.iter_coalesced_slices(batches, SLICE_BYTES):
            words = _tokenize(batch["text"])
            pending.append(
                pa.table({"word": words.vocabulary, "count": np.bincount(words.codes)})
            )
            pending.append(pa.table({"word": [""], "count": [len(batch)]}))
            if sum(map(len, pending)) > _MAX_PENDING_WORDS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts = documents.select(texts.sanitize_text()).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the end-of-text marker followed by up to `limit` of the most frequent short words.

    The cutoff comes from a count histogram, since a top-k would collect k words from every task.
    """
    bucket = floor(8 * log2("count")).alias("band")
    short_words = vocabulary.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    cutoff = next(
        (row.band for row, size in zip(histogram, cumulative_sizes) if size > limit), -1
    )
    return (
        short_words.filter((bucket > cutoff) | (col("word") == ""))
        .toArrow()
        .sort_by("word")
    )


def _tokenize(strings: pa.Array) -> texts.EncodedWords:
    return texts.split_words(pc.ascii_lower(strings), texts.NOT_SPACE)


def _score_texts(
    documents: DataFrame, model: MixingModel, common_vocabulary: pa.Table
) -> DataFrame:
    """Return each row's code length, common-token `gain` and rare words.

    `gain` is the increase in log10 probability relative to out-of-vocabulary tokens.
    `common_vocabulary` must be empty or start with the end-of-text marker.
    """
    common_counts = np.append(common_vocabulary["count"].to_numpy(), 0)
    payload = common_vocabulary["word"].combine_chunks(), common_counts
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(payload)

    def score_batch(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
        known_words, counts = broadcast_vocabulary.value
        gains = np.log10(counts / SMOOTHING + 1)
        words = _tokenize(batch["text"])
        word_ids = (
            pc.index_in(words.vocabulary, known_words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        rare_positions = np.flatnonzero(word_ids < 0)
        rare_offsets = rare_positions.searchsorted(words.offsets)
        rare_words = words.vocabulary.take(words.codes[rare_positions])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(words.offsets) + 1,
                "known": np.diff(words.offsets - rare_offsets) + int(counts[0] > 0),
                "gain": arrays.segment_sums(gains[word_ids], words.offsets) + gains[0],
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
                "bits": bits,
                "bytes": pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                + 1,
            }
        )

    return compute_code_lengths(
        documents,
        model,
        score_batch,
        "doc_id long, held_out boolean, n_tokens long, known long, gain double, rare array<string>,"
        " bits double, bytes long",
    )

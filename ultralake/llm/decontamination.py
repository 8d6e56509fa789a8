"""Detect benchmark items in training documents, even when edited or partly paraphrased.

Uses seed-and-extend: each item's rare word n-grams are its seeds, the passages around seed matches
are joined to the item, and a word-level Smith-Waterman alignment scores each candidate pair.
The scan emits only those passages. The benchmark is joined, not broadcast, so it can be large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    md5,
    octet_length,
    shiftright,
    struct,
    unhex,
    zeroifnull,
)

from ultralake.llm import arrays, corpus, texts
from ultralake.operators.relational import build_lookup
from ultralake.sources import scratch

MATCH, MISMATCH, GAP = 2, -1, -1
_NUM_COUNTERS = 1 << 18
# A 2**28-bit filter prunes most n-grams before the join; a false positive only costs a lookup.
_FILTER_WORDS = 1 << 22
# Unicode punctuation separates words, and each Chinese or Japanese character counts as a word.
_PUNCTUATION_PATTERN = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}]"
)
_CJK_PATTERN = r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]"


def align_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    max_chance: float = 1e-8,
) -> DataFrame:
    """Find each passage's best local alignment with each item (`item_id`, `text`) sharing a seed.

    Returns `doc_id`, `row_key`, `item_id`, `score`, `similarity` (1 for a full verbatim match)
    and the aligned document span, `start_word` to `end_word` (exclusive). Case and punctuation
    are ignored. An n-gram is rare if the product of its words' corpus frequencies is at most
    `max_chance`; the rarer half of an item's n-grams always qualifies, however often it leaked.
    Null items and those under `seed_words` words (indistinguishable from chance) never match.
    """
    items = scratch.materialize(
        _extract_item_seeds(documents, benchmark, seed_words, max_chance), "items"
    )
    seeds = items.select("item", explode("seeds").alias("seed"))
    # Bound the number of words that an alignment with a positive score can span.
    max_item_bytes = items.select(F.max(octet_length("words"))).first()[0] or 0
    max_span = (1 - MATCH // GAP) * max_item_bytes // 8
    passages = scratch.materialize(
        _extract_candidate_passages(
            documents, _build_seed_filter(seeds), seed_words, max_span
        ),
        "passages",
    )

    # Deduplicate passages and items so that each distinct pair is aligned only once.
    hits = passages.select("passage", explode("seeds").alias("seed"))
    pairs = build_lookup(hits, ["passage", "seed"], count("*")).join(
        seeds.distinct(), "seed"
    )
    pairs = pairs.select("passage", "item").distinct()
    pairs = pairs.join(
        passages.select("passage", col("words").alias("found")).distinct(), "passage"
    )
    pairs = pairs.join(items.select("item", "words").distinct(), "item")

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            alignments = [
                smith_waterman(
                    *(np.frombuffer(blob.as_buffer(), np.uint64) for blob in pair)
                )
                for pair in zip(batch["words"], batch["found"])
            ]
            keys = {name: batch[name] for name in ("passage", "item")}
            yield pa.record_batch(
                keys | dict(zip(("score", "start", "end"), zip(*alignments)))
            )

    schema = "passage binary, item binary, score long, start long, end long"
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    aligned = pairs.repartition(num_partitions, "passage", "item").mapInArrow(
        align_pairs, schema
    )
    max_score = (MATCH * octet_length("words") / 8).alias("perfect")
    return (
        aligned.join(items.select("item", "item_id", max_score).distinct(), "item")
        .join(passages.select("passage", "doc_id", "row_key", "first_word"), "passage")
        .select(
            *("doc_id", "row_key", "item_id", "score"),
            (col("score") / col("perfect")).alias("similarity"),
            (col("first_word") + col("start")).alias("start_word"),
            (col("first_word") + col("end")).alias("end_word"),
        )
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_words: int = 6,
    quotation_words: int = 13,
    **seed_options,
) -> DataFrame:
    """Return the rows of `align_benchmark` that indicate a leak.

    A leak is a full match, a match of at least `min_similarity` that scores as much as `min_words`
    exact word matches, or any partial match that scores as much as `quotation_words` exact ones.
    """
    score = col("score")
    similarity = col("similarity")
    is_near_match = (similarity >= min_similarity) & (score >= MATCH * min_words)
    is_leak = (similarity == 1) | is_near_match | (score >= MATCH * quotation_words)
    return align_benchmark(documents, benchmark, **seed_options).filter(is_leak)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Report each row's `doc_id`, `contaminated`, leaked item count (`n_items`) and best match.

    Ties are broken by the smallest `item_id`, then the earliest position. Clean rows, including
    those without text, have `similarity` and `score` 0 and nulls in the other match columns.
    """
    leak_columns = "item_id", "start_word", "end_word", "similarity", "score"
    best_match = F.min(struct(-col("similarity"), *leak_columns)).alias("leak")
    leaks = find_leaks(documents, benchmark, **options)
    per_item = leaks.groupBy("row_key", "item_id").agg(best_match)
    per_row = build_lookup(
        per_item, ["row_key"], count("*").alias("items"), F.min("leak").alias("leak")
    )
    joined = documents.select("doc_id", corpus.row_key()).join(
        per_row, "row_key", "left"
    )
    return joined.select(
        "doc_id",
        col("items").isNotNull().alias("contaminated"),
        zeroifnull("items").alias("n_items"),
        *[zeroifnull(f"leak.{name}").alias(name) for name in ("similarity", "score")],
        *("leak.item_id", "leak.start_word", "leak.end_word"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents flagged by `find_leaks`, preserving all columns."""
    return corpus.drop_by_row_key(
        documents, find_leaks(documents, benchmark, **options)
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and end in the passage.

    Only one DP row is kept. Each cell packs its score (high bits) and start column (low bits),
    so no traceback is needed, and a running maximum resolves all gaps within a row at once.
    """
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_offsets = initial_row * (-GAP * scale)
    row, best, end = initial_row, 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        cells = np.maximum(row + GAP * scale, initial_row)
        np.maximum(cells[1:], diagonal, out=cells[1:])
        row = np.maximum.accumulate(cells + gap_offsets) - gap_offsets
        if (row_max := int(row.max())) // scale > best // scale:
            end = int(np.argmax(row >= row_max - row_max % scale))
            best = int(row[end])
    return best // scale, best % scale, end


def _hash_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pc.any(
        pc.match_substring_regex(strings, f"{_PUNCTUATION_PATTERN}|{_CJK_PATTERN}")
    ).as_py():
        strings = pc.replace_substring_regex(strings, _PUNCTUATION_PATTERN, " ")
        strings = pc.replace_substring_regex(strings, _CJK_PATTERN, r" \0 ")
    words = texts.split_words(strings, texts.ALPHANUMERIC)
    return (
        texts.hash_strings(pc.utf8_lower(words.vocabulary))[words.codes],
        words.offsets,
    )


def _counter_index(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(_NUM_COUNTERS - 1)).astype(np.intp)


def _extract_item_seeds(
    documents: DataFrame, benchmark: DataFrame, seed_words: int, max_chance: float
) -> DataFrame:
    """Return each item's hashed `words` and rare `seeds`, and a digest of its words (`item`)."""

    def count_words(slices: Iterator[pa.Array]) -> np.ndarray:
        slice_indices = (_counter_index(_hash_words(strings)[0]) for strings in slices)
        return sum(
            np.bincount(indices, minlength=_NUM_COUNTERS) for indices in slice_indices
        )

    counts = corpus.sum_over_tasks(documents, count_words, _NUM_COUNTERS)
    log_frequency = np.log((counts + 1) / (counts.sum() + _NUM_COUNTERS))

    def choose_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.iter_slices(batches):
            words, offsets = _hash_words(batch["text"])
            ngrams, starts = texts.hash_ngrams(words, offsets, seed_words)
            word_logp = log_frequency[_counter_index(words)]
            ngram_logp = sum(
                word_logp.take(starts + i, mode="clip") for i in range(seed_words)
            )
            splits = starts.searchsorted(offsets[1:-1])
            seeds = [
                (
                    hashes[logp <= max(np.log(max_chance), np.median(logp))]
                    if len(hashes)
                    else hashes
                )
                for hashes, logp in zip(
                    np.split(ngrams.view(np.int64), splits),
                    np.split(ngram_logp, splits),
                )
            ]
            columns = [
                batch["item_id"],
                arrays.to_blobs(words, offsets),
                pa.array(seeds),
            ]
            yield pa.record_batch(columns, ["item_id", "words", "seeds"])

    df = benchmark.select("item_id", texts.sanitize_text())
    schema = f"item_id {df.dtypes[0][1]}, words binary, seeds array<long>"
    items = df.mapInArrow(choose_seeds, schema).filter(
        octet_length("words") >= 8 * seed_words
    )
    return items.withColumn("item", unhex(md5("words")))


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size bitset with the bit for every seed set."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("seed").bitwiseAND(63).cast("int")
    )
    word_index = shiftright("seed", 6).bitwiseAND(_FILTER_WORDS - 1).alias("word")
    nonzero_words = (
        seeds.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitset = np.zeros(_FILTER_WORDS, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _extract_candidate_passages(
    documents: DataFrame, seed_filter: np.ndarray, seed_words: int, max_span: int
) -> DataFrame:
    """Extract passages within `max_span` words of candidate seeds, merging overlapping ranges."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.iter_slices(batches):
            words, offsets = _hash_words(batch["text"])
            ngrams, starts = texts.hash_ngrams(words, offsets, seed_words)
            ngrams = ngrams.view(np.int64)
            is_hit = (
                broadcast_filter.value[ngrams >> 6 & (_FILTER_WORDS - 1)]
                >> (ngrams & 63)
                & 1
                == 1
            )
            ngrams, starts = ngrams[is_hit], starts[is_hit]
            rows = offsets.searchsorted(starts, "right") - 1
            lower = np.maximum(starts - max_span, offsets[rows])
            upper = np.minimum(starts + max_span, offsets[rows + 1])
            splits = np.flatnonzero(np.append(lower, len(words)) >= np.append(0, upper))
            rows = rows[splits[:-1]]
            lower = lower[splits[:-1]]
            upper = upper[splits[1:] - 1]
            content = words[arrays.concat_ranges(lower, upper - lower)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "row_key": batch["row_key"].take(rows),
                    "first_word": lower - offsets[rows],
                    "words": arrays.to_blobs(
                        content, arrays.lengths_to_offsets(upper - lower)
                    ),
                    "seeds": pa.ListArray.from_arrays(splits, ngrams),
                }
            )

    df = documents.select(
        col("doc_id").cast("long"), corpus.row_key(), texts.sanitize_text()
    )
    schema = (
        "doc_id long, row_key string, first_word long, words binary, seeds array<long>"
    )
    return df.mapInArrow(extract_passages, schema).withColumn(
        "passage", unhex(md5("words"))
    )

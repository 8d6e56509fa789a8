import tracemalloc
from base64 import b64encode
from collections import Counter
from itertools import product
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_ROWS, random_text, split, table
from ultralake.llm import context_mixing
from ultralake.llm.lm_scoring import score_documents


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, random_text(400, doc_id, vocabulary=200)) for doc_id in range(60)]
    return context_mixing.train_mixing_model(table(spark, rows), table_bits=18)


def random_base64_texts(count: int) -> list[str]:
    # Synthetic high-entropy texts of 4,000 bytes each, with almost no repeated byte windows.
    return [b64encode(Random(seed).randbytes(3000)).decode() for seed in range(count)]


def measure_peak_memory(func):
    """Call `func` and return its result and peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_baseline_matches_reference_unigram_model_for_common_and_rare_words(spark):
    rows = [
        (doc_id, random_text(50, doc_id, vocabulary=900)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS

    scored_df = score_documents(
        table(spark, rows), col("doc_id") % 4 == 0, 50, table_bits=16
    )

    tokenized_docs = [[*split(text), None] for _, text in rows]
    held_out_mask = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, held_out_mask)
        if not held_out
        for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter()
    for (doc_id, _), tokens, held_out in zip(rows, tokenized_docs, held_out_mask):
        score = sum(log10((counts[token] + 0.1) / denominator) for token in tokens)
        num_in_vocab = sum(token in counts for token in tokens)
        expected[
            doc_id, held_out, len(tokens), num_in_vocab, counts.total(), round(score, 5)
        ] += 1
    assert (
        Counter((*row[:5], round(row.base_score, 5)) for row in scored_df.collect())
        == expected
    )
    assert scored_df.filter("score < 0 AND bits_per_byte > 0").count() == len(rows)


def test_scores_are_independent_of_counter_table_size(spark):
    rows = [
        (doc_id, random_text(300, doc_id, vocabulary=900)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS
    documents_df = table(spark, rows)
    held_out = col("doc_id") % 4 == 0

    def compute_scores(table_bits):
        scored_df = score_documents(documents_df, held_out, table_bits=table_bits)
        return [row.score for row in scored_df.orderBy("doc_id", "n_tokens").collect()]

    assert compute_scores(10) == pytest.approx(compute_scores(23), rel=1e-6)


def test_counts_match_reference_when_tasks_flush_partial_counts(spark):
    rows = [(doc_id, random_text(1, doc_id)) for doc_id in range(25_000)]

    model = context_mixing.train_mixing_model(
        table(spark, rows).coalesce(1), (2, 7), table_bits=0
    )

    expected = Counter()
    for _, text in rows:
        data = b"\xff" * 7 + text.encode() + b"\xff"
        for i, order in product(range(7, len(data)), model.orders):
            context = int.from_bytes(data[i - order : i]) << 8 | order
            expected[context, data[i] >> 4] += 1
            expected[context | data[i] & 0xF0 | 8, data[i] & 15] += 1
    assert expected == {
        (row["context"] % 2**64, nibble): count
        for row in model.others.toArrow().to_pylist()
        for nibble, count in enumerate(row["counts"])
        if count
    }
    with pytest.raises(ValueError, match="on the cluster"):
        model.bits(pa.array(["text"]))


def test_next_byte_probabilities_sum_to_one(model):
    for history in (b"a wa", b"zzzz"):
        windows = np.arange(256, dtype=np.uint64) | np.uint64(
            int.from_bytes(history) << 8
        )

        mixed = model.mix(*context_mixing.lookup_counters(windows, model.find(windows)))

        assert (1 / (1 + np.exp(-mixed.logits))).prod(axis=1).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_bits_per_byte_is_low_for_in_distribution_text_and_high_when_shuffled(model):
    text = random_text(400, 999, vocabulary=200)
    shuffled = "".join(Random(0).sample(text, len(text)))

    original_bpb, shuffled_bpb = model.bits(pa.array([text, shuffled])) / len(text)

    entropy = np.log2(200) * 400 / len(text)
    assert 0.98 * entropy < original_bpb < 1.15 * entropy
    assert shuffled_bpb > 2 * original_bpb


def test_mixer_adapts_within_a_text_but_not_across_texts(model):
    unseen_text = random_text(200, 1)

    first_bits, repeated_bits, last_bits = model.bits(
        pa.array([unseen_text, " ".join([unseen_text] * 10), unseen_text])
    )

    assert repeated_bits < 9 * first_bits
    assert (
        first_bits
        == last_bits
        == pytest.approx(model.bits(pa.array([unseen_text.upper()]))[0])
    )


def test_peak_memory_is_bounded_when_scoring_a_full_slice(model):
    base_texts = [random_text(400, seed, vocabulary=200) for seed in range(50)]
    num_copies = context_mixing.SLICE_BYTES // len("".join(base_texts))
    texts = pa.array(base_texts * num_copies)

    bits, peak_bytes = measure_peak_memory(lambda: model.bits(texts))

    assert peak_bytes < 10 * context_mixing.SLICE_BYTES
    assert bits.tolist() == model.bits(pa.array(base_texts)).tolist() * num_copies


def test_peak_memory_does_not_scale_with_high_entropy_input_size(model):
    small_batch = pa.array(random_base64_texts(60))
    large_batch = pa.array(random_base64_texts(300))

    _, small_peak_bytes = measure_peak_memory(lambda: model.bits(small_batch))
    _, large_peak_bytes = measure_peak_memory(lambda: model.bits(large_batch))

    assert large_peak_bytes < 1.5 * small_peak_bytes


def test_batched_and_individual_code_lengths_match_for_high_entropy_texts(spark):
    texts = [*random_base64_texts(80), "", "".join(random_base64_texts(70)), "the end"]
    training_df = table(spark, [(1, random_text(2000, 1))])
    local_model, distributed_model = (
        context_mixing.train_mixing_model(training_df, table_bits=n) for n in (23, 10)
    )

    def build_output_batch(batch, bits):
        return pa.record_batch({"doc_id": batch["doc_id"], "bits": bits})

    df = table(spark, enumerate(texts)).coalesce(1)
    result_df = context_mixing.compute_code_lengths(
        df, distributed_model, build_output_batch, "doc_id long, bits double"
    )

    expected = [local_model.bits(pa.array([text]))[0] for text in texts]
    assert [row.bits for row in sorted(result_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )


def test_counts_every_byte_of_high_entropy_text(spark):
    texts = random_base64_texts(150)
    df = table(spark, enumerate(texts)).coalesce(1)

    model = context_mixing.train_mixing_model(df, (0, 4), table_bits=0)

    expected = Counter(
        byte >> 4 for text in texts for byte in text.lower().encode() + b"\xff"
    )
    sum_exprs = [F.sum(col("counts")[nibble]) for nibble in range(16)]
    for order in model.orders:
        high_nibbles_df = model.others.filter(f"context & 15 = {order}")
        assert list(high_nibbles_df.select(sum_exprs).first()) == [
            expected[nibble] for nibble in range(16)
        ]


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    df = table(spark, [(1, "two words"), (2, None)])

    results = score_documents(df, lit(True), table_bits=12).orderBy("doc_id").collect()

    assert [tuple(row[:6]) for row in results] == [
        (1, True, 3, 0, 0, 0),
        (2, True, 1, 0, 0, 0),
    ]
    assert [row.bits_per_byte for row in results] == pytest.approx([8, 8])
    assert score_documents(table(spark, []), lit(False), table_bits=12).count() == 0

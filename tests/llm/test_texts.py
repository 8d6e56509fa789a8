import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, row_multiset, table
from ultralake.llm import arrays, corpus, texts


@settings(deadline=None)
@given(st.lists(st.text(" \n\tab,é東\x00", max_size=12), max_size=6))
def test_split_words_matches_regex_reference(strings):
    words = texts.split_words(pa.array(["skipped", *strings])[1:], texts.NOT_SPACE)

    tokens = words.vocabulary.take(words.codes).to_pylist()
    tokens_per_text = [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert tokens_per_text == [re.findall("[^ \n\t]+", text) for text in strings]


def test_ngrams_respect_text_boundaries_and_short_text_yields_one_ngram():
    words = np.array([1, 2, 3, 4, 2, 3, 2, 3, 4], np.uint64)

    hashes, starts = texts.hash_ngrams(words, np.array([0, 4, 4, 6, 9]), 3)

    assert starts.tolist() == [0, 1, 4, 6]
    assert hashes[1] == hashes[3] and len(set(hashes)) == 3


def test_slice_size_is_bounded_without_splitting_texts():
    strings = ["x" * (texts.SLICE_BYTES // 3)] * 10 + ["y" * 3 * texts.SLICE_BYTES, ""]

    slices = list(texts.iter_slices([pa.record_batch({"text": strings})]))

    assert [text for batch in slices for text in batch["text"].to_pylist()] == strings
    assert max(map(len, slices)) <= 4


def test_sums_vectors_across_tasks(spark):
    def compute_partial_sum(slices):
        return np.arange(10_000) * sum(map(len, slices))

    total = corpus.sum_over_tasks(
        table(spark, EDGE_CASE_ROWS), compute_partial_sum, 10_000
    )

    assert total.tolist() == (np.arange(10_000) * len(EDGE_CASE_ROWS)).tolist()


def test_row_key_filters_handle_duplicate_and_null_ids(spark):
    documents_df = table(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None)]
    )
    keys_df = table(spark, [(1, "a"), (None, None)]).select(corpus.row_key())

    matched_df = corpus.keep_by_row_key(documents_df, keys_df)
    unmatched_df = corpus.drop_by_row_key(documents_df, keys_df)

    assert matched_df.columns == unmatched_df.columns == documents_df.columns
    assert row_multiset(matched_df, "doc_id", "text") == {(1, "a"): 1, (None, None): 1}
    assert row_multiset(unmatched_df, "doc_id", "text") == {(1, "b"): 1, (None, "a"): 1}


def test_coalesced_slices_are_independent_of_batch_size():
    rows = pa.table({"text": ["x" * (i % 7) for i in range(25_000)]})
    expected = list(texts.iter_slices(rows.to_batches(10_000), 7000))

    for batch_size in (333, 10_000, 25_000):
        assert (
            list(texts.iter_coalesced_slices(rows.to_batches(batch_size), 7000))
            == expected
        )
    assert list(texts.iter_coalesced_slices([expected[0][:0]], 7000)) == []


def test_incremental_encoder_matches_dict_reference():
    rng = np.random.default_rng(0)
    pool = np.append(
        rng.integers(-(2**63), 2**63, 50_000), [0, -1, -(2**63), 2**63 - 1]
    )
    encoder = arrays.IncrementalEncoder(pool[:0])
    reference_codes = {}

    for size in (0, 1, 2, 40, 9000, 300_000, 0):
        assert encoder.find(pool).tolist() == [
            reference_codes.get(value, -1) for value in pool.tolist()
        ]
        values = rng.choice(pool, size)
        expected = [
            reference_codes.setdefault(value, len(reference_codes))
            for value in values.tolist()
        ]
        assert encoder.number(values).tolist() == expected
    assert encoder.values.tolist() == list(reference_codes)

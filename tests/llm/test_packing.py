import zlib
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, random_text, table
from ultralake.llm import packing, tokens

FRAGMENTS = [
    *" \n\t\r\x85\xa0 　\x00.,'<éíЖ×東🏃7",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return tokens.CachedBpeEncoder(
        Path(tokens.default_tokenizer()).read_text(encoding="utf-8")
    )


def sequence_sizes(chunks, capacity: int) -> list[int]:
    size_by_sequence = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == size_by_sequence[chunk.sequence_id]
        size_by_sequence[chunk.sequence_id] += chunk.length
    assert max(size_by_sequence.values()) <= capacity
    return list(size_by_sequence.values())


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))

    ids_per_text = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert ids_per_text == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_normalizing_tokenizer(spark):
    uncased_tokenizer_path = Path(tokens.default_tokenizer()).with_name(
        "word_bpe_49k.json"
    )

    with pytest.raises(ValueError, match="byte-level"):
        tokens.chunk_documents(table(spark, []), tokenizer=str(uncased_tokenizer_path))


def test_chunks_cover_every_document_and_only_first_chunk_is_partial(spark, tokenizer):
    rows = EDGE_CASE_ROWS + [(size, " the" * size) for size in (2046, 2047, 2048, 4095)]

    chunks = packing.pack_documents(table(spark, rows)).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(range(len(ids), 0, -2048)[::-1]):
            start = max(end - 2048, 0)
            expected[
                doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    assert Counter(tuple(chunk[:5]) for chunk in chunks) == expected
    sizes = sequence_sizes(chunks, 2048)
    assert len(sizes) <= ceil(sum(sizes) / 2048) + 1


def test_sequences_decode_to_original_documents(spark, tokenizer):
    rows = [(doc_id, random_text(5 * doc_id, doc_id)) for doc_id in range(12)]

    sequences = packing.training_sequences(table(spark, rows), capacity=64).collect()

    chunks = sorted(
        (
            chunk.doc_id,
            chunk.piece,
            sequence.ids[chunk.offset : chunk.offset + chunk.length],
        )
        for sequence in sequences
        for chunk in sequence.pieces
    )
    for doc_id, text in rows:
        *ids, eos_id = [
            token
            for chunk_doc_id, _, ids in chunks
            if chunk_doc_id == doc_id
            for token in ids
        ]
        assert (tokenizer.decode(ids), eos_id) == (text, 0)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert packing.best_fit([5, 7, 3, 5, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])


def test_tree_merge_reclaims_unused_capacity_from_small_groups(spark):
    rng = Random(1)
    lengths = [rng.randint(1, 30) for _ in range(600)]
    items_df = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")

    packed = packing.pack(items_df, 500, group_size=10, fan_in=4).collect()

    assert sorted(row.item for row in packed) == list(range(600))
    assert len(sequence_sizes(packed, 500)) <= ceil(sum(lengths) / 500) + 4


def test_packing_terminates_when_no_bins_can_be_merged(spark):
    items_df = spark.range(200).selectExpr("id AS item", "60L AS length")

    assert (
        sequence_sizes(packing.pack(items_df, 100, group_size=20).collect(), 100)
        == [60] * 200
    )


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack_documents(table(spark, [])).count() == 0

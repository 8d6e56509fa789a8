"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ultralake.llm import arrays, texts

_SLICE_BYTES = 3 << 20
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 128
# A space followed by Latin, Greek or Cyrillic letters. The pre-tokenizer never splits these words.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁ]+$"
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))


class CachedBpeEncoder:
    """A byte-level BPE encoder that caches token ids per word and matches the tokenizer exactly.

    Texts are split only at boundaries where the pre-tokenizer also splits, so the token ids of
    the words can be safely concatenated.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The built-in cache outlives the tokenizer and would leak memory on a reused worker.
        self._tokenizer.model._resize_cache(0)
        self._known = pa.table(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )

        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith("Ġ")
            ]
        ] = True
        # Leading bytes that can never start a whitespace character or a special token.
        self._visible = np.arange(256) > 0x20
        self._visible[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        for token in self._tokenizer.get_added_tokens_decoder().values():
            self._visible[token.content.encode()[0]] = False

    @staticmethod
    def check(tokenizer_json: str) -> None:
        """Raise ValueError unless the tokenizer encodes each word independently of its context."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = pre_tokenizer.get("add_prefix_space") or config.get(
            "normalizer"
        )
        if (
            not is_byte_level
            or modifies_text
            or model.get("ignore_merges")
            or any(re.search("[A-Za-z]Ġ|.Ġ[A-Za-z]", token) for token in model["vocab"])
            or any(
                token["lstrip"]
                or token["rstrip"]
                or not re.fullmatch(r"<[^\s.,]+>", token["content"])
                for token in config.get("added_tokens", [])
            )
        ):
            raise ValueError(
                "Packing needs a byte-level BPE tokenizer that leaves text as it is"
            )

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each string's offset into them."""
        data, bounds = arrays.from_blobs(strings, np.uint8)
        splits = self._cuts(data, bounds)
        words = arrays.to_blobs(data, splits).dictionary_encode()
        ids, id_offsets = arrays.from_blobs(self._look_up(words.dictionary), "<u4")
        encoded = pa.ListArray.from_arrays(id_offsets, ids).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[splits.searchsorted(bounds)],
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which it is safe to split.

        Splits fall at text boundaries, before a word's leading space, between a lowercase letter
        and a period or comma, and after a single line feed.
        """
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = True
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_split[spaces[self._visible[data[spaces + 1]]]] = True
        punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        is_split[
            punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]
        ] = True
        line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
        prev_is_visible = (data[line_starts - 2] > 0x20) & (
            data[line_starts - 2] < 0x7F
        )
        is_split[line_starts[prev_is_visible & self._visible[data[line_starts]]]] = True
        return np.flatnonzero(is_split)

    def _look_up(self, words: pa.Array) -> pa.ChunkedArray:
        """Return packed token ids for distinct words, encoding only the cache misses."""
        while self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._known = self._known[: len(self._known) // 2]
        cache_indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).view(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        for indices, encode in (misses[is_plain], self._merge), (
            misses[~is_plain],
            self._split_and_merge,
        ):
            cache_indices[indices] = len(self._known) + np.arange(len(indices))
            entries = pa.table(
                {"word": words.take(indices), "ids": encode(words.take(indices))}
            )
            self._known = pa.concat_tables([self._known, entries]).combine_chunks()
        return self._known["ids"].take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode plain words in batches, which is safe as no BPE merge crosses a word boundary."""
        data, offsets = arrays.from_blobs(words, np.uint8)
        symbols = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        spans = pairwise([*offsets[:-1:_WORDS_PER_CALL].tolist(), len(data)])
        ids = np.array(
            [t.id for start, end in spans for t in tokenize(symbols[start:end])], "<u4"
        )
        return arrays.to_blobs(
            ids, np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        )

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        packed = []
        for start in range(0, len(words), 1024):
            strings = words.view(pa.string())[start : start + 1024].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            packed += [
                np.array(encoding.ids, "<u4").tobytes() for encoding in encodings
            ]
        return pa.array(packed, pa.binary())


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chunk_documents(
    documents: DataFrame,
    max_length: int = 2048,
    tokenizer: str | None = None,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and return one row per chunk.

    Rows have `doc_id`, `piece`, `start`, `length`, `ids_crc32` and, if `with_ids` is set, `ids`.
    `eos_id` is appended to every document, so an empty or null text produces one token. Only
    documents longer than `max_length` tokens are split: the first chunk holds the remainder and
    the rest are full. The tokenizer file is read on the driver and shipped in the task closure.
    """
    tokenizer_json = Path(tokenizer or default_tokenizer()).read_text(encoding="utf-8")
    CachedBpeEncoder.check(tokenizer_json)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in texts.iter_slices(batches, _SLICE_BYTES):
            encoder = encoder or CachedBpeEncoder(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            ids, sizes = (
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets).astype(np.int64) + 1,
            )
            first_chunks = arrays.lengths_to_offsets(-(-sizes // max_length))
            doc_index = arrays.segment_ids(first_chunks)
            chunk_index = np.arange(len(doc_index)) - first_chunks[doc_index]
            lengths = np.where(
                chunk_index == 0, (sizes[doc_index] - 1) % max_length + 1, max_length
            )
            bounds = arrays.lengths_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": bounds[:-1] - bounds[first_chunks[doc_index]],
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(bounds.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(bounds, ids.astype(np.int32))
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    sanitized = documents.select(col("doc_id").cast("long"), texts.sanitize_text())
    return sanitized.mapInArrow(
        tokenize_and_chunk, f"{schema}, ids array<int>" if with_ids else schema
    )

"""Words and n-grams of many texts at once, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from ultralake.llm import arrays

# A task works on about this much text at a time, plus the rest of the last text begun.
SLICE_BYTES = 2 << 20
_COALESCE_ROWS = 10_000

# Which bytes of UTF-8 belong to a word. Every character beyond ASCII does.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
ALPHABETIC = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])


def sanitize_text(column: str = "text") -> Column:
    """The column as valid UTF-8, and empty where it is null."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Where the slices of about `size` bytes of whole texts start and end."""
    _, offsets = arrays.from_blobs(texts, np.uint8)
    return pairwise(arrays.run_offsets(offsets[:-1] // size).tolist())


def iter_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded amount of `text`. No text is cut."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], size):
            yield batch[start:end]


def iter_coalesced_slices(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The `slices` of each `_GATHERED_ROWS` rows, however small the batches that bring them."""

    def pieces() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        group = rows = taken = 0
        for batch in batches:
            while len(batch):
                head = batch[: _COALESCE_ROWS - rows]
                offsets = taken + arrays.from_blobs(head["text"], np.uint8)[1]
                numbers = offsets[:-1] // size
                for start, end in pairwise(arrays.run_offsets(numbers).tolist()):
                    yield (group, numbers[start]), head[start:end]
                batch = batch[len(head) :]
                rows = rows + len(head)
                taken = offsets[-1]
                if rows == _COALESCE_ROWS:
                    group, rows, taken = group + 1, 0, 0

    for _, together in groupby(pieces(), itemgetter(0)):
        arrays.release_unused()
        yield pa.concat_batches([piece for _, piece in together])


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array], result: pa.DataType, column: str = "text"
) -> Column:
    """A column with one `result` per text, computed a slice of whole texts at a time."""

    @arrow_udf(from_arrow_type(result))
    def over_slices(texts: pa.Array) -> pa.Array:
        parts = [
            compute(texts[start:end]).cast(result) for start, end in slice_bounds(texts)
        ]
        return pa.chunked_array(parts, result).combine_chunks()

    return over_slices(sanitize_text(column))


class EncodedWords(NamedTuple):
    """The words of several texts, so that work on a word is done once however often it occurs."""

    vocabulary: pa.Array
    codes: np.ndarray  # of each word in the vocabulary
    offsets: np.ndarray  # of each text in the words
    starts: np.ndarray  # of each word in the bytes of all texts
    ends: np.ndarray


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> EncodedWords:
    """The longest runs of `word_bytes` in each text."""
    data, bounds = arrays.from_blobs(texts, np.uint8)
    inside = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = inside[1:] != inside[:-1]
    breaks[bounds] = True
    starts = np.flatnonzero(breaks[:-1] & inside)
    ends = np.flatnonzero(breaks[1:] & inside) + 1
    words = arrays.to_blobs(
        data[inside], arrays.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = words.dictionary.view(pa.string())
    codes = words.indices.to_numpy()
    return EncodedWords(
        vocabulary, codes.astype(np.intp), np.searchsorted(starts, bounds), starts, ends
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all `n` consecutive word hashes within a text, and where each one starts.

    A text of fewer words, but not of none, has its whole sequence as its only n-gram.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths < n, lengths > 0, lengths - n + 1)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    available = np.repeat(lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(n):
        hashes = arrays.splitmix64(
            hashes + words.take(starts + step, mode="clip") * (available > step)
        )
    return hashes, starts


def byte_to_char_offsets(
    texts: pa.Array, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Positions in the bytes of all texts as code points from the start of the texts in `rows`."""
    data, bounds = arrays.from_blobs(texts, np.uint8)
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    skipped = continuations.searchsorted(positions) - continuations.searchsorted(
        bounds[rows]
    )
    return positions - bounds[rows] - skipped

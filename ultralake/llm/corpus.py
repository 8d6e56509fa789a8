"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, xxhash64

from ultralake.llm import texts

_BLOCK_CELLS = 1 << 12


def row_key() -> Column:
    """Build a join key from the id and text hash that identifies a document even if ids repeat."""
    return concat_ws(":", col("doc_id").cast("string"), xxhash64("text")).alias(
        "row_key"
    )


def _add_join_key(
    documents: DataFrame, row_keys: DataFrame
) -> tuple[DataFrame, DataFrame, str]:
    key = "key_of_" + max(documents.columns, key=len).replace(".", "_").replace(
        "`", "_"
    )
    return (
        documents.withColumn(key, row_key()),
        row_keys.select(col("row_key").alias(key)),
        key,
    )


def keep_by_row_key(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Keep one document for each `row_key` in `row_keys`, preserving all columns."""
    keyed_docs, keys_to_keep, key = _add_join_key(documents, row_keys)
    return (
        keyed_docs.dropDuplicates([key]).join(keys_to_keep, key, "left_semi").drop(key)
    )


def drop_by_row_key(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Drop documents whose `row_key` is in `row_keys`, preserving all columns."""
    keyed_docs, keys_to_drop, key = _add_join_key(documents, row_keys)
    return keyed_docs.join(keys_to_drop, key, "left_anti").drop(key)


def sum_over_tasks(
    documents: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.Array]], np.ndarray],
    size: int,
    slice_bytes: int = texts.SLICE_BYTES,
) -> np.ndarray:
    """Sum the vectors of length `size` that `aggregate_fn` computes from each task's text slices.

    The vectors are split into blocks and summed on the executors, so only the total is collected.
    """

    def compress_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        values = [compressor.compress(block.tobytes()) for block in blocks.values()]
        if values:
            yield pa.record_batch({"start": list(blocks), "values": values})

    def decompress_blocks(
        rows: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        decompressor = zstandard.ZstdDecompressor()
        for start, values in zip(rows["start"].to_pylist(), rows["values"]):
            yield start, np.frombuffer(decompressor.decompress(values.as_py()))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (batch["text"] for batch in texts.iter_slices(batches, slice_bytes))
        if (first := next(slices, None)) is not None:
            vector = aggregate_fn(chain([first], slices)).astype(np.float64, copy=False)
            blocks = {
                i: vector[i : i + _BLOCK_CELLS] for i in range(0, size, _BLOCK_CELLS)
            }
            yield from compress_blocks(
                {i: block for i, block in blocks.items() if block.any()}
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for start, block in chain.from_iterable(map(decompress_blocks, batches)):
            sums[start] = sums.get(start, 0) + block
        yield from compress_blocks(sums)

    schema = "start long, values binary"
    partial_sums = documents.select(texts.sanitize_text()).mapInArrow(
        aggregate_partition, schema
    )
    block_sums = partial_sums.repartition("start").mapInArrow(sum_blocks, schema)
    total = np.zeros(size)
    for start, block in decompress_blocks(block_sums.toArrow()):
        total[start : start + len(block)] = block
    return total

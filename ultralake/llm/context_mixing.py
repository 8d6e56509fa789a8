"""A bitwise language model using online logistic context mixing, based on Mahoney's PAQ compressors.

Each bit of a text is predicted from counts in several contexts: the last few bytes, and the
preceding bits of the current byte. A mixer sums the predictions in the logistic domain, using
weights selected by a gate. An adaptive probability map refines the sum.

Counts are exact sums over all training texts, so the count table grows with the corpus. Its most
frequent contexts are broadcast, and the rest are joined to the texts that contain them.

Each task trains the mixer and map by online gradient descent while counting, and the parameters
are averaged across tasks. During scoring, the mixer keeps adapting to the text but is reset for
each one, so a score never depends on other rows.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
)

from ultralake.llm import arrays, texts
from ultralake.session import limit_arrow_batch_size
from ultralake.sources import scratch

END_OF_TEXT = 0xFF  # terminates every text; this byte never occurs in UTF-8
# Contexts are looked up once per slice regardless of frequency, so larger slices save work.
SLICE_BYTES = 5 << 20
# Memory scales with distinct windows, so high-cardinality slices are split into several chunks.
_WINDOWS_PER_CHUNK = 1 << 18
# One serialized slice fills a Parquet page; by default the writer would buffer 100 rows per page.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}
# A task flushes its counts once it exceeds this many bytes, to avoid 32-bit overflow.
_BYTES_PER_COUNT = 1 << 30
_PRIOR = np.float32(0.4)
_CONFIDENCE_LEVELS = 6
_GATES = 8 * _CONFIDENCE_LEVELS
_MAP_STEPS = 24
_WINDOWS_PER_BATCH = 4096
_LEARNING_RATE = 0.05
# While scoring, the weights are updated after each block of a text.
_BLOCK_BYTES = 256
_ADAPTATION_RATE = np.float32(5e-5)
_TEXTS_PER_BATCH = 32

_BYTES = np.arange(256)[:, None]
_PLACES = np.arange(8)
_BITS = _BYTES >> (7 - _PLACES) & 1
# A bit's node index among the 16 of its nibble: a leading 1, then the nibble's preceding bits.
_NODES = (np.where(_PLACES < 4, _BYTES >> 4, _BYTES & 15) | 16) >> (4 - _PLACES % 4)
# Counters per context: a 0-bit and a 1-bit counter per node. The last 16 count whole nibbles.
_WIDTH = 32


class MixingModel(NamedTuple):
    """In-memory counts, mixer parameters, and an optional table of remaining counts (`others`)."""

    orders: Sequence[int]
    contexts: np.ndarray
    counts: (
        np.ndarray
    )  # counters for each context, followed by zeros for unseen contexts
    weights: np.ndarray  # (orders, gates)
    refinement: np.ndarray  # per bit position and quantized mixed logit
    others: DataFrame | None = None

    def find(self, windows: np.ndarray) -> np.ndarray:
        """Return the context position for each order, window and nibble."""
        positions = arrays.IncrementalEncoder(self.contexts).find(
            _build_context_keys(windows, self.orders)
        )
        positions[positions < 0] = len(self.contexts)
        return positions

    def mix(self, counters: np.ndarray, bits: np.ndarray, own: int = 0) -> "Mixed":
        """Predict bits from the counters of their true values, excluding `own` self-counts."""
        n_match = self.counts.take(counters) - own
        n_mismatch = self.counts.take(counters ^ 1)
        n_match = n_match.astype(np.float32)
        n_mismatch = n_mismatch.astype(np.float32)
        inputs = np.log((n_match + _PRIOR) / (n_mismatch + _PRIOR))
        # Select the gate by the longest context's count (in powers of four) and the bit position.
        _, exponents = np.frexp(n_match[-1] + n_mismatch[-1])
        gates = np.minimum((exponents + 1) >> 1, _CONFIDENCE_LEVELS - 1) * 8 + _PLACES
        logits = sum(
            weights.take(gates) * x for weights, x in zip(self.weights, inputs)
        )
        signs = (2 * bits - 1).astype(np.float32)
        bins = np.clip(signs * logits + _MAP_STEPS / 2, 0, _MAP_STEPS - 1).astype(
            np.intp
        )
        cells = bins * 8 + _PLACES
        return Mixed(
            inputs, gates, cells, signs, logits + signs * self.refinement.take(cells)
        )

    def bits(self, strings: pa.Array) -> np.ndarray:
        """Return the code length of each string in bits, including its end-of-text marker."""
        if self.others is not None:
            raise ValueError(
                "Some counts of this model are on the cluster; use code_texts"
            )
        lengths = np.zeros(len(strings))
        for chunk in _iter_text_chunks(strings, max(self.orders)):
            lengths[chunk.rows] = self._code(chunk.windows, chunk.codes, chunk.offsets)
        return lengths

    def _code(
        self, windows: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        positions = self.find(windows)
        # Per distinct window and bit: the logit, then the inputs. The last row pads short blocks.
        table = np.zeros((len(windows) + 1, 8, len(self.orders) + 1), np.float32)
        table[-1, :, 0] = 60
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = windows[start : start + _WINDOWS_PER_BATCH]
            mixed = self.mix(
                *lookup_counters(batch, positions[:, start : start + len(batch)])
            )
            np.stack(
                [mixed.logits, *mixed.inputs],
                axis=-1,
                out=table[start : start + len(batch)],
            )

        lengths = np.zeros(len(offsets) - 1)
        longest_first = np.argsort(-np.diff(offsets))
        for start in range(0, len(lengths), _TEXTS_PER_BATCH):
            rows = longest_first[start : start + _TEXTS_PER_BATCH]
            lengths[rows] = _adaptive_code_lengths(
                table, codes, offsets[rows], offsets[rows + 1]
            )
        return lengths


class Mixed(NamedTuple):
    """Mixer output per window and bit. Positive inputs and logits favour the true bit value."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    signs: np.ndarray
    logits: np.ndarray


class _TextChunk(NamedTuple):
    """Consecutive texts, dictionary-encoded so that each distinct window is processed once."""

    rows: slice
    windows: np.ndarray  # distinct windows, in order of first occurrence
    codes: np.ndarray  # index into `windows` for each byte and end-of-text marker
    offsets: np.ndarray  # offset of each text in `codes`


def train_mixing_model(
    documents: DataFrame, orders: Sequence[int] = (1, 2, 3, 4), table_bits: int = 23
) -> MixingModel:
    """Train a model in one pass over the full, ASCII-lowercased `text` of every row.

    `orders` are the context lengths in bytes, at most 7. Every context has its own counters.
    At most `2 ** table_bits` counters are collected to the driver; the rest stay on the cluster.
    If the input is empty, every bit has probability 0.5.
    """
    orders = sorted(set(orders))
    if not 0 <= orders[0] <= orders[-1] <= 7:
        raise ValueError("A context has 0 to 7 bytes")
    capacity = (1 << table_bits) // _WIDTH

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, bytes_seen = _OnlineTrainer(orders), 0
        for batch in texts.iter_coalesced_slices(batches, SLICE_BYTES):
            for windows, frequencies in map(
                _count_windows, _iter_text_chunks(batch["text"], max(orders))
            ):
                if (
                    len(trainer.model.contexts) > capacity
                    or trainer.counted > _BYTES_PER_COUNT
                ):
                    yield trainer.hand_over_counts()
                bytes_seen += trainer.read(windows, frequencies)
        if bytes_seen:
            yield trainer.hand_over_counts()
            yield trainer.mixer(bytes_seen)

    task_results = documents.select(texts.sanitize_text()).mapInArrow(
        train_partition, "context long, place long, count long, value double"
    )
    with limit_arrow_batch_size(documents.sparkSession):
        task_results = scratch.materialize(task_results, "learned")

    parameters = np.zeros(len(orders) * _GATES + 8 * _MAP_STEPS, np.float32)
    grouped_params = task_results.filter(col("context").isNull()).groupBy("place")
    for index, mean in grouped_params.agg(
        expr("sum(value * count) / sum(count)")
    ).collect():
        parameters[index] = mean
    weights, refinement = np.split(parameters, [len(orders) * _GATES])

    # Each task's rows are already distinct, so shuffle the narrow rows before pivoting them.
    partial_counts = task_results.filter(col("context").isNotNull()).repartition(
        "context"
    )
    nibble_sums = [expr(f"sum(if(place = {nibble}, count, 0))") for nibble in range(16)]
    context_counts = partial_counts.groupBy("context").agg(
        array(nibble_sums).alias("counts"), F.sum("count").alias("total")
    )
    frequent, rare = _split_by_frequency(
        scratch.materialize(context_counts, "contexts"), capacity
    )
    contexts = frequent["context"].to_numpy()
    counts = np.pad(_to_bit_counters(frequent["counts"].combine_chunks()), (0, _WIDTH))
    return MixingModel(
        orders, contexts, counts, weights.reshape(-1, _GATES), refinement, rare
    )


def compute_code_lengths(
    df: DataFrame,
    model: MixingModel,
    build_output: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Compute the code lengths of `text` and apply `build_output` to each slice and its lengths.

    A slice requests each non-broadcast context only once, so duplicates don't skew the join.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        tuple(model._replace(others=None))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.iter_coalesced_slices(batches, SLICE_BYTES):
            yield build_output(
                batch, MixingModel(*broadcast_model.value).bits(batch["text"])
            )

    def request_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.iter_coalesced_slices(batches, SLICE_BYTES):
            yield from _build_context_requests(
                batch, MixingModel(*broadcast_model.value)
            )

    def score_with_fetched_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized, fetched in zip(batch["rows"], batch["found"]):
                arrays.release_unused()
                rows = pa.ipc.open_stream(serialized.as_buffer()).read_next_batch()
                bits = _merge_fetched_contexts(
                    MixingModel(*broadcast_model.value), fetched
                ).bits(rows["text"])
                yield build_output(rows, bits)

    if model.others is None:
        return df.mapInArrow(score_partition, schema)
    slices = df.mapInArrow(request_contexts, "rows binary, wanted array<long>")
    slices = slices.withColumn("slice", monotonically_increasing_id())
    with limit_arrow_batch_size(df.sparkSession):
        slices = scratch.materialize(slices, "slices", **_LARGE_ROW_WRITE_OPTIONS)
    requests = slices.select("slice", explode("wanted").alias("context"))
    fetched = requests.join(model.others.hint("merge"), "context").groupBy("slice")
    fetched = fetched.agg(collect_list(struct("context", "counts")).alias("found"))
    joined = slices.join(fetched.hint("merge"), "slice", "left").select("rows", "found")
    return joined.mapInArrow(score_with_fetched_contexts, schema)


def _split_by_frequency(df: DataFrame, limit: int) -> tuple[pa.Table, DataFrame | None]:
    """Collect up to `limit` of the most frequent contexts and return them with the rest, if any."""
    band = floor(8 * log2("total")).alias("band")
    bands = sorted(df.groupBy(band).count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in bands)
    cutoff_band = next(
        (row.band for row, size in zip(bands, cumulative_sizes) if size > limit), -1
    )
    rare = df.filter(band <= cutoff_band).drop("total") if cutoff_band >= 0 else None
    return df.filter(band > cutoff_band).drop("total").toArrow(), rare


def _to_bit_counters(counts: pa.Array) -> np.ndarray:
    """Expand each context's 16 nibble counts into per-bit counters."""
    tree = np.zeros((len(counts), _WIDTH), np.float32)
    tree[:, 16:] = counts.flatten().to_numpy().reshape(-1, 16)
    for level_start in (8, 4, 2):
        children = tree[:, 2 * level_start : 4 * level_start]
        tree[:, level_start : 2 * level_start] = children[:, ::2] + children[:, 1::2]
    return tree.ravel()


def _build_context_requests(
    batch: pa.RecordBatch, model: MixingModel
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's serialized `rows` and its contexts that are not in memory (`wanted`)."""
    encoder = arrays.IncrementalEncoder(model.contexts)
    for chunk in _iter_text_chunks(batch["text"], max(model.orders)):
        contexts = _build_context_keys(chunk.windows, model.orders)
        missing = pc.unique(contexts[encoder.find(contexts) < 0])
        missing = pa.ListArray.from_arrays([0, len(missing)], missing)
        yield pa.record_batch(
            {"rows": [_serialize_batch(batch[chunk.rows])], "wanted": missing}
        )


def _merge_fetched_contexts(model: MixingModel, fetched: pa.ListScalar) -> MixingModel:
    if not fetched.is_valid:
        return model
    contexts, counts = fetched.values.flatten()
    return model._replace(
        contexts=np.concatenate([contexts.to_numpy(), model.contexts]),
        counts=np.concatenate([_to_bit_counters(counts), model.counts]),
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class _OnlineTrainer:
    """Trains one task's model with AdaGrad on a stream of texts."""

    def __init__(self, orders: Sequence[int]):
        weights = np.full((len(orders), _GATES), 1 / len(orders), np.float32)
        refinement = np.zeros(8 * _MAP_STEPS, np.float32)
        contexts = np.empty(0, np.int64)
        counts = np.empty(0, np.uint32)
        self.model = MixingModel(orders, contexts, counts, weights, refinement)
        self.counted = 0
        self._parameters = [*self.model.weights, self.model.refinement]
        self._squares = [np.ones(len(param)) for param in self._parameters]

    def read(self, windows: np.ndarray, frequencies: np.ndarray) -> int:
        """Count and train on distinct windows; return the number of bytes they represent."""
        positions = self._make_room(windows)
        steps = max(len(windows) // _WINDOWS_PER_BATCH, min(len(windows), 32))
        for step in range(steps):
            counters, _ = lookup_counters(
                windows[step::steps], positions[:, step::steps]
            )
            increments = np.broadcast_to(
                frequencies[step::steps, None].astype(np.uint32), counters.shape
            )
            np.add.at(self.model.counts, counters.ravel(), increments.ravel())
        for step in range(steps):
            counters, bits = lookup_counters(
                windows[step::steps], positions[:, step::steps]
            )
            sample_weights = frequencies[step::steps, None].astype(np.float64)
            # Use leave-one-out counts, or the mixer would overweight rare contexts.
            self._descend(self.model.mix(counters, bits, own=1), sample_weights)
        num_bytes = int(frequencies.sum())
        self.counted += num_bytes
        return num_bytes

    def hand_over_counts(self) -> pa.RecordBatch:
        """Return the `count` of each nibble (`place`) in each `context`, and reset the counts."""
        counts = self.model.counts.reshape(-1, _WIDTH)[:, 16:]
        context_indices, nibbles = counts.nonzero()
        columns = {
            "context": self.model.contexts[context_indices],
            "place": nibbles,
            "count": counts[context_indices, nibbles].astype(np.int64),
            "value": pa.nulls(len(context_indices), pa.float64()),
        }
        contexts = np.empty(0, np.int64)
        counts = np.empty(0, np.uint32)
        self.model, self.counted = (
            self.model._replace(contexts=contexts, counts=counts),
            0,
        )
        return pa.record_batch(columns)

    def mixer(self, bytes_seen: int) -> pa.RecordBatch:
        """Return the `value` of each parameter (`place`), with the `count` of training bytes."""
        values = np.concatenate(self._parameters, dtype=np.float64)
        columns = {
            "context": pa.nulls(len(values), pa.int64()),
            "place": np.arange(len(values)),
            "count": np.full(len(values), bytes_seen),
            "value": values,
        }
        return pa.record_batch(columns)

    def _make_room(self, windows: np.ndarray) -> np.ndarray:
        """Allocate counters for new contexts; return the positions of all the windows' contexts."""
        existing = self.model.contexts
        keys = _build_context_keys(windows, self.model.orders)
        encoder = arrays.IncrementalEncoder(existing)
        positions = encoder.number(keys)
        contexts = encoder.values
        counts = np.pad(
            self.model.counts, (0, _WIDTH * (len(contexts) - len(existing)))
        )
        self.model = self.model._replace(contexts=contexts, counts=counts)
        return positions

    def _descend(self, mixed: Mixed, sample_weights: np.ndarray) -> None:
        errors = sample_weights * _miss_probability(mixed.logits)
        terms = [
            *((mixed.gates, inputs) for inputs in mixed.inputs),
            (mixed.cells, mixed.signs),
        ]
        for param, sum_squares, (indices, inputs) in zip(
            self._parameters, self._squares, terms
        ):
            gradient = np.bincount(
                indices.ravel(), (errors * inputs).ravel(), len(param)
            )
            sum_squares += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(sum_squares)


def _miss_probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(logits, 60)))


def _iter_text_chunks(strings: pa.Array, max_order: int) -> Iterator[_TextChunk]:
    """Yield chunks of up to `_WINDOWS_PER_CHUNK` distinct windows, plus those of the last string.

    A window takes eight bytes per input byte, so only a few strings are expanded at a time.
    """
    offsets = arrays.lengths_to_offsets(pc.binary_length(strings).to_numpy() + 1)
    codes = np.empty(offsets[-1], np.int32)

    def build_chunk(start: int, end: int, windows: np.ndarray) -> _TextChunk:
        bounds = offsets[start : end + 1]
        return _TextChunk(
            slice(start, end),
            windows,
            codes[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    chunk_start = 0
    encoder = arrays.IncrementalEncoder(np.empty(0, np.uint64))
    for start, end in texts.slice_bounds(strings, _WINDOWS_PER_CHUNK):
        previous_windows, windows = encoder.values, _build_windows(
            strings[start:end], max_order
        )
        window_codes = encoder.number(windows)
        if len(encoder.values) > _WINDOWS_PER_CHUNK and start > chunk_start:
            yield build_chunk(chunk_start, start, previous_windows)
            chunk_start = start
            encoder = arrays.IncrementalEncoder(previous_windows[:0])
            window_codes = encoder.number(windows)
        codes[offsets[start] : offsets[end]] = window_codes
    if len(strings):
        yield build_chunk(chunk_start, len(strings), encoder.values)


def _count_windows(run: _TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's distinct windows and their frequencies."""
    frequencies = np.zeros(len(run.windows), np.int64)
    for start in range(0, len(run.codes), _WINDOWS_PER_CHUNK):
        np.add.at(frequencies, run.codes[start : start + _WINDOWS_PER_CHUNK], 1)
    return run.windows, frequencies


def _build_windows(strings: pa.Array, max_order: int) -> np.ndarray:
    """Pack each byte or end marker into an integer, with its preceding bytes in the higher bits."""
    data, offsets = arrays.from_blobs(pc.ascii_lower(strings), np.uint8)
    # Eight end markers separate texts: one is predicted, and seven pad the next text's context.
    padded = np.insert(data, np.repeat(offsets, 8), END_OF_TEXT)
    sliding_view = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    is_predicted = np.ones(len(sliding_view), bool)
    is_predicted[0] = is_predicted[-7:] = False
    padding_starts = offsets[1:-1] + 8 * np.arange(len(strings) - 1) + 2
    is_predicted[padding_starts[:, None] + np.arange(7)] = False
    windows = sliding_view & np.uint64((1 << 8 * (max_order + 1)) - 1)
    return windows[is_predicted]


def _build_context_keys(windows: np.ndarray, orders: Sequence[int]) -> np.ndarray:
    """Build a collision-free integer context key for each order, window and nibble.

    The high bytes hold the preceding bytes; the low byte, the order and any preceding nibble.
    """
    contexts = np.empty((len(orders), len(windows), 2), np.uint64)
    for keys, order in zip(contexts, orders):
        keys[:, 0] = windows & np.uint64((1 << 8 * (order + 1)) - 256) | np.uint64(
            order
        )
        keys[:, 1] = keys[:, 0] | windows & np.uint64(0xF0) | np.uint64(8)
    return contexts.view(np.int64)


def lookup_counters(
    windows: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counter index of the true value per order, window and bit, and the bit values.

    `positions` are the windows' context positions. The four counters of a nibble are stored
    together, so they cost a single memory fetch.
    """
    byte = (windows & np.uint64(0xFF)).astype(np.intp)
    bits = _BITS[byte]
    counter_offsets = (2 * _NODES[byte] + bits).reshape(-1, 2, 4)
    counters = positions.astype(np.intp)[..., None] * _WIDTH + counter_offsets
    return counters.reshape(len(positions), -1, 8), bits


def _adaptive_code_lengths(
    table: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Score a batch of texts sorted longest first, predicting each block before training on it."""
    weights = np.zeros((len(starts), table.shape[2], 1), np.float32)
    weights[:, 0] = 1
    nats = np.zeros(len(starts))
    for offset in range(0, ends[0] - starts[0], _BLOCK_BYTES):
        n_active = np.count_nonzero(ends - starts > offset)
        positions = starts[:n_active, None] + np.arange(offset, offset + _BLOCK_BYTES)
        block = np.where(
            positions < ends[:n_active, None], codes.take(positions, mode="clip"), -1
        )
        inputs = table.take(block, axis=0).reshape(n_active, -1, table.shape[2])
        odds_against = np.exp(-np.clip((inputs @ weights[:n_active])[:, :, 0], -60, 60))
        inverse_probs = 1 + odds_against
        nats[:n_active] += np.log(inverse_probs).sum(axis=1)
        gradient = (odds_against / inverse_probs)[:, None, :] @ inputs
        weights[:n_active, 1:, 0] += _ADAPTATION_RATE * gradient[:, 0, 1:]
    return nats / np.log(2)

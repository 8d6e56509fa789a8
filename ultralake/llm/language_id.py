"""Language identification from averaged embeddings of hashed subwords.

Implements the fastText classifier of Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2016). The fixed-size model is trained in NumPy on a bounded sample, and inference
requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from ultralake.llm import arrays, texts

UNDETERMINED = "und"
_MAX_LANGUAGES = 1000
_BUCKETS = 1 << 17
_MAX_SUBWORD_LENGTH = 4
_DIMENSIONS = 16
_WORDS_PER_BATCH = 10_000
_BATCH_SIZE = 32
_MAX_SPAN_LENGTH = 32

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class Subwords(NamedTuple):
    """Tokenized texts, with the hash buckets of each distinct word's character n-grams."""

    words: texts.EncodedWords
    buckets: np.ndarray
    offsets: np.ndarray  # offset of each vocabulary entry in `buckets`
    is_letter: np.ndarray  # whether the n-gram is a single character

    @classmethod
    def of(cls, strings: pa.Array) -> "Subwords":
        words = texts.split_words(strings, texts.ALPHABETIC)
        starts = range(0, max(len(words.vocabulary), 1), _WORDS_PER_BATCH)
        batches = [
            _hash_subwords(words.vocabulary[start : start + _WORDS_PER_BATCH])
            for start in starts
        ]
        buckets, counts, is_letter = map(np.concatenate, zip(*batches))
        return cls(words, buckets, arrays.lengths_to_offsets(counts), is_letter)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, an array aligned with `buckets`, over the subwords of each text."""
        word_sums = arrays.segment_sums(values, self.offsets).astype(np.float64)
        return arrays.segment_sums(word_sums[self.words.codes], self.words.offsets)

    def spans(
        self, rows: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one word span from each text in `rows` and return the buckets and offsets."""
        starts = self.words.offsets[rows]
        word_counts = np.diff(self.words.offsets)[rows]
        lengths = np.minimum(
            (_MAX_SPAN_LENGTH ** rng.random(len(rows))).astype(int), word_counts
        )
        word_indices = arrays.concat_ranges(
            starts + rng.integers(word_counts - lengths + 1), lengths
        )
        positions, offsets = arrays.take_segments(
            self.offsets, self.words.codes[word_indices]
        )
        return self.buckets[positions], offsets[arrays.lengths_to_offsets(lengths)]


class LanguageModel(NamedTuple):
    """A language classifier, calibrated by scaling logits by `sharpness * n_subwords ** growth`."""

    languages: list[str]
    embeddings: np.ndarray  # (dimensions, buckets)
    output: np.ndarray  # (languages, dimensions)
    letters: np.ndarray  # per bucket, whether it holds a character seen in training
    sharpness: float = 1.0
    growth: float = 0.0

    def probabilities(self, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return (languages, texts) probabilities from mean embeddings and subword counts."""
        return arrays.softmax(
            self.output @ means * self.sharpness * counts**self.growth, axis=0
        )

    def predict(self, strings: pa.Array, min_score: float) -> pa.Array:
        """Return a struct of `lang_pred`, `score` and `rejected` for each string."""
        predicted_labels = np.zeros(len(strings), int)
        score = np.zeros(len(strings))
        has_letter = pc.match_substring_regex(strings, r"\pL").to_numpy(
            zero_copy_only=False
        )
        rejected = ~has_letter
        if self.languages:
            subwords = Subwords.of(strings)
            counts = np.maximum(
                subwords.totals(np.ones(len(subwords.buckets), np.int32)), 1
            )
            sums = [
                subwords.totals(row.take(subwords.buckets)) for row in self.embeddings
            ]
            probabilities = self.probabilities(np.array(sums) / counts, counts)
            letter_mask = subwords.is_letter.astype(np.int32)
            n_known_letters = subwords.totals(
                letter_mask * self.letters[subwords.buckets]
            )
            letter_coverage = n_known_letters / np.maximum(
                subwords.totals(letter_mask), 1
            )
            predicted_labels = np.where(
                has_letter, probabilities.argmax(axis=0), len(self.languages)
            )
            score = probabilities.max(axis=0) * letter_coverage * has_letter
            rejected |= score < min_score
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
            predicted_labels
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, score, rejected], fields=_PREDICTION_TYPE
        )


def train_language_model(
    labelled: DataFrame, max_examples: int = 3000, steps: int = 1000, seed: int = 0
) -> LanguageModel:
    """Train on at most `max_examples` distinct (`text`, `lang`) rows, roughly balanced by language.

    Rows with a null language or no letters are excluded. A fifth of the sample is held out for
    probability calibration. With no training rows, the model predicts `und` for every text and
    rejects only those without letters.
    """
    examples = labelled.select(texts.sanitize_text(), col("lang").cast("string"))
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_counts = examples.groupBy("lang").agg(count_distinct(xxhash64("text")))
    class_sizes = dict(distinct_counts.take(_MAX_LANGUAGES + 1))
    if len(class_sizes) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not class_sizes:
        return LanguageModel([], np.empty(0), np.empty(0), np.empty(0))

    # Sample by text hash so that duplicate documents count only once.
    uniform_hash = pmod(xxhash64("text", lit(seed)), lit(1 << 40)) / (1 << 40)
    class_size = map_from_arrays(
        lit(list(class_sizes)), lit(list(class_sizes.values()))
    )[col("lang")]
    sampled = examples.withColumn("rank", uniform_hash * class_size).filter(
        col("rank") < max_examples / len(class_sizes)
    )
    sample_table = (
        sampled.distinct().orderBy("rank", "lang").limit(max_examples).toArrow()
    )
    return _fit(
        sample_table["text"].combine_chunks(),
        sample_table["lang"].to_pylist(),
        steps,
        seed,
    )


def language_of(model: LanguageModel, min_score: float = 0.5) -> Column:
    """Predict the language of the full `text` as a struct of `lang_pred`, `score` and `rejected`.

    The score is the calibrated probability multiplied by the fraction of the text's letters seen
    in training, so unknown scripts score low. A text scoring below `min_score` is rejected but
    still gets its most likely language, with ties broken alphabetically. A null text or one
    without letters is labelled `und`, scores 0 and is rejected.
    """
    return texts.map_text_batches(
        lambda strings: model.predict(strings, min_score), _PREDICTION_TYPE
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter out documents rejected by `language_of`, preserving all columns."""
    return documents.filter(~language_of(model, min_score).rejected)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams of each `<word>`; return buckets, counts per word and a unigram mask."""
    padded = pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    joined = arrays.from_blobs(padded, np.uint8)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    word_offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(code_points)
    )

    buckets = np.empty((len(code_points), _MAX_SUBWORD_LENGTH), np.int32)
    hashes = np.zeros(len(code_points), np.uint64)
    for shift in range(_MAX_SUBWORD_LENGTH):
        hashes = arrays.splitmix64(hashes + np.roll(code_points, -shift))
        buckets[:, shift] = hashes & np.uint64(_BUCKETS - 1)
    valid = remaining[:, None] > np.arange(_MAX_SUBWORD_LENGTH)
    valid[:, 0] = (code_points != ord("<")) & (code_points != ord(">"))
    is_letter = np.broadcast_to(np.arange(_MAX_SUBWORD_LENGTH) == 0, valid.shape)[valid]
    ngram_offsets = np.flatnonzero(valid).searchsorted(
        word_offsets * _MAX_SUBWORD_LENGTH
    )
    return buckets[valid], np.diff(ngram_offsets), is_letter


def _fit(
    strings: pa.Array, label_names: list[str], steps: int, seed: int
) -> LanguageModel:
    rng = np.random.default_rng(seed)
    subwords = Subwords.of(strings)
    languages, labels = np.unique(label_names, return_inverse=True)
    held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        held_out[np.flatnonzero(labels == label)[4::5]] = True

    embeddings = np.zeros((_DIMENSIONS, _BUCKETS), np.float32)
    output_weights = rng.normal(0, 1, (len(languages), _DIMENSIONS))
    known_letters = (
        np.bincount(subwords.buckets[subwords.is_letter], minlength=_BUCKETS) > 0
    )
    model = LanguageModel(languages.tolist(), embeddings, output_weights, known_letters)
    train_rows = np.flatnonzero(~held_out)
    for step in range(steps if len(train_rows) else 0):
        rows = rng.choice(train_rows, _BATCH_SIZE)
        _descend(
            model,
            *subwords.spans(rows, rng),
            labels[rows],
            rate=0.5 * (1 - step / steps),
        )
    if not held_out.any():
        return model
    rows = rng.choice(np.flatnonzero(held_out), 4000)
    return _calibrate(model, *subwords.spans(rows, rng), labels[rows])


def _mean_embeddings(
    model: LanguageModel, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    sums = [
        np.add.reduceat(row.take(buckets), offsets[:-1]) for row in model.embeddings
    ]
    return np.array(sums) / np.diff(offsets)


def _descend(
    model: LanguageModel,
    buckets: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    rate: float,
) -> None:
    """Apply one in-place SGD step on the cross-entropy loss of a batch of spans."""
    means = _mean_embeddings(model, buckets, offsets)
    errors = arrays.softmax(model.output @ means, axis=0)
    errors[labels, np.arange(len(labels))] -= 1
    counts = np.diff(offsets)
    for row, update in zip(model.embeddings, -rate * model.output.T @ errors / counts):
        np.add.at(row, buckets, np.repeat(update.astype(np.float32), counts))
    model.output[:] -= rate * errors @ means.T / len(labels)


def _calibrate(
    model: LanguageModel, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Fit length-dependent temperature scaling by grid search, maximizing held-out likelihood."""
    means = _mean_embeddings(model, buckets, offsets)
    counts = np.diff(offsets)

    def log_likelihood(candidate: LanguageModel) -> float:
        true_label_probs = candidate.probabilities(means, counts)[
            labels, np.arange(len(labels))
        ]
        return np.log(true_label_probs + 1e-12).sum()

    candidates = (
        model._replace(sharpness=float(sharpness), growth=growth)
        for growth in (0.0, 0.25, 0.5, 0.75, 1.0)
        for sharpness in np.geomspace(0.01, 4, 40)
    )
    return max(candidates, key=log_likelihood)

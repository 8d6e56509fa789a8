"""PII detection using regex patterns, plus a skip-chain CRF for context-dependent entities.

The CRF labels names, local phone numbers, account numbers and secrets. Its skip edges link the
mentions of a word across a document, so "Dr. Okafor" in the first line also identifies a standalone
"OKAFOR" in the last. Documents are processed independently, so no shuffle is required.
"""

import hashlib
from collections import Counter
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ultralake.llm import arrays, skip_chain, texts
from ultralake.llm.pii_examples import (
    generate_annotated_examples,
    generate_lower_case_examples,
)
from ultralake.llm.pii_patterns import KINDS, Span, find_patterns

_TOKEN_BYTES = texts.NOT_SPACE & ~np.isin(np.arange(256), list(b'"=<>[]{}|*#$%&'))
_EDGE_PUNCTUATION = ".,;:!?()'“”‘’«»"
# Regex replacements that map a token to its word shape: "McCoy-2" becomes "AaAa-9".
_SHAPE_RULES = (
    (r"\p{Lu}\p{Lu}+", "AA"),
    (r"\p{Lu}", "A"),
    (r"[\p{Ll}\p{Lo}]+", "a"),
    (r"\d+", "9"),
)
# Tokens with digits are bucketed separately: a long number is a stronger signal than a long word.
_LENGTH_CLASSES = [2, 3, 5, 9, 13, 16, 17, 24]
_MIN_EXAMPLES = 4
# Cue words that precede an entity, either alone or followed by a colon, an equals sign or a verb.
_NAME_CUES = "mr mrs dr prof herr monsieur madame señor señora m'appelle llamo".split()
_SENSITIVE_FIELDS = "name password secret key token api_key access_token".split()
_SUBJECTS = ["name", "password"]
_VERBS = ["is", "was", "ist"]

_FINDINGS_TYPE = pa.struct(
    {f"n_{kind}": pa.int64() for kind in KINDS}
    | {"base_sha256": pa.string(), "spans": pa.string()}
)


class Tokens:
    """A tokenized batch of texts and the subset of its tokens used as CRF nodes.

    A token is a node if it contains a digit, is capitalized, follows a cue such as "password:", or
    was added by `open_repeats`. Other tokens are never labeled as entities and only provide context
    features for their neighbours.
    """

    def __init__(self, strings: pa.Array):
        self.strings = strings
        self.words = words = texts.split_words(strings, _TOKEN_BYTES)
        vocab = words.vocabulary
        is_area_code = pc.match_substring_regex(vocab, r"^\(\d+\)$")
        self.headed = pc.if_else(
            is_area_code, vocab, pc.utf8_ltrim(vocab, _EDGE_PUNCTUATION)
        )
        trimmed = pc.if_else(
            is_area_code, vocab, pc.utf8_rtrim(self.headed, _EDGE_PUNCTUATION)
        )
        self.core = pc.replace_substring_regex(trimmed, "['’][sS]$", "")
        self.folded = pc.utf8_lower(self.core)
        self.is_open = _matches(self.core, r"^\p{Lu}|[0-9]")
        self._keys = self._mentions()
        self._choose(np.flatnonzero(self.is_open[words.codes] | self._follows_cue()))

    def open_repeats(self, mention_keys: np.ndarray) -> bool:
        """Add all case-insensitive matches of the mentions as nodes. Return True if any are new."""
        is_node = pc.is_in(self._keys, pa.array(mention_keys)).to_numpy(
            zero_copy_only=False
        )
        is_node[self.nodes] = True
        previous_count = len(self.nodes)
        self._choose(np.flatnonzero(is_node))
        return len(self.nodes) > previous_count

    def traits(self) -> list[tuple[pa.Array, list[np.ndarray]]]:
        """Return each feature's values by vocabulary entry and the nodes' context window codes."""
        shapes = self.core.filter(self.is_open)
        for pattern, replacement in _SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        shapes = pc.replace_substring_regex(shapes, "^[Aa9]{7,}$", "jumble")
        shapes = pc.replace_with_mask(
            pa.repeat("a", len(self.core)), pa.array(self.is_open), shapes
        )
        last_chars = pc.utf8_slice_codeunits(self.words.vocabulary, -1)
        endings = pc.if_else(
            pc.is_in(last_chars, pa.array(list(",:"))), last_chars, "none"
        )
        endings = pc.if_else(
            pc.is_in(last_chars, pa.array(list(".!?;"))), "stop", endings
        )
        lengths = np.searchsorted(
            _LENGTH_CLASSES, pc.utf8_length(self.core).to_numpy(), "right"
        )
        lengths = np.where(_matches(self.core, "[0-9]"), ~lengths, lengths)
        prev2_codes, prev_codes, current_codes, next_codes = map(
            self._neighbours, (-2, -1, 0, 1)
        )
        features = [
            (self.folded, [prev2_codes, prev_codes, current_codes]),
            (shapes, [prev_codes, current_codes, next_codes]),
            (endings, [prev_codes, current_codes]),
            (pa.array(lengths).cast(pa.string()), [current_codes]),
        ]
        return [
            (pa.concat_arrays([values, pa.array(["<edge>"])]), window)
            for values, window in features
        ]

    def graph(self, feature_vocabs: Sequence[pa.Array]) -> skip_chain.Graph:
        """Build the CRF graph for these tokens using the model's vocabulary for each feature."""
        features, feature_offset = [], 0
        for (values, window), vocab in zip(self.traits(), feature_vocabs):
            ids = pc.index_in(values, vocab).fill_null(len(vocab)).to_numpy()
            for codes in window:
                features.append(ids[codes] + feature_offset)
                feature_offset += len(vocab) + 1
        chain = np.flatnonzero(self.follows())
        return skip_chain.Graph(
            np.array(features, np.intp), [(chain - 1, chain), self._skips()]
        )

    def follows(self) -> np.ndarray:
        """Flag nodes separated from the previous node by one space and no clause punctuation."""
        data, _ = arrays.from_blobs(self.strings, np.uint8)
        ends = self.words.ends[self.nodes[:-1]]
        starts = self.words.starts[self.nodes[1:]]
        is_adjacent = (
            (starts == ends + 1)
            & (data[starts - 1] == ord(" "))
            & (np.diff(self.rows) == 0)
        )
        is_continuation = np.zeros(len(self.nodes), bool)
        is_continuation[1:] = is_adjacent & ~np.isin(data[ends - 1], list(b".,;:!?"))
        return is_continuation

    def extents(self, node_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' start and end character offsets, excluding surrounding punctuation."""
        ends = self.words.ends[self.nodes[node_indices]]
        ends = texts.byte_to_char_offsets(self.strings, self.rows[node_indices], ends)
        starts = (
            ends - pc.utf8_length(self.headed.take(self.codes[node_indices])).to_numpy()
        )
        return (
            starts,
            starts
            + pc.utf8_length(self.core.take(self.codes[node_indices])).to_numpy(),
        )

    def _choose(self, nodes: np.ndarray) -> None:
        self.nodes, self.codes, self.mentions = (
            nodes,
            self.words.codes[nodes],
            self._keys[nodes],
        )
        self.rows = self.words.offsets.searchsorted(nodes, "right") - 1

    def _follows_cue(self) -> np.ndarray:
        words = self.words

        def matches_any(keywords: list[str]) -> np.ndarray:
            is_match = pc.is_in(self.folded, pa.array(keywords))
            return is_match.to_numpy(zero_copy_only=False)[words.codes]

        def lag(flags: np.ndarray) -> np.ndarray:
            shifted = np.append(False, flags)
            shifted[words.offsets] = False
            return shifted[:-1]

        is_cue = matches_any(_NAME_CUES) | matches_any(_VERBS) & lag(
            matches_any(_SUBJECTS)
        )
        data, _ = arrays.from_blobs(self.strings, np.uint8)
        for index in np.flatnonzero(matches_any(_SENSITIVE_FIELDS)[:-1]):
            separator = data[words.ends[index] - 1 : words.starts[index + 1]].tobytes()
            is_cue[index] = b":" in separator or b"=" in separator
        return lag(is_cue) & _matches(self.core, r"\pL")[words.codes]

    def _neighbours(self, shift: int) -> np.ndarray:
        positions = self.nodes + shift
        offsets = self.words.offsets
        in_bounds = (positions >= offsets[self.rows]) & (
            positions < offsets[self.rows + 1]
        )
        return np.where(
            in_bounds, self.words.codes.take(positions, mode="clip"), len(self.core)
        )

    def _mentions(self) -> np.ndarray:
        """Return a document-scoped key for each token, ignoring case, accents and punctuation."""
        normalized = pc.utf8_normalize(self.folded, "NFKD")
        encoded = pc.replace_substring_regex(
            normalized, r"[^\pL\pN]", ""
        ).dictionary_encode()
        return (
            arrays.segment_ids(self.words.offsets) << 32
            | encoded.indices.to_numpy()[self.words.codes]
        )

    def _skips(self) -> tuple[np.ndarray, np.ndarray]:
        """Return skip edges between consecutive mentions of a word, excluding adjacent tokens."""
        order = np.argsort(self.mentions, kind="stable")
        has_edge = (np.diff(self.mentions[order]) == 0) & (
            np.diff(self.nodes[order]) > 1
        )
        return order[:-1][has_edge], order[1:][has_edge]


class Tagger(NamedTuple):
    """A trained CRF tagger. Label 0 is the non-entity label, and label n is `kinds[n - 1]`."""

    kinds: list[str]
    known: list[pa.Array]
    potentials: skip_chain.Potentials

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> "Tagger":
        """Train a tagger on texts annotated with entity spans."""
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))

        def label_nodes() -> np.ndarray:
            starts, ends = tokens.extents(np.arange(len(tokens.nodes)))
            labels = np.zeros(len(starts), np.intp)
            bounds = tokens.rows.searchsorted(np.arange(len(examples) + 1))
            for (_, spans), doc_slice in zip(
                examples, map(slice, bounds[:-1], bounds[1:])
            ):
                for kind, start, end in spans:
                    labels[doc_slice][
                        (starts[doc_slice] < end) & (ends[doc_slice] > start)
                    ] = (kinds.index(kind) + 1)
            return labels

        tokens.open_repeats(tokens.mentions[label_nodes() > 0])
        labels = label_nodes()

        feature_vocabs, n_features = [], 0
        for values, window in tokens.traits():
            occurrences = {
                pair
                for codes in window
                for pair in zip(values.take(codes).to_pylist(), tokens.rows)
            }
            doc_counts = Counter(value for value, _ in occurrences)
            vocab = sorted(
                value for value, count in doc_counts.items() if count >= _MIN_EXAMPLES
            )
            feature_vocabs.append(pa.array(vocab, pa.string()))
            n_features += len(window) * (len(vocab) + 1)
        return cls(
            kinds,
            feature_vocabs,
            skip_chain.fit(
                tokens.graph(feature_vocabs), labels, len(kinds) + 1, n_features
            ),
        )

    def tag(self, strings: pa.Array, min_probability: float) -> list[list[Span]]:
        """Return each text's entity spans, merging adjacent tokens with the same predicted label.

        Skip edges propagate evidence, but repetition alone is not enough: at least one mention of
        a word in the span must reach an entity probability of `min_probability` without them.
        """
        tokens = Tokens(strings)
        graph = tokens.graph(self.known)
        chain_marginals = skip_chain.marginals(
            graph._replace(edges=graph.edges[:1]), self.potentials
        )
        confident_mentions = tokens.mentions[1 - chain_marginals[0] >= min_probability]
        if tokens.open_repeats(confident_mentions):
            graph = tokens.graph(self.known)
        labels = skip_chain.marginals(graph, self.potentials).argmax(axis=0)
        has_evidence = np.isin(tokens.mentions, confident_mentions)

        is_span_start = ~tokens.follows() | (np.diff(labels, prepend=0) != 0)
        entity_nodes = np.flatnonzero(labels)
        span_offsets = np.append(
            np.flatnonzero(is_span_start[entity_nodes]), len(entity_nodes)
        )
        starts, ends = tokens.extents(entity_nodes)
        spans = [[] for _ in range(len(strings))]
        for start_index, end_index in zip(span_offsets[:-1], span_offsets[1:]):
            if has_evidence[entity_nodes[start_index:end_index]].any():
                kind = self.kinds[labels[entity_nodes[start_index]] - 1]
                span = Span(kind, int(starts[start_index]), int(ends[end_index - 1]))
                spans[tokens.rows[entity_nodes[start_index]]].append(span)
        return spans


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on the synthetic data from `pii_examples`."""
    return Tagger.fit(generate_annotated_examples() + generate_lower_case_examples())


def train_tagger(annotated_df: DataFrame, max_examples: int = 2000) -> Tagger:
    """Train a tagger on up to `max_examples` distinct rows, sampled deterministically by hash.

    `annotated_df` must have `text` and `spans`, the latter formatted as in `find_personal_data`.
    """
    distinct_df = annotated_df.select(texts.sanitize_text(), "spans").distinct()
    examples = []
    for text, spans in distinct_df.orderBy(xxhash64("text", "spans")).take(
        max_examples
    ):
        parts = [span.split(":") for span in (spans or "").split(",") if span]
        examples.append(
            (text, [Span(kind, int(start), int(end)) for kind, start, end in parts])
        )
    return Tagger.fit(examples)


def find_personal_data(
    documents_df: DataFrame, tagger: Tagger | None = None, min_probability: float = 0.6
) -> DataFrame:
    """Detect PII in the full text of each document.

    `spans` is a comma-separated list of `kind:start:end` findings with code point offsets, sorted
    by start. Regex matches are always kept. They are counted in `n_email`, `n_ip`, `n_card` and
    `n_phone`, and `base_sha256` is the digest of their serialized list. Tagger spans are added only
    if they do not overlap a regex match. Null or empty text produces no findings.
    """
    tagger = tagger or default_tagger()

    def detect_batch(strings: pa.Array) -> pa.Array:
        predictions = tagger.tag(strings, min_probability)
        findings = [
            _summarize_findings(find_patterns(text.as_py()) if may_match else [], spans)
            for text, may_match, spans in zip(
                strings, _matches(strings, "[0-9@]"), predictions
            )
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    findings_df = documents_df.select(
        "doc_id", texts.map_text_batches(detect_batch, _FINDINGS_TYPE).alias("found")
    )
    return findings_df.select("doc_id", "found.*")


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _summarize_findings(regex_spans: list[Span], tagger_spans: list[Span]) -> dict:
    def serialize_spans(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    covered = (
        {offset for span in regex_spans for offset in range(span.start, span.end)}
        if tagger_spans
        else set()
    )
    extra_spans = [
        span for span in tagger_spans if covered.isdisjoint(range(span.start, span.end))
    ]
    return {
        f"n_{kind}": sum(span.kind == kind for span in regex_spans) for kind in KINDS
    } | {
        "base_sha256": hashlib.sha256(
            serialize_spans(regex_spans).encode()
        ).hexdigest(),
        "spans": serialize_spans(
            sorted(regex_spans + extra_spans, key=lambda span: span.start)
        ),
    }

"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, random_text, table
from ultralake.llm import pii, skip_chain
from ultralake.llm.pii_examples import generate_annotated_examples
from ultralake.llm.pii_patterns import find_patterns


def reference_pattern_spans(text: str) -> list[tuple]:
    def extract_digits(candidate):
        return [int(character) for character in candidate if character in "0123456789"]

    def is_luhn_valid(candidate):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in patterns
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_tagged_entities(text: str, tagger=None) -> list[tuple[str, str]]:
    (spans,) = (tagger or pii.default_tagger()).tag(pa.array([text]), 0.6)
    return [(kind, text[start:end]) for kind, start, end in spans]


FRAGMENTS = [
    *"@.+-_ (é0",
    "a",
    "b.org",
    "25",
    "256",
    "1.2",
    "4111111111111111",
    "+1 555",
    "0100 22",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_find_patterns_matches_regex_reference(text):
    assert find_patterns(text) == reference_pattern_spans(text)


def test_reports_pattern_and_tagger_spans_as_code_point_offsets(spark):
    text = "🏃 Dr. Ölçer: o@example.org, 10.0.0.1, 4111 1111 1111 1111 or +1 (017) 555-0100."
    pattern_spans = "email:13:26,ip:28:36,card:38:57,phone:61:78"

    rows = pii.find_personal_data(table(spark, [(1, text), *EDGE_CASE_ROWS])).collect()

    (row,) = [row for row in rows if row.spans]
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    assert tuple(row) == (1, 1, 1, 1, 1, digest, f"person:6:11,{pattern_spans}")
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert pii.find_personal_data(table(spark, [])).collect() == []


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions():
    text = f"We met Dr. Okafor today. Then {random_text(300, 1)} and OKAFOR left. So {random_text(9, 2)} Okáfor's"
    tagger = pii.default_tagger()
    chain_potentials = tagger.potentials.of_edges * np.array([1, 0])[:, None, None]
    chain_tagger = tagger._replace(
        potentials=tagger.potentials._replace(of_edges=chain_potentials)
    )

    assert get_tagged_entities(text) == [
        ("person", name) for name in ("Okafor", "OKAFOR", "Okáfor")
    ]
    assert get_tagged_entities(text, chain_tagger) == [("person", "Okafor")]


def test_tags_lowercase_mentions_of_detected_name():
    text = f"We met Dr. Okafor today. Then {random_text(30, 1)} and okafor left."

    assert get_tagged_entities(text) == [("person", "Okafor"), ("person", "okafor")]
    assert get_tagged_entities("Then okafor left and okafor came back.") == []


def test_context_cues_identify_entities_without_capitals_or_digits():
    # The names and the password are synthetic.
    assert get_tagged_entities("We met dr. okafor today.") == [("person", "okafor")]
    assert (
        get_tagged_entities("We met Dr. 山田 today. Then 山田 left.")
        == [("person", "山田")] * 2
    )
    assert get_tagged_entities("Password: plumtreeladder") == [
        ("secret", "plumtreeladder")
    ]
    assert get_tagged_entities("The password is in the drawer.") == []


def test_labels_do_not_propagate_across_documents():
    strings = pa.array(["We met Dr. Okafor", "Okafor left.", "", "no capitals"])

    assert [len(spans) for spans in pii.default_tagger().tag(strings, 0.6)] == [
        1,
        0,
        0,
        0,
    ]
    assert pii.default_tagger().tag(strings[2:3], 0.6) == [[]]


def test_tagger_precision_and_recall_on_held_out_examples():
    examples = generate_annotated_examples(300, seed=99)

    predictions = pii.default_tagger().tag(
        pa.array([text for text, _ in examples]), 0.6
    )

    true_positives = sum(
        len(set(spans) & set(true_spans))
        for spans, (_, true_spans) in zip(predictions, examples)
    )
    assert true_positives / sum(map(len, predictions)) > 0.95
    assert true_positives / sum(len(true_spans) for _, true_spans in examples) > 0.9


def test_no_false_positives_on_clean_sample_documents(data_dir):
    strings = pq.read_table(data_dir / "sf0.1/documents.parquet")["text"].to_pylist()
    clean_texts = pa.array(
        [text for text in strings if not re.search("[0-9]{3}|@", text)]
    )

    assert not any(pii.default_tagger().tag(clean_texts, 0.6))


def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(0)
    potentials = skip_chain.Potentials(
        rng.normal(size=(3, 4)), rng.normal(0, 0.5, (2, 3, 3))
    )
    nodes, (chain, skip) = np.exp(potentials.of_features.T), np.exp(potentials.of_edges)
    chain_edges = np.array([0, 1, 2]), np.array([1, 2, 3])

    for skip_starts, skip_factor, tolerance in ([], np.ones((3, 3)), 1e-3), (
        [0],
        skip,
        0.02,
    ):
        start = np.array(skip_starts, int)
        graph = skip_chain.Graph(np.arange(4)[None], [chain_edges, (start, start + 3)])
        joint = np.einsum(
            "a,b,c,d,ab,bc,cd,ad->abcd", *nodes, chain, chain, chain, skip_factor
        )
        exact = [np.einsum(f"abcd->{node}", joint) / joint.sum() for node in "abcd"]
        assert np.allclose(
            skip_chain.marginals(graph, potentials).T, exact, atol=tolerance
        )


def test_tagger_learns_new_entity_type_from_annotated_table(spark):
    rows = [(f"Lap {n + 7} for bib {100 + n} ended", "bib:15:18") for n in range(3, 40)]

    tagger = pii.train_tagger(
        spark.createDataFrame([*rows, (None, None)], "text string, spans string")
    )

    assert get_tagged_entities("Lap 55 for bib 977 ended", tagger) == [("bib", "977")]

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, row_multiset, random_text, table, words
from ultralake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    smith_waterman,
)

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM, OTHER_ITEM = words(40, 11), words(30, 12)
BENCHMARK = [
    *[(1, " ".join(ITEM))] * 2,
    (2, " ".join(OTHER_ITEM)),
    (3, " ".join(OTHER_ITEM)),
    (4, None),
    (5, "repeated row"),
    (None, "北京是中国的首都"),
]


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item, 1):
        for j, passage_token in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (2 if item_token == passage_token else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return scores.max()


def embed_in_random_text(tokens: list[str], seed: int) -> str:
    return " ".join([random_text(500, seed), *tokens, random_text(50, seed + 1)])


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))

    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_copied_edited_and_quoted_items_without_false_positives(spark):
    edited_item = [word if i % 4 else "changed" for i, word in enumerate(ITEM, 1)]
    contaminated_docs = {
        1: embed_in_random_text(ITEM, 20),
        2: embed_in_random_text([f"“{word.upper()}”," for word in ITEM], 22),
        3: embed_in_random_text(edited_item, 24),
        4: embed_in_random_text(
            [*ITEM[:10], "so", "to", "speak", *ITEM[10:25], *ITEM[28:]], 26
        ),
        5: embed_in_random_text(ITEM[5:20], 28),
        6: " ".join([*OTHER_ITEM, random_text(30_000, 30), *ITEM[:-1]]),
        7: "据说北京是中国的首都。",
    }
    clean_docs = {
        10: embed_in_random_text(ITEM[:6], 32),
        11: embed_in_random_text(ITEM[::-1], 34),
    }
    rows = [*contaminated_docs.items(), *clean_docs.items(), *EDGE_CASE_ROWS]

    report = contamination_report(
        table(spark, rows), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).collect()

    matches = {row.doc_id: tuple(row[2:]) for row in report if row.contaminated}
    assert len(report) == len(rows) and matches.keys() == contaminated_docs.keys()
    assert matches[1] == matches[2] == (1, 1.0, 80, 1, 500, 540)
    assert matches[4] == (1, 68 / 80, 68, 1, 500, 540)
    assert matches[6] == (3, 1.0, 60, 2, 0, 30)


def test_detects_item_with_high_document_frequency(spark):
    rows = [(n, " ".join([random_text(5, n), *ITEM])) for n in range(100, 400)] + [
        (1, "Clean text")
    ]

    clean_df = drop_contaminated(
        table(spark, rows), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )

    assert row_multiset(clean_df, "doc_id", "text") == {(1, "Clean text"): 1}


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK), ([(1, None), (2, "some more text")], [])]
)
def test_empty_corpus_or_benchmark_reports_no_contamination(spark, rows, items):
    report = contamination_report(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()

    assert [row.contaminated for row in report] == [False] * len(rows)

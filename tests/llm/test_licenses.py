import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    row_multiset,
    random_text,
    table,
)
from ultralake.llm.licenses import (
    Detection,
    Rule,
    resolve_overlaps,
    scan_licenses,
    load_standard_rules,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "See the GNU Lesser General Public License v2.1 or later": "lgpl-2.1-or-later",
    "GNU Affero General Public License, version 3": "agpl-3",
    "SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0-only": "bsd-3-clause,gpl-2",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
    "CC BY-NC-ND 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc,cc-by-nc-nd",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "© Beispiel. Alle Rechte vorbehalten.": "all-rights-reserved",
    "This tool is not released under the GPL v3.": "",
    "The author took some artistic license. Er kam mit einer Lizenz.": "",
}


def test_assigns_most_specific_label_to_each_notice(spark):
    results = (
        scan_licenses(table(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.labels for row in results] == list(NOTICES.values())
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in results)
    assert [tuple(detection) for detection in results[2].detections] == [
        ("gpl-3", 6, 12)
    ]


def test_base_phrase_detection_matches_naive_search(spark):
    rows = EDGE_CASE_ROWS + [
        (1, "cc by nc cc-by-nc CC_BY_NC cc by ncé acc by nc"),
        (
            2,
            f"{random_text(30_000, 1)} UNDER\nthe... MIT license; Apache License version 20",
        ),
        (3, "not under the MIT license, Apache License (Version 2)"),
    ]

    result_df = scan_licenses(table(spark, rows))

    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected[
            doc_id,
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        ] += 1
    assert row_multiset(result_df, *result_df.columns[:6]) == expected


def test_resolves_overlaps_by_containment_then_priority_then_order():
    def make_detection(start, end, label, priority):
        return Detection(start, end, Rule(label, (), "", priority))

    resolved = resolve_overlaps(
        [
            make_detection(0, 5, "outer", 10),
            make_detection(1, 3, "contained", 30),
            make_detection(6, 9, "outranked", 10),
            make_detection(8, 12, "higher", 20),
            make_detection(11, 14, "equal", 20),
            make_detection(20, 22, "earlier rule", 10),
            make_detection(20, 22, "later rule", 10),
        ]
    )

    assert [detection.rule.label for detection in resolved] == [
        "outer",
        "higher",
        "equal",
        "earlier rule",
    ]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(load_standard_rules()) > 200
    for rule in load_standard_rules():

        @settings(deadline=None, max_examples=8, database=None)
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(rule.keywords) & set(match.split(" "))

        assert_contains_keyword()


@pytest.mark.parametrize("rules", [None, []])
def test_empty_input_returns_no_rows(spark, rules):
    assert scan_licenses(table(spark, []), rules).collect() == []

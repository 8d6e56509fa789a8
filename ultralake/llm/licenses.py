"""License detection using ordered signature rules.

Rules are defined in `license_rules.txt`. A single vocabulary lookup per batch prefilters the texts
by keyword, and only the rules for the matched keywords are evaluated. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ultralake.llm import texts

_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "VERSION": "(?:v ?|ver |version )?",
    "PUBLIC": "general public licen[sc]e",
    "LATER": "or (?:at your option )?(?:any )?later(?: version)?",
    "GAP": "(?:[^ ]+ ){0,11}?[^ ]+",
    "CC": "(?:creative commons|cc) attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
}
NEGATION_LABEL = "-"
# Detections at or above this priority (sentences from the license text itself) score 1.
_CONFIDENT_PRIORITY = 40

_DETECTION_TYPE = pa.struct(
    {"label": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        **dict.fromkeys(["n_words", "n_base", "first_word", "last_word"], pa.int64()),
        **dict.fromkeys(["base_labels", "labels"], pa.string()),
        "score": pa.float64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


class Rule(NamedTuple):
    """A regex over a text's lowercased words, evaluated only if one of its keywords is present."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    is_base: bool = False


class Detection(NamedTuple):
    """A rule match spanning word positions `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    rule: Rule


# Base rule matches are always counted and labelled, even when covered by another detection.
BASE_RULES = (
    Rule("mit", ("mit",), "under the mit license", 30, is_base=True),
    Rule("apache-2", ("apache",), "apache license version 2", 30, is_base=True),
    Rule("cc-by-nc", ("cc",), "cc by nc", 30, is_base=True),
)


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules in the `license_rules.txt` format, preserving their order."""
    macro_pattern = re.compile("|".join(_PATTERN_MACROS))
    rules, priority = [], 0
    for line in rules_text.splitlines():
        if line.startswith("priority "):
            priority = int(line.split()[1])
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = macro_pattern.sub(
                lambda match: _PATTERN_MACROS[match[0]], pattern
            )
            rules.append(Rule(label, tuple(keywords.split(",")), pattern, priority))
    return rules


def load_standard_rules() -> list[Rule]:
    """Return the base rules followed by the bundled signature rules."""
    rules_text = (
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )
    return [*BASE_RULES, *parse_rules(rules_text)]


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Detect the licenses mentioned anywhere in each row's text.

    Words are delimited by ASCII punctuation, spaces and control characters, and indexed from 0.
    `n_base`, `first_word`, `last_word` and `base_labels` summarize the base rule matches.
    `detections` holds the matches left after `resolve_overlaps`, excluding negations. `labels`
    combines their labels with the base labels, and `score` scales with the highest priority among
    them. With no matches, as for null or empty text, labels are empty, positions are null and the
    score is 0.
    """
    rules = list(load_standard_rules() if rules is None else rules)
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index[keyword].append(rule_id)
    keywords = pa.array(list(keyword_index), pa.string())
    rule_ids_by_keyword = list(keyword_index.values())
    # Words are space-padded; the lookahead leaves the trailing space for the next match.
    patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]

    def scan_batch(strings: pa.Array) -> pa.Array:
        words = texts.split_words(pc.ascii_lower(strings), texts.ALPHANUMERIC)
        keyword_ids = (
            pc.index_in(words.vocabulary, keywords)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        hits = np.flatnonzero(keyword_ids >= 0)
        rows = words.offsets.searchsorted(hits, "right") - 1
        candidate_rules = defaultdict(set)
        for row, keyword_id in set(zip(rows.tolist(), keyword_ids[hits].tolist())):
            candidate_rules[row].update(rule_ids_by_keyword[keyword_id])

        results = []
        for row, codes in enumerate(np.split(words.codes, words.offsets[1:-1])):
            detections = []
            if row in candidate_rules:
                text = _join_words(words.vocabulary.take(codes))
                for rule_id in sorted(candidate_rules[row]):
                    detections += _detect(text, patterns[rule_id], rules[rule_id])
            results.append(_summarize_detections(len(codes), detections))
        return pa.array(results, _SCAN_RESULT_TYPE)

    return documents.select(
        "doc_id", texts.map_text_batches(scan_batch, _SCAN_RESULT_TYPE).alias("scan")
    ).select("doc_id", "scan.*")


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Resolve overlapping detections, which must be given in rule order.

    A detection contained in another is suppressed. For identical spans, ties are broken by higher
    priority, then earlier rule. Any remaining detection that overlaps one with a higher priority
    is also suppressed.
    """
    outermost: list[Detection] = []
    for detection in sorted(
        detections, key=lambda d: (d.start, -d.end, -d.rule.priority)
    ):
        if not outermost or detection.end > outermost[-1].end:
            outermost.append(detection)
    max_priority: dict[int, int] = {}
    for start, end, rule in sorted(outermost, key=lambda d: d.rule.priority):
        max_priority.update(dict.fromkeys(range(start, end), rule.priority))
    return [
        detection
        for detection in outermost
        if all(
            max_priority[i] == detection.rule.priority
            for i in range(detection.start, detection.end)
        )
    ]


def _join_words(words: pa.Array) -> str:
    return f" {pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), ' ')[0].as_py()} "


def _detect(text: str, pattern: re.Pattern, rule: Rule) -> Iterable[Detection]:
    word_index = char_offset = 0
    for match in pattern.finditer(text):
        word_index += text.count(" ", char_offset, match.start())
        char_offset = match.start()
        yield Detection(word_index, word_index + match[0].count(" "), rule)


def _summarize_detections(n_words: int, detections: list[Detection]) -> dict:
    def format_labels(matches: list[Detection]) -> str:
        return ",".join(sorted({d.rule.label for d in matches}))

    base = [d for d in detections if d.rule.is_base]
    resolved = [
        d for d in resolve_overlaps(detections) if d.rule.label != NEGATION_LABEL
    ]
    max_priority = max((d.rule.priority for d in base + resolved), default=0)
    return {
        "n_words": n_words,
        "n_base": len(base),
        "first_word": min((d.start for d in base), default=None),
        "last_word": max((d.start for d in base), default=None),
        "base_labels": format_labels(base),
        "labels": format_labels(base + resolved),
        "score": min(max_priority / _CONFIDENT_PRIORITY, 1.0),
        "detections": [(rule.label, start, end) for start, end, rule in resolved],
    }

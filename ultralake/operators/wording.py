"""Parse a natural-language question into metrics, filters, a breakdown and a sort order.

Every word other than a stop word must be consumed by one of the patterns below. Questions with
unmatched words are rejected rather than guessed at.
"""

import re
from dataclasses import dataclass

from ultralake.functions.measures import KM_PER_MILE
from ultralake.functions.text import sql_escaped
from ultralake.schemas import CLEANED, RACE_LENGTH_COLUMN

_NUMBER_PATTERN = r"(\d+(?:\.\d+)?)"
_COMPARISONS = {
    "over|above|longer than|more than": ">",
    "under|below|shorter than|less than": "<",
    "at least": ">=",
    "at most|up to": "<=",
}
# Maps phrase patterns to SQL predicate templates.
FILTER_PATTERNS = {
    r'"([^"]+)"': "contains(lower(event_name), lower('{}'))",
    rf"between {_NUMBER_PATTERN}(?: ?km)? and {_NUMBER_PATTERN} ?km": "event_distance_km BETWEEN {} AND {}",
    **{
        rf"(?:{pattern}) {_NUMBER_PATTERN} ?{unit}": f"event_distance_km {operator} {{}}{conversion}"
        for pattern, operator in _COMPARISONS.items()
        for unit, conversion in (("km", ""), ("mi(?:les)?", f" * {KM_PER_MILE}D"))
    },
    r"between (\d{4}) and (\d{4})": "year_of_event BETWEEN {} AND {}",
    r"since (\d{4})": "year_of_event >= {}",
    r"after (\d{4})": "year_of_event > {}",
    r"before (\d{4})": "year_of_event < {}",
    r"in (\d{4})(?! ?(?:km|mi|h)\b)": "year_of_event = {}",
    r"from (?-i:([A-Z]{3}))": "athlete_country = '{}'",
    r"in (?-i:([A-Z]{3}))": "event_country = '{}'",
    **{
        rf"{_NUMBER_PATTERN} ?{unit}": f"{RACE_LENGTH_COLUMN} = '{{}}{unit}'"
        for unit in ("km", "mi", "h")
    },
    r"distance(?:.based)?(?= races?| events?)": "event_type = 'distance'",
    r"timed?(?:.based)?(?= races?| events?)": "event_type = 'time'",
    r"women|female": "athlete_gender = 'F'",
    r"men|male": "athlete_gender = 'M'",
}
# Maps (singular, plural) patterns to group-by expressions.
BREAKDOWNS = {
    ("year", "years"): "year_of_event",
    ("month", "months"): "date_format(event_date, 'yyyy-MM')",
    ("host country", "host countries"): "event_country",
    ("country", "countries"): "athlete_country",
    ("gender", "genders"): "athlete_gender",
    ("age (?:category|group)", "age (?:categories|groups)"): "athlete_age_category",
    ("(?:race|event) type", "(?:race|event) types"): "event_type",
    ("distance|race length", "distances|race lengths"): RACE_LENGTH_COLUMN,
    ("race|event", "races|events"): "event_name",
}
# Alternative phrasings, rewritten to their canonical form before parsing.
SYNONYMS = {
    r"over time|yearly": "per year",
    r"monthly": "per month",
    r"(?:between |for |of )?distance (?:vs\.?|versus|and) time (?:race|event)s?": "by race type",
    r"(?:between |for |of )?men (?:vs\.?|versus|and) women": "by gender",
    r"(?:how has )?participation(?: grow(?:n|th))?": "number of results",
    r"(?:most|best) (?:popular|represented)": "most results",
    r"least (?:popular|represented)": "fewest results",
    r"(gender|country) (?:distribution|representation)": r"share by \1",
    r"how fast": "average speed",
    r"fastest": "highest average speed",
    r"slowest": "lowest average speed",
}
SPEED_METRIC_PATTERNS = {
    "average speed": "average|mean",
    "highest speed": "maximum|max|highest|top",
    "lowest speed": "minimum|min|lowest",
}
COUNT_METRIC_PATTERNS = {
    "results": "results|finishers",
    "races": "races|events",
    "profiles": "(?:athlete )?profiles",
    "countries": "countries",
}
DISTINCT_COUNT_COLUMNS = {
    "races": "event_name",
    "profiles": "athlete_id",
    "countries": "athlete_country",
}
STOP_WORDS = frozenset(
    "a all among are at been did do does for had has have held in is of on part recorded "
    "represented run show take the there took total was were what with".split()
)


@dataclass(frozen=True)
class Question:
    """Metrics over the mart rows matching all `conditions`, optionally grouped by `breakdown`."""

    text: str
    figures: tuple[str, ...]
    conditions: tuple[str, ...] = ()
    breakdown: str | None = None
    as_share: bool = False
    order: str | None = None  # "highest" or "lowest"
    top: int | None = None

    @property
    def counted(self) -> str | None:
        """The column used for a distinct count, if any."""
        return DISTINCT_COUNT_COLUMNS.get(self.figures[0])

    @property
    def columns(self) -> list[str]:
        """The columns referenced by the conditions, the breakdown and the metric."""
        expressions = [*self.conditions, self.breakdown or "", self.counted or ""]
        return [
            name for name in CLEANED.names if any(name in expr for expr in expressions)
        ]

    def reading(self, metric: str) -> str:
        """Describe how the question was parsed so the user can verify it."""
        parts = [f"share of {metric}" if self.as_share else metric]
        if self.breakdown:
            parts.append(f"by {self.breakdown}")
        if self.conditions:
            parts.append(f"where {' AND '.join(self.conditions)}")
        if self.order:
            parts.append(f"({self.order} {'first' if self.top is None else self.top})")
        return " ".join(parts)


class _QuestionScanner:
    """Tracks the unparsed text of a question as patterns are consumed."""

    def __init__(self, text: str):
        self.rest = " ".join(text.split())

    def take(self, pattern: str, replacement: str = "") -> re.Match | None:
        if match := re.search(rf"(?<!\w)(?:{pattern})(?!\w)", self.rest, re.IGNORECASE):
            parts = (
                self.rest[: match.start()],
                match.expand(replacement),
                self.rest[match.end() :],
            )
            self.rest = " ".join("".join(parts).split())
        return match


def parse_question(text: str) -> Question:
    """Parse `text` into a `Question`. Raise ValueError if any part is unsupported or ambiguous."""

    def raise_if(is_invalid, reason: str) -> None:
        if is_invalid:
            raise ValueError(f"Cannot answer {text!r}: {reason}")

    scanner = _QuestionScanner(text)
    conditions = _parse_conditions(scanner)
    metrics, as_share, order = _parse_metrics(scanner)
    breakdown, is_ranked, limit, order = _parse_breakdown(scanner, order)
    if (
        is_ranked
        and not order
        and metrics
        and metrics[0] in ("highest speed", "lowest speed")
    ):
        order = metrics[0].split()[0]
    if any(not condition.startswith("athlete") for condition in conditions):
        scanner.take("races|events")

    unknown_words = [
        word
        for word in re.findall(r"\w+|[<>=+%]", scanner.rest.lower())
        if word not in STOP_WORDS
    ]
    raise_if(unknown_words, f"the words {unknown_words} are not understood")
    raise_if(
        not metrics,
        f"ask for one of {[*SPEED_METRIC_PATTERNS, *COUNT_METRIC_PATTERNS]}",
    )
    condition_keys = [condition.split(" = ")[0] for condition in conditions]
    raise_if(
        len(set(condition_keys)) < len(conditions), f"{conditions} exclude each other"
    )
    raise_if(
        (as_share or order) and not breakdown, "say what to compare, as in 'by gender'"
    )
    raise_if(is_ranked and not order, "say whether the highest or the lowest is wanted")
    raise_if(order and len(metrics) > 1, "rank by one figure only")
    return Question(
        text, tuple(metrics), tuple(conditions), breakdown, as_share, order, limit
    )


def _parse_conditions(scanner: _QuestionScanner) -> list[str]:
    def consume_filters(patterns: list[str]) -> list[str]:
        matches = [
            (FILTER_PATTERNS[pattern], scanner.take(pattern)) for pattern in patterns
        ]
        return [
            sql.format(*map(sql_escaped, match.groups()))
            for sql, match in matches
            if match
        ]

    quoted_name_pattern, *other_patterns = FILTER_PATTERNS
    name_conditions = consume_filters([quoted_name_pattern])
    for pattern, replacement in SYNONYMS.items():
        scanner.take(pattern, replacement)
    return name_conditions + consume_filters(other_patterns)


def _parse_metrics(scanner: _QuestionScanner) -> tuple[list[str], bool, str | None]:
    """Return the metrics, whether a share of the total is requested, and the sort order if any."""

    def match_metrics(patterns: dict[str, str], text: str) -> list[str]:
        return [
            name
            for name, pattern in patterns.items()
            if re.search(rf"\b({pattern})\b", text, re.I)
        ]

    speed_pattern = f"(?:{'|'.join(SPEED_METRIC_PATTERNS.values())})"
    count_pattern = f"(?:{'|'.join(COUNT_METRIC_PATTERNS.values())})"
    metrics = []
    share_match = scanner.take(rf"(?:share|percentage|split)(?: of {count_pattern})?")
    if share_match:
        metrics = match_metrics(COUNT_METRIC_PATTERNS, share_match[0]) or ["results"]
    elif match := scanner.take(
        rf"(?:{speed_pattern}(?:,| and|, and) )*{speed_pattern} speeds?"
    ):
        metrics = match_metrics(SPEED_METRIC_PATTERNS, match[0])
    elif match := scanner.take(
        rf"(?:how many|number of|count of|(most|fewest)) (?:unique |different )?{count_pattern}",
        r"\1",
    ):
        metrics = match_metrics(COUNT_METRIC_PATTERNS, match[0])
    order_patterns = {
        "highest": "highest|most|largest",
        "lowest": "lowest|fewest|smallest",
    }
    return (
        metrics,
        bool(share_match),
        next(
            (name for name in order_patterns if scanner.take(order_patterns[name])),
            None,
        ),
    )


def _parse_breakdown(
    scanner: _QuestionScanner, order: str | None
) -> tuple[str | None, bool, int | None, str | None]:
    """Return the group-by expression, whether it is ranked, the row limit and the sort order.

    "Which country" sets a limit of 1, "which 3 countries" of 3, and "which countries" no limit.
    """
    for (singular, plural), column in BREAKDOWNS.items():
        if scanner.take(rf"(?:per|by|each) (?:{singular}|{plural})"):
            return column, False, None, order
        ranking_pattern = rf"(?:which are the )?(which|top)(?: (\d+))? (?:({singular})|{plural})(?: by)?"
        if match := scanner.take(ranking_pattern):
            limit = int(match[2]) if match[2] else 1 if match[3] else None
            return (
                column,
                True,
                limit,
                order or ("highest" if match[1].lower() == "top" else None),
            )
    return None, False, None, order

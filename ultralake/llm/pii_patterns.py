"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """An entity span with code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match[0])
    if not 14 <= len(digits) <= 19:
        return False
    luhn_doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + luhn_doubled_sum) % 10 == 0


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


# The email and IP patterns also consume partial matches, which their validators reject. This gives
# the same results as requiring the suffix, but avoids rescanning from each character of a long run.
_PATTERNS_BY_KIND = {
    "email": (
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda match: match[1],
    ),
    "ip": (r"[0-9]+(?:(?:\.[0-9]+){3})?", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
}
KINDS = tuple(_PATTERNS_BY_KIND)


def find_patterns(text: str) -> list[Span]:
    """Return each kind's valid, leftmost non-overlapping matches, ordered by start, then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS_BY_KIND.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span.start)

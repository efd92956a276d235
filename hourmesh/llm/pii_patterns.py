"""Regexes and validators for fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_email(match: re.Match) -> bool:
    return match["rest"] is not None


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return match["rest"] is not None and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# Maps each kind to (required substring, regex, validator). The `rest` group is optional so that a
# prefix without it is consumed instead of retried, which keeps matching linear in time.
_PII_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        _is_email,
    ),
    "ip": (".", r"[0-9]+(?P<rest>(?:\.[0-9]+){3})?", _is_ip),
    "card": ("", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
PATTERN_KINDS = tuple(_PII_RULES)
# A text must contain at least one of these characters for any rule to match.
PREFILTER_PATTERN = "[0-9@]"


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, for each kind in order."""
    return [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _PII_RULES.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]

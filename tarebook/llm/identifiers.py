"""PII detection for direct identifiers: email addresses, IP addresses, card and phone numbers."""

import re

from tarebook.llm.spans import Finder

_NOT_DIGIT = re.compile(r"[^0-9]")


def extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = extract_digits(match[0])
    if not 16 <= len(digits) <= 19:
        return False
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0


_CARD_HINT = r"[0-9]([ -]?[0-9]){15}"
_PHONE_HINT = r"\+[0-9]"

# The email and IP patterns have optional suffixes so that an incomplete match is consumed once,
# instead of being retried from each of its characters.
IDENTIFIER_FINDERS = (
    Finder(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        r"@[A-Za-z0-9-]+\.",
        lambda match: bool(match[1]),
    ),
    Finder(
        "ip", re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), r"[0-9](\.[0-9]+){3}", _is_ip
    ),
    Finder("card", re.compile(r"[0-9](?:[ -]?[0-9])+"), _CARD_HINT, _is_card),
    Finder(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _PHONE_HINT,
        lambda match: 8 <= len(extract_digits(match[0])) <= 15,
    ),
)

# Match card and phone numbers adjacent to other digits, which the greedy patterns above miss.
EMBEDDED_NUMBER_FINDERS = (
    Finder(
        "number",
        re.compile(r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"),
        _CARD_HINT,
        _is_card,
    ),
    Finder(
        "number",
        re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![0-9])"),
        _PHONE_HINT,
    ),
)

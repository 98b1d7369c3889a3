"""Regex detection and validation of structured PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_ENTITY_TYPES = ("email", "ip", "card", "phone")
ENTITY_TYPES = (*PATTERN_ENTITY_TYPES, "name")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind is only an optimisation: it avoids retrying the match at every position in a long run of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII entity's type and code point offsets in a text; the end is exclusive."""

    kind: str
    start: int
    end: int


Example = tuple[str, list[Span]]


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches for each entity type. Invalid matches are not retried.

    IP address octets must be at most 255, a card number must have 12 to 19 digits and pass the Luhn check,
    and a phone number must start with + and have 9 to 15 digits. Spans of different types may overlap.
    """
    spans = list(_find_email_spans(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for entity_type, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(entity_type, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_plausible_entity(entity_type: str, text: str) -> bool:
    """Check an entity type's minimum requirements: "@" or "at" for emails, four digits for numbers, none for names."""
    if entity_type == "email":
        return re.search(r"@|\bat\b", text, re.IGNORECASE) is not None
    return entity_type == "name" or len(_extract_digits(text)) >= 4


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each @, which takes linear time even on long runs of letters."""
    last_match_end = last_domain_start = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        search_start = max(last_match_end, last_domain_start)
        start = search_start + len(
            text[search_start : domain_match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        last_domain_start = domain_match.start()
        if start < domain_match.start():
            last_match_end = domain_match.end()
            yield Span("email", start, last_match_end)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def is_octet(number: str) -> bool:
    significant_digits = number.lstrip("0")
    return (len(significant_digits), significant_digits) <= (3, "255")


def _is_ip(text: str) -> bool:
    return all(map(is_octet, text.split(".")))


def is_card(text: str) -> bool:
    digits = _extract_digits(text)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15

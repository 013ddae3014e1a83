"""Base patterns for PII that is identifiable by format alone. These spans are always redacted.

Each kind uses the leftmost non-overlapping matches of its pattern and drops those that fail
validation. All scans run in time linear in the text length, for any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind after the first digit prevents a match from starting inside a run of digits.
IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
OCTET = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})")


class Span(NamedTuple):
    """A text range given as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return email, IP address, card and phone spans, in that order and then by start offset."""
    matchers = (
        ("ip", IP_ADDRESS, lambda value: all(map(OCTET.fullmatch, value.split(".")))),
        ("card", CARD_NUMBER, lambda value: is_card_number(extract_digits(value))),
        ("phone", PHONE_NUMBER, lambda value: 9 <= len(extract_digits(value)) <= 15),
    )
    return list(_find_email_spans(text)) + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in matchers
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of a text."""
    return re.sub("[^0-9]", "", text)


def is_card_number(digits: str) -> bool:
    """Return whether the string has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match domains first, then scan backwards for the local part, so long words are scanned once."""
    min_start = 0
    for domain in MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, min_start := domain.end())

"""Candidate span generation and feature extraction for the PII classifier.

The generators are tuned for recall only. Candidates overlap and include dates, amounts and checksums.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import pairwise

from tidelog.llm.privacy.patterns import (
    BASE_KINDS,
    OCTET,
    Span,
    extract_digits,
    is_card_number,
)

PII_KINDS = (*BASE_KINDS, "national_id", "iban", "secret")
CONTEXT_CHARS = 32
MAX_DIGIT_GROUPS = 6
# Allowed digit counts for each numeric PII kind.
DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}

DIGIT_GROUP = re.compile(r"[+(]?[0-9]++")
GROUP_GAP = re.compile(r"\)?[ ./-]{0,3}")
AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
DOT_PATTERN = r"(?: ?[\[(](?:dot|\.)[\])] ?| dot |\.)"
EMAIL_HINT_PATTERN = rf"@|(?i:[\[(]at[\])]| at [^ .]+{DOT_PATTERN}\S)"
# Any text with a base span or candidate matches this pattern, so other texts can be skipped.
PREFILTER_PATTERN = rf"[0-9=:]|AKIA|{EMAIL_HINT_PATTERN}"
SECRET_CUES = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "key",
    "passwort",
    "contraseña",
)
AFTER_SECRET_CUE = "|".join(f"(?<={cue}[=:])" for cue in SECRET_CUES)
ASSIGNED_VALUE = r""" ?["']?([^\s"',;]{5,}[^\s"',;.])"""
# (kind, prefilter, pattern) per generator. The cheap prefilter matches every text the pattern does.
CANDIDATE_PATTERNS = (
    (
        "email",
        re.compile(EMAIL_HINT_PATTERN),
        re.compile(
            rf"(?i)(?<![\w.+-])(?=([\w.+-]{{1,64}}+{AT_PATTERN}[a-z0-9-]{{1,63}}+"
            rf"(?:{DOT_PATTERN}[a-z0-9-]{{1,63}}+){{1,4}}))"
        ),
    ),
    (
        "ip",
        re.compile(r"\.\]?[0-9]"),
        re.compile(r"\b([0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3})\b"),
    ),
    (
        "ip",
        re.compile(":"),
        re.compile(r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})\b"),
    ),
    (
        "iban",
        re.compile("[0-9]{2}"),
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    ("secret", re.compile("[=:]"), re.compile(f"[=:]{ASSIGNED_VALUE}")),
    # A value extends to the end of its token, so the pattern above misses secrets inside URLs.
    (
        "secret",
        re.compile("[=:]"),
        re.compile(f"[=:](?i:{AFTER_SECRET_CUE}){ASSIGNED_VALUE}"),
    ),
    (
        "secret",
        re.compile("[0-9]|AKIA"),
        re.compile(
            r"(?<![\w-])(?=AKIA|[A-Za-z_-]*+[0-9])([A-Za-z0-9_-]{16,}+)(?![\w-])"
        ),
    ),
)
# Context keywords that precede each PII kind, plus those that precede non-PII numbers and codes.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "client", "server", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security number", "tax id", "national id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": SECRET_CUES,
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "version",
        "commit",
        "checksum",
        "sha",
        "total",
        "price",
        "date",
        "page",
        "item",
        "ticket",
        "build",
        "file",
        "name",
        "title",
    ),
}
CUE_PATTERNS = {
    kind: re.compile(rf"(?<![a-z])(?:{'|'.join(words)})(?![a-z])")
    for kind, words in CUES.items()
}
# Access key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_live_", "xoxb-", "AIza")
CHARACTER_CLASSES = str.maketrans(
    string.digits + string.ascii_lowercase + string.ascii_uppercase,
    "9" * 10 + "a" * 26 + "A" * 26,
)
DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\b\d\d?[./-]\d\d?[./-](?:19|20)\d\d"
)
DIGIT_BEFORE = re.compile(r"[0-9]\)?([ ./:,-]{0,3})$")
DIGIT_AFTER = re.compile(r"\)?([ ./:,-]{0,3})\(?([0-9]+)")


def find_candidates(text: str) -> list[Span]:
    """Return the deduplicated candidate spans in a text."""
    pattern_spans = [
        Span(kind, *match.span(1))
        for kind, prefilter, pattern in CANDIDATE_PATTERNS
        if prefilter.search(text)
        for match in pattern.finditer(text)
    ]
    return list(dict.fromkeys([*pattern_spans, *_digit_windows(text)]))


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a span's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + CONTEXT_CHARS]
    shape = value.translate(CHARACTER_CLASSES)
    group_lengths = list(map(len, re.findall("[9aA]+", shape))) or [0]
    digit_before = DIGIT_BEFORE.search(left_context)
    digit_after = DIGIT_AFTER.match(right_context)
    return [
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        *(shape.count(char) for char in "9 .-/:("),
        *(shape.count(char) / len(shape) for char in "9aA"),
        sum(a != b for a, b in pairwise(shape)) / len(shape),
        len(group_lengths),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        "0+(".find(value[0]),
        _passes_check(span.kind, value),
        bool(DATE.search(value)),
        _cue_distance(span.kind, left_context),
        _cue_distance("harmless", left_context),
        left_context.rstrip("\"' ").endswith(("=", ":")),
        0 if digit_before is None else 1 + (digit_before[1] != " "),
        0 if digit_after is None else 1 + (digit_after[1] != " "),
        0 if digit_after is None else len(digit_after[2]),
    ]


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN written without spaces. A valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _digit_windows(text: str) -> Iterator[Span]:
    """Yield sliding windows of consecutive digit groups, so adjacent numbers can be separated."""
    window: list[re.Match] = []
    for group in DIGIT_GROUP.finditer(text):
        if window and not GROUP_GAP.fullmatch(text, window[-1].end(), group.start()):
            window = []
        window = [*window[1 - MAX_DIGIT_GROUPS :], group]
        digit_count = 0
        for first_group in reversed(window):
            digit_count += len(first_group[0].lstrip("+("))
            kinds = (
                kind for kind, counts in DIGIT_COUNTS.items() if digit_count in counts
            )
            yield from (Span(kind, first_group.start(), group.end()) for kind in kinds)


def _passes_check(kind: str, value: str) -> bool:
    """Return whether the value passes the checksum or format validation for its kind."""
    match kind:
        case "card":
            return is_card_number(extract_digits(value))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ip":
            return ":" in value or all(
                map(OCTET.fullmatch, re.findall("[0-9]+", value))
            )
        case "secret":
            return value.startswith(KEY_PREFIXES)
        case "email":
            return bool(re.search(r"(?i)\b(?:com|org|net|edu|gov|[a-z]{2})$", value))
    return False


def _cue_distance(kind: str, left_context: str) -> int:
    cue_ends = [match.end() for match in CUE_PATTERNS[kind].finditer(left_context)]
    return len(left_context) - cue_ends[-1] if cue_ends else CONTEXT_CHARS

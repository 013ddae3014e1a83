"""Automatically labelled candidates, generated by injecting synthetic values into corpus text.

All values are randomly generated from templates and are not real PII. Hard negatives are non-PII
values that the candidate generators also match.
"""

from __future__ import annotations

import re
import string
from random import Random

from tidelog.llm.privacy.candidates import (
    CUES,
    PII_KINDS,
    iban_remainder,
    find_candidates,
)
from tidelog.llm.privacy.patterns import Span, extract_digits, is_card_number

# In a template, <d3> is three characters from alphabet d, and <w> is a word from the excerpt.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + "234567",
    "h": "0123456789abcdef",
    "a": string.ascii_letters + string.digits,
}
# Templates for values that are PII in any context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "<l6> [at] <l7> [dot] com",
        "<l4>.<l6>(at)<l5>(dot)org",
        "<l5><d2> at <l6> dot net",
        "<l7>[at]<l5>.<l4>.edu",
        "<l5> AT <l6> DOT de",
        "<l6> @ <l5>.com",
        "<l4> at <l7> dot com",
        "<w> at <l7>[.]com",
    ),
    "ip": (
        "2001:<h3>:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>",
        "2a<h2>:<h4>::<h4>:<h3>",
        "fe80::<h4>:<h4>:<h4>",
        "2001:<h3>:<h4>::<h4>:<h3>:<h4>",
        "1<d2>[.]<n1><d1>[.]<d1>[.]1<d2>",
        "<n2>.<d1>.1<d2>[.]<n2>",
    ),
    "card": (
        "4<d15>",
        "5<d15>",
        "37<d13>",
        "4<d3> <d4> <d4> <d4>",
        "5<d3>-<d4>-<d4>-<d4>",
        "4<d3>.<d4>.<d4>.<d4>",
        "34<d2> <d6> <d5>",
    ),
    "phone": (
        "(<n1><d2>) <n1><d2>-<d4>",
        "<n1><d2>-<n1><d2>-<d4>",
        "<n1><d2>.<n1><d2>.<d4>",
        "+1 (<n1><d2>) <n1><d2>-<d4>",
        "+<n2> <n1><d1> <d4> <d4>",
        "0<n1> <d2> <d2> <d2> <d2>",
        "0<n1><d1>/<d7>",
        "0<n1><d1> <d4> <d4>",
    ),
    "national_id": ("<d3>-<d2>-<d4>",),
    "iban": (
        "DE00<d18>",
        "DE00 <d4> <d4> <d4> <d4> <d2>",
        "GB00 <u4> <d4> <d4> <d4> <d2>",
        "ES00<d20>",
    ),
    "secret": (
        "AKIA<k16>",
        "ghp_<a36>",
        "sk-<a32>",
        "sk_live_<a24>",
        "xoxb-<d11>-<a24>",
        "AIza<a35>",
    ),
}
# Templates for values that are PII after a cue for their kind, and hard negatives otherwise.
AMBIGUOUS_TEMPLATES = {
    "phone": ("<n1><d9>", "<n1><d2>-<d4>", "<n1><d2> <d3> <d3>"),
    "national_id": ("<d9>",),
    "secret": (
        "<h12>",
        "<h18>",
        "<h32>",
        "<h40>",
        "<h64>",
        "<a10>",
        "<a24>",
        "<l6><d1>",
        "<u1><l6><d3>!",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "20<d2>-0<n1>-1<d1>",
    "1<d1>.0<n1>.19<d2>",
    "0<n1>/2<d1>/20<d2>",
    "20<d2>-0<n1>-2<d1> 1<d1>:3<d1>:0<d1>",
    "19<d2>-20<d2>",
    "19<d2> 19<d2> 20<d2> 20<d2>",
    "<n1> <d3> <d3>",
    "<n2>.<d3>.<d3>",
    "<n1>.<d8>",
    "<d4>.<d4>",
    "<n1>.<d1>.<d5>.<d4>",
    "<d2> <d3> <d1> <d2> <d4> <d2>",
    "<n2> <n2> <n2> <n2> <n2>",
    "978-<d1>-<d3>-<d5>-<d1>",
    "978<d10>",
    "1<d12>",
    "<d8>",
    "<d16>",
    "<d4>-<d4>-<d4>-<d4>",
    "<u2><d14>",
    "<n1>.<d3>.7<d2>.<d3>",
    "3<d2>.<n2>.<d1>.1<d2>",
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "<w>-<w>-<w>-<d4>",
    "<w>_<w>_v<d1>",
    "<w><w>",
    "<w>.<l3>",
    "https://<l7>.org/<w>",
    "<w> at <w>.<w>",
    "<w> at <l6>.com",
    "<w> at <w> dot <w>",
)
CUE_SEPARATORS = (" ", ": ", "=", ' = "', ": '", " is ", " no. ")


def generate_labelled_candidates(
    excerpt: str, seed: int
) -> tuple[str, list[tuple[Span, bool]]]:
    """Inject one or two values into ``excerpt``; return the text and the candidates overlapping them.

    A candidate is labelled positive if it exactly matches an injected PII value. Candidates
    entirely within the original text have no ground truth, so they are excluded.
    """
    rng = Random(seed)
    words = re.findall("[a-z]{2,}", excerpt) or ["word"]
    start = excerpt.find(" ", len(excerpt) // 2) + 1
    text, injected_spans = excerpt[:start], set()
    for _ in range(rng.choice((1, 1, 1, 2))):
        prefix, value, kind = _sample_value(rng, words)
        text += prefix
        injected_spans.add(Span(kind, len(text), len(text) + len(value)))
        text += value + (prefix[-1] if prefix.endswith(("'", '"')) else "")
        text += rng.choice((" ", " ", " ", ". ", ", ", "\n"))
    end, text = len(text), text + excerpt[start:]
    overlapping = (
        span for span in find_candidates(text) if span.start < end and span.end > start
    )
    return text, [(span, span in injected_spans) for span in overlapping]


def _sample_value(rng: Random, words: list[str]) -> tuple[str, str, str]:
    """Sample a synthetic PII value or hard negative and return ``(prefix, value, kind)``."""
    if rng.random() < 0.5:
        kind, has_cue = "harmless", rng.random() < 0.5
        templates = rng.choice(
            [
                HARD_NEGATIVE_TEMPLATES,
                HARD_NEGATIVE_TEMPLATES,
                rng.choice(list(AMBIGUOUS_TEMPLATES.values())),
            ]
        )
        cues = rng.choice([CUES[kind], words])
    else:
        kind = rng.choice([*PII_KINDS, "phone", "secret"])
        is_ambiguous = kind in AMBIGUOUS_TEMPLATES and rng.random() < 0.5
        has_cue = is_ambiguous or rng.random() < 0.3
        templates = (AMBIGUOUS_TEMPLATES if is_ambiguous else UNAMBIGUOUS_TEMPLATES)[
            kind
        ]
        cues = CUES[kind]

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] == "w":
            return rng.choice(words)
        return "".join(rng.choices(ALPHABETS[placeholder[1]], k=int(placeholder[2])))

    value = _with_checksum(
        kind, re.sub(r"<(\w)(\d*)>", fill_placeholder, rng.choice(templates))
    )
    return rng.choice(cues) + rng.choice(CUE_SEPARATORS) if has_cue else "", value, kind


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        numbers = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in numbers if is_card_number(extract_digits(number))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value

"""Extract format and context features from candidate PII spans."""

import ipaddress
import re

from tidebook.llm.pii_spans import KINDS, Span, passes_luhn

# Context keywords for each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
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
    "ssn": ("ssn", "social", "taxpayer"),
}
# Context keywords that suggest the following number is not PII.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "tracking",
        "total",
        "section",
        "ref",
    ),
    *("rechnung", "commande", "pedido"),
)

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 5
_DIGITS = re.compile("[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"\b(?:(?:19|20)\d\d[-/.]\d\d[-/.]\d\d|\d\d?[-/.]\d\d?[-/.](?:19|20)\d\d)\b"
)
_MORE_DIGITS = re.compile(r"[ ().,:/-]{0,2}[0-9+]")


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span, in a fixed order."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    return [
        *kind_one_hot,
        *_extract_format_features(value).values(),
        *_extract_context_features(span.kind, before, after).values(),
    ]


def _extract_format_features(value: str) -> dict[str, float]:
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    group_lengths = list(map(len, groups))
    words = _LETTERS.findall(value) or [""]
    return {
        "length": len(value),
        "n_digits": len(digits),
        "n_distinct_digits": len(set(digits)),
        "leading_digits": int(digits[:2] or -1),
        "passes_luhn": passes_luhn(digits),
        "n_groups": len(groups),
        "first_group": group_lengths[0],
        "last_group": group_lengths[-1],
        "smallest_group": min(group_lengths),
        "largest_group": max(group_lengths),
        **{f"count of {char!r}": value.count(char) for char in " -./+("},
        "is_balanced": value.count("(") == value.count(")"),
        "has_date": bool(_DATE.search(value)),
        "is_address": (":" in value or value.count(".") == 3) and _is_ip_address(value),
        "has_domain": "dot" in value.lower() or "." in value.rpartition("@")[2],
        "last_name": len(words[-1]) if value.endswith(words[-1]) else 0,
    }


def _extract_context_features(kind: str, before: str, after: str) -> dict[str, float]:
    nearest_words = _LETTERS.findall(before.lower())[: -_CONTEXT_WORDS - 1 : -1]

    def get_cue_distance(cues: tuple[str, ...]) -> int:
        return next(
            (n for n, word in enumerate(nearest_words) if word in cues), _CONTEXT_WORDS
        )

    return {
        "words_to_cue": get_cue_distance(CUES[kind]),
        "words_to_harmless_cue": get_cue_distance(NON_PII_CUES),
        "is_inside_word": before[-1:].isalnum() or after[:1].isalnum(),
        "digits_go_on": bool(
            _MORE_DIGITS.match(before[::-1]) or _MORE_DIGITS.match(after)
        ),
    }


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value.replace("[.]", "."))
    except ValueError:
        return False
    return True

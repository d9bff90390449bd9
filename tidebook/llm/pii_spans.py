"""Find PII spans with regexes: certain matches, and candidates for the model to score.

Every pattern runs in linear time, even on very long runs of letters or digits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn")

# Every span contains this pattern and lies within one line, so non-matching lines can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[({][aA][tT][\])}]| dot "

_LOCAL = "[A-Za-z0-9._%+-]"
_CERTAIN_PATTERNS = {
    "email": regex.compile(
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_MAILBOX = r"(?<![\w.%+-])[\w.%+-]{1,64}+"
_AT = r"(?:@| @ | ?[\[({][aA][tT][\])}] ?)"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?)"
_HEX = "[0-9A-Fa-f]{0,4}"
_CANDIDATE_PATTERNS = (
    (
        "email",
        regex.compile(rf"{_MAILBOX}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,6}}"),
    ),
    (
        "email",
        regex.compile(rf"{_MAILBOX} at [\w-]{{1,63}}(?: dot [\w-]{{1,63}}){{1,6}}"),
    ),
    ("ip", regex.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}")),
    (
        "ip",
        regex.compile(rf"(?<![\w:])(?=[A-Fa-f:]{{0,38}}[0-9]){_HEX}(?::{_HEX}){{2,7}}"),
    ),
)

_DIGIT_GROUP = regex.compile(r"[+(]?([0-9]++)")
_NEXT_GROUP = regex.compile(r"\)?[ ./-]?\(?([0-9]++)")
_MAX_GROUPS = 6
_N_DIGITS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}


class Span(NamedTuple):
    """A text span from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def find_certain_spans(text: str) -> Iterator[Span]:
    """Yield spans identified as PII by format alone, leftmost and non-overlapping within each kind.

    Matches plain email addresses, IPv4 addresses, 16 to 19 digits that pass the Luhn check, and
    international phone numbers of 8 to 15 digits. If a match fails validation, its substrings are
    not retried.
    """
    for offset, line in _iter_candidate_lines(text):
        for kind, pattern in _CERTAIN_PATTERNS.items():
            for match in pattern.finditer(line):
                if _is_valid(kind, match[0]):
                    yield Span(kind, offset + match.start(), offset + match.end())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield high-recall PII candidates. They may overlap, and most are false positives."""
    for offset, line in _iter_candidate_lines(text):
        for kind, pattern in _CANDIDATE_PATTERNS:
            for match in pattern.finditer(line, overlapped=True):
                yield Span(kind, offset + match.start(), offset + match.end())
        for start, end, n_digits in _iter_digit_runs(line):
            for kind, valid_lengths in _N_DIGITS.items():
                if n_digits in valid_lengths:
                    yield Span(kind, offset + start, offset + end)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    offset = 0
    matches_prefilter = regex.compile(PREFILTER_PATTERN).search
    for line in text.split("\n"):
        if matches_prefilter(line):
            yield offset, line
        offset += len(line) + 1


def _iter_digit_runs(line: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, digit count) for each run of up to ``_MAX_GROUPS`` digit groups."""
    for first_group in _DIGIT_GROUP.finditer(line):
        group, n_digits = first_group, 0
        for _ in range(_MAX_GROUPS):
            n_digits += len(group[1])
            yield first_group.start(), group.end(), n_digits
            if not (group := _NEXT_GROUP.match(line, group.end())):
                break


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = "".join(filter(str.isdigit, value))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15

"""The precompiled SentencePiece character map, which normalizes text before tokenization.

The model file stores the map as a deterministic transducer over UTF-8 bytes: the size of a
double-array trie, the trie's 32-bit units, and then the null-terminated output strings.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Bit fields of a double-array trie unit.
_LABEL = 0xFF
_HAS_OUTPUT = 1 << 8
_IS_FAR = 1 << 9
_IS_OUTPUT = 1 << 31
_OFFSET_SHIFT, _FAR_SHIFT = 10, 8


class CharacterMap:
    """Applies normalization rules from left to right using longest-prefix matching."""

    def __init__(self, compiled: bytes) -> None:
        self._rules = dict(_rules(compiled))
        self._longest = max(map(len, self._rules))
        single_chars = re.escape("".join(key for key in self._rules if len(key) == 1))
        suffix_chars = re.escape(
            "".join({char for key in self._rules for char in key[1:]})
        )
        # No rule crosses a match boundary of this pattern, and unmatched text is left unchanged.
        patterns = (
            suffix_chars and f"(?s:.)[{suffix_chars}]+",
            single_chars and f"[{single_chars}]",
        )
        self._runs = re.compile("|".join(filter(None, patterns)))

    def rewrite(self, text: str) -> str:
        """Apply all normalization rules to the text."""
        return self._runs.sub(lambda match: "".join(self._outputs(match[0])), text)

    def _outputs(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            prefixes = (
                text[start : start + size] for size in range(self._longest, 1, -1)
            )
            prefix = next(filter(self._rules.__contains__, prefixes), text[start])
            yield self._rules.get(prefix, prefix)
            start += len(prefix)


def _rules(compiled: bytes) -> Iterator[tuple[str, str]]:
    """Yield the input and output strings of every path through the transducer."""
    n_bytes = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + n_bytes], "<u4").tolist()
    outputs = compiled[4 + n_bytes :]
    arcs = defaultdict(list)
    for index, unit in enumerate(units):
        if unit & _LABEL and not unit & _IS_OUTPUT:
            arcs[index ^ (unit & _LABEL)].append(index)
    stack = [(b"", 0)]
    while stack:
        prefix, index = stack.pop()
        unit = units[index]
        state = index ^ (unit >> _OFFSET_SHIFT << (_FAR_SHIFT if unit & _IS_FAR else 0))
        if unit & _HAS_OUTPUT:
            start = units[state] ^ _IS_OUTPUT
            yield prefix.decode(), outputs[start : outputs.index(0, start)].decode()
        stack += ((prefix + bytes([units[arc] & _LABEL]), arc) for arc in arcs[state])

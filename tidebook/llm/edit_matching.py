"""Approximate string matching for benchmark items.

An item with a budget of k edits is split into k + 1 pieces. Each edit affects at most one piece, so
any match within the budget contains at least one piece exactly. An Aho-Corasick automaton finds
these candidates, and Myers' bit-parallel edit distance (1999) verifies the surrounding text.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import regex

# In scripts written without spaces, such as Chinese or Thai, a word may end after any character.
_IN_WORD = regex.compile(
    r"[\w--[\p{Han}\p{Hiragana}\p{Katakana}\p{Line_Break=SA}]]{2}", regex.V1
)


def normalise(text: str) -> str:
    """Case-fold text and collapse whitespace for comparison."""
    return " ".join(text.casefold().split())


@dataclass(eq=False)
class Pattern:
    """A search string and its maximum allowed edit distance (``budget``)."""

    text: str
    budget: int

    def distance_within(self, window: str) -> int:
        """Return the minimum Levenshtein distance to any substring of ``window``."""
        char_masks = self._positions
        distance = len(self.text)
        mask = (1 << distance) - 1
        high_bit = 1 << (distance - 1)
        v_pos, v_neg, min_distance = mask, 0, distance
        for char in window:
            matches = char_masks.get(char, 0) | v_neg
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = v_pos & diag_zero
            if h_pos & high_bit:
                distance += 1
            elif h_neg & high_bit:
                distance -= 1
                if distance < min_distance:
                    min_distance = distance
            h_pos <<= 1
            v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & mask
            v_neg = h_pos & diag_zero & mask
        return min_distance

    def window(self, text: str, first_start: int, last_start: int) -> str:
        """Return the text covering candidates in this start range, padded by the edit budget."""
        end = last_start + len(self.text) + self.budget
        return text[max(first_start - self.budget, 0) : end]

    @cached_property
    def _positions(self) -> dict[str, int]:
        char_masks: dict[str, int] = {}
        for index, char in enumerate(self.text):
            char_masks[char] = char_masks.get(char, 0) | 1 << index
        return char_masks


class ItemMatcher:
    """Fuzzy multi-pattern matcher. Items must be normalised and non-empty."""

    def __init__(self, items: Iterable[str], error_rate: float) -> None:
        self._items = [Pattern(item, int(len(item) * error_rate)) for item in items]
        postings = defaultdict(list)
        for index, item in enumerate(self._items):
            for piece, *posting in _pieces(item):
                postings[piece].append((index, *posting))
        self._pieces = ahocorasick.Automaton()
        for piece, piece_postings in postings.items():
            self._pieces.add_word(piece, piece_postings)
        self._pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the index and minimum edit distance of each item that matches within its budget."""
        if not self._items:
            return
        text = normalise(text)
        candidates: dict[int, set[int]] = {}
        for last, postings in self._pieces.iter(text):
            for index, end_in_item, end_in_pair, pair in postings:
                item_start = last + 1 - end_in_item
                pair_start = last + 1 - end_in_pair
                if item_start in candidates.get(index, ()):
                    continue
                if (
                    pair.distance_within(pair.window(text, pair_start, pair_start))
                    <= pair.budget
                ):
                    candidates.setdefault(index, set()).add(item_start)
        for index, starts in candidates.items():
            item = self._items[index]
            windows = (
                item.window(text, *run) for run in _runs(sorted(starts), len(item.text))
            )
            if (distance := min(map(item.distance_within, windows))) <= item.budget:
                yield index, distance


class WordMatcher:
    """Exact multi-pattern matcher. Items must be normalised and non-empty."""

    def __init__(self, items: Iterable[str]) -> None:
        self._indexes = defaultdict(list)
        self._items = ahocorasick.Automaton()
        for index, item in enumerate(items):
            self._indexes[item].append(index)
            self._items.add_word(item, item)
        self._items.make_automaton()

    def find(self, text: str) -> Iterator[int]:
        """Yield the index of each item that occurs in the text on word boundaries."""
        if not self._indexes:
            return
        text = f" {normalise(text)}"
        matched_items = {
            item
            for last, item in self._items.iter(text)
            if not (
                _IN_WORD.match(text, last - len(item)) or _IN_WORD.match(text, last)
            )
        }
        for item in matched_items:
            yield from self._indexes[item]


def _pieces(item: Pattern) -> Iterator[tuple[str, int, int, Pattern]]:
    """Yield ``(piece, end offset in item, end offset in pair, pair)`` for each piece of an item.

    The pigeonhole principle also applies to pairs of pieces: some pair has fewer edits than pieces.
    Checking a candidate's pair first rejects false positives cheaply without missing any match. An
    unpaired final piece is merged into the last pair.
    """
    n_pieces = item.budget + 1
    offsets = [len(item.text) * index // n_pieces for index in range(n_pieces + 1)]
    for first, stop in pairwise([*range(0, max(n_pieces - 1, 1), 2), n_pieces]):
        pair = Pattern(item.text[offsets[first] : offsets[stop]], stop - first - 1)
        for start, end in pairwise(offsets[first : stop + 1]):
            yield item.text[start:end], end, end - offsets[first], pair


def _runs(starts: list[int], max_gap: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last start of each run of overlapping windows, to avoid rescanning."""
    first = starts[0]
    for previous, start in pairwise(starts):
        if start - previous > max_gap:
            yield first, previous
            first = start
    yield first, starts[-1]

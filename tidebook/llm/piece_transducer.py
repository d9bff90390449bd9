"""Compile a SentencePiece model to weighted finite-state transducers over the tropical semiring.

The *normaliser* handles whitespace. The *lexicon* is a trie that consumes a piece's characters,
emits its id and returns to the root. A fallback arc at the root encodes out-of-vocabulary
characters as byte ids, or as the unknown id if the model has no byte fallback. A text is encoded by
composing it with both transducers and finding the shortest path. The model's
:mod:`~tidebook.llm.character_map` is applied beforehand.

Unigram arcs are weighted by negative log probability. BPE scores are merge ranks and cannot be
summed into a path cost. However, a path is the BPE encoding if and only if each pair of adjacent
pieces is reproduced by BPE merging, so a third transducer assigns weight 0 to those transitions and
infinity to all others.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

from sentencepiece import sentencepiece_model_pb2 as model_format

from tidebook.errors import ConfigurationError

SPACE_MARK = "▁"
# Marks the first chunk of a text. Every subsequent chunk starts with a space.
TEXT_START = "^"

_BOUNDARY, _LEADING, _IN_TEXT, _IN_GAP = range(4)
_OTHER = _EMIT = ""
_FALLBACK_PENALTY = 10.0
_MAX_CACHED_STEPS = 2**20


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. Memory use scales with vocabulary size."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    unknown_id: int
    character_map: bytes
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool


def load_piece_model(model_file: str | Path) -> PieceModel:
    """Load a BPE or unigram model, raising ``ConfigurationError`` for unsupported features."""
    proto = model_format.ModelProto.FromString(Path(model_file).read_bytes())
    _require_supported(proto)
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, entry in enumerate(proto.pieces):
        surface = b""
        if entry.type == entry.NORMAL:
            ids[entry.piece], scores[entry.piece] = piece_id, entry.score
            surface = entry.piece.replace(SPACE_MARK, " ").encode()
        elif entry.type == entry.BYTE:
            surface = bytes.fromhex(entry.piece.removeprefix("<0x").removesuffix(">"))
            byte_ids[surface[0]] = piece_id
        elif entry.type == entry.UNKNOWN:
            surface = proto.trainer_spec.unk_surface.encode()
        surfaces.append(surface)
    return PieceModel(
        ids,
        scores,
        byte_ids,
        surfaces,
        unknown_id=proto.trainer_spec.unk_id,
        character_map=proto.normalizer_spec.precompiled_charsmap,
        is_bpe=proto.trainer_spec.model_type == proto.trainer_spec.BPE,
        adds_prefix=proto.normalizer_spec.add_dummy_prefix,
        squeezes_spaces=proto.normalizer_spec.remove_extra_whitespaces,
    )


@dataclass(frozen=True, slots=True)
class _Arc:
    reads: str
    emits: tuple[int, ...]
    weight: float


_NO_ARC = _Arc("", (), 0.0)


class PieceTransducer:
    """Compiled transducers for a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normaliser = _compile_normaliser(model)
        self._lexicon = _compile_lexicon(model)
        max_piece_cost = -min(model.scores.values())
        self._fallback_weight = (
            0.0 if model.is_bpe else max_piece_cost + _FALLBACK_PENALTY
        )
        # There is a transition for every pair of pieces, so compute weights lazily and cache them.
        self._steps: defaultdict[str, dict[str, float]] = defaultdict(dict)
        self._n_steps = 0

    def shortest_path(self, chunk: str) -> list[int]:
        """Return the ids on the shortest path through the chunk composed with the transducers.

        The composition is explored lazily from left to right. One state per position is enough:
        unigram weights do not depend on the previous piece, and with BPE only one finite-cost path
        reaches each position.
        """
        symbols = [*self._normalise(chunk), None]
        length = len(symbols) - 1
        costs = [0.0] + [math.inf] * length
        best_arcs = [_NO_ARC] * (length + 1)
        for start in range(length):
            prefix_cost = costs[start]
            prev_piece = best_arcs[start].reads
            end = start
            state = self._lexicon.get(symbols[start])
            transitions = self._steps[prev_piece]
            if state is None or _EMIT not in state:
                state = {**(state or {}), _EMIT: self._fallback(symbols[start])}
            while state is not None:
                end += 1
                arc = state.get(_EMIT)
                if arc is not None and (cost := prefix_cost + arc.weight) < costs[end]:
                    weight = transitions.get(arc.reads)
                    cost += (
                        self._add_step(prev_piece, arc.reads)
                        if weight is None
                        else weight
                    )
                    if cost < costs[end]:
                        costs[end], best_arcs[end] = cost, arc
                state = state.get(symbols[end])
        rev_ids = []
        while length:
            rev_ids += reversed(best_arcs[length].emits)
            length -= len(best_arcs[length].reads)
        return (
            rev_ids[::-1]
            if self._model.byte_ids
            else self._merge_unknown(rev_ids[::-1])
        )

    def _merge_unknown(self, ids: list[int]) -> list[int]:
        """Collapse consecutive unknown ids into one."""
        unknown_id = self._model.unknown_id
        return [
            curr
            for prev, curr in pairwise([None, *ids])
            if not prev == curr == unknown_id
        ]

    def _normalise(self, chunk: str) -> str:
        state, outputs = _BOUNDARY, []
        for symbol in chunk:
            arcs = self._normaliser[state]
            if symbol in arcs:
                output, state = arcs[symbol]
                outputs.append(output)
            else:
                output, state = arcs[_OTHER]
                outputs.append(output + symbol)
        return "".join(outputs)

    def _fallback(self, symbol: str) -> _Arc:
        model = self._model
        ids = tuple(
            model.byte_ids.get(byte, model.unknown_id) for byte in symbol.encode()
        )
        return _Arc(symbol, ids, self._fallback_weight)

    def _add_step(self, prev_piece: str, next_piece: str) -> float:
        self._n_steps += 1
        if self._n_steps % _MAX_CACHED_STEPS == 0:
            self._steps.clear()
        is_allowed = not self._model.is_bpe or self._survive_merging(
            prev_piece, next_piece
        )
        weight = self._steps[prev_piece][next_piece] = 0.0 if is_allowed else math.inf
        return weight

    def _survive_merging(self, prev_piece: str, next_piece: str) -> bool:
        """Return whether BPE merging, highest score first, reproduces the same two pieces."""
        parts = list(prev_piece + next_piece)
        get_score = self._model.scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([prev_piece, next_piece] if prev_piece else [next_piece])


def _compile_normaliser(model: PieceModel) -> dict[int, dict[str, tuple[str, int]]]:
    """Map each state and symbol to (output, next state). ``_OTHER`` arcs also copy their input."""
    prefix = SPACE_MARK if model.adds_prefix else ""
    leading_space = (
        ("", _LEADING) if model.squeezes_spaces else (prefix + SPACE_MARK, _IN_TEXT)
    )
    inner_space = ("", _IN_GAP) if model.squeezes_spaces else (SPACE_MARK, _IN_TEXT)
    return {
        _BOUNDARY: {TEXT_START: ("", _LEADING), " ": inner_space},
        _LEADING: {" ": leading_space, _OTHER: (prefix, _IN_TEXT)},
        _IN_TEXT: {" ": inner_space, _OTHER: ("", _IN_TEXT)},
        _IN_GAP: {" ": inner_space, _OTHER: (SPACE_MARK, _IN_TEXT)},
    }


def _compile_lexicon(model: PieceModel) -> dict:
    """Build a trie whose states map symbols to children and ``_EMIT`` to an arc to the root."""
    root: dict = {}
    for piece, piece_id in model.ids.items():
        state = root
        for symbol in piece:
            state = state.setdefault(symbol, {})
        state[_EMIT] = _Arc(
            piece, (piece_id,), 0.0 if model.is_bpe else -model.scores[piece]
        )
    return root


def _require_supported(proto: model_format.ModelProto) -> None:
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    spans_words = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search
    unsupported = {
        "a type besides BPE and unigram": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "no way to spell a space": not trainer.byte_fallback
        and all(entry.piece != SPACE_MARK for entry in proto.pieces),
        "a character map for decoding": bool(
            proto.denormalizer_spec.precompiled_charsmap
        ),
        "unescaped spaces": not normaliser.escape_whitespaces,
        "pieces that span words": any(
            spans_words(entry.piece) for entry in proto.pieces
        ),
        "user-defined or unused pieces": any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in proto.pieces
        ),
    }
    if found := [feature for feature, is_present in unsupported.items() if is_present]:
        raise ConfigurationError(f"cannot compile a model with {' and '.join(found)}")

"""SentencePiece model loading and Viterbi segmentation using an Aho-Corasick automaton."""

from __future__ import annotations

import math
import struct
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

# Field numbers and enum values of the public SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# SentencePiece's space marker, and the unknown piece's decoded text and penalty relative to the lowest piece score.
SPACE_SIGN = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_PAIR_CACHE_SIZE = 1 << 17


class Automaton:
    """An Aho-Corasick automaton with integer states, where state 0 is the root."""

    def __init__(self, patterns: Iterable[str]):
        self.moves: list[dict[str, int]] = [{}]
        self.pattern_at: dict[int, str] = {}
        for pattern in patterns:
            state = 0
            for char in pattern:
                state = self.moves[state].setdefault(char, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
            self.pattern_at[state] = pattern

        self.failure_link = [0] * len(self.moves)
        self.output_link = [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.moves[parent].items():
                suffix = self.failure_link[state] = self.step(
                    self.failure_link[parent], char
                )
                self.output_link[state] = (
                    suffix if suffix in self.pattern_at else self.output_link[suffix]
                )
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.moves[state]:
            state = self.failure_link[state]
        return self.moves[state].get(char, 0)

    def outputs(self, state: int) -> list[str]:
        """Return the patterns that end at this state, longest first."""
        matches = [self.pattern_at[state]] if state in self.pattern_at else []
        while state := self.output_link[state]:
            matches.append(self.pattern_at[state])
        return matches


@dataclass
class PieceModel:
    """A SentencePiece unigram or BPE model.

    ``scores`` and ``ids`` are keyed by the normal pieces, with space markers replaced by plain spaces.
    ``surfaces`` holds the decoded bytes for each token id.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    by_merges: bool
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE ``.model`` file. Character normalisation and user-defined symbols are unsupported."""
        sections = list(_fields(Path(path).read_bytes()))
        pieces = [
            dict(_fields(value)) for field_id, value in sections if field_id == _PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(sections).get(field_id, b"")))
            for field_id in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_WHITESPACE_AS_SUFFIX)
            or normalizer.get(_CHARACTER_MAP)
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model with identity normalisation"
            )

        flags = (
            bool(normalizer.get(flag, True))
            for flag in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
        )
        model = cls({}, {}, [], {}, 0, model_type == _BPE, *flags)
        for piece in pieces:
            (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            model._add(
                piece[_TEXT].decode().replace(SPACE_SIGN, " "),
                score,
                piece.get(_KIND, _NORMAL),
            )
        return model

    def _add(self, text: str, score: float, piece_type: int) -> None:
        piece_id = len(self.surfaces)
        if piece_type == _NORMAL:
            self.scores[text], self.ids[text] = score, piece_id
            self.surfaces.append(text.encode())
        elif piece_type == _BYTE:
            byte = int(text.strip("<>"), 16)
            self.byte_ids[byte] = piece_id
            self.surfaces.append(bytes([byte]))
        elif piece_type == _UNKNOWN:
            self.unknown_id = piece_id
            self.surfaces.append(_UNKNOWN_TEXT.encode())
        elif piece_type == _CONTROL:
            self.surfaces.append(b"")
        else:
            raise ValueError(
                f"the piece {text!r} is user-defined or unused, which is not supported"
            )

    def encode(self, text: str) -> list[int]:
        """Encode a normalised string. Out-of-vocabulary characters use byte fallback, or else the unknown id."""
        ids = []
        for piece in self.segment(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(
                    [self.byte_ids[byte] for byte in piece.encode()]
                    if self.byte_ids
                    else [self.unknown_id]
                )
        return ids

    def segment(self, text: str) -> list[str]:
        """Return the highest-scoring segmentation, using a single left-to-right Viterbi pass.

        BPE scores are merge ranks rather than log probabilities, so maximising their sum would not reproduce the
        segmentation used in training. A sequence is the BPE encoding if and only if every adjacent pair is the
        encoding of its own concatenation. For BPE models, an edge is therefore relaxed only if its piece can follow
        the previous one, which leaves the BPE encoding as the only path.
        """
        automaton = self.automaton
        scores = self.scores
        can_follow = self._can_follow
        best_scores, last_pieces = [0.0], [""]
        state = 0
        for end, char in enumerate(text, 1):
            state = automaton.step(state, char)
            candidates = automaton.outputs(state)
            if char not in scores:
                candidates.append(char)
            best_scores.append(-math.inf)
            last_pieces.append(char)
            for piece in candidates:
                start = end - len(piece)
                score = best_scores[start] + scores.get(piece, self.unknown_score)
                if score > best_scores[end] and (
                    not self.by_merges or can_follow(last_pieces[start], piece)
                ):
                    best_scores[end], last_pieces[end] = score, piece

        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    @cached_property
    def automaton(self) -> Automaton:
        return Automaton(self.scores)

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY

    @cached_property
    def _can_follow(self) -> Callable[[str, str], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def _survive_merging(self, left: str, right: str) -> bool:
        *_, (symbols, _) = self.merge_steps(left + right)
        return symbols == ([left, right] if left else [right])

    def merge_steps(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield the symbols and next merge score at each BPE step. The best pair merges first, leftmost on ties."""
        symbols, score = list(text), 0.0
        while score > -math.inf:
            pair_scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            score = max(pair_scores, default=-math.inf)
            yield symbols, score
            pos = pair_scores.index(score) if pair_scores else 0
            symbols = [
                *symbols[:pos],
                "".join(symbols[pos : pos + 2]),
                *symbols[pos + 2 :],
            ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1

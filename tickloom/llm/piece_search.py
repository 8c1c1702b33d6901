"""Vectorized ``PieceModel.segment`` for batches of short strings, processed one character position at a time."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.llm.piece_model import PieceModel
from tickloom.llm.words import to_byte_buffer, to_list_array, lengths_to_offsets

_NUM_CODE_POINTS = 0x110000


class _IntLookupTable:
    """An integer-keyed mapping with vectorized lookups."""

    def __init__(self, entries: Mapping[int, float], default: float):
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), default])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class _BpeMergeChecker:
    """Checks whether BPE pieces can be adjacent, using each piece's precomputed merge sequence.

    The merges of both pieces are replayed, highest score first. A pair is invalid if, at any step, the best merge
    would cross the boundary between them. Ids other than normal pieces have no merges and never merge with a neighbour.
    """

    def __init__(self, model: PieceModel, size: int):
        ids, self._size = model.ids, size
        self._first_step = np.zeros(size, np.int64)
        self.reachable = np.ones(size, bool)
        steps = [(-math.inf, model.unknown_id, model.unknown_id)]
        merge_scores = {}
        for piece, piece_id in ids.items():
            self._first_step[piece_id] = len(steps)
            for symbols, score in model.merge_steps(piece):
                steps.append(
                    (
                        score,
                        ids.get(symbols[0], model.unknown_id),
                        ids.get(symbols[-1], model.unknown_id),
                    )
                )
            self.reachable[piece_id] = symbols == [piece]
            splits = ((piece[:pos], piece[pos:]) for pos in range(1, len(piece)))
            merge_scores |= {
                ids[a] * size + ids[b]: model.scores[piece]
                for a, b in splits
                if a in ids and b in ids
            }
        self._next_score, self._leftmost, self._rightmost = map(np.array, zip(*steps))
        self._joined_score = _IntLookupTable(merge_scores, -math.inf)

    def can_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_codes, unique_pairs = pd.factorize(left_ids * self._size + right_ids)
        left, right = (
            self._first_step[piece_ids]
            for piece_ids in np.divmod(unique_pairs, self._size)
        )
        pending = np.arange(len(unique_pairs))
        is_valid = np.ones(len(unique_pairs), bool)
        while len(pending):
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            boundary_score = self._joined_score[
                self._rightmost[left] * self._size + self._leftmost[right]
            ]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -math.inf)
            left_first = left_score >= right_score
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_valid[pair_codes]


class VectorizedSearch:
    """Batched Viterbi search with the model's automaton and scores stored as arrays."""

    def __init__(self, model: PieceModel):
        automaton = model.automaton
        transitions = {
            state * _NUM_CODE_POINTS + ord(char): next_state
            for state, state_transitions in enumerate(automaton.moves)
            for char, next_state in state_transitions.items()
        }
        self._moves = _IntLookupTable(transitions, 0)
        self._failure_link = np.array(automaton.failure_link)
        self._output_link = np.array(automaton.output_link)
        self._piece_at = np.full(len(automaton.moves), -1)
        self._piece_at[list(automaton.pattern_at)] = [
            model.ids[piece] for piece in automaton.pattern_at.values()
        ]
        self._is_piece = np.zeros(_NUM_CODE_POINTS, bool)
        self._is_piece[[ord(piece) for piece in model.ids if len(piece) == 1]] = True

        self._unknown = model.unknown_id
        self._start = len(model.surfaces)
        piece_ids = list(model.ids.values())
        self._length, self._score = np.ones(self._start + 1, np.int64), np.full(
            self._start + 1, model.unknown_score
        )
        self._length[piece_ids], self._score[piece_ids] = list(
            map(len, model.ids)
        ), list(model.scores.values())
        self._byte_ids = np.array(
            [model.byte_ids.get(byte, self._unknown) for byte in range(256)]
        )
        self._merges = (
            _BpeMergeChecker(model, self._start + 1) if model.by_merges else None
        )
        if self._merges:
            self._score[~self._merges.reachable] = -math.inf

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Encode normalised, non-empty UTF-8 strings as token ids. Unknown characters produce one id per byte."""
        data, offsets = to_byte_buffer(strings)
        is_lead_byte = (data & 0xC0) != 0x80
        char_offsets = lengths_to_offsets(is_lead_byte)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        ids_by_end = self._best_paths(code_points, char_offsets[offsets])[
            char_offsets[1:] - 1
        ]
        is_unknown = ids_by_end == self._unknown
        token_positions = np.flatnonzero(is_unknown | is_lead_byte & (ids_by_end >= 0))
        ids = np.where(
            is_unknown[token_positions],
            self._byte_ids[data[token_positions]],
            ids_by_end[token_positions],
        )
        return to_list_array(
            ids.astype(np.int32), np.searchsorted(token_positions, offsets)
        )

    def _best_paths(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece ending at each character, or -1 where no piece ends."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        # The lattice has one start node per string and one node after each character.
        start_offsets = offsets[order]
        start_nodes = offsets[order] + order
        best_scores = np.full(len(code_points) + len(order), -math.inf)
        last_ids = np.full(len(best_scores), self._unknown)
        best_scores[start_nodes], last_ids[start_nodes] = 0, self._start

        states = np.zeros(len(order), np.int64)
        for position, count in enumerate(active_counts):
            chars = code_points[start_offsets[:count] + position]
            ends = start_nodes[:count] + position + 1
            states = self._step(states[:count], chars)
            nodes = ends
            outputs = np.where(
                self._piece_at[states] >= 0, states, self._output_link[states]
            )
            while len(matches := np.flatnonzero(outputs)):
                nodes, outputs = nodes[matches], outputs[matches]
                relaxed = self._relax(
                    best_scores, last_ids, nodes, self._piece_at[outputs]
                )
                outputs = self._output_link[outputs]
                if self._merges:
                    # Only one valid BPE piece can end at a node, so skip the remaining matches.
                    outputs[relaxed] = 0
            unknown_nodes = ends[~self._is_piece[chars]]
            self._relax(
                best_scores,
                last_ids,
                unknown_nodes,
                np.full(len(unknown_nodes), self._unknown),
            )

        ids_by_end = np.full(len(best_scores), -1)
        nodes = start_nodes + lengths[order]
        while len(nodes := nodes[last_ids[nodes] != self._start]):
            ids_by_end[nodes] = last_ids[nodes]
            nodes -= self._length[last_ids[nodes]]
        return np.delete(ids_by_end, start_nodes)

    def _step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = self._moves[
                states * _NUM_CODE_POINTS + chars[pending]
            ]
            failed = np.flatnonzero((targets == 0) & (states > 0))
            pending = pending[failed]
            states = self._failure_link[states[failed]]
        return next_states

    def _relax(
        self,
        best_scores: np.ndarray,
        last_ids: np.ndarray,
        ends: np.ndarray,
        ids: np.ndarray,
    ) -> np.ndarray:
        """Relax each candidate piece's edge in place and return the indices of those that improved a path."""
        starts = ends - self._length[ids]
        scores = best_scores[starts] + self._score[ids]
        improved = np.flatnonzero(scores > best_scores[ends])
        if self._merges:
            improved = improved[
                self._merges.can_follow(last_ids[starts[improved]], ids[improved])
            ]
        best_scores[ends[improved]], last_ids[ends[improved]] = (
            scores[improved],
            ids[improved],
        )
        return improved

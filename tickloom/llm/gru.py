"""A GRU language model (Cho et al., 2014) with a class-factored softmax, implemented in NumPy.

Tokens are integer ids. ``END`` terminates a document and resets the hidden state for the next. A token's probability
is its class probability times its probability within the class (Goodman, 2001), which avoids a softmax over the full
vocabulary. Hidden states are stored as columns, one per sequence in the batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickloom.llm.words import lengths_to_offsets

END = 0

_SCORED_AT_ONCE = 1 << 15
_ADAM_DECAYS = (0.9, 0.99)
_ADAM_EPSILON = 1e-6
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class OptimiserSettings:
    """Training on a stream takes about ``updates`` Adam steps, with backpropagation truncated to ``window`` tokens."""

    window: int = 32
    updates: int = 64
    learning_rate: float = 0.02


class Weights(NamedTuple):
    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    tokens: np.ndarray
    token_bias: np.ndarray


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for the backward pass."""

    embedded: np.ndarray
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


@dataclass
class Gru:
    """A GRU with one flat weight vector. Class ``c`` covers the tokens from ``class_starts[c]`` up to the next start."""

    class_starts: np.ndarray
    hidden: int
    vector: np.ndarray

    @classmethod
    def from_unigrams(
        cls, counts: np.ndarray, classes: int, hidden: int, seed: int
    ) -> Gru:
        """Initialize a model to the unigram distribution of positive ``counts``, balancing classes by sqrt(count)."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        boundaries = (
            np.searchsorted(
                cumulative_mass, cumulative_mass[-1] * np.arange(1, classes) / classes
            )
            + 1
        )
        model = cls(np.unique([0, *boundaries, len(counts)]), hidden, np.zeros(0))
        model.vector = np.zeros(sum(map(math.prod, model._shapes())), np.float32)

        weights = model.weights()
        rng = np.random.default_rng(seed)
        for matrix, scale in (
            (weights.embedding, 0.1),
            (weights.input, hidden**-0.5),
            (weights.recurrent, 0.1),
        ):
            matrix[:] = rng.normal(0, scale, matrix.shape)
        # Vary the update gate bias so that units start with memory timescales ranging from short to long.
        weights.gate_bias[:hidden, 0] = np.linspace(-1, 3, hidden)
        class_counts = np.add.reduceat(counts, model.class_starts[:-1])
        weights.class_bias[:] = np.log(class_counts / class_counts.sum())
        weights.token_bias[:] = np.log(
            counts / np.repeat(class_counts, np.diff(model.class_starts))
        )
        return model

    def _shapes(self) -> list[tuple[int, ...]]:
        vocab_size = int(self.class_starts[-1])
        num_classes = len(self.class_starts) - 1
        units = self.hidden
        gate_shapes = [(3 * units, units), (3 * units, units), (3 * units, 1)]
        return [
            (vocab_size, units),
            *gate_shapes,
            (num_classes, units),
            (num_classes,),
            (vocab_size, units),
            (vocab_size,),
        ]

    def weights(self, vector: np.ndarray | None = None) -> Weights:
        """Return named views into the model's weight vector, or into another ``vector`` with the same layout."""
        shapes = self._shapes()
        parts = np.split(
            self.vector if vector is None else vector,
            np.cumsum(list(map(math.prod, shapes))),
        )
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document. Every document must end in ``END``.

        Documents are processed as one batch, longest first. Hidden states are scored and discarded window by window,
        and only the latest is carried forward, so their memory use does not depend on document length.
        """
        weights = self.weights()
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        state = np.zeros((self.hidden, len(order)), self.vector.dtype)
        current_tokens = np.full(len(order), END)
        totals = np.zeros(len(order))
        window_ends = (
            np.flatnonzero(
                np.diff(np.cumsum(batch_sizes) // _SCORED_AT_ONCE, append=-1)
            )
            + 1
        )
        for window in map(range, [0, *window_ends], window_ends):
            states, targets = [], []
            for position in window:
                batch_size = batch_sizes[position]
                state = self._step(
                    weights, current_tokens[:batch_size], state[:, :batch_size]
                ).state
                current_tokens = tokens[starts[:batch_size] + position]
                states.append(state)
                targets.append(current_tokens)
            log_probs = self._predict(
                weights, np.hstack(states), np.concatenate(targets)
            )[0]
            totals += np.bincount(
                np.concatenate([order[: len(step)] for step in targets]),
                log_probs,
                len(order),
            )
        return totals

    def train(self, stream: np.ndarray, settings: OptimiserSettings) -> None:
        """Run one epoch of truncated backpropagation through time over concatenated documents."""
        first_moment = np.zeros_like(self.vector)
        second_moment = np.zeros_like(self.vector)
        state = None
        for step, (inputs, targets) in enumerate(
            _iter_bptt_windows(stream, settings), 1
        ):
            _, gradient, state = self.gradient(inputs, targets, state)
            gradient /= max(1.0, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM)
            first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_DECAYS[1]) * (
                gradient * gradient - second_moment
            )
            step_size = (
                settings.learning_rate
                * math.sqrt(1 - _ADAM_DECAYS[1] ** step)
                / (1 - _ADAM_DECAYS[0] ** step)
            )
            self.vector -= (
                step_size * first_moment / (np.sqrt(second_moment) + _ADAM_EPSILON)
            )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray | None = None
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the per-token loss, gradient and final state for a (steps, batch) window. Target -1 marks padding."""
        weights, units = self.weights(), self.hidden
        state = (
            np.zeros((units, inputs.shape[1]), self.vector.dtype)
            if state is None
            else state
        )
        state_masks = (inputs != END).astype(self.vector.dtype)
        caches = []
        for tokens, mask in zip(inputs, state_masks):
            caches.append(self._step(weights, tokens, state * mask))
            state = caches[-1].state

        gradient = np.zeros_like(self.vector)
        grads = self.weights(gradient)
        log_probs, d_outputs = self._predict(
            weights,
            np.hstack([cache.state for cache in caches]),
            targets.ravel(),
            grads,
        )
        d_outputs = d_outputs.reshape(units, *inputs.shape)
        d_embedded = np.empty_like(d_outputs)
        d_state = np.zeros_like(state)
        for t in reversed(range(len(caches))):
            d_state, d_embedded[:, t] = self._step_back(
                weights, grads, caches[t], d_state + d_outputs[:, t]
            )
            d_state *= state_masks[t]
        for unit, d_unit in enumerate(d_embedded):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_unit.ravel(), len(grads.embedding)
            )
        return -float(log_probs.sum()) / targets.size, gradient / targets.size, state

    def _step(
        self, weights: Weights, tokens: np.ndarray, prev_state: np.ndarray
    ) -> _StepCache:
        units = self.hidden
        embedded = weights.embedding.take(tokens, axis=0)
        input_proj = weights.input @ embedded.T + weights.gate_bias
        hidden_proj = weights.recurrent @ prev_state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[: 2 * units] + hidden_proj[: 2 * units])
        )
        update = gates[:units]
        reset = gates[units:]
        hidden_proj = hidden_proj[2 * units :]
        candidate = np.tanh(input_proj[2 * units :] + reset * hidden_proj)
        state = candidate + update * (prev_state - candidate)
        return _StepCache(
            embedded, prev_state, update, reset, hidden_proj, candidate, state
        )

    def _step_back(
        self, weights: Weights, grads: Weights, cache: _StepCache, d_state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Accumulate one step into ``grads`` and return the gradients for the previous state and the embeddings."""
        d_gated = d_state * (1 - cache.update)
        d_candidate = d_gated * (1 - cache.candidate * cache.candidate)
        d_hidden_proj = d_candidate * cache.reset
        d_update = d_gated * cache.update * (cache.previous - cache.candidate)
        d_gates = np.vstack(
            [d_update, d_hidden_proj * cache.recalled * (1 - cache.reset), d_candidate]
        )
        grads.input[:] += d_gates @ cache.embedded
        grads.gate_bias[:, 0] += d_gates.sum(axis=1)
        d_embedded = weights.input.T @ d_gates
        d_gates[2 * self.hidden :] = d_hidden_proj
        grads.recurrent[:] += d_gates @ cache.previous.T
        return d_state - d_gated + weights.recurrent.T @ d_gates, d_embedded

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. If ``grads`` is given, accumulate into it and also return state gradients."""
        order = np.argsort(
            targets.astype(np.min_scalar_type(-self.class_starts[-1])), kind="stable"
        )
        states = states.take(order, axis=1)
        targets = targets[order]
        log_probs = np.zeros(len(targets))
        d_states = np.zeros_like(states) if grads else None
        bounds = np.searchsorted(targets, self.class_starts)
        for class_id in np.flatnonzero(np.diff(bounds)):
            rows = slice(*bounds[class_id : class_id + 2])
            vocab_slice = slice(*self.class_starts[class_id : class_id + 2])
            layers = (
                (_class_layer, slice(None), class_id),
                (_token_layer, vocab_slice, targets[rows] - vocab_slice.start),
            )
            for layer, part, layer_targets in layers:
                matrix, bias = layer(weights, part)
                layer_log_probs, d_logits = _softmax(
                    matrix @ states[:, rows] + bias[:, None], layer_targets, bool(grads)
                )
                log_probs[rows] += layer_log_probs
                if grads:
                    d_matrix, d_bias = layer(grads, part)
                    d_matrix += d_logits @ states[:, rows].T
                    d_bias += d_logits.sum(axis=1)
                    d_states[:, rows] += matrix.T @ d_logits
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=1) if grads else None
        )


def _class_layer(weights: Weights, part: slice) -> tuple[np.ndarray, np.ndarray]:
    return weights.classes[part], weights.class_bias[part]


def _token_layer(weights: Weights, part: slice) -> tuple[np.ndarray, np.ndarray]:
    return weights.tokens[part], weights.token_bias[part]


def _softmax(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's target log probability. Overwrites ``logits``, with the loss gradient if ``compute_grad``."""
    target_indices = targets, np.arange(logits.shape[1])
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits[target_indices] -= 1
    return target_logits - np.log(sum_exp), logits


def _iter_bptt_windows(
    stream: np.ndarray, settings: OptimiserSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Reshape the stream into a batch of sequences and yield the inputs and targets for each window."""
    batch_size = max(1, math.ceil(len(stream) / (settings.window * settings.updates)))
    stream, padding = stream.astype(np.int64), -len(stream) % batch_size
    inputs = (
        np.pad(stream, (1, padding), constant_values=END)[:-1]
        .reshape(batch_size, -1)
        .T.copy()
    )
    targets = (
        np.pad(stream, (0, padding), constant_values=-1)
        .reshape(batch_size, -1)
        .T.copy()
    )
    for start in range(0, len(inputs), settings.window):
        yield inputs[start : start + settings.window], targets[
            start : start + settings.window
        ]

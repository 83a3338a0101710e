"""A character-level bidirectional LSTM with CRF transitions (after Lample et al., 2016), trained in NumPy.

Tags follow the BIO scheme: 0 is outside any span, and 2k + 1 and 2k + 2 begin and continue a span of kind k. Arrays of
windows are time-major, and both LSTM directions are computed together along the second axis.
"""

import re
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple, Self

import numpy as np

from tillmark.llm.lstm import step_scores
from tillmark.llm.words import counts_to_offsets, concat_ranges

WINDOW = 96
PADDING = ord(" ")

_STRIDE = WINDOW // 2
_WINDOWS_AT_ONCE = 384
_SEGMENTS_PER_BATCH = 4096
_GUESSING_STEPS = 6
_ROUNDING_TOLERANCE = 0.01

# Lowercase letters, normalize digits to 0, and map all non-ASCII characters to a single symbol.
_SYMBOL_TABLE = np.frombuffer(
    re.sub(b"[0-9]", b"0", bytes(range(129)).lower()), np.uint8
)


def encode_symbols(text: str) -> np.ndarray:
    """Encode the text as one input symbol per code point."""
    return _SYMBOL_TABLE[
        np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 128)
    ]


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return input embedding indices for the forward direction and the time-reversed backward direction."""
    return np.stack([symbols, symbols[::-1].astype(int) + len(_SYMBOL_TABLE)], axis=1)


class Tagger(NamedTuple):
    """BiLSTM-CRF weights. Gates are concatenated in the order input, forget, output, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_kinds: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        """Initialize random weights with a positive forget gate bias."""
        n_tags = 2 * n_kinds + 1
        inputs = rng.normal(0, 0.5, (2 * len(_SYMBOL_TABLE), 4 * hidden_size))
        inputs[:, hidden_size : 2 * hidden_size] += 2
        recurrent = rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
        )
        params = (
            inputs,
            recurrent,
            rng.normal(0, 0.1, (2 * hidden_size, n_tags)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def _allowed_transitions(self) -> np.ndarray:
        """Return the transition scores, with -inf for transitions that continue a span that was never started."""
        from_tag, to_tag = np.indices(self.transitions.shape)
        is_continuation = (to_tag > 0) & (to_tag % 2 == 0)
        return np.where(
            is_continuation & (from_tag != to_tag) & (from_tag != to_tag - 1),
            -np.inf,
            self.transitions,
        )

    def _states(self, symbols: np.ndarray, tape: list) -> np.ndarray:
        """Return both directions' hidden states per character, saving activations to `tape` for the backward pass."""
        hidden_size = self.recurrent.shape[1]
        hidden = cell = np.zeros((2, symbols.shape[1], hidden_size), self.inputs.dtype)
        states = np.empty((len(symbols), *hidden.shape), hidden.dtype)
        for t, indices in enumerate(_bidirectional_indices(symbols)):
            preact = self.inputs.take(indices, axis=0) + hidden @ self.recurrent
            # A sigmoid is a scaled and shifted tanh, so one call computes all four gates.
            tanh_gates = np.moveaxis(
                np.tanh(preact).reshape(2, -1, 4, hidden_size), 2, 0
            )
            in_gate, forget_gate, out_gate = gates = 0.5 + 0.5 * tanh_gates[:3]
            new_cell = forget_gate * cell + in_gate * tanh_gates[3]
            tanh_cell = np.tanh(new_cell)
            tape.append((hidden, cell, tanh_gates, gates, tanh_cell))
            states[t] = hidden = out_gate * tanh_cell
            cell = new_cell
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)

    def _crf(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the tags' negative log-likelihood and its emission and transition gradients, via forward-backward."""
        max_emission = emissions.max(axis=-1, keepdims=True)
        emit = np.exp((emissions - max_emission).astype(float))
        trans = np.exp(self._allowed_transitions().astype(float))
        alpha = emit.copy()
        beta = np.ones_like(emit)
        scale = np.empty(max_emission.shape)
        for t in range(len(tags)):
            if t:
                alpha[t] *= alpha[t - 1] @ trans
            scale[t] = alpha[t].sum(axis=-1, keepdims=True)
            alpha[t] /= scale[t]
        emit /= scale
        for t in range(len(tags) - 1, 0, -1):
            beta[t - 1] = (emit[t] * beta[t]) @ trans.T

        one_hot = np.eye(len(trans))[tags]
        observed = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 1], [0, 1]))
        expected = trans * np.tensordot(alpha[:-1], (emit * beta)[1:], ([0, 1], [0, 1]))
        loss = (
            (np.log(scale) + max_emission).sum()
            - (one_hot * emissions).sum()
            - (observed * self.transitions).sum()
        )
        return (
            loss,
            (alpha * beta - one_hot).astype(emissions.dtype),
            expected - observed,
        )

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Self]:
        """Return the loss and weight gradients for a batch of tagged windows, using backpropagation through time."""
        tape = []
        states = self._states(symbols, tape)
        loss, d_emissions, d_transitions = self._crf(states @ self.output, tags)
        d_forward, d_backward = np.split(d_emissions @ self.output.T, 2, axis=-1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_preact = np.empty((*d_states.shape[:-1], self.inputs.shape[1]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_hidden = 0
        d_cell = 0
        for t in reversed(range(len(symbols))):
            hidden, cell, tanh_gates, (in_gate, forget_gate, out_gate), tanh_cell = (
                tape[t]
            )
            d_hidden = d_hidden + d_states[t]
            d_cell = d_cell + d_hidden * out_gate * (1 - tanh_cell**2)
            d_gates = np.stack(
                [
                    d_cell * tanh_gates[3] / 2,
                    d_cell * cell / 2,
                    d_hidden * tanh_cell / 2,
                    d_cell * in_gate,
                ]
            )
            d_preact[t] = np.concatenate(d_gates * (1 - tanh_gates**2), axis=-1)
            d_recurrent += hidden.mT @ d_preact[t]
            d_hidden = d_preact[t] @ self.recurrent.mT
            d_cell = d_cell * forget_gate

        d_inputs = np.zeros_like(self.inputs)
        indices = _bidirectional_indices(symbols)
        for index in np.unique(indices):
            d_inputs[index] = d_preact[indices == index].sum(axis=0)
        d_output = np.tensordot(states, d_emissions, ([0, 1], [0, 1]))
        return loss, Tagger(d_inputs, d_recurrent, d_output, d_transitions)

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch of symbols and tags, using the corresponding learning rate."""
        means = [np.zeros_like(param) for param in self]
        mean_squares = [np.zeros_like(param) for param in self]
        for step, (lr, (symbols, tags)) in enumerate(zip(learning_rates, batches), 1):
            _, gradients = self.loss_and_gradients(symbols, tags)
            for weights, gradient, mean, mean_square in zip(
                self, gradients, means, mean_squares, strict=True
            ):
                mean += 0.1 * (gradient - mean)
                mean_square += 0.05 * (gradient**2 - mean_square)
                weights -= (
                    lr
                    * mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_square / (1 - 0.95**step)) + 1e-6)
                )

    def _scores(self, symbols: np.ndarray) -> np.ndarray:
        """Compute `_states` times the output weights for inference, without saving activations."""
        symbols = symbols.astype(np.intp, order="C")
        scores = np.zeros(
            (len(symbols), len(self.transitions), symbols.shape[1]), np.float32
        )
        direction_params = (
            (1, -1),
            np.split(self.inputs, 2),
            self.recurrent,
            np.split(self.output, 2),
        )
        for direction, *weights in zip(*direction_params, strict=True):
            for total, step_score in zip(
                scores[::direction],
                step_scores(symbols[::direction], *weights),
                strict=True,
            ):
                total += step_score
        return scores.mT

    def _emissions(self, segments: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return emission scores indexed by position, tag and segment.

        Each character's scores are averaged over its windows, weighted by how central it is in each. A window covers a
        segment and the next one, unless `is_first` marks the next one as the start of another passage.
        """
        is_last = np.roll(is_first, -1)
        ramp = np.arange(1, _STRIDE + 1, dtype=np.float32)[:, None, None] / (
            _STRIDE + 1
        )
        blend_weights = np.where(is_first | is_last, is_first, ramp)
        total = np.zeros((_STRIDE, len(self.transitions), len(segments)), np.float32)
        windows = np.flatnonzero(~is_last)
        for window_starts in np.array_split(
            windows, -(-len(windows) // _WINDOWS_AT_ONCE)
        ):
            start = window_starts[0]
            end = window_starts[-1] + 1
            scores = self._scores(
                np.hstack([segments[window_starts], segments[window_starts + 1]]).T
            ).mT
            # Segments that do not start a window reuse a neighbour's scores with zero weight.
            scores = scores.take(
                window_starts.searchsorted(np.arange(start, end)), axis=2, mode="clip"
            )
            scores *= np.concatenate(
                [
                    blend_weights[..., start:end],
                    1 - blend_weights[..., start + 1 : end + 1],
                ]
            )
            total[..., start:end] += scores[:_STRIDE]
            total[..., start + 1 : end + 1] += scores[_STRIDE:]
        return total

    def _may_hold_spans(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask over the segments of `_emissions` that is False where the best path provably has only tag 0.

        A run of other tags is on the best path only if it scores at least as high as tag 0 would. Its margin is bounded
        above by the sum, over its characters, of the margin of the best tag that can start or extend a run there.
        """
        trans = self._allowed_transitions() - self.transitions[0, 0]

        def compute_margins(incoming: np.ndarray) -> np.ndarray:
            allowed = np.flatnonzero(np.isfinite(incoming))
            margins = [
                (scores[allowed] + incoming[allowed, None]).max(axis=0) - scores[0]
                for scores in emissions
            ]
            return np.array(margins).T.ravel()

        cum_margins = compute_margins(
            np.append(-np.inf, trans[1:, 1:].max(axis=0)).astype(trans.dtype)
        ).cumsum(dtype=float)
        start_margins = (
            compute_margins(np.append(-np.inf, trans[0, 1:]).astype(trans.dtype))
            - cum_margins
        )
        upper_bound = (
            np.fmax.accumulate(start_margins)
            + np.fmax.accumulate(cum_margins[::-1])[::-1]
        )
        return (
            (upper_bound > -trans[:, 0].max() - _ROUNDING_TOLERANCE)
            .reshape(-1, len(emissions))
            .any(axis=1)
        )

    def _best_paths(self, emissions: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on sequences split into equal segments; `is_first` marks each sequence's first segment.

        Each sequence starts from tag 0. All segments are decoded at once from estimated boundary values, and recomputed
        until those converge. Best paths quickly become independent of their initial state, so a few passes suffice for
        any length.
        """
        trans, (n_segments, n_steps, _) = self._allowed_transitions(), emissions.shape
        initial_scores = np.where(np.arange(len(trans)) == 0, 0, -np.inf)
        entry_scores, exit_scores = np.tile(initial_scores, (2, n_segments, 1))
        # Store only scores in the forward pass, since backtracking needs just one backpointer per character.
        trellis = np.empty((n_steps, n_segments, len(trans)))
        pending = np.arange(n_segments)
        # The first pass only estimates the boundary scores, from the last few characters of each segment.
        start_step = max(n_steps - _GUESSING_STEPS, 0)
        while len(pending):
            for batch in np.split(
                pending, range(_SEGMENTS_PER_BATCH, len(pending), _SEGMENTS_PER_BATCH)
            ):
                best = entry_scores[batch].T.copy()
                for t, scores in enumerate(
                    emissions[batch, start_step:].transpose(1, 2, 0), start_step
                ):
                    trellis[t, batch] = best.T
                    best = (
                        reduce(
                            np.maximum,
                            map(np.add, best, trans[..., None].astype(float)),
                        )
                        + scores
                    )
                exit_scores[batch] = (best - best.max(axis=0)).T
            boundary = np.where(
                is_first[:, None], initial_scores, np.roll(exit_scores, 1, axis=0)
            )
            if not start_step:
                pending = np.flatnonzero(
                    ~np.isclose(boundary, entry_scores).all(axis=1)
                )
            entry_scores, start_step = boundary, 0

        tags = np.empty((n_segments, n_steps), np.int8)
        pending = np.arange(n_segments)
        last_tags = exit_scores.argmax(axis=1)
        preceding_tags = np.empty(n_segments, int)
        while len(pending):
            current_tags = last_tags[pending]
            for t in reversed(range(n_steps)):
                candidate_scores = trellis[t].take(pending, axis=0) + trans.T.take(
                    current_tags, axis=0
                )
                tags[pending, t], current_tags = current_tags, candidate_scores.argmax(
                    axis=1
                )
            preceding_tags[pending] = current_tags
            boundary = np.where(
                np.roll(is_first, -1), last_tags, np.roll(preceding_tags, -1)
            )
            pending = np.flatnonzero(boundary != last_tags)
            last_tags = boundary
        return tags

    def tag(self, passages: list[str]) -> list[np.ndarray]:
        """Predict per-character tags for passages of any length.

        The LSTM runs on windows with 50% overlap. Their scores are blended and a single best path is decoded for each
        passage, so windows cannot produce conflicting tags and a span may cross any number of windows.
        """
        if not passages:
            return []
        lengths = np.array([len(passage) for passage in passages])
        segment_counts = np.maximum(-(-lengths // _STRIDE), 2)
        symbols = encode_symbols(
            "".join(map(str.ljust, passages, segment_counts * _STRIDE))
        )
        offsets = counts_to_offsets(segment_counts)[:-1]
        is_first = concat_ranges(0, segment_counts) == 0
        emissions = self._emissions(symbols.reshape(-1, _STRIDE), is_first)
        # Also decode the segment after a possible span, since the transition out of the span affects the score.
        decode_mask = self._may_hold_spans(emissions)
        decode_mask |= np.roll(decode_mask, 1) & ~is_first
        tags = np.zeros((len(is_first), _STRIDE), np.int8)
        if decode_mask.any():
            is_run_start = is_first | ~np.roll(decode_mask, 1)
            tags[decode_mask] = self._best_paths(
                emissions.transpose(2, 0, 1)[decode_mask], is_run_start[decode_mask]
            )
        return [
            tags.ravel()[start : start + length]
            for start, length in zip(offsets * _STRIDE, lengths, strict=True)
        ]

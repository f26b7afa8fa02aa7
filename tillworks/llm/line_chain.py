"""A linear-chain conditional random field (CRF; Lafferty et al., 2001) that labels lines as good or bad.

The score of a label sequence is the sum of the *unary score* of each good line, plus a pairwise *coupling*
for every two adjacent lines with the same label. Unary scores are linear in the features of the current,
previous and next lines. Because labels are binary, each forward or backward message is a single log-odds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillworks.llm.line_features import FEATURES, LineBatch

_NUM_INPUTS = 3 * len(FEATURES) + 3
_REG_PARAM = 1e-4
# Probability that a document's label is unrelated to its text. Limits the influence of mislabelled documents.
_LABEL_NOISE = 0.002
_MIN_STD = 0.02

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ChainBatch:
    """Vectorized message passing over many texts: step ``t`` processes line ``t`` of every text that has one."""

    def __init__(self, line_counts: np.ndarray):
        self.text_of = np.repeat(np.arange(len(line_counts)), line_counts)
        longest_first = np.argsort(-line_counts, kind="stable")[
            : np.count_nonzero(line_counts)
        ]
        sorted_counts = line_counts[longest_first]
        self.lasts = np.cumsum(line_counts)[longest_first] - 1
        self.firsts = self.lasts - sorted_counts + 1
        self._active = np.searchsorted(
            -sorted_counts, -np.arange(line_counts.max(initial=0))
        )

    def _lines_at(self, step: int, direction: int) -> np.ndarray:
        return (self.firsts if direction > 0 else self.lasts)[
            : self._active[step]
        ] + direction * step

    def sweep(self, unary: np.ndarray, coupling: float, direction: int) -> np.ndarray:
        """Return each line's log-odds given itself and the preceding (direction 1) or following (-1) lines."""
        logits = unary.copy()
        for step in range(1, len(self._active)):
            line_idx = self._lines_at(step, direction)
            prev_logits = logits[line_idx - direction]
            logits[line_idx] += np.logaddexp(prev_logits + coupling, 0) - np.logaddexp(
                prev_logits, coupling
            )
        return logits

    def sweep_gradient(
        self,
        logits: np.ndarray,
        coupling: float,
        direction: int,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Backpropagate ``grad_logits`` through a sweep, returning gradients for the unary scores and coupling."""
        p_same = _sigmoid(logits + coupling)
        p_different = _sigmoid(logits - coupling)
        slope = p_same - p_different
        grad_unary = grad_logits.copy()
        grad_message = np.zeros_like(grad_logits)
        for step in range(len(self._active) - 1, 0, -1):
            prev_idx = self._lines_at(step, direction) - direction
            grad_message[prev_idx] = grad_upstream = grad_unary[prev_idx + direction]
            grad_unary[prev_idx] += grad_upstream * slope[prev_idx]
        return grad_unary, grad_message @ (p_same + p_different - 1)

    def marginals(self, unary: np.ndarray, coupling: float) -> np.ndarray:
        """Compute the probability that each line is good using the forward-backward algorithm."""
        return _sigmoid(
            self.sweep(unary, coupling, 1) + self.sweep(unary, coupling, -1) - unary
        )


@dataclass(frozen=True)
class LineModel:
    """A fitted CRF with a few dozen parameters."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def good_probabilities(self, lines: LineBatch) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        chains = ChainBatch(lines.per_text)
        inputs = _add_neighbour_features(
            (lines.features - self.centre) / self.spread, chains
        )
        return chains.marginals((inputs * self.weights).sum(axis=1), self.coupling)

    def quality(self, lines: LineBatch) -> np.ndarray:
        """Return the expected fraction of each text's characters that are in good lines, or 0 if it has no lines."""
        text_idx = np.repeat(np.arange(len(lines.per_text)), lines.per_text)
        weighted = self.good_probabilities(lines) * _compute_length_weights(
            lines, text_idx
        )
        return (
            np.bincount(text_idx, weighted, len(lines.per_text))
            .astype(np.float64)
            .clip(0, 1)
        )

    @classmethod
    def fit(cls, lines: LineBatch, labels: np.ndarray, max_iter: int = 60) -> LineModel:
        """Fit the model on document-level labels. With no training lines, it predicts 0.5 for every line.

        Line labels are latent. The loss is the cross-entropy between `quality` and the document label,
        backpropagated through both sweeps, so clean lines in a bad document need not be labelled bad.
        """
        if not len(lines.lengths):
            return cls(
                np.zeros(len(FEATURES)),
                np.ones(len(FEATURES)),
                np.zeros(_NUM_INPUTS),
                0.0,
            )
        mean = lines.features.mean(axis=0, dtype=np.float64)
        std = np.maximum(lines.features.std(axis=0, dtype=np.float64), _MIN_STD)
        loss_fn = build_document_loss(
            lines._replace(features=(lines.features - mean) / std), labels
        )
        params = _minimize_lbfgs(loss_fn, np.zeros(_NUM_INPUTS + 1), max_iter)
        return cls(mean, std, params[:-1], float(params[-1]))


def build_document_loss(lines: LineBatch, labels: np.ndarray) -> LossFunction:
    """Build a function that maps ``[*weights, coupling]`` to the L2-regularized loss and its gradient."""
    chains = ChainBatch(lines.per_text)
    inputs = _add_neighbour_features(lines.features, chains)
    shares = _compute_length_weights(lines, chains.text_of)
    slopes = np.where(labels == 1, 1, -1) * (1 - 2 * _LABEL_NOISE)

    def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
        unary, coupling = inputs @ params[:-1], params[-1]
        fwd_logits = chains.sweep(unary, coupling, 1)
        bwd_logits = chains.sweep(unary, coupling, -1)
        p_good = _sigmoid(fwd_logits + bwd_logits - unary)
        likelihood = 0.5 + slopes * (
            np.bincount(chains.text_of, p_good * shares, len(labels)) - 0.5
        )
        grad_logits = (
            (-slopes / likelihood / len(labels))[chains.text_of]
            * shares
            * p_good
            * (1 - p_good)
        )
        grad_fwd, grad_fwd_coupling = chains.sweep_gradient(
            fwd_logits, coupling, 1, grad_logits
        )
        grad_bwd, grad_bwd_coupling = chains.sweep_gradient(
            bwd_logits, coupling, -1, grad_logits
        )
        gradient = np.append(
            (grad_fwd + grad_bwd - grad_logits) @ inputs,
            grad_fwd_coupling + grad_bwd_coupling,
        )
        return (
            -np.log(likelihood).mean() + _REG_PARAM * params @ params,
            gradient + 2 * _REG_PARAM * params,
        )

    return loss_fn


def _compute_length_weights(lines: LineBatch, text_idx: np.ndarray) -> np.ndarray:
    return lines.lengths / np.bincount(text_idx, lines.lengths)[text_idx]


def _add_neighbour_features(features: np.ndarray, chains: ChainBatch) -> np.ndarray:
    """Append the previous and next lines' features, first-line and last-line indicators, and a bias term."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[chains.firsts] = next_features[chains.lasts] = 0
    indicators = np.zeros((len(features), 3))
    indicators[chains.firsts, 0] = indicators[chains.lasts, 1] = indicators[:, 2] = 1
    return np.hstack([features, prev_features, next_features, indicators])


def _minimize_lbfgs(
    loss_fn: LossFunction, params: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimize ``loss_fn`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    loss, gradient = loss_fn(params)
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = step + param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if loss - trial[0] < 1e-8:
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params

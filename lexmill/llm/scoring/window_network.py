"""A neural network that predicts a masked token from its left and right context.

Each token ID is a cell of a square grid. The network predicts the token's row, then its column
within that row. This hierarchical softmax uses two small softmaxes instead of one large one.
"""

from __future__ import annotations

import numpy as np

from lexmill.llm.common.words import segment_indices
from lexmill.llm.scoring.adam import Adam, Weights, random_weights

GRID_SIDE = 32
CELLS = GRID_SIDE * GRID_SIDE

_PADDING_CELL = CELLS
_EMBEDDING, _HIDDEN = 8, 32
_TOKEN_BATCH_SIZE = 1000


class WindowNetwork:
    """Masked-token model with ``reach`` context tokens per side, initialized to unigram priors."""

    def __init__(self, cell_counts: np.ndarray, reach: int, seed: int):
        rng = np.random.default_rng(seed)
        input_dim = 2 * reach * _EMBEDDING
        self._reach = reach
        self._around = np.delete(np.arange(-reach, reach + 1), reach)
        self.weights: Weights = {
            "embedding": random_weights(rng, 0.5, CELLS + 1, _EMBEDDING),
            "hidden": random_weights(rng, input_dim**-0.5, _HIDDEN, input_dim),
            "hidden_bias": np.zeros((_HIDDEN, 1), np.float32),
            "output": np.zeros((2 * GRID_SIDE, _HIDDEN), np.float32),
        }
        log_counts = np.log(cell_counts.reshape(GRID_SIDE, GRID_SIDE) + 1 / CELLS)
        self._column_priors = log_counts.astype(np.float32)
        self._row_priors = np.logaddexp.reduce(log_counts, axis=0).astype(np.float32)[
            :, None
        ]

    def log_probabilities(self, cells: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's log-probability, for concatenated texts of the given ``lengths``."""
        padded, positions = self._separated(cells, lengths)
        log_probs = np.zeros(len(cells))
        for start in range(0, len(cells), _TOKEN_BATCH_SIZE):
            batch = positions[start : start + _TOKEN_BATCH_SIZE]
            *_, log_probs[start : start + len(batch)] = self._forward(
                *self._examples(padded, batch)
            )
        return log_probs

    def train(
        self,
        cells: np.ndarray,
        lengths: np.ndarray,
        optimizer: Adam,
        lr: float,
        batch_size: int,
    ) -> None:
        """Train for one epoch over the shuffled tokens."""
        padded, positions = self._separated(cells, lengths)
        np.random.default_rng(len(cells)).shuffle(positions)
        for start in range(0, len(cells), batch_size):
            examples = self._examples(padded, positions[start : start + batch_size])
            optimizer.step(self.loss_and_gradients(*examples)[1], lr)

    def loss_and_gradients(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean negative log-likelihood of the targets and its gradients."""
        weights = self.weights
        token_indices = np.arange(len(targets))
        inputs, hidden, grad_output, log_probs = self._forward(contexts, targets)
        grad_output[0, targets % GRID_SIDE, token_indices] -= 1
        grad_output[1, targets // GRID_SIDE, token_indices] -= 1
        grad_output = grad_output.reshape(2 * GRID_SIDE, -1)
        grad_hidden = weights["output"].T @ grad_output
        grad_hidden *= hidden > 0
        grad_inputs = (weights["hidden"].T @ grad_hidden).reshape(
            -1, _EMBEDDING, len(targets)
        )
        context_ids = contexts.T.ravel()
        grad_embedding = [
            np.bincount(context_ids, grad_inputs[:, i].ravel(), CELLS + 1)
            for i in range(_EMBEDDING)
        ]
        gradients = {
            "embedding": np.column_stack(grad_embedding).astype(inputs.dtype),
            "hidden": grad_hidden @ inputs,
            "hidden_bias": grad_hidden.sum(axis=1, keepdims=True),
            "output": grad_output @ hidden.T,
        }
        loss = -float(log_probs.mean())
        return loss, {name: grad / len(targets) for name, grad in gradients.items()}

    def _separated(
        self, cells: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad around each text and return the padded sequence and each token's position in it."""
        positions = np.arange(len(cells)) + self._reach * (
            segment_indices(lengths)[0] + 1
        )
        padded = np.full(
            len(cells) + self._reach * (len(lengths) + 1), _PADDING_CELL, np.int16
        )
        padded[positions] = cells
        return padded, positions

    def _examples(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        contexts = padded.take(positions[:, None] + self._around)
        return contexts.astype(np.intp), padded.take(positions).astype(np.intp)

    def _forward(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations, both softmaxes and target log-probabilities."""
        weights = self.weights
        token_indices = np.arange(len(targets))
        columns, rows = np.divmod(targets, GRID_SIDE)
        inputs = weights["embedding"].take(contexts, axis=0).reshape(len(targets), -1)
        hidden = np.maximum(weights["hidden"] @ inputs.T + weights["hidden_bias"], 0)
        scores = (weights["output"] @ hidden).reshape(2, GRID_SIDE, -1)
        scores[0] += self._row_priors
        scores[1] += self._column_priors.take(rows, axis=1)
        scores -= scores.max(axis=1, keepdims=True)
        target_logits = (
            scores[0, rows, token_indices] + scores[1, columns, token_indices]
        )
        exp_sums = np.exp(scores, out=scores).sum(axis=1, keepdims=True)
        scores /= exp_sums
        return (
            inputs,
            hidden,
            scores,
            target_logits - np.log(exp_sums[0, 0] * exp_sums[1, 0]),
        )

"""A byte-level convolutional network for text classification.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer to produce a logit. The text's probability is the sigmoid of the mean
logit over all chunks, so every part of the text contributes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lexmill.llm.common.words import flat_bytes, sizes_to_offsets, segment_indices
from lexmill.llm.scoring.adam import Adam, Weights, random_weights

CHUNK_BYTES = 256

_FILTER_BYTES = 6
_EMBEDDING = 8
_FILTERS = 32
_HIDDEN = 16
# Chunks overlap by more than the filter width, so no window is lost at a chunk boundary.
_STRIDE = CHUNK_BYTES - 2 * _FILTER_BYTES
# This byte never occurs in UTF-8.
_PADDING = 0xFF
_CHUNK_BATCH_SIZE = 16
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 2
_RATE = 0.01
# Start with a positive bias so that an untrained network accepts every text.
_INITIAL_LOG_ODDS = 2.0


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the count per text. A short or null text yields one padded chunk."""
    data, offsets = flat_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // _STRIDE) + 1
    rows, chunk_idx = segment_indices(counts)
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[offsets[rows] + np.minimum(chunk_idx * _STRIDE, last_starts[rows])]
    chunks[np.arange(CHUNK_BYTES) >= lengths[rows, None]] = _PADDING
    return chunks, counts


class ByteNetwork:
    """Weights, inference and training for the byte-level convolutional classifier."""

    def __init__(self, seed: int = 0):
        self._random = rng = np.random.default_rng(seed)
        fan_in = _FILTER_BYTES * _EMBEDDING
        self.weights: Weights = {
            "embedding": random_weights(rng, 0.5, 256, _EMBEDDING),
            "filters": random_weights(rng, fan_in**-0.5, fan_in, _FILTERS),
            "filter_bias": np.full(_FILTERS, -1, np.float32),
            "hidden": random_weights(rng, _FILTERS**-0.5, _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN, np.float32),
            "output": np.zeros(_HIDDEN, np.float32),
            "output_bias": np.full(1, _INITIAL_LOG_ODDS, np.float32),
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = chunk_texts(texts)
        pooled = [
            self._responses(
                self._windows(chunks[start : start + _CHUNK_BATCH_SIZE])
            ).max(axis=0)
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        ]
        _, logits = self._head(np.vstack(pooled).astype(np.float64))
        return _sigmoid(np.add.reduceat(logits, sizes_to_offsets(counts)[:-1]) / counts)

    def train(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int
    ) -> None:
        """Minimize cross-entropy. Each step samples a mini-batch of texts and chunks from each."""
        optimizer = Adam(self.weights)
        offsets = sizes_to_offsets(counts)
        for step in range(steps):
            text_idx = self._random.integers(len(labels), size=_TEXTS_PER_STEP)
            chunk_text_idx = np.repeat(text_idx, _CHUNKS_PER_TEXT)
            batch = chunks[
                offsets[chunk_text_idx] + self._random.integers(counts[chunk_text_idx])
            ]
            _, gradients = self.loss_and_gradients(batch, labels[text_idx])
            optimizer.step(gradients, _RATE * min(1, 2 - 2 * step / steps))

    def loss_and_gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy and its gradients. Texts must have equal chunk counts."""
        weights = self.weights
        chunks_per_text = len(chunks) // len(labels)
        windows = self._windows(chunks)
        feature_maps = self._responses(windows)
        max_idx = feature_maps.argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        pooled = feature_maps[max_idx, rows, np.arange(_FILTERS)]
        hidden, logits = self._head(pooled)
        logits = logits.reshape(-1, chunks_per_text).mean(axis=1)
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)

        grad_output = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(
            chunks
        )
        grad_hidden = np.outer(grad_output, weights["output"]) * (1 - hidden**2)
        grad_pooled = grad_hidden @ weights["hidden"].T
        # Max pooling backpropagates only through each filter's argmax window.
        grad_windows = grad_pooled[:, :, None] * weights["filters"].T
        window_bytes = sliding_window_view(chunks, _FILTER_BYTES, axis=1)[
            rows, max_idx
        ].astype(int)
        embedding_idx = window_bytes[..., None] * _EMBEDDING + np.arange(_EMBEDDING)
        grad_embedding = np.bincount(
            embedding_idx.ravel(), grad_windows.ravel(), 256 * _EMBEDDING
        )
        return float(loss), {
            "embedding": grad_embedding.reshape(256, _EMBEDDING),
            "filters": np.einsum("cfi,cf->if", windows[max_idx, rows], grad_pooled),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": (pooled + weights["filter_bias"]).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_output @ hidden,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return sliding windows of byte embeddings, indexed by position and then by chunk."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING, axis=1)
        return np.ascontiguousarray(windows[:, ::_EMBEDDING].swapaxes(0, 1))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        feature_maps = windows.reshape(-1, windows.shape[-1]) @ self.weights["filters"]
        return feature_maps.reshape(*windows.shape[:2], _FILTERS)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights
        inputs = pooled + weights["filter_bias"]
        hidden = np.tanh(inputs @ weights["hidden"] + weights["hidden_bias"])
        return hidden, hidden @ weights["output"] + weights["output_bias"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

"""A character-level CNN in NumPy that classifies a candidate string using its surrounding context."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from emberline.llm.arrays import sigmoid

BEFORE, INSIDE, AFTER = 24, 48, 8

# ASCII only. NUL is the padding token, and non-ASCII characters map to DEL.
_ALPHABET_SIZE = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 48
_HIDDEN = 32
_STRIDE = INSIDE - _KERNEL + 1
_NUM_POSITIONS = BEFORE + INSIDE + AFTER - _KERNEL + 1
_POOLING_REGIONS = (
    slice(0, BEFORE - 2),
    slice(BEFORE - 2, BEFORE + INSIDE - 2),
    slice(BEFORE + INSIDE - 2, _NUM_POSITIONS),
)
_WINDOW_BATCH_SIZE = 32


class Snippet(NamedTuple):
    before: str
    candidate: str
    after: str


def encode(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Encode snippets as fixed-width windows, returning the character codes and each window's snippet index.

    Long candidates are split into overlapping windows.
    """
    windows, snippet_indices = [], []
    for snippet_index, (before, candidate, after) in enumerate(snippets):
        left = before[-BEFORE:].rjust(BEFORE, "\0")
        right = after[:AFTER].ljust(AFTER, "\0")
        for start in [
            *range(0, len(candidate) - INSIDE, _STRIDE),
            max(len(candidate) - INSIDE, 0),
        ]:
            windows.append(
                left + candidate[start : start + INSIDE].ljust(INSIDE, "\0") + right
            )
            snippet_indices.append(snippet_index)
    codes = np.minimum(
        np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32),
        _ALPHABET_SIZE - 1,
    )
    return codes.astype(np.uint8).reshape(-1, BEFORE + INSIDE + AFTER), np.array(
        snippet_indices, np.int64
    )


class CharCNN:
    """Binary classifier with an embedding layer, a convolution, per-region pooling and two dense layers.

    Each filter is max-pooled before, inside and after the candidate, and also mean-pooled inside it.
    """

    def __init__(self, seed: int = 0, dtype: type = np.float32) -> None:
        self._random = np.random.default_rng(seed)
        normal = self._random.standard_normal
        # Initialize characters of the same class (e.g. digits) with similar embeddings, so classes need not be learned.
        char_classes = np.arange(_ALPHABET_SIZE)
        for first, last in ("09", "az", "AZ"):
            char_classes[ord(first) : ord(last) + 1] = ord(first)
        weights = {
            "embedding": normal((_ALPHABET_SIZE, _EMBEDDING))[char_classes]
            + 0.6 * normal((_ALPHABET_SIZE, _EMBEDDING)),
            "kernel": normal((_KERNEL * _EMBEDDING, _FILTERS))
            / np.sqrt(_KERNEL * _EMBEDDING),
            "kernel_bias": np.zeros(_FILTERS),
            "hidden": normal((4 * _FILTERS, _HIDDEN)) / np.sqrt(16 * _FILTERS),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": normal(_HIDDEN) / np.sqrt(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the maximum logit across each snippet's windows."""
        codes, snippet_indices = encode(snippets)
        max_logits = np.full(len(snippets), -np.inf)
        for start in range(0, len(codes), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            np.maximum.at(
                max_logits, snippet_indices[batch], self.forward(codes[batch])[0]
            )
        return max_logits

    def fit(
        self,
        snippets: Sequence[Snippet],
        labels: np.ndarray,
        steps: int = 900,
        batch_size: int = 32,
    ) -> CharCNN:
        """Minimize cross-entropy with Adam, decaying the learning rate linearly to zero."""
        codes, snippet_indices = encode(snippets)
        moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch = self._random.integers(len(codes), size=batch_size)
            learning_rate = (
                0.006
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                codes[batch], labels[snippet_indices[batch]]
            ).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                self.weights[name] -= (
                    learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
                )
        return self

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return each window's logit and the intermediate activations needed for backpropagation."""
        w = self.weights
        embedded = w["embedding"][codes].reshape(len(codes), -1)
        # Use one small matmul per window: a single large one would spawn BLAS threads that compete with other tasks.
        patches = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ].copy()
        feature_maps = np.maximum(patches @ w["kernel"] + w["kernel_bias"], 0)
        pooled = np.hstack(
            [
                *(feature_maps[:, region].max(axis=1) for region in _POOLING_REGIONS),
                feature_maps[:, _POOLING_REGIONS[1]].mean(axis=1),
            ]
        )
        hidden = np.tanh(pooled @ w["hidden"] + w["hidden_bias"])
        return hidden @ w["output"] + w["output_bias"], (
            patches,
            feature_maps,
            pooled,
            hidden,
        )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy over the windows, keyed by weight name."""
        w = self.weights
        logits, (patches, feature_maps, pooled, hidden) = self.forward(codes)
        grad_output = ((sigmoid(logits) - labels) / len(codes)).astype(logits.dtype)
        grad_hidden = np.outer(grad_output, w["output"]) * (1 - hidden**2)
        *grad_max_pools, grad_mean_pool = np.split(
            grad_hidden @ w["hidden"].T, 4, axis=1
        )
        grad_maps = np.zeros_like(feature_maps)
        for region, grad_max_pool in zip(_POOLING_REGIONS, grad_max_pools):
            np.put_along_axis(
                grad_maps[:, region],
                feature_maps[:, region].argmax(axis=1)[:, None],
                grad_max_pool[:, None],
                axis=1,
            )
        grad_maps[:, _POOLING_REGIONS[1]] += grad_mean_pool[:, None] / INSIDE
        grad_maps *= feature_maps > 0
        grad_patches = (grad_maps @ w["kernel"].T).reshape(
            len(codes), _NUM_POSITIONS, _KERNEL, _EMBEDDING
        )
        grad_embedded = np.zeros((*codes.shape, _EMBEDDING), logits.dtype)
        for offset in range(_KERNEL):
            grad_embedded[:, offset : offset + _NUM_POSITIONS] += grad_patches[
                :, :, offset
            ]
        grads_by_dim = grad_embedded.reshape(-1, _EMBEDDING).T
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(codes.ravel(), grad, _ALPHABET_SIZE)
                    for grad in grads_by_dim
                ]
            ),
            "kernel": (patches.mT @ grad_maps).sum(axis=0),
            "kernel_bias": grad_maps.sum(axis=(0, 1)),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_output,
            "output_bias": grad_output.sum(keepdims=True),
        }

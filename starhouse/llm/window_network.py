"""A small neural network that predicts each symbol in a sequence from its left and right context.

The embeddings of the ``CONTEXT_RADIUS`` symbols before and after a position feed one hidden layer; the target symbol
is masked. The output is a two-level hierarchical softmax, first over classes and then over the members of the target
class, which reduces the cost to the square root of that of a full softmax.

Arrays store one position per column, so that sums over features operate on whole rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starhouse.llm.training import Weights

CONTEXT_RADIUS = 2
EMBEDDING, HIDDEN = 12, 32
CLASSES = MEMBERS = 32
NUM_SYMBOLS = CLASSES * MEMBERS
PADDING_SYMBOL = NUM_SYMBOLS  # pads both ends of each text

CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
SHAPES = {
    "embedding": (NUM_SYMBOLS + 1, EMBEDDING),
    "hidden": (HIDDEN, len(CONTEXT_OFFSETS) * EMBEDDING),
    "hidden_bias": (HIDDEN, 1),
    "classes": (CLASSES, HIDDEN),
    "class_bias": (CLASSES, 1),
    "members": (CLASSES, MEMBERS, HIDDEN),
    "member_bias": (CLASSES, MEMBERS, 1),
}


def build_contexts(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row of context symbols per symbol, given concatenated texts and their ``lengths``."""
    positions = np.arange(len(symbols)) + CONTEXT_RADIUS * np.repeat(
        np.arange(1, len(lengths) + 1), lengths
    )
    padded = np.full(
        len(symbols) + CONTEXT_RADIUS * (len(lengths) + 1), PADDING_SYMBOL, np.int16
    )
    padded[positions] = symbols
    return np.column_stack([padded[positions + offset] for offset in CONTEXT_OFFSETS])


def init_weights(symbol_counts: np.ndarray, seed: int) -> Weights:
    """Initialise weights that predict the unigram distribution of ``symbol_counts`` regardless of context."""
    weights = Weights(SHAPES)
    weights.randomise(
        np.random.default_rng(seed), embedding=0.3, hidden=SHAPES["hidden"][1] ** -0.5
    )
    counts = np.maximum(symbol_counts, 1e-6).reshape(CLASSES, MEMBERS, 1)
    weights["class_bias"] = np.log(counts.sum(axis=1) / counts.sum())
    weights["member_bias"] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return weights


def restricted(weights: Weights, vocab_mask: np.ndarray) -> Weights:
    """Return a copy of the weights that assigns zero probability to symbols outside ``vocab_mask``."""
    weights = Weights(weights.shapes, weights.vector.copy())
    vocab_mask = vocab_mask.reshape(CLASSES, MEMBERS, 1)
    weights["class_bias"][~vocab_mask.any(axis=1)] = -np.inf
    weights["member_bias"][~vocab_mask] = -np.inf
    return weights


class _Softmax(NamedTuple):
    probabilities: np.ndarray
    right: np.ndarray  # flat index of the target in each column
    log_of_right: np.ndarray

    @classmethod
    def of(cls, logits: np.ndarray, targets: np.ndarray) -> _Softmax:
        target_indices = targets.astype(np.int64) * len(targets) + np.arange(
            len(targets)
        )
        logits -= logits.max(axis=0)
        target_logits = logits.take(target_indices)
        exp_sums = np.exp(logits, out=logits).sum(axis=0)
        logits /= exp_sums
        return cls(logits, target_indices, target_logits - np.log(exp_sums))

    def into_errors(self) -> np.ndarray:
        """Return the gradient of the loss with respect to the logits, overwriting ``probabilities`` in place."""
        self.probabilities.ravel()[self.right] -= 1
        return self.probabilities


class ForwardPass:
    """A forward pass over a batch of positions, sorted by class so that each class needs one matrix multiplication."""

    def __init__(self, weights: Weights, contexts: np.ndarray, targets: np.ndarray):
        self._weights = weights
        self._order = np.argsort((targets // MEMBERS).astype(np.uint8), kind="stable")
        self._contexts = contexts.take(self._order, axis=0).astype(np.int64)
        class_ids, member_ids = np.divmod(targets[self._order], MEMBERS)
        class_offsets = np.searchsorted(class_ids, np.arange(CLASSES + 1)).tolist()
        self._runs = [
            (class_id, slice(*span))
            for class_id, span in enumerate(zip(class_offsets, class_offsets[1:]))
            if span[0] < span[1]
        ]

        self._inputs = (
            weights["embedding"].take(self._contexts, axis=0).reshape(len(targets), -1)
        )
        self._hidden = np.maximum(
            weights["hidden"] @ self._inputs.T + weights["hidden_bias"], 0
        )
        self._classes = _Softmax.of(
            weights["classes"] @ self._hidden + weights["class_bias"], class_ids
        )
        logits = np.repeat(
            weights["member_bias"][:, :, 0].T, np.diff(class_offsets), axis=1
        )
        for class_id, class_slice in self._runs:
            logits[:, class_slice] += (
                weights["members"][class_id] @ self._hidden[:, class_slice]
            )
        self._members = _Softmax.of(logits, member_ids)

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each target, in input order."""
        log_probs = np.empty(len(self._order))
        log_probs[self._order] = self._classes.log_of_right + self._members.log_of_right
        return log_probs

    def into_gradients(self) -> Weights:
        """Return the gradients of the mean negative log-likelihood. Call only once: it overwrites the probabilities."""
        weights = self._weights
        gradients = self._weights.zeros_like()
        hidden = self._hidden
        grad_class = self._classes.into_errors()
        grad_member = self._members.into_errors()
        gradients["classes"], gradients["class_bias"] = (
            grad_class @ hidden.T,
            grad_class.sum(axis=1, keepdims=True),
        )
        grad_hidden = weights["classes"].T @ grad_class
        for class_id, class_slice in self._runs:
            grad_logits = grad_member[:, class_slice]
            gradients["members"][class_id] = grad_logits @ hidden[:, class_slice].T
            gradients["member_bias"][class_id] = grad_logits.sum(axis=1, keepdims=True)
            grad_hidden[:, class_slice] += weights["members"][class_id].T @ grad_logits
        grad_hidden *= hidden > 0
        gradients["hidden"], gradients["hidden_bias"] = (
            grad_hidden @ self._inputs,
            grad_hidden.sum(axis=1, keepdims=True),
        )

        grad_input = (weights["hidden"].T @ grad_hidden).reshape(
            len(CONTEXT_OFFSETS), EMBEDDING, -1
        )
        symbols = self._contexts.T.ravel()
        for feature in range(EMBEDDING):
            gradients["embedding"][:, feature] = np.bincount(
                symbols, grad_input[:, feature].ravel(), NUM_SYMBOLS + 1
            )
        gradients.vector /= len(self._order)
        return gradients

"""A small causal self-attention language model over subword ids, with forward and backward passes.

One attention head with a learned relative position bias attends over a window of tokens. With a single head, the key
projection can be absorbed into the query projection and the value projection into the output, so neither is stored.

The output is a hierarchical softmax (Goodman, "Classes for fast maximum entropy training", 2001): the network predicts
the next token's group, then its class within that group, and the token's probability within its class comes from
corpus counts. This gives a normalized distribution over the full vocabulary using only two small softmaxes. The most
frequent tokens get their own classes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Logits are clipped to this magnitude so the softmax can skip the usual max subtraction.
_EXPONENT_CLIP = np.float32(20)


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. The output has up to ``branches`` groups of up to ``branches`` classes each.

    During scoring, each window reuses the last ``overlap`` tokens of the previous window as context.
    """

    window: int = 32
    overlap: int = 8
    width: int = 16
    branches: int = 16
    embeddings: int = 4096


class Windows(NamedTuple):
    """Context windows, each with a start offset, a range of scored positions ``[first, stop)`` and a text index."""

    starts: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    text: np.ndarray

    def pick(self, indices: np.ndarray | slice) -> "Windows":
        """Return the windows selected by ``indices``."""
        return Windows(*(field[indices] for field in self))


def build_windows(lengths: np.ndarray, window_size: int, overlap: int) -> Windows:
    """Build sliding windows over concatenated texts. Each token is scored once, and context never crosses texts."""
    stride = window_size - overlap
    window_counts = np.maximum(1, -((overlap - lengths) // stride))
    text_indices = parent_indices(window_counts)
    offsets = stride * concat_ranges(np.zeros(len(lengths), np.int64), window_counts)
    starts = lengths_to_offsets(lengths)[text_indices] + offsets
    return Windows(
        starts,
        overlap * (offsets > 0),
        np.minimum(lengths[text_indices] - offsets, window_size),
        text_indices,
    )


@dataclass(frozen=True)
class AttentionModel:
    """Learned ``weights``, plus each token's embedding row, output class and within-class log-probability."""

    shape: ModelConfig
    row_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        token_types: np.ndarray,
        config: ModelConfig,
        seed: int = 0,
    ) -> "AttentionModel":
        """Initialize an untrained model from unigram counts. Tokens of different types never share a class."""
        if not 0 <= config.overlap < config.window:
            raise ValueError("the overlap must be shorter than the window")
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        dedicated_rows = config.embeddings * 3 // 4
        token_to_row = np.where(
            rank < dedicated_rows,
            rank,
            dedicated_rows + rank % (config.embeddings - dedicated_rows),
        )
        smoothed = counts + 0.05
        order = np.lexsort((-counts, token_types))
        # Reserve spare classes, since each token type boundary may split a bin in two.
        num_bins = config.branches**2 - token_types.max()
        mass = smoothed[order] ** 0.75
        bin_ids = np.empty(len(counts), np.int64)
        bin_ids[order] = (np.cumsum(mass) - mass / 2) / mass.sum() * num_bins
        token_to_class = np.unique(
            token_types * num_bins + bin_ids, return_inverse=True
        )[1]
        class_totals = np.bincount(token_to_class, smoothed)
        bias = np.log(
            np.append(
                np.bincount(token_to_class // config.branches, smoothed), class_totals
            )
            / class_totals.mean()
        )
        normal = np.random.default_rng(seed).standard_normal
        width = config.width
        weights = {
            "embedding": 0.5 * normal((config.embeddings, width)),
            "query": normal((width, width)) / width**0.5,
            "distance": -np.log1p(np.arange(config.window)),
            # One row per group, then one per class, with the bias in the last column.
            "output": np.column_stack([np.zeros((len(bias), 2 * width)), bias]),
        }
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        return cls(
            config,
            token_to_row,
            token_to_class,
            np.log(smoothed / class_totals[token_to_class]),
            weights,
        )

    def flat(self) -> np.ndarray:
        """Return a copy of all weights flattened into one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat(self, flat_weights: np.ndarray) -> "AttentionModel":
        """Return a copy of this model whose weights are views into ``flat_weights``."""
        chunks = np.split(
            flat_weights, np.cumsum([values.size for values in self.weights.values()])
        )
        weights = {
            name: chunk.reshape(old.shape)
            for (name, old), chunk in zip(self.weights.items(), chunks)
        }
        return replace(self, weights=weights)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate ``logits`` in place."""
    return np.exp(
        np.clip(logits, -_EXPONENT_CLIP, _EXPONENT_CLIP, out=logits), out=logits
    )


class ForwardPass:
    """A forward pass over a batch of windows. Each text in ``ids`` must end with the EOS token, also used as BOS."""

    def __init__(self, model: AttentionModel, ids: np.ndarray, windows: Windows):
        weights = model.weights
        positions = np.arange(model.shape.window)
        tokens = ids.take(
            windows.starts[:, None] + np.arange(-1, len(positions)), mode="wrap"
        ).astype(np.intp)
        self.model = model
        self.rows = model.row_of[tokens[:, :-1]].ravel()
        self.counted = (positions >= windows.first[:, None]) & (
            positions < windows.stop[:, None]
        )
        self.distance = positions[:, None] - positions

        self.inputs = weights["embedding"].take(self.rows, axis=0)
        self.query, self.values = self._by_window(
            self.inputs @ weights["query"]
        ), self._by_window(self.inputs)
        self.keys = np.ascontiguousarray(self.values.swapaxes(1, 2))
        self.attention = _exp_in_place(self.query @ self.keys)
        self.attention *= np.exp(weights["distance"])[self.distance] * (
            self.distance >= 0
        )
        # Leave the attention weights unnormalized, since scaling the narrower attention output is cheaper.
        self.scale = 1 / self._row_sums(self.attention)
        self.attended = self.attention @ self.values * self.scale

        # Select the scored positions and sort them by the target token's group.
        self.places = np.flatnonzero(self.counted)
        targets = tokens[:, 1:].ravel()
        group_ids = (
            model.class_of[targets[self.places]] // model.shape.branches
        ).astype(np.int16)
        self.places = self.places[np.argsort(group_ids, kind="stable")]
        self.targets = targets[self.places]
        self.group_offsets = lengths_to_offsets(np.bincount(group_ids)).tolist()
        features = [
            self.inputs,
            self.attended.reshape(self.inputs.shape),
            np.ones_like(self.inputs[:, :1]),
        ]
        self.hidden = np.concatenate(features, axis=1).take(self.places, axis=0)

        num_targets = len(self.places)
        branches = model.shape.branches
        logits = np.full(
            (2 * branches, num_targets), -_EXPONENT_CLIP, self.inputs.dtype
        )
        for weight_rows, logit_rows, target_slice in self._softmaxes():
            np.matmul(
                weights["output"][weight_rows],
                self.hidden[target_slice].T,
                out=logits[logit_rows, target_slice],
            )
        self.odds = _exp_in_place(logits).reshape(2, branches, num_targets)
        self.right = (
            np.divmod(model.class_of[self.targets], branches)
            + np.array([[0], [branches]])
        ) * num_targets
        self.right += np.arange(num_targets)

    def _softmaxes(self) -> Iterator[tuple[slice, slice, slice]]:
        """Yield (weight rows, logit rows, targets) slices for the group softmax, then each group's class softmax."""
        branches = self.model.shape.branches
        num_outputs = len(self.model.weights["output"])
        num_groups = math.ceil(num_outputs / (branches + 1))
        yield slice(num_groups), slice(num_groups), slice(None)
        for first_row, (start, stop) in zip(
            range(num_groups, num_outputs, branches), pairwise(self.group_offsets)
        ):
            num_classes = min(branches, num_outputs - first_row)
            yield slice(first_row, first_row + num_classes), slice(
                branches, branches + num_classes
            ), slice(start, stop)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log-probability of the target token at each position, or 0 at masked positions."""
        class_log_probs = np.log(
            self.odds.take(self.right) / self.odds.sum(axis=1)
        ).sum(axis=0)
        log_probs = np.zeros(self.counted.shape)
        log_probs.ravel()[self.places] = (
            class_log_probs + self.model.log_share[self.targets]
        )
        return log_probs

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood over scored positions, ordered as in `flat`."""
        weights = self.model.weights
        width = self.model.shape.width
        num_targets = len(self.places)
        grad_logits = (
            self.odds * (1 / num_targets / self.odds.sum(axis=1, keepdims=True))
        ).reshape(-1, num_targets)
        grad_logits.ravel()[self.right] -= 1 / num_targets
        grad_output = np.zeros_like(weights["output"])
        # The extra last row stays zero and supplies the gradient for masked positions.
        grad_scored = np.zeros((num_targets + 1, 2 * width), grad_logits.dtype)
        position_to_row = np.full(len(self.rows), num_targets)
        for weight_rows, logit_rows, target_slice in self._softmaxes():
            grad_output[weight_rows] = (
                grad_logits[logit_rows, target_slice] @ self.hidden[target_slice]
            )
            grad_scored[:num_targets][target_slice] += (
                grad_logits[logit_rows, target_slice].T
                @ weights["output"][weight_rows, :-1]
            )
        position_to_row[self.places] = np.arange(num_targets)
        grad_hidden = grad_scored.take(position_to_row, axis=0)
        grad_attended = self._by_window(grad_hidden[:, width:]) * self.scale

        grad_scores = grad_attended @ self.keys
        grad_scores -= self._row_sums(grad_attended * self.attended)
        grad_scores *= self.attention
        grad_query = (grad_scores @ self.values).reshape(-1, width)
        grad_inputs = grad_query @ weights["query"].T + grad_hidden[:, :width]
        grad_inputs += (grad_scores.swapaxes(1, 2) @ self.query).reshape(-1, width)
        grad_inputs += (self.attention.swapaxes(1, 2) @ grad_attended).reshape(
            -1, width
        )
        grads = {
            "embedding": np.zeros(weights["embedding"].size, grad_inputs.dtype),
            "query": self.inputs.T @ grad_query,
            "distance": np.bincount(
                np.abs(self.distance).ravel(), grad_scores.sum(axis=0).ravel()
            ),
            "output": grad_output,
        }
        np.add.at(
            grads["embedding"],
            (self.rows[:, None] * width + np.arange(width)).ravel(),
            grad_inputs.ravel(),
        )
        return np.concatenate(
            [grads[name].ravel() for name in weights], dtype=self.odds.dtype
        )

    def _by_window(self, values: np.ndarray) -> np.ndarray:
        return values.reshape(*self.counted.shape, -1)

    @staticmethod
    def _row_sums(values: np.ndarray) -> np.ndarray:
        """Sum over the last axis by multiplying by a ones vector, which is much faster than `sum` for a short axis."""
        width = values.shape[-1]
        return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
            *values.shape[:-1], 1
        )

"""A small causal self-attention language model in NumPy, with hand-written gradients.

One attention head with a learned relative position bias feeds one tanh layer, and a two-level
softmax predicts first a token's frequency class and then the token. Token ids are ordered by
frequency, so a class is a range of ids. With a single head, the query and key projections collapse
into one matrix, and the value projection is folded into the next layer.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fuelmart.llm.arrays import (
    downcast_unsigned,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_MAX_LOGITS_PER_BLOCK = 1 << 21
_MAX_ATTENTION_LOGIT = 30.0
# Sums of exponentials outside this range may have overflowed or lost precision.
_SAFE_EXP_SUM_RANGE = (1e-30, 1e30)
# Sized so that one tile's activations fit in the CPU cache.
_WINDOWS_PER_TILE = 128
_ROWS_PER_TILE = 2_048
_LOGITS_PER_TILE = 1 << 15
_ROWS_PER_TRANSPOSE = 512
# NumPy copies rows shorter than its buffer before it broadcasts over them.
_UFUNC_BUFFER_SIZE = 256


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. A window scores `stride` tokens, with `overlap` earlier ones as context."""

    width: int = 16
    stride: int = 16
    overlap: int = 8


class Windows(NamedTuple):
    """Input tokens, target tokens and a mask of the non-padding targets for each window."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        lengths: np.ndarray,
        boundary_token: int,
        shape: Architecture,
    ) -> "Windows":
        """Build overlapping windows in which each token is a target exactly once.

        Context never crosses documents: each document is left-padded with `boundary_token`.
        """
        stride, left_pad = shape.stride, shape.overlap + 1
        n_windows = -(-lengths // stride)
        doc_offsets = lengths_to_offsets(left_pad + stride * n_windows)
        padded = np.full(
            doc_offsets[-1] + left_pad + stride, boundary_token, tokens.dtype
        )
        padded[concat_ranges(doc_offsets[:-1] + left_pad, lengths)] = tokens
        starts_in_doc = stride * concat_ranges(0, n_windows)
        starts = np.repeat(doc_offsets[:-1], n_windows) + starts_in_doc
        windows = np.lib.stride_tricks.sliding_window_view(padded, left_pad + stride)[
            starts
        ]
        target_mask = (
            np.arange(stride) < (np.repeat(lengths, n_windows) - starts_in_doc)[:, None]
        )
        return cls(windows[:, :-1], windows[:, -stride:], target_mask)

    def batches(
        self, size: int, order: np.ndarray | None = None
    ) -> Iterator["Windows"]:
        """Yield batches of up to `size` windows, optionally permuted by `order`."""
        arrays = (
            self if order is None else [array.take(order, axis=0) for array in self]
        )
        for start in range(0, len(self.inputs), size):
            yield Windows(*(array[start : start + size] for array in arrays))


class Parameters(NamedTuple):
    """Views into one flat vector. The last column of both output matrices is the bias."""

    embeddings: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    own_weights: np.ndarray
    context_weights: np.ndarray
    class_output: np.ndarray
    token_output: np.ndarray


# (parameter name, row indices, gradient of the summed loss with respect to those rows)
Gradient = tuple[str, slice | np.ndarray, np.ndarray]


class AttentionModel:
    """A language model whose state is a flat weight vector and its Adagrad accumulators."""

    def __init__(
        self, shape: Architecture, class_bounds: np.ndarray, state: np.ndarray
    ):
        self.shape = shape
        self.class_bounds = class_bounds
        self.state = state
        self.class_of = downcast_unsigned(
            np.repeat(np.arange(len(class_bounds) - 1), np.diff(class_bounds))
        )
        positions = np.arange(shape.overlap + shape.stride)
        distances = positions[shape.overlap :, None] - positions
        self.distances = distances.clip(0)
        self.causal_mask = (distances >= 0).astype(state.dtype)

    @classmethod
    def untrained(
        cls, shape: Architecture, counts: np.ndarray, seed: int = 0
    ) -> "AttentionModel":
        """Initialise a model that predicts the smoothed unigram distribution in every context.

        `counts` must be sorted in descending order. Classes hold equal sums of the square roots of
        probabilities, which minimises the expected number of logits per token. Unseen tokens never
        share a class with seen ones.
        """
        unigram_probs = (counts + 0.01) / (counts + 0.01).sum()
        sqrt_cumsum = np.cumsum(np.sqrt(unigram_probs))
        split_points = np.searchsorted(sqrt_cumsum, np.arange(1, sqrt_cumsum[-1])) + 1
        bounds = np.unique([0, *split_points, np.count_nonzero(counts), len(counts)])
        n_weights = sum(map(math.prod, _parameter_shapes(shape, bounds)))
        model = cls(shape, bounds, np.zeros((2, n_weights), np.float32))
        weights = model.view(0)
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.3, weights.embeddings.shape)
        weights.own_weights[:] = np.eye(shape.width)
        weights.context_weights[:] = rng.normal(
            0, shape.width**-0.5, weights.query_key.shape
        )
        weights.distance_bias[:] = -np.log1p(np.arange(len(weights.distance_bias)))
        weights.class_output[:, -1] = np.log(
            np.add.reduceat(unigram_probs, bounds[:-1])
        )
        weights.token_output[:, -1] = np.log(unigram_probs)
        return model

    def with_state(self, state: np.ndarray) -> "AttentionModel":
        """Return a model with the same architecture and the given state."""
        return AttentionModel(self.shape, self.class_bounds, state)

    def view(self, row: int) -> Parameters:
        """Return views into a state row: 0 for weights, 1 for their sums of squared gradients."""
        shapes = _parameter_shapes(self.shape, self.class_bounds)
        parts = np.split(
            self.state[row], np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return Parameters(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_probabilities(self, windows: Windows, batch_size: int = 2048) -> np.ndarray:
        """Return the natural log probability of each non-padding target, in order."""
        weights = self.view(0)
        return np.concatenate(
            [self.run(weights, batch)[0] for batch in windows.batches(batch_size)]
        )

    def train(
        self, windows: Windows, batch_size: int, rate: float, seed: int = 0
    ) -> None:
        """Run one Adagrad epoch over the windows, in shuffled order."""
        weights, accumulators = self.view(0), self.view(1)
        order = np.random.default_rng(seed).permutation(len(windows.inputs))
        for batch in windows.batches(batch_size, order):
            for name, rows, gradient in self.run(weights, batch, learn=True)[1]:
                sum_squares = np.square(gradient)
                sum_squares += getattr(accumulators, name)[rows]
                getattr(accumulators, name)[rows] = sum_squares
                sum_squares += 1
                gradient *= rate
                gradient /= np.sqrt(sum_squares, out=sum_squares)
                getattr(weights, name)[rows] -= gradient

    def run(
        self, weights: Parameters, windows: Windows, learn: bool = False
    ) -> tuple[np.ndarray | None, list[Gradient]]:
        """Return a batch's log probabilities or, if `learn`, gradients of their negative sum."""
        hidden = np.empty((windows.targets.size, self.shape.width), self.state.dtype)
        backward_steps = []
        for start in range(0, len(windows.inputs), _WINDOWS_PER_TILE):
            tile = slice(start, start + _WINDOWS_PER_TILE)
            rows = slice(tile.start * self.shape.stride, tile.stop * self.shape.stride)
            backward = self._attend(weights, windows.inputs[tile], hidden[rows])
            if learn:
                backward_steps.append((backward, tile, rows))
        if not learn:
            return self._predict(weights, hidden, windows, learn)
        d_hidden, gradients = self._predict(weights, hidden, windows, learn)
        d_inputs = np.empty((*windows.inputs.shape, self.shape.width), hidden.dtype)
        tile_grads = []
        # Go in reverse: the last tile is most likely still cached, and the next reuses its memory.
        while backward_steps:
            backward, tile, rows = backward_steps.pop()
            tile_grads.insert(0, backward(d_hidden[rows], d_inputs[tile]))
        names = ("query_key", "distance_bias", "own_weights", "context_weights")
        gradients += [
            (name, slice(None), sum(grads)) for name, *grads in zip(names, *tile_grads)
        ]
        d_inputs = d_inputs.reshape(-1, self.shape.width)
        gradients.append(
            ("embeddings", *_sum_by_token(windows.inputs.ravel(), d_inputs))
        )
        return None, gradients

    def _attend(
        self, weights: Parameters, tokens: np.ndarray, hidden: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]:
        """Run the forward pass for a tile of windows into `hidden`, and return its backward pass.

        The backward pass writes the input gradients in place and returns the weight gradients.
        """
        width = self.shape.width
        overlap = self.shape.overlap
        inputs = weights.embeddings.take(tokens, axis=0)
        query_inputs = inputs[:, overlap:].reshape(-1, width)
        queries = (query_inputs @ weights.query_key).reshape(len(inputs), -1, width)
        keys = np.ascontiguousarray(inputs.mT)
        attention = queries @ keys
        attention += weights.distance_bias[self.distances]
        attention.clip(-_MAX_ATTENTION_LOGIT, _MAX_ATTENTION_LOGIT, out=attention)
        np.exp(attention, out=attention)
        attention *= self.causal_mask
        attention /= _row_sums(attention)
        context = (attention @ inputs).reshape(-1, width)
        np.matmul(query_inputs, weights.own_weights, out=hidden)
        hidden += context @ weights.context_weights
        np.tanh(hidden, out=hidden)

        def backward(
            d_hidden: np.ndarray, d_inputs: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            tanh_grad = np.square(hidden)
            d_hidden *= np.subtract(1, tanh_grad, out=tanh_grad)
            d_context = (d_hidden @ weights.context_weights.T.copy()).reshape(
                queries.shape
            )
            d_logits = d_context @ keys
            d_logits -= _row_sums(d_logits * attention)
            d_logits *= attention
            d_queries = (d_logits @ inputs).reshape(-1, width)
            np.matmul(attention.mT, d_context, out=d_inputs)
            d_inputs += d_logits.mT @ queries
            d_query_inputs = d_hidden @ weights.own_weights.T.copy()
            d_query_inputs += d_queries @ weights.query_key.T.copy()
            with _small_ufunc_buffer():
                d_inputs[:, overlap:] += d_query_inputs.reshape(queries.shape)
            d_bias = np.bincount(self.distances.ravel(), d_logits.sum(axis=0).ravel())
            return (
                query_inputs.T @ d_queries,
                d_bias,
                query_inputs.T @ d_hidden,
                context.T @ d_hidden,
            )

        return backward

    def _predict(
        self, weights: Parameters, hidden: np.ndarray, windows: Windows, learn: bool
    ) -> tuple[np.ndarray, list[Gradient]]:
        """Apply the two-level softmax, sorting rows by class so that each class is one matmul.

        Returns the log probabilities of the non-padding targets or, if `learn`, the gradients with
        respect to `hidden` and the output matrices.
        """
        targets = windows.targets.ravel()
        target_mask = windows.real.ravel()
        n_classes = len(self.class_bounds) - 1
        n_valid = np.count_nonzero(target_mask)
        classes = downcast_unsigned(
            np.where(target_mask, self.class_of.take(targets), np.int32(n_classes))
        )
        order = np.argsort(classes, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        targets = targets.take(order[:n_valid])
        classes = classes.take(order[:n_valid])
        states = np.empty((self.shape.width + 1, n_valid), hidden.dtype)
        states[-1] = 1
        for start in range(0, n_valid, _ROWS_PER_TRANSPOSE):
            rows = slice(start, min(start + _ROWS_PER_TRANSPOSE, n_valid))
            states[:-1, rows] = hidden.take(order[rows], axis=0).T

        level_results, gradients = [], []
        token_bounds = self.class_bounds[: int(classes[-1]) + 2].tolist()
        row_bounds = classes.searchsorted(np.arange(len(token_bounds))).tolist()
        for name, labels, output_bounds, rows in (
            ("class_output", classes, [0, n_classes], [0, n_valid]),
            ("token_output", targets, token_bounds, row_bounds),
        ):
            output_weights = getattr(weights, name)[: output_bounds[-1]]
            with _small_ufunc_buffer(), np.errstate(all="ignore"):
                result, gradient = _blockwise_softmax(
                    output_weights,
                    states,
                    labels,
                    _compute_block_bounds(output_bounds, rows),
                    learn,
                )
            level_results.append(result)
            if learn:
                gradients.append((name, slice(len(output_weights)), gradient))
        combined = np.add(*level_results, out=level_results[-1])
        if not learn:
            return combined.take(inverse_order[target_mask]), gradients
        d_hidden = combined.take(inverse_order, axis=0, mode="clip")
        d_hidden[order[n_valid:]] = 0
        return d_hidden, gradients


@contextmanager
def _small_ufunc_buffer() -> Iterator[None]:
    """Temporarily shrink the ufunc buffer so NumPy does not copy rows of a few hundred values."""
    previous_size = np.setbufsize(_UFUNC_BUFFER_SIZE)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


def _compute_block_bounds(
    output_bounds: list[int], row_bounds: list[int]
) -> np.ndarray:
    """Return (output start, output end, row start, row end) for matmul blocks of bounded size."""
    blocks = []
    for out_start, out_end, row_start, row_end in zip(
        output_bounds, output_bounds[1:], row_bounds, row_bounds[1:]
    ):
        step = min(
            _ROWS_PER_TILE, max(1, _MAX_LOGITS_PER_BLOCK // (out_end - out_start))
        )
        blocks += [
            (out_start, out_end, start, min(start + step, row_end))
            for start in range(row_start, row_end, step)
        ]
    return np.array(blocks)


def _parameter_shapes(shape: Architecture, class_bounds: np.ndarray) -> Parameters:
    width = shape.width
    n_tokens = int(class_bounds[-1])
    return Parameters(
        embeddings=(n_tokens, width),
        query_key=(width, width),
        distance_bias=(shape.overlap + shape.stride,),
        own_weights=(width, width),
        context_weights=(width, width),
        class_output=(len(class_bounds) - 1, width + 1),
        token_output=(n_tokens, width + 1),
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matmul, which is much faster than `sum` on a short axis."""
    ones = np.ones(values.shape[-1], values.dtype)
    return (values.reshape(-1, len(ones)) @ ones).reshape(*values.shape[:-1], 1)


def _blockwise_softmax(
    output_weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    blocks: np.ndarray,
    learn: bool,
    shifted: bool = False,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target's log probability within its block for each column of `states`.

    If `learn`, return the loss gradients with respect to those columns and `output_weights`.
    Logits are `shifted` by their maximum only on a retry, when a batch is numerically unstable.
    """
    n_rows = blocks[:, 3] - blocks[:, 2]
    target_indices = targets * np.repeat(n_rows, n_rows) + concat_ranges(
        -blocks[:, 0] * n_rows, n_rows
    )
    ones = np.ones(len(output_weights), output_weights.dtype)
    exp_sums = np.empty(len(targets), output_weights.dtype)
    result = np.empty(
        (len(targets), len(states) - 1) if learn else len(targets), output_weights.dtype
    )
    gradient = np.zeros_like(output_weights) if learn else None
    for logits, block_views in _iter_logit_tiles(output_weights, states, blocks):
        for _, rows, block in block_views:
            if shifted:
                block -= block.max(axis=0)
            if not learn:
                result[rows] = block.take(target_indices[rows])
        np.exp(logits, out=logits)
        for outputs, rows, probs in block_views:
            sums = np.matmul(ones[outputs], probs, out=exp_sums[rows])
            if learn:
                probs *= np.reciprocal(sums)
                np.subtract.at(probs.ravel(), target_indices[rows], ones[0])
                np.matmul(probs.T, output_weights[outputs, :-1], out=result[rows])
                gradient[outputs] += probs @ states[:, rows].T
    if not (
        shifted
        or _SAFE_EXP_SUM_RANGE[0]
        < exp_sums.min()
        <= exp_sums.max()
        < _SAFE_EXP_SUM_RANGE[1]
    ):
        return _blockwise_softmax(
            output_weights, states, targets, blocks, learn, shifted=True
        )
    return result if learn else result - np.log(exp_sums), gradient


def _iter_logit_tiles(
    output_weights: np.ndarray, states: np.ndarray, blocks: np.ndarray
) -> Iterator[tuple[np.ndarray, list[tuple[slice, slice, np.ndarray]]]]:
    """Yield the logits of adjacent blocks as one vector, with (outputs, rows, view) per block."""
    block_offsets = lengths_to_offsets(
        (blocks[:, 1] - blocks[:, 0]) * (blocks[:, 3] - blocks[:, 2])
    )
    for start, end in pairwise(
        run_offsets(block_offsets[:-1] // _LOGITS_PER_TILE).tolist()
    ):
        local_offsets = (block_offsets[start : end + 1] - block_offsets[start]).tolist()
        logits = np.empty(local_offsets[-1], output_weights.dtype)
        block_views = []
        for (out_start, out_end, row_start, row_end), span in zip(
            blocks[start:end].tolist(), pairwise(local_offsets)
        ):
            outputs = slice(out_start, out_end)
            rows = slice(row_start, row_end)
            view = logits[slice(*span)].reshape(out_end - out_start, -1)
            block_views.append(
                (
                    outputs,
                    rows,
                    np.matmul(output_weights[outputs], states[:, rows], out=view),
                )
            )
        yield logits, block_views


def _sum_by_token(
    tokens: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group `rows` by token, and return the distinct tokens and the sum for each."""
    order = np.argsort(downcast_unsigned(tokens), kind="stable")
    group_starts = run_offsets(tokens.take(order))[:-1]
    return tokens[order[group_starts]], np.add.reduceat(
        rows.take(order, axis=0), group_starts
    )

"""NumPy network layers that each task applies to its batch of users, with backpropagation for training."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence

import numpy as np

from reelrank.functions.batches import EdgeAggregator
from reelrank.functions.draws import stream_bits, stream_prefix_bits

Array = np.ndarray
# Maps the loss gradient at an operation's output to the gradients at its inputs.
Backward = Callable[[Array], Sequence[Array | None]]

_SCORES_PER_CHUNK = 1 << 21

# NumPy has no erf, so GELU looks up the normal CDF on this grid and refines it
# with the next two Taylor terms, which is accurate to about 1e-11.
_GRID_STEPS = 1024
_GRID_END = 8
_GRID = np.arange(-_GRID_END * _GRID_STEPS, _GRID_END * _GRID_STEPS + 1) / _GRID_STEPS
_NORMAL_CDF = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in _GRID])
_NORMAL_PDF = np.exp(-(_GRID**2) / 2) / math.sqrt(2 * math.pi)

# float32 needs no lookup table: formula 26.2.17 of Abramowitz and Stegun (1964) approximates the normal
# tail to within 7.5e-8. It takes many cheap operations, so it runs on chunks that fit in the CPU cache.
_TAIL_SCALE = 0.2316419
_TAIL_TERMS = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)
_VALUES_IN_CACHE = 1 << 15


def sigmoid(x: Array) -> Array:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def unbroadcast(gradient: Array, operand: Array) -> Array:
    """Sum a gradient back to the shape of a broadcast scalar or row operand."""
    if operand.shape == gradient.shape:
        return gradient
    return gradient.sum(axis=None if operand.size == 1 else 0).reshape(operand.shape)


def column_sums(x: Array) -> Array:
    """Sum each column using a matrix product, which is several times faster than ``sum``."""
    return np.ones(len(x), x.dtype) @ x


def _row_mean_products(a: Array, b: Array) -> Array:
    return np.einsum("ij,ij->i", a, b)[:, None] / a.shape[1]


def _row_averages(x: Array) -> Array:
    return np.einsum("ij->i", x)[:, None] / x.shape[1]


def _gelu_float32(x: Array) -> tuple[Array, Array]:
    """Return GELU and its derivative for float32 inputs."""
    values = x.ravel()
    results = np.empty(x.size, x.dtype)
    derivatives = np.empty(x.size, x.dtype)
    for start in range(0, x.size, _VALUES_IN_CACHE):
        value, result, derivative = (
            arr[start : start + _VALUES_IN_CACHE]
            for arr in (values, results, derivatives)
        )
        t = np.abs(value, out=result)
        t += 1 / _TAIL_SCALE
        np.divide(1 / _TAIL_SCALE, t, out=t)
        tail = t * _TAIL_TERMS[0]
        for coefficient in _TAIL_TERMS[1:]:
            tail += coefficient
            tail *= t
        pdf = np.square(value, out=derivative)
        pdf *= -0.5
        np.exp(pdf, out=pdf)
        pdf *= 1 / math.sqrt(2 * math.pi)
        tail *= pdf
        tail -= (value > 0).astype(x.dtype)
        cdf = np.abs(tail, out=tail)
        np.multiply(value, cdf, out=result)
        np.multiply(value, pdf, out=derivative)
        derivative += cdf
    return results.reshape(x.shape), derivatives.reshape(x.shape)


class ForwardPass:
    """A forward pass over named weights. If ``learn`` is set, operations are recorded for backpropagation.

    Dropout is determined by ``seed``, the layer name and the row's user, so a user gets the same mask
    in any batch. ``users`` identifies the user for each profile and sequence in the pass.
    """

    def __init__(
        self,
        weights: dict[str, Array],
        learn: bool = False,
        dropout: float = 0.0,
        seed: Sequence[int] = (),
        users: Array | None = None,
    ):
        self.weights = weights
        self.learn = learn
        self._dropout = dropout
        self._seed = seed
        self._users = users
        self._steps: list[tuple[Array, Sequence[Array | None], Backward]] = []

    def layer(self, name: str) -> tuple[Array, Array | None]:
        """Return a layer's weight and optional bias."""
        return self.weights[f"{name}.weight"], self.weights.get(f"{name}.bias")

    def note(
        self, result: Array, inputs: Sequence[Array | None], backward: Backward
    ) -> Array:
        if self.learn:
            self._steps.append((result, inputs, backward))
        return result

    def gradients(
        self, result: Array, grad_output: Array | float, **inputs: Array
    ) -> dict[str, Array]:
        """Backpropagate ``grad_output`` from ``result`` to every weight used and to the named inputs."""
        grads = {id(result): grad_output}
        for output, operands, backward in reversed(self._steps):
            if id(output) not in grads:
                continue
            for operand, grad in zip(operands, backward(grads.pop(id(output)))):
                if operand is not None:
                    grads[id(operand)] = (
                        grads[id(operand)] + grad if id(operand) in grads else grad
                    )
        return {
            name: grads[id(tensor)]
            for name, tensor in (self.weights | inputs).items()
            if id(tensor) in grads
        }

    def add(self, a: Array, b: Array) -> Array:
        return self.note(
            a + b, (a, b), lambda g: (unbroadcast(g, a), unbroadcast(g, b))
        )

    def take(self, x: Array, indices: Array) -> Array:
        def backward(g: Array) -> tuple[Array]:
            return (
                EdgeAggregator(
                    np.arange(len(indices)),
                    indices,
                    np.ones(len(indices), g.dtype),
                    len(x),
                )(g),
            )

        return self.note(x.take(indices, axis=0), (x,), backward)

    def stack(self, top: Array, bottom: Array) -> Array:
        return self.note(
            np.concatenate([top, bottom]),
            (top, bottom),
            lambda g: np.split(g, [len(top)]),
        )

    def gate(self, x: Array, logits: Array) -> Array:
        """Multiply by the sigmoid of ``logits``."""
        scale = sigmoid(logits)

        def backward(g: Array) -> tuple[Array, Array]:
            return g * scale, unbroadcast(g * x, logits) * scale * (1 - scale)

        return self.note(x * scale, (x, logits), backward)

    def users(self, count: int) -> Array:
        return np.arange(count) if self._users is None else self._users

    def dropout_factors(
        self, name: str, row_keys: Array, sizes: Array | int, dtype: np.dtype
    ) -> Array | float:
        """Return an inverted dropout mask seeded by ``row_keys``: 0 for dropped values, otherwise ``1 / (1 - p)``.

        A scalar size returns a matrix. Per-row sizes must be multiples of four and return the rows concatenated.
        """
        if not self._dropout:
            return 1.0
        layer_seed = np.random.SeedSequence(
            [*self._seed, zlib.crc32(name.encode())]
        ).generate_state(1, np.uint64)
        row_seeds = stream_bits(layer_seed, row_keys)[0]
        if np.ndim(sizes):
            samples = stream_prefix_bits(row_seeds, sizes // 4).view(np.uint16)
        else:
            samples = stream_bits(row_seeds, np.arange(-(-sizes // 4))).view(np.uint16)[
                :, :sizes
            ]
        mask = (samples >= round(self._dropout * 2**16)).astype(dtype)
        mask *= 1 / (1 - self._dropout)
        return mask

    def dropout(self, name: str, x: Array, row_keys: Array) -> Array:
        if not self._dropout:
            return x
        mask = self.dropout_factors(name, row_keys, x.shape[1], x.dtype)
        return self.note(x * mask, (x,), lambda g: (g * mask,))

    def linear(self, name: str, x: Array, skip: int = 0) -> Array:
        """Apply a dense layer, omitting its first ``skip`` outputs."""
        weight, bias = self.layer(name)
        result = x @ weight[skip:].T
        if bias is not None:
            result += bias[skip:]

        def backward(g: Array) -> tuple[Array, Array, Array]:
            grad_weight, grad_bias = g.T @ x, column_sums(g)
            if skip:
                grad_weight = np.pad(grad_weight, ((skip, 0), (0, 0)))
                grad_bias = np.pad(grad_bias, (skip, 0))
            return g @ weight[skip:], grad_weight, grad_bias

        return self.note(result, (x, weight, bias), backward)

    def norm(self, name: str, x: Array, epsilon: float) -> Array:
        """Apply layer normalization: standardize each row, then scale and shift it."""
        weight, bias = self.layer(name)
        normalized = x - _row_averages(x)
        inv_std = 1 / np.sqrt(_row_mean_products(normalized, normalized) + epsilon)
        normalized *= inv_std

        def backward(g: Array) -> tuple[Array, Array, Array]:
            grad_x = g * weight
            projection = _row_mean_products(grad_x, normalized)
            grad_x -= _row_averages(grad_x)
            grad_x -= normalized * projection
            grad_x *= inv_std
            return grad_x, np.einsum("ij,ij->j", g, normalized), column_sums(g)

        result = normalized * weight
        if bias is not None:
            result += bias
        return self.note(result, (x, weight, bias), backward)

    def gelu(self, x: Array) -> Array:
        if x.dtype == np.float32:
            result, derivative = _gelu_float32(x)
            return self.note(result, (x,), lambda g: (g * derivative,))
        delta = np.fmin(np.fmax(x, -_GRID_END), _GRID_END)
        grid_point = np.rint(delta * _GRID_STEPS)
        index = grid_point.astype(np.intp) + _GRID_END * _GRID_STEPS
        grid_point /= _GRID_STEPS
        delta -= grid_point
        correction = np.multiply(grid_point, delta, out=grid_point)
        pdf = _NORMAL_PDF.astype(x.dtype).take(index)
        cdf = (
            _NORMAL_CDF.astype(x.dtype).take(index)
            + (correction * -0.5 + 1) * delta * pdf
        )
        return self.note(
            x * cdf, (x,), lambda g: (g * (cdf + x * pdf * (1 - correction)),)
        )

    def cross_entropy(
        self,
        queries: Array,
        classes: Array,
        bias: Array | None,
        targets: Array,
        sample_weights: Array,
    ) -> Array:
        """Return the weighted sum of softmax cross-entropy losses. Logits and gradients are chunked to bound memory."""
        loss, grad_classes, grad_bias = 0.0, 0, 0
        grad_queries = np.empty_like(queries)
        n_blocks = math.ceil(len(queries) * len(classes) / _SCORES_PER_CHUNK)
        for block in np.array_split(np.arange(len(queries)), n_blocks):
            scores = queries[block] @ classes.T
            if bias is not None:
                scores += bias
            scores -= scores.max(axis=1, keepdims=True)
            target_idx = (np.arange(len(block)), targets[block])
            target_scores = scores[target_idx]
            normalizers = np.exp(scores, out=scores).sum(axis=1)
            loss += sample_weights[block] @ (np.log(normalizers) - target_scores)

            scores[target_idx] -= normalizers
            scale = (sample_weights[block] / normalizers).astype(queries.dtype)
            grad_queries[block] = scores @ classes * scale[:, None]
            grad_classes += scores.T @ (queries[block] * scale[:, None])
            if bias is not None:
                grad_bias += scale @ scores
        grads = (grad_queries, grad_classes, grad_bias)
        return self.note(
            np.array(loss),
            (queries, classes, bias),
            lambda g: [g * grad for grad in grads],
        )

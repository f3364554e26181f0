"""Self-attention and recurrent layers over packed sequences.

Sequences are concatenated into one matrix, longest first. Padding, which would take up five in six
positions for typical histories, is therefore never stored or multiplied unless a model uses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from reelrank.models.layers import Array, ForwardPass, column_sums, sigmoid, unbroadcast
from reelrank.operators.sequences import MAX_LENGTH

NUM_HEADS = 4

# For each position in a full-length sequence, marks all later positions.
_CAUSAL_MASK = ~np.tri(MAX_LENGTH, dtype=bool)


class _LengthGroup(NamedTuple):
    """Sequences of equal length, with slices for their indices, token rows, padding rows and query-key pairs."""

    size: int
    length: int
    members: slice
    real: slice
    blank: slice
    pairs: slice

    def by_head(self, rows: Array, n_parts: int) -> Array:
        """Reshape rows of ``n_parts`` concatenated vectors to a ``(part, sequence, head, position, dim)`` view."""
        shape = (
            self.size,
            len(rows) // self.size,
            n_parts,
            NUM_HEADS,
            rows.shape[1] // n_parts // NUM_HEADS,
        )
        return rows.reshape(shape).transpose(2, 0, 3, 1, 4)

    def by_pair(self, values: Array) -> tuple[Array, Array]:
        """Split pairwise values into views for padding keys and token keys, each ``(sequence, head, query, key)``."""
        pairs = values[self.pairs].reshape(self.size, NUM_HEADS, self.length, -1)
        return pairs[..., : -self.length], pairs[..., -self.length :]


def _group_by_length(lengths: Array, is_padded: bool) -> Iterator[_LengthGroup]:
    members = token_rows = pad_rows = pairs = slice(0, 0)
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    for length, count in zip(unique_lengths[::-1].tolist(), counts[::-1].tolist()):
        members = slice(members.stop, members.stop + count)
        token_rows = slice(token_rows.stop, token_rows.stop + count * length)
        pad_rows = slice(pad_rows.stop, pad_rows.stop + count * (MAX_LENGTH - length))
        pairs = slice(
            pairs.stop,
            pairs.stop
            + count * NUM_HEADS * length * (MAX_LENGTH if is_padded else length),
        )
        if length:
            yield _LengthGroup(count, length, members, token_rows, pad_rows, pairs)


def _segment_reduce(
    operation: np.ufunc, values: Array, segment_lengths: Array
) -> Array:
    """Reduce each contiguous segment and repeat the result for every element in it."""
    return operation.reduceat(
        values, np.cumsum(segment_lengths) - segment_lengths
    ).repeat(segment_lengths)


def self_attention(
    net: ForwardPass,
    block: int,
    qkv: Array,
    lengths: Array,
    padding: Array | None = None,
) -> Array:
    """Apply multi-head self-attention, given each position's concatenated query, key and value.

    ``padding`` holds the keys and values of the positions that pad each sequence to full length (or
    a single shared row). If given, attention is causal: each position attends to the padding, earlier
    positions and itself. Only the matrix products run per length group; softmax and dropout run over
    all sequences at once.
    """
    width = qkv.shape[1] // 3
    scale = (width // NUM_HEADS) ** -0.5
    is_causal = padding is not None
    is_padding_shared = is_causal and len(padding) == 1
    pad_kv = padding.repeat(len(lengths), axis=0) if is_padding_shared else padding
    key_lengths = np.full(len(lengths), MAX_LENGTH) if is_causal else lengths
    segment_lengths = np.repeat(key_lengths, NUM_HEADS * lengths)
    groups = [
        (group, *group.by_head(qkv[group.real], 3))
        for group in _group_by_length(lengths, is_causal)
    ]

    def get_padding(group: _LengthGroup, rows: Array) -> Array:
        return group.by_head(
            rows[group.members if is_padding_shared else group.blank], 2
        )

    def sum_if_shared(pairs: Array) -> Array:
        return pairs.sum(axis=-1, keepdims=True) if is_padding_shared else pairs

    attention = np.empty(segment_lengths.sum(), qkv.dtype)
    for group, query, keys, _ in groups:
        pad_attention, token_attention = group.by_pair(attention)
        np.matmul(query, keys.mT, out=token_attention)
        if is_causal:
            pad_attention[:] = query @ get_padding(group, pad_kv)[0].mT
            np.copyto(
                token_attention,
                -np.inf,
                where=_CAUSAL_MASK[: group.length, : group.length],
            )
    attention -= _segment_reduce(np.maximum, attention, segment_lengths)
    attention *= scale
    np.exp(attention, out=attention)
    attention /= _segment_reduce(np.add, attention, segment_lengths)
    pair_counts = NUM_HEADS * lengths * key_lengths
    weights = attention * net.dropout_factors(
        f"attention_{block}", net.users(len(lengths)), pair_counts, qkv.dtype
    )

    result = np.empty((len(qkv), width), qkv.dtype)
    for group, _, _, values in groups:
        pad_attention, token_attention = group.by_pair(weights)
        context = np.matmul(
            token_attention, values, out=group.by_head(result[group.real], 1)[0]
        )
        if is_causal:
            context += sum_if_shared(pad_attention) @ get_padding(group, pad_kv)[1]

    def backward(grad: Array) -> tuple[Array, Array | None]:
        grad_logits = np.empty_like(attention)
        grad_qkv = np.empty_like(qkv)
        grad_pad_kv = np.empty(pad_kv.shape, qkv.dtype) if is_causal else None
        for group, _, _, values in groups:
            (pad_attention, token_attention), (grad_pad, grad_token) = group.by_pair(
                weights
            ), group.by_pair(grad_logits)
            grad_context = group.by_head(grad[group.real], 1)[0]
            np.matmul(grad_context, values.mT, out=grad_token)
            np.matmul(
                token_attention.mT,
                grad_context,
                out=group.by_head(grad_qkv[group.real], 3)[2],
            )
            if is_causal:
                grad_pad[:] = grad_context @ get_padding(group, pad_kv)[1].mT
                np.matmul(
                    sum_if_shared(pad_attention).mT,
                    grad_context,
                    out=get_padding(group, grad_pad_kv)[1],
                )
        grad_logits *= weights
        grad_logits -= attention * _segment_reduce(np.add, grad_logits, segment_lengths)
        grad_logits *= scale

        for group, query, keys, _ in groups:
            grad_pad, grad_token = group.by_pair(grad_logits)
            grad_query, grad_keys, _ = group.by_head(grad_qkv[group.real], 3)
            np.matmul(grad_token, keys, out=grad_query)
            np.matmul(grad_token.mT, query, out=grad_keys)
            if is_causal:
                grad_pad = sum_if_shared(grad_pad)
                grad_query += grad_pad @ get_padding(group, pad_kv)[0]
                np.matmul(grad_pad.mT, query, out=get_padding(group, grad_pad_kv)[0])
        return grad_qkv, unbroadcast(grad_pad_kv, padding) if is_causal else None

    return net.note(result, (qkv, padding), backward)


def gru_layer(net: ForwardPass, layer: str, gates: Array, lengths: Array) -> Array:
    """Run a GRU layer over ``gates``, the input projections for its reset, update and new gates.

    Sequences are right-aligned. The first must contain only padding: the others start from its hidden
    state, which is equivalent to left-padding them. Rows are reordered to time-major once, so that
    each of the many small time steps reads and writes one contiguous slice.
    """
    weight, bias = net.layer(layer)
    width = weight.shape[1]
    steps_left = np.arange(lengths[0], 0, -1)
    step, sequence = np.nonzero(lengths >= steps_left[:, None])
    time_order = np.cumsum(lengths)[sequence] - steps_left[step]
    sequence_order = np.argsort(time_order)
    input_gates = gates.take(time_order, axis=0).reshape(-1, 3, width).swapaxes(0, 1)
    gate_weights = np.ascontiguousarray(weight.reshape(3, width, width).mT)
    prev_states, states = np.empty((2, len(gates), width), gates.dtype)
    state = np.zeros((1, width), gates.dtype)
    activations = []
    for rows in starmap(slice, pairwise([0, *np.cumsum(np.bincount(step)).tolist()])):
        n_active, prev_state = len(state), prev_states[rows]
        prev_state[:n_active], prev_state[n_active:] = state, state[0]
        hidden_gates = prev_state @ gate_weights
        if bias is not None:
            hidden_gates += bias.reshape(3, 1, width)
        reset, update = sigmoid(hidden_gates[:2] + input_gates[:2, rows])
        gated_hidden = reset * hidden_gates[2]
        candidate = np.tanh(gated_hidden + input_gates[2, rows])
        gated_delta = update * (prev_state - candidate)
        state = np.add(candidate, gated_delta, out=states[rows])
        if net.learn:
            activations.append(
                (rows, n_active, reset, update, gated_hidden, candidate, gated_delta)
            )

    def backward(grad: Array) -> tuple[Array, Array, Array]:
        grad_states = grad.take(time_order, axis=0)
        grad_candidates = np.empty_like(states)
        grad_gates = np.empty_like(gates)
        grad_recurrent = 0
        for (
            rows,
            n_active,
            reset,
            update,
            gated_hidden,
            candidate,
            gated_delta,
        ) in reversed(activations):
            grad_state = grad_states[rows] + grad_recurrent
            grad_hidden_gates = grad_gates[rows]
            grad_prev_state = grad_state * update
            grad_state -= grad_prev_state
            grad_candidate = np.multiply(
                grad_state, 1 - candidate * candidate, out=grad_candidates[rows]
            )
            grad_hidden_gates[:, -width:] = grad_hidden_candidate = (
                grad_candidate * reset
            )
            grad_hidden_gates[:, width:-width] = grad_state * gated_delta
            grad_hidden_gates[:, :width] = (
                grad_candidate - grad_hidden_candidate
            ) * gated_hidden
            grad_prev_state += grad_hidden_gates @ weight
            if n_active < len(grad_prev_state):
                grad_prev_state[0] += grad_prev_state[n_active:].sum(axis=0)
            grad_recurrent = grad_prev_state[:n_active]
        grad_weight = grad_gates.T @ prev_states
        grad_bias = column_sums(grad_gates)
        grad_gates[:, -width:] = grad_candidates
        return grad_gates.take(sequence_order, axis=0), grad_weight, grad_bias

    return net.note(
        states.take(sequence_order, axis=0), (gates, weight, bias), backward
    )
